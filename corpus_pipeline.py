"""Prepares documents for language-model training in five stages.

Every stage works on all that the one before it kept, written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.llm.bpe import read_vocabulary, tokens
from deskstat.llm.decontaminate import drop_contaminated
from deskstat.llm.language_id import UNKNOWN, language, learn_languages
from deskstat.llm.line_runs import drop_shared_lines
from deskstat.llm.near_duplicates import near_duplicates
from deskstat.llm.text import unused_name
from deskstat.session import bounded_broadcast, cut_lineage, run_dir

# A document goes if no learned language reaches this share of it. Shares add up
# to 1, so with three languages or fewer one always does.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those whose shares of the learned languages are nearly even.

    A text in a language that the labels do not name mostly counts as the learned one it is most like, and stays.
    Without any labelled text nothing can be told, and all documents stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs
    found = language(F.col("text"), model)
    return docs.where((found["language"] != UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; ``n_chars`` follows the text."""
    cleaned = drop_shared_lines(docs, min_docs=10)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, since ids may repeat or be null.
    Null and blank texts are like no other, and stay.
    """
    row = unused_name(docs, "row")
    rows = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows, percent=80, id_col=row).select(F.col("doc_id").alias(row), "component_id")
    groups = cut_lineage(found.join(rows.select(row, "doc_id"), row), "groups")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row)).alias("first")).select(f"first.{row}")
    dropped = cut_lineage(groups.join(first, row, "left_anti").select(row), "dropped")
    return rows.join(bounded_broadcast(dropped), row, "left_anti").drop(row)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text holds a benchmark item, whatever their id. Null texts stay."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text and decode it again.

    ``token_ids`` and the ``decoded`` text take the place of ``text``, and ``n_tokens`` counts the ids.
    They replace columns of these names; all others stay. A null text has no ids and decodes to an empty one.
    """
    vocabulary = read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    name = unused_name(docs, "found")
    found = F.col(name)
    return (docs.withColumn(name, tokens(F.col("text"), vocabulary))
            .withColumns({"token_ids": found["ids"], "decoded": found["decoded"], "n_tokens": F.size(found["ids"])})
            .drop("text", name))


STAGES = [
    ("language", known_language),
    ("shared lines", own_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
