"""The corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.llm.bpe import read_vocabulary, tokens
from deskstat.llm.decontaminate import find_items
from deskstat.llm.language_id import language, learn_languages
from deskstat.llm.licences import find_licences
from deskstat.llm.line_runs import drop_shared_lines
from deskstat.llm.near_duplicates import near_duplicates
from deskstat.llm.periodic_runs import periodic_runs
from deskstat.llm.phrases import collocations
from deskstat.llm.quality_rules import kept, learn_rules, measure
from deskstat.llm.quotations import link_quotations
from deskstat.llm.repeated_passages import drop_repeated_passages
from deskstat.llm.text import held_out
from deskstat.llm.toxicity import learn_toxicity, toxicity
from deskstat.llm.url_blocks import Rule, judge_pages
from deskstat.session import cut_lineage

TOKENIZER = "word_bpe_49k.json"

PAGE_RULES = [
    Rule(True, "org"), Rule(False, "example.org", "/es/"), Rule(False, "example.org", "/en/1"),
    Rule(True, "com", "/fr/"), Rule(False, "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document, linked at 85% of shared five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether base limits and learned rules keep it."""
    measured = cut_lineage(measure(_table(spark, folder, "documents")), "measured")
    rules = learn_rules(measured, _table(spark, folder, "labels"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", kept(rules).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    found = language(F.col("text"), learn_languages(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with up to 10% of the characters changed."""
    return find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once lines of ten or more documents are gone."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = drop_shared_lines(docs, min_docs=10, counts=("n_lines", "n_dropped"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text."""
    vocabulary = read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    found = _table(spark, folder, "documents").select("doc_id", tokens(F.col("text"), vocabulary).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name."""
    return find_licences(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    model = learn_toxicity(docs, _table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rules on its address or on an alias."""
    return judge_pages(_table(spark, folder, "pages"), PAGE_RULES)


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations with the turn that each turn answers, and quotations taken out."""
    return link_quotations(_table(spark, folder, "conversations"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 100 bytes that start earlier are gone."""
    cut = drop_repeated_passages(_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one, and digests of all."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
