"""How much a worker holds at once while it encodes, on made-up texts."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from deskstat.llm import bpe
from deskstat.llm.text import text_udf


def test_encoded_batches_are_no_larger_than_batches_of_text(spark, monkeypatch):
    def measuring(function, returns, **options):
        return text_udf(lambda texts: pa.repeat(function(texts).nbytes, len(texts)), "bigint", **options)

    monkeypatch.setattr(bpe, "text_udf", measuring)
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.range(1000, numPartitions=1).selectExpr("repeat(concat('a cat on mat ', id, ' '), 250) as text")
    held = docs.select(bpe.tokens(F.col("text"), vocabulary).alias("bytes"))
    assert 0 < held.agg(F.max("bytes")).first()[0] < 8 * 2**20
