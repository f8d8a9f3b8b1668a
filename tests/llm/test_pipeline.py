"""The stages that prepare documents for training."""

import os

from tokenizers import Tokenizer

import corpus_pipeline


def test_texts_are_encoded_and_decoded(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's a short text, isn't it?", "", "Straße 漢字"]
    docs = spark.createDataFrame([(n, text, "web", "en") for n, text in enumerate(texts)],
                                 "doc_id bigint, text string, source string, lang string")
    for row in corpus_pipeline.encoded(spark, docs, "").collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_one_row_stays_of_each_group(spark):
    texts = {name: " ".join(f"{name}{n}" for n in range(40)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (None, "c"), (5, "c"), (6, "d"), (6, None), (None, None)]
    docs = spark.createDataFrame([(n, texts.get(name)) for n, name in rows], "doc_id bigint, text string")
    left = [(r["doc_id"], r["text"] and r["text"][0]) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, "a"), (None, "b"), (5, "c"), (6, "d"), (6, None), (None, None)], key=str)


def test_encoding_keeps_other_columns(spark):
    docs = spark.createDataFrame([(None, None, 7, "old")], "doc_id bigint, text string, found int, n_tokens string")
    assert corpus_pipeline.encoded(spark, docs, "").first().asDict() == {
        "doc_id": None, "found": 7, "n_tokens": 0, "token_ids": [], "decoded": ""}


def test_rows_are_judged_by_their_own_text(spark, tmp_path):
    # A made-up benchmark item.
    item = "Which of the seven bridges was built first, and by whom?"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(1, "A clean text with the same id"), (None, "A clean text"), (3, None)]
    docs = spark.createDataFrame([(1, f"Quiz: {item}"), (None, item.upper()), *clean], "doc_id bigint, text string")
    assert set(map(tuple, corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect())) == set(clean)


def test_without_language_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2


def test_shared_lines_go_and_lengths_follow(spark):
    docs = spark.createDataFrame([(n, f"Menu\nline {n}", 11) for n in range(10)], "doc_id bigint, text string, n_chars int")
    assert sorted(map(tuple, corpus_pipeline.own_lines(spark, docs, "").collect())) == [(n, f"line {n}", 6) for n in range(10)]
