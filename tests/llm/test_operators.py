"""Every corpus operator against plain Python, on small rows that are made up here."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskstat.llm import quality_rules
from deskstat.llm.bpe import Encoder, Vocabulary, tokens
from deskstat.llm.decontaminate import edit_distance, find_items
from deskstat.llm.language_id import language, learn_languages
from deskstat.llm.licences import find_licences
from deskstat.llm.line_runs import drop_shared_lines
from deskstat.llm.near_duplicates import near_duplicates
from deskstat.llm.quotations import link_quotations
from deskstat.llm.toxicity import isotonic, learn_toxicity, toxicity
from deskstat.llm.url_blocks import Rule, judge_pages

DOCS = "doc_id bigint, text string, n_lines string, lang string"
ODD = [(900, None, "x", None), (901, "", "x", "en"), (902, " \t\n ", None, "en"), (None, "no id at all", "x", "en"),
       (903, "...!!", "x", "de"), (903, "...!!", "x", "de")]


def words(seed: int, count: int, letters: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(count)]


def documents(spark, rows):
    return spark.createDataFrame([(*r, None, None)[:4] if len(r) < 4 else r for r in rows], DOCS)


def test_near_duplicates_find_copies_and_chains(spark):
    base = words(2, 120)
    edited = [*base[:119], "changed"]
    further = ["other", "start", *edited[2:]]
    rows = [(5, " ".join(base)), (3, " ".join(base).upper()), (7, " ".join(edited)), (8, " ".join(further)),
            (9, " ".join(words(3, 120))), (10, "two words"), (11, "Two  words"), *ODD]
    found = near_duplicates(documents(spark, rows), percent=85).collect()
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == len(rows)
    assert [component[n] for n in (3, 5, 7, 8, 9, 10, 11)] == [3, 3, 3, 3, 9, 10, 10]
    assert component[900] == 900 and component[901] == 901 and component[902] == 902
    assert {r["doc_id"] for r in found if not r["kept"]} == {5, 7, 8, 11}
    assert near_duplicates(documents(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("batches", [1, 4])
def test_shared_lines_go_everywhere(spark, batches):
    rows = [(n, f"own {n}\n  Shared LINE \n\nÄ {n % 4}") for n in range(12)] + ODD
    cleaned = drop_shared_lines(documents(spark, rows), min_docs=10, batches=batches, counts=("before", "gone"))
    found = {(r["doc_id"], r["text"], r["before"], r["gone"]) for r in cleaned.collect()}
    assert found == {(n, f"own {n}\n\nÄ {n % 4}", 4, 1) for n in range(12)} | {
        (i, t, (t or "").count("\n") + 1, 0) for i, t, *_ in ODD}
    assert cleaned.columns[:4] == ["doc_id", "text", "n_lines", "lang"]


def test_edit_distance_matches_dynamic_programming():
    draw = random.Random(4)
    for _ in range(200):
        pattern, text = ("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, char in enumerate(pattern, 1):
            last, row[0] = row[0], i
            for j, other in enumerate(text, 1):
                last, row[j] = row[j], min(last + (char != other), row[j] + 1, row[j - 1] + 1)
        assert edit_distance(pattern, text) == min(row)


def test_benchmark_items_are_found_with_edits(spark):
    item = " ".join(words(5, 30))
    edited = item[:40] + "XY" + item[43:100] + item[102:]
    rows = [(1, "before " + item + " after"), (2, f"before\n{edited} after"), (3, " ".join(words(6, 200))),
            (4, item[:len(item) // 2]), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "short")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["errors"] for r in find_items(documents(spark, rows), items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 0 and 0 < found[2, 7] <= 5
    assert find_items(documents(spark, rows), items.limit(0)).count() == 0


def test_the_best_match_of_a_benchmark_item_counts(spark):
    item = " ".join(words(5, 30))
    docs = documents(spark, [(1, f"{item[:40]}XY{item[42:]} and then {item}"), (2, f"{item} and then {item[:40]}XY{item[42:]}")])
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {tuple(r) for r in find_items(docs, items).collect()} == {(1, 7, 0), (2, 7, 0)}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = documents(spark, [(1, "Well: who  wrote\nEmma?"), (2, "who wrote emmas"), (3, "who wrote Emmy?"), *ODD])
    items = spark.createDataFrame([(7, "Who wrote Emma"), (8, " ")], "item_id bigint, text string")
    assert [tuple(r) for r in find_items(docs, items, word_chars=20).collect()] == [(1, 7, 0)]


def test_benchmark_items_of_all_lengths_match_a_full_search(spark):
    draw = random.Random(11)
    items = [(n, "".join(draw.choices("abc ", k=size)).strip() or "a") for n, size in enumerate([1, 3, 9, 10, 15, 19, 20, 35, 60])]
    texts = ["".join(draw.choices("abc ", k=draw.randint(0, 90))) for _ in range(60)]
    for text in [text for _, text in items for _ in range(3)]:
        at = draw.randrange(len(text))
        texts.append(f"{''.join(draw.choices('abc ', k=9))}{text[:at]}{draw.choice(['', 'x', text[at]])}{text[at + 1:]} cab")

    def fewest_errors(item, text):
        row = [0] * (len(text) + 1)
        for char in item:
            last, row = row, [row[0] + 1]
            for at, other in enumerate(text):
                row.append(min(last[at] + (char != other), last[at + 1] + 1, row[at] + 1))
        return min(row)
    found = find_items(documents(spark, enumerate(texts)), spark.createDataFrame(items, "item_id bigint, text string"))
    plain = [" ".join(text.split()) for text in texts]
    wanted = {(n, item) for n, text in enumerate(plain) for item, own in items
              if fewest_errors(" ".join(own.split()), text) <= len(" ".join(own.split())) // 10}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == wanted


def test_encoding_matches_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary, library = Vocabulary(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    texts = ["", None, "It's 2024, isn't it?", "ΟΔΟΣ é é \x1c İ ½ 漢字 😀", "x<|endoftext|>y", "ab" * 400,
             " ".join(words(7, 3000, "aeiounrstlhd"))]
    frame = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, text string")
    for row in frame.select("n", tokens(F.col("text"), vocabulary).alias("t")).collect():
        expected = library.encode(texts[row["n"]] or "", add_special_tokens=False).ids
        assert row["t"]["ids"] == expected
        assert row["t"]["decoded"] == library.decode(expected, skip_special_tokens=False)
    short = words(8, 500)
    assert Encoder(vocabulary).vocabulary.encode_words(short) == [vocabulary.merge(w) for w in short]


def test_languages_are_learned(spark):
    alphabets = {"aa": "abcdefg", "bb": "mnopqrs"}
    rows = [(n, " ".join(words(n, 40, alphabets[lang])), None, lang) for n in range(200) for lang in [("aa", "bb")[n % 2]]]
    docs = documents(spark, rows + ODD)
    found = docs.select("doc_id", "text", "lang", language(F.col("text"), learn_languages(docs.where("doc_id < 200")))
                        .alias("f")).collect()
    right = [r["f"]["language"] == r["lang"] for r in found if r["doc_id"] is not None and r["doc_id"] < 200]
    assert np.mean(right) > 0.98
    assert {r["f"]["language"] for r in found if r["doc_id"] in (900, 901, 902, 903)} == {"und"}
    assert docs.select(language(F.col("text"), learn_languages(docs.limit(0))).alias("f")).first()["f"]["score"] == 0


def test_toxicity_is_learned_from_invented_words(spark):
    rows = [(n, " ".join(words(n, 30) + (["zorkel" + words(n, 1)[0], "you", "zorkelant"] if n % 3 == 0 else [])
                         + words(n + 999, 20))) for n in range(400)]
    docs = documents(spark, rows + ODD)
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(400)] + [(None, 1), (3, None)],
                                   "doc_id bigint, toxic int")
    model = learn_toxicity(docs, labels)
    found = {r[0]: r[1] for r in docs.select("doc_id", toxicity(F.col("text"), model)).collect()}
    assert np.mean([(found[n] >= 0.5) == (n % 3 == 0) for n in range(400)]) > 0.95
    assert all(0 <= score <= 1 for score in found.values())
    assert learn_toxicity(docs, labels.limit(0)) is None


def test_calibrated_scores_never_fall():
    draw = np.random.default_rng(1)
    for count in (1, 2, 60, 500):
        margins, y = draw.normal(size=count), draw.integers(0, 2, count).astype(float)
        at, share = isotonic(margins, y, draw.random(count) + 0.1)
        assert (np.diff(at) > 0).all() and (np.diff(share) > 0).all()
        assert 0 < share.min() and share.max() < 1


def test_quality_statistics_and_rules(spark):
    good = [(n, " ".join(words(n, 60))) for n in range(120)]
    noisy = [(n, " ".join(w + "###" for w in words(n, 60))) for n in range(200, 290)]
    repeated = [(400, " ".join(words(9, 9) * 3)), (401, "a line\na line\n \n \nb"), *ODD]
    measured = quality_rules.measure(documents(spark, good + noisy + repeated)).cache()
    for row, (_, text, *_) in zip(measured.collect(), good + noisy + repeated, strict=True):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        count = collections.Counter(runs)
        covered = {j for i, run in enumerate(runs) if count[run] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["n_repeat_words"], row["word_chars"]) == (len(own), len(covered), sum(map(len, own)))
    labels = spark.createDataFrame([(n, int(n < 200)) for n, _ in good + noisy], "doc_id bigint, quality int")
    rules = quality_rules.learn_rules(measured, labels)
    kept = {r[0] for r in measured.where(quality_rules.kept(rules)).select("doc_id").collect()}
    assert kept == set(range(120))
    assert quality_rules.learn_rules(measured, labels.limit(0)) == []


def test_licences_are_named(spark):
    grant = ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this "
             "software.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY")
    rows = [(1, "Text.\nLicensed under the Apache License, Version 2.0.\nMore"), (2, grant), (3, "A driving license."),
            (4, "Released under the MIT License.\nAll rights reserved."), *ODD]
    found = {r["doc_id"]: r["licences"] for r in find_licences(documents(spark, rows)).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["MIT"], 4: ["MIT", "all-rights-reserved"]}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", ";; "])
def test_licences_are_named_in_wrapped_headers(spark, mark):
    # Standard wordings, wrapped as in source files; the names in them are made up.
    gnu = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as "
           "published\nby the Free Software Foundation{} either version {} of the\nLicense, or (at your option) any later "
           "version.").format
    bsd = ("Copyright (c) 2010, Made Up Inc.\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n")
    headers = {
        "GPL-2.0": gnu(";", "General Public License", ";", "2"), "GPL-3.0": gnu(":", "General Public\nLicense", ",", "3"),
        "AGPL-3.0": gnu(":", "Affero General Public License", ",", "3"),
        "LGPL": gnu(":", "Lesser General Public\nLicense", ",", "3"), "GPL": gnu(";", "General Public License", ";", "1"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the "
                   "MPL was not distributed with this\nfile, You can obtain one.",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "Neither the name of Made Up Inc. nor the names of its contributors may be\nused to endorse or "
                              "promote products derived from this software.",
        "Apache-2.0": "Licensed under the Apache License,\nVersion 2.0 (the \"License\");\nyou may not use this file.",
    }
    texts = spark.createDataFrame([(name, "\n".join(mark + line for line in text.split("\n")))
                                   for name, text in headers.items()], "doc_id string, text string")
    assert {r["doc_id"]: r["licences"] for r in find_licences(texts).collect()} == {name: [name] for name in headers}


def test_pages_follow_their_aliases(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://bad.test/x", None), (2, "https://copy.net/1", link("http://bad.test/x")),
            (3, "http://far.net/2", '<meta http-equiv="refresh" content="0;url=https://copy.net/1">'),
            (4, "http://Good.test/ok", link("http://bad.test/y")), (5, "http://bad.test/y#top", ""),
            (6, "http://new.net", link("http://good.test/ok")), (7, None, None), (8, "nothing", "x"), (9, "http://a.net/", None)]
    rules = [Rule(False, "bad.test"), Rule(True, "good.test", "/ok")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_pages(pages, rules).collect()}
    assert found == {1: ("bad.test/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("good.test/ok", "allow"),
                     5: ("bad.test/", "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"),
                     9: (None, "allow")}


def test_replies_are_linked_by_quotations(spark):
    rows = [(1, 0, "user", "First question\nwith two lines"), (1, 1, "assistant", "An answer"),
            (1, 2, "user", "On Monday, A wrote:\n> first  question\n> > older\nThanks"), (1, 3, "user", None),
            (None, 1, "user", "> lost"), (2, 5, "user", "Alone"), (2, 2000, "user", "Late\n> Alone\n> \n>> unknown"),
            (3, 0, "user", "Run this:\n>>> print(1)\nOn balance the critic wrote:\nkeep me")]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {(r["conv_id"], r["turn"]): (r["reply_to"], r["quoted_lines"], r["content"])
             for r in link_quotations(messages).collect()}
    assert found == {(1, 0): (None, 0, "First question\nwith two lines"), (1, 1): (0, 0, "An answer"),
                     (1, 2): (0, 2, "> > older\nThanks"), (1, 3): (2, 0, ""), (None, 1): (None, 1, "> lost"),
                     (2, 5): (None, 0, "Alone"), (2, 2000): (5, 3, "Late\n>> unknown"), (3, 0): (None, 1, rows[-1][3])}


def test_quotations_name_the_answered_turn(spark):
    # The turns and their quotations are made up: each quotes the one before, every fourth the one before that.
    lines = [f"Made-up line {n}" for n in range(8)]
    answered = [None, 0, 1, 1, 3, 4, 5, 5]
    rows = [(1, n, "user", line if n == 0 else f"{line}\n> {lines[answered[n]]}") for n, line in enumerate(lines)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    assert {r["turn"]: r["reply_to"] for r in link_quotations(turns).collect()} == dict(enumerate(answered))
