"""Quoted passages, and the branches of a conversation. All turns are made up."""

import random

from deskstat.llm.quotations import link_quotations

TURNS = "conv_id int, turn int, role string, text string"


def test_passages_are_found_however_they_are_wrapped(spark):
    rows = [(1, 0, "user", "Hello\n\nOne two three\nfour five six"), (1, 1, "assistant", "Something else"),
            (1, 2, "user", "> one two\n> three four\n> five six\n>\n> never written\nMy answer")]
    last = link_quotations(spark.createDataFrame(rows, TURNS)).where("turn = 2").first()
    assert (last["reply_to"], last["content"]) == (0, "> never written\nMy answer")


def test_branches_match_a_walk_through_the_turns(spark):
    draw = random.Random(5)
    rows, want = [], {}
    for conversation in (1, 2):
        turns = sorted(draw.sample(range(9000), 60))
        for number, turn in enumerate(turns):
            before = turns[number - 1] if number else None
            answered = draw.choice(turns[:number]) if number and draw.random() < 0.15 else before
            quote = "" if answered == before else f"> Line {answered}\n"
            rows += [(conversation, turn, "user", f"{quote}Line {turn}")] * draw.choice([1, 1, 2])
            _, branch, position = want[conversation, before] if number and answered == before else (None, turn, -1)
            want[conversation, turn] = (answered, branch, position + 1)
    found = link_quotations(spark.createDataFrame(rows, TURNS)).collect()
    assert len(found) == len(rows)
    assert {(r["conv_id"], r["turn"]): (r["reply_to"], r["branch"], r["position"]) for r in found} == want
