"""Roles recovered from transcripts made up for the test, held against their true turns."""

import random

from corpus_rows import prose

from inkline.llm.transcripts import recover_turns, train_roles

SCHEMA = "conv_id long, line_no long, line string, role string, turn int"


def conversations(n, seed):
    rng, rows = random.Random(seed), []
    for conv in range(n):
        at = 0
        for turn in range(6):
            role = ("user", "assistant")[turn % 2]
            marker = "" if rng.random() < 0.1 else {"user": "Q: ", "assistant": "A: "}[role]
            text = "what is it?" if role == "user" else "\n".join(" ".join(prose(rng, 30).split()) for _ in range(3))
            for i, line in enumerate(text.split("\n")):
                rows.append((conv, at, (marker if i == 0 else "") + line, role, turn))
                at += 1
    return rows


def test_held_out_turns_and_blocks(spark):
    model = train_roles(spark.createDataFrame(conversations(60, 1), SCHEMA))
    held_out = conversations(30, 2)
    lines = spark.createDataFrame(held_out, SCHEMA).select("conv_id", "line_no", "line")
    got = {tuple(r) for r in recover_turns(lines, model).select("conv_id", "first_line", "role").collect()}
    true = {}
    for conv, at, _, role, turn in held_out:
        true.setdefault((conv, turn), (conv, at, role))
    assert len(got & set(true.values())) >= 0.95 * len(true)
    # Cut into blocks of five lines the path stays the same.
    assert {tuple(r) for r in recover_turns(lines, model, 5).select("conv_id", "first_line", "role").collect()} == got


def test_odd_lines(spark):
    model = train_roles(spark.createDataFrame(conversations(20, 1), SCHEMA))
    odd = spark.createDataFrame([(1, None, None), (1, 0, ""), (1, 0, ""), (None, 3, "Q: hi?"), (2, 1, "x" * 100_000)], "conv_id long, line_no long, line string")
    assert {r.conv_id for r in recover_turns(odd, model).collect()} == {1, 2, None}
    assert recover_turns(odd.limit(0), model).count() == 0


def test_only_markers_of_the_role_are_cut(spark):
    known = [(c, n, line.replace("A: ", "Representative: "), role, turn) for c, n, line, role, turn in conversations(40, 1)]
    model = train_roles(spark.createDataFrame(known, SCHEMA))
    # Made-up turns; the first words of some only look like a marker.
    said = ["Q: https://example.org is down?", "Representative: Warning: disk full", "https://example.org is it?", "Representative: yes"]
    lines = spark.createDataFrame([(1, i, line) for i, line in enumerate(said)], "conv_id long, line_no long, line string").selectExpr("*", "'x' role", "1 block", "2 turn")
    assert "\n".join(r.text for r in recover_turns(lines, model).orderBy("turn").collect()) == \
        "https://example.org is down?\nWarning: disk full\nhttps://example.org is it?\nyes"
