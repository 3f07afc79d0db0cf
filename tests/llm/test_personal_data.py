"""Personal data in fixed formats against plain patterns; identifiers found by their labels.

All addresses, numbers and keys here are made up for the test.
"""

import re

import pytest
from corpus_rows import documents, stored

from inkline.llm.personal_data import (KINDS, _places, context_hashes, fixed_formats, labelled_values, luhn, mask_personal_data,
                                         personal_data, seed_contexts, words_before)

TEXTS = ["mail a.b+c@x-y.example.org, or @x.y and q@z", "ip 10.0.0.255 and 10.0.0.256 then 1.2.3.4.5.6", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
         "call +49 (30) 1234-5678 or +1 2", "é😀 me@é.de x@ab.de", "9" * 3000, "a@b.c@d.e", None, "", "no data"]


def plain(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((0, *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) < 256 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@pytest.mark.parametrize("make", [lambda spark: documents(spark, TEXTS), lambda spark: stored(spark, "documents"), lambda spark: stored(spark, "documents", "odd")])
def test_fixed_formats(spark, make):
    docs = make(spark)
    got = [(r.doc_id, [tuple(s) for s in r.spans if s.kind < 4]) for r in personal_data(docs).collect()]
    expected = [(r.doc_id, plain(r.text)) for r in docs.collect()]
    assert any(s for _, s in expected)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_a_label_learned_from_keys_finds_a_new_format(spark):
    texts = [f'token: "{i:032x}" ok' for i in range(0xA0000, 0xA0014)] + ['token: "New-Format_77" ok', 'colour: "green" ok']
    docs = documents(spark, texts)
    found = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in personal_data(docs).where("doc_id >= 19").collect()}
    assert found == {19: ["key"], 20: ["identifier"], 21: []}
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.text for r in masked.where("doc_id >= 19").collect()} == {'token: "<key>" ok', 'token: "<identifier>" ok', 'colour: "green" ok'}


def test_long_values_are_masked_whole(spark):
    long = "Zx_" * 2000
    texts = [f'token = "{i:032x}" ok' for i in range(0xA0000, 0xA0014)] + [f'token = "{long}{end}" ok' for end in ("A", "B")]
    masked = mask_personal_data(documents(spark, texts)).where("doc_id >= 20")
    assert [r.text for r in masked.collect()] == ['token = "<identifier>" ok'] * 2
    (_, end, _), = labelled_values(texts[20])
    assert end == len(texts[20]) - 4
    first, second = (_places(t, [*labelled_values(t)], set())[0]["value"] for t in texts[20:])
    assert first != second
    # Labels inside one long value take no longer than the value itself.
    assert sum(1 for _ in labelled_values("a=" * 200_000 + "value")) == 200_000


@pytest.mark.parametrize("before, after", [('{"id": 1, "api_key": "', '"}'), ("Your Password is ", ", keep it"), ("for customer number (", ").")])
def test_quoted_keys_and_prose_are_contexts(spark, before, after):
    texts = [f"é {i} {before}{i:032x}{after}" for i in range(0xA0000, 0xA0014)] + [f"😀 {before}4711-New_77{after}", "the colour is green, the number (four) too"]
    masked = {r.text for r in mask_personal_data(documents(spark, texts)).where("doc_id >= 20").collect()}
    assert masked == {f"😀 {before}<identifier>{after}", texts[-1]}


def test_no_rows(spark):
    assert personal_data(documents(spark).limit(0)).count() == mask_personal_data(documents(spark).limit(0)).count() == 0


def test_address_with_thousands_of_zeros():
    text = "1.2.3." + "0" * 5000
    assert (1, 0, len(text)) in fixed_formats(text)
    assert not [s for s in fixed_formats(text + "256") if s[0] == 1]


def test_long_labels_and_contexts_are_read_whole():
    long = "k" * 5000
    assert [p for _, _, p in labelled_values(f'"{long}a": "first1" {long}b = second')] == [f'{long}a:"', f"{long}b="]
    assert words_before(f"x {long} is (value", len(long) + 6) == f"{long} is"
    assert words_before(f"{long} is value", len(long) + 4) == f"{long} is"
    assert [words_before(t, len(t)) for t in ("", "is ", "a is", "a is(", "is ((")] == [None] * 5


def test_words_that_mostly_precede_other_things_are_no_context(spark):
    keys = [f"the key is {i:032x} ok" for i in range(5)]
    other = [f"the key is {word} ok" for word in "good lost here there yours mine old new worn bent short long gone back cold wet".split()]
    context, = context_hashes(["key is"])
    seeds = spark.createDataFrame([(context, i) for i in range(5)], "context long, value long")
    texts = lambda rows: spark.createDataFrame([(t,) for t in rows], "text string")
    assert seed_contexts(texts(keys + other), seeds).count() == 0
    assert [r.context for r in seed_contexts(texts(keys + other[1:]), seeds).collect()] == [context]
