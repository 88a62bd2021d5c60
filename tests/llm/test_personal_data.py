"""Personal data against the plain patterns, and words that give it away. All of it is made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from registrar.llm import personal_data
from registrar.llm.personal_data import Disclosure, hide_personal_data, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, part):
    digits = [int(c) for c in part if c in "0123456789"]
    if kind == "ip":
        return all(int(n) <= 255 for n in part.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        total = 0
        for place, digit in enumerate(reversed(digits)):
            doubled = digit * 2 if place % 2 else digit
            total += doubled - 9 if doubled > 9 else doubled
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return True


def plain_spans(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])]


@pytest.mark.parametrize("alphabet", ["a@.-", "12.", "0123456789 -", "+1 ().-5", "a1@.+ -é٣😀"])
def test_spans_equal_the_plain_patterns(alphabet):
    rng = random.Random(alphabet)
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
        assert personal_spans(text) == plain_spans(text)
    examples = ["4111 1111-1111 1111", "x4111111111111111y", "1.2.3.4.5.6.7.8", "é a_b%c@x-y.z.com.", "+1 (555) 010-9999."]
    assert [personal_spans(t) for t in examples] == [plain_spans(t) for t in examples]


def test_very_long_texts_take_no_longer_per_character():
    for part in ("a", "1", "a.", "1 ", "+1", "@a", "1.2.3."):
        text = part * (2_000_000 // len(part)) + " a.b@c.org"
        assert personal_spans(text)[0][0] == "email"


def filler(rng, n=60):
    return " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(n))


def test_words_that_reveal_an_entity_are_hidden(spark):
    rng = random.Random(4)
    phone = "+1 (555) 010-7777"
    rows = [(i, f"{filler(rng)} call Adalina in sales, {phone} {filler(rng)}") for i in range(8)]
    rows += [(100 + i, f"{filler(rng)} call me in sales or not {filler(rng)}") for i in range(60)]
    copied = f"{filler(rng)} unseenword joe@mail.example {filler(rng)}"
    rows += [(200 + i, copied) for i in range(20)]
    rows += [(300, f"Adalina alone {filler(rng)}"), (301, None), (302, ""), (None, rows[0][1]), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS spans", "1 AS term").repartition(4)
    found = hide_personal_data(docs).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        text = texts[r.doc_id]
        if text is None:
            assert r.found.spans == [] and r.found.clean_text is None
            continue
        spans = [tuple(s) for s in r.found.spans]
        base = plain_spans(text)
        assert spans[: len(base)] == base
        hidden = [text[start:end] for _, start, end in spans[len(base) :]]
        assert hidden == (["Adalina"] if phone in text else [])
        assert "@" not in r.found.clean_text and phone not in r.found.clean_text
        assert ("Adalina" in r.found.clean_text) == (r.doc_id == 300)
    assert {s.kind for r in found for s in r.found.spans} == {"phone", "email", "term"}


def test_revealing_words_are_removed_or_generalised():
    text = "Ask Ada or Bob, room 4711, +1 (555) 010-7777"
    strengths = {personal_data.code("ada"): 1.0, personal_data.code("bob"): 0.9, personal_data.code("4711"): 0.9, personal_data.code("555"): 1.0}
    spans, clean = personal_data.sanitise(text, strengths, Disclosure())
    assert clean == "Ask  or [name], room [number], [phone]"
    assert [text[s:e] for k, s, e in spans if k == "term"] == ["Ada", "Bob", "4711"]


def test_no_documents(spark):
    assert hide_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
