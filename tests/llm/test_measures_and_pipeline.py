"""Text measures against a plain count, and the pipeline's stages on the smallest stored tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
from conftest import data_dir
from registrar.llm.inputs import read, save
from registrar.llm.quality_rules import MEASURES, TextProfile

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_measures_equal_a_plain_count():
    rng = random.Random(11)
    pieces = ["a", "b", "é", "👍🏽", "#", "<", " ", " ", "\x1c", "\x85", " ", " ", "\t", "\r", "\n", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", "x" * 3_000_000, "one two three\n" * 200_000]
    for text in texts:
        profile = TextProfile(text)
        assert {name: getattr(profile, name) for name in MEASURES} == plain_measures(text)


def test_every_stage_takes_effect(spark):
    folder = data_dir("sf0.001")
    docs = read(spark, folder, "documents")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, save(stage(spark, docs, folder), name)
        if name != "packing":
            assert docs.columns == before.columns
            seen[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    documents = {r.doc_id: r.text for r in read(spark, folder, "documents").select("doc_id", "text").collect()}
    good = {r.doc_id for r in read(spark, folder, "labels").where("quality = 1").collect()} & documents.keys()
    scored, ruled, single, mixed = seen.values()
    assert documents.items() >= scored.items() >= ruled.items() >= single.items() >= mixed.items()
    assert len(good & scored.keys()) >= 0.95 * len(good) and len(scored) < len(documents)
    assert all(plain_measures(text)["n_words"] >= 50 for text in ruled.values())
    assert len({" ".join(WORD.findall(text)).lower() for text in single.values()}) == len(single)
    # Sequences have no gaps, and every token of each mixed copy is in one.
    sequences = defaultdict(list)
    for row in docs.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == mixed.keys()
