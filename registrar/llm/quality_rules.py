"""Rejecting poor texts by a cascade of rules, the best bargain first.

A text is kept when no rule rejects it, so the order of the rules changes the
cost but never the verdict. On a bounded sample each rule's running time and
rejections are measured; the cascade then takes, again and again, the rule
that rejects most of the texts still standing for its cost. Over the whole
input a text runs through the rules only until one rejects it.

Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.inputs import draw, read

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
_FIRST = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


class TextProfile:
    """Measures of one text, each worked out when first asked for. A null text is empty."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more in the text."""
        if self.n_words < 4:
            return 0
        one = self.word_hashes
        windows = (one[:-2] * _FIRST + one[1:-1]) * _SECOND + one[2:]
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        repeated = np.zeros(self.n_words, dtype=bool)
        for found in (order[1:][same], order[:-1][same]):
            for step in range(3):
                repeated[found + step] = True
        return int(repeated.sum())

    @cached_property
    def n_echoes(self) -> int:
        """Words equal to the word just before them."""
        return int((self.word_hashes[1:] == self.word_hashes[:-1]).sum())

    @cached_property
    def n_marks(self) -> int:
        return self.text.count("!") + self.text.count("?")


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[TextProfile], bool]


RULES = (
    Rule("too short", lambda t: t.n_words < 50),
    Rule("repeated passages", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("symbols for words", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("stuttering", lambda t: 5 * t.n_echoes > t.n_words),
    Rule("shouting", lambda t: 4 * t.n_marks > t.n_words),
    Rule("repeated lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("unbroken strings", lambda t: t.word_chars > 40 * t.n_words),
)


def measure_rules(docs: DataFrame, rules: Sequence[Rule], sample: int) -> np.ndarray:
    """Nanoseconds and verdicts of every rule on about ``sample`` texts.

    The result has the axes text, rule, and (cost, rejected). Each rule starts
    from a fresh profile, so none profits from another's work.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                row = []
                for rule in rules:
                    profile, start = TextProfile(text.as_py()), time.perf_counter_ns()
                    rejected = rule.rejects(profile)
                    row += [time.perf_counter_ns() - start, int(rejected)]
                found.append(row)
            yield pa.record_batch([pa.array(found, pa.list_(pa.int64()))], names=["measures"])

    drawn = draw(docs, "doc_id", sample, docs.select("doc_id").count()).select("text")
    rows = drawn.mapInArrow(run, "measures array<long>").collect()
    return np.array([row[0] for row in rows], dtype=np.int64).reshape(-1, len(rules), 2)


def order_rules(rules: Sequence[Rule], measures: np.ndarray) -> list[Rule]:
    """The rules in the order of a cascade, by rejections per cost among what still stands."""
    standing = np.ones(len(measures), dtype=bool)
    left, ordered = list(range(len(rules))), []
    while left:
        cost = measures[standing][:, left, 0].sum(axis=0) + 1
        rejected = measures[standing][:, left, 1].sum(axis=0)
        # Where nothing more is rejected, the cheapest rule goes first.
        best = left[int(np.lexsort((cost, -rejected / cost))[0])]
        standing &= measures[:, best, 1] == 0
        ordered.append(rules[best])
        left.remove(best)
    return ordered


def rejected_by(cascade: Sequence[Rule], profile: TextProfile) -> str | None:
    """The first rule of ``cascade`` that rejects the text, or None; later rules don't run."""
    return next((rule.name for rule in cascade if rule.rejects(profile)), None)


def cascade_for(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 500) -> list[Rule]:
    """``rules`` in the best order for ``docs``, measured on at most twice ``sample`` texts."""
    return order_rules(rules, measure_rules(docs, rules, sample))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(text: Column, cascade: Sequence[Rule], measures: Sequence[str] = ()) -> Column:
    """A struct of ``kept`` and the wanted measures, which are worked out for every text."""
    schema = pa.struct([*((name, pa.int64()) for name in measures), ("kept", pa.bool_())])

    @F.arrow_udf(", ".join([*(f"{name} long" for name in measures), "kept boolean"]))
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            profile = TextProfile(text.as_py())
            row = {name: getattr(profile, name) for name in measures}
            rows.append(row | {"kept": rejected_by(cascade, profile) is None})
        return pa.array(rows, schema)

    return run(text)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns.

    Repeated rows share a verdict. Null and empty texts have no words and are
    rejected as too short under the standard rules.
    """
    return docs.where(judge(docs["text"], cascade_for(docs, rules))["kept"])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    docs = read(spark, data_dir, "documents")
    judged = docs.select("doc_id", judge(docs["text"], cascade_for(docs), MEASURES).alias("found"))
    failed = "found.n_words < 50 OR 100 * found.n_repeat_words > 50 * found.n_words"
    return judged.select(
        "doc_id",
        *(f"found.{name}" for name in MEASURES),
        F.expr(failed).alias("base_failed"),
        "found.kept",
    )
