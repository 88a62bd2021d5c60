"""Telling a text's language word by word, with character n-grams for unknown words.

The model knows, per language, how frequent common words are, and how frequent
character n-grams are inside words. A known word adds its log frequency in
each language. An unknown word is broken into its longest n-grams; if the
model knows none of them, shorter ones are tried, down to single letters.
Words are runs of letters, in lower case.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.inputs import id_remainder, read, save, to_batches

LONGEST = 4
UNKNOWN = "und"
WORD = "="
MEMO_TOKENS = 300_000
MEMO_SCORES = 8_000_000
_LETTERS = regex.compile(r"\p{L}+")


def ngrams(word: str, length: int) -> list[str]:
    """The n-grams of a word with its ends marked; single letters go without marks."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log frequencies per language of words (after the mark WORD) and of n-grams.

    ``rest`` has, per length of n-gram and at 0 for words, what a term counts in
    languages that lack it. From ``starts`` of a term's row on, ``places`` are
    the languages that have it and ``gains`` what it counts more in them.
    ``built`` keeps scores that were asked for, since n-grams come up again.
    """

    languages: list[str]
    terms: dict[str, int]
    starts: np.ndarray
    places: np.ndarray
    gains: np.ndarray
    rest: np.ndarray
    built: dict[str, np.ndarray] = field(default_factory=dict)

    def term_scores(self, term: str, length: int) -> np.ndarray | None:
        """A term's log frequency in each language; None if it is unknown."""
        if (scores := self.built.get(term)) is not None:
            return scores
        if (row := self.terms.get(term)) is None:
            return None
        scores, own = self.rest[length].copy(), slice(self.starts[row], self.starts[row + 1])
        scores[self.places[own]] += self.gains[own]
        if len(self.built) * len(scores) < MEMO_SCORES:
            self.built[term] = scores
        return scores

    def word_scores(self, word: str) -> np.ndarray:
        """What one word adds to the score of each language."""
        if (known := self.term_scores(WORD + word, 0)) is not None:
            return known
        for length in range(LONGEST, 0, -1):
            found = [s for g in ngrams(word, length) if (s := self.term_scores(g, length)) is not None]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))


class Identifier:
    """Scores whole texts, keeping one row of scores per distinct token."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows = TokenRows(self)
        self.scores = np.zeros((4096, len(self.model.languages) + 1))

    def add(self, token: str) -> int:
        """Keep the scores of a token's words, and how many words it has; returns the row."""
        words = _LETTERS.findall(token.lower())
        row = len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        for word in words:
            self.scores[row, :-1] += self.model.word_scores(word)
        self.scores[row, -1] = len(words)
        return row

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood."""
        if len(self.rows) > min(MEMO_TOKENS, MEMO_SCORES // self.scores.shape[1]):
            self.forget()
        tokens = text.split() if text else []
        rows = np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))
        *total, words = self.scores[rows].sum(axis=0)
        if not words or not total:
            return UNKNOWN, 0.0
        best = int(np.argmax(total))
        return self.model.languages[best], float(1 / np.exp(np.array(total) - total[best]).sum())


class TokenRows(dict):
    """The row that an identifier keeps for each token."""

    def __init__(self, identifier: Identifier):
        super().__init__()
        self.identifier = identifier

    def __missing__(self, token: str) -> int:
        row = self[token] = self.identifier.add(token)
        return row


COUNTS = pa.schema([("lang", pa.string()), ("term", pa.string()), ("n", pa.int64())])


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each word (after the mark WORD) and each n-gram occurs in each language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for text, lang in zip(*batch.columns):
                found = counts.setdefault(lang.as_py(), Counter())
                found.update(_LETTERS.findall((text.as_py() or "").lower()))
            yield from to_batches(terms(counts), COUNTS)

    def terms(counts: dict[str, Counter]) -> Iterator[tuple[str, str, int]]:
        for lang, words in counts.items():
            grams: Counter = Counter()
            for word, n in words.items():
                yield lang, WORD + word, n
                for length in range(1, LONGEST + 1):
                    for gram in ngrams(word, length):
                        grams[gram] += n
            yield from ((lang, gram, n) for gram, n in grams.items())

    counted = docs.select("text", "lang").mapInArrow(count, "lang string, term string, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def train(
    docs: DataFrame, per_language: int = 1500, own_terms: int = 2000, terms: int = 150_000
) -> LanguageModel:
    """Learn every language from about ``per_language`` of its texts.

    Uses ``text`` and ``lang`` of rows whose language is known; ``doc_id`` only
    picks the sample. Each language keeps at least its ``own_terms`` most
    frequent words and n-grams, however rare the language is. The ``terms``
    most frequent of all others are kept too.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang")
    counts = save(term_counts(sample.where(share * F.col("rows") < per_language)), "language-terms")

    # Terms as frequent as a language's last own one are its own as well.
    more = Window.partitionBy("lang").orderBy(F.desc("n"))
    alike = counts.groupBy("lang", "n").agg(F.count("*").alias("alike"))
    before = alike.withColumn("before", F.sum("alike").over(more) - F.col("alike"))
    least = before.where(F.col("before") < own_terms).groupBy("lang").agg(F.min("n").alias("least"))
    grouped = (
        counts.join(F.broadcast(least), "lang")
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"),
            F.sum("n").alias("all"),
            F.max(F.col("n") >= F.col("least")).alias("own"),
        )
    )
    others = grouped.where("NOT own").orderBy(F.desc("all"), "term").limit(terms)
    return to_model({r["term"]: r["n"] for r in grouped.where("own").union(others).toLocalIterator()})


def to_model(counts: dict[str, dict[str, int]]) -> LanguageModel:
    """The model of terms that occur so many times in each language."""
    languages = sorted({lang for own in counts.values() for lang in own})
    place = {lang: i for i, lang in enumerate(languages)}
    lengths = np.array([0 if t[0] == WORD else len(t) for t in counts], dtype=np.int64)
    sizes = np.array([len(own) for own in counts.values()], dtype=np.int64)
    places = np.array([place[lang] for own in counts.values() for lang in own], dtype=np.int64)
    seen = np.array([n for own in counts.values() for n in own.values()], dtype=np.float64)
    # Half an occurrence is added everywhere, so that no frequency is zero.
    totals = np.full((LONGEST + 1, len(languages)), 0.5)
    totals += 0.5 * np.bincount(lengths, minlength=LONGEST + 1)[:, None]
    np.add.at(totals, (np.repeat(lengths, sizes), places), seen)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    rows = {term: row for row, term in enumerate(counts)}
    return LanguageModel(languages, rows, starts, places, np.log(2 * seen + 1), np.log(0.5 / totals))


@functools.lru_cache(maxsize=1)
def _identifier(model: LanguageModel) -> Identifier:
    """One identifier per worker process, kept between tasks."""
    return Identifier(model)


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted ``lang`` and a ``score`` from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        identify = _identifier(shared.value)
        found = [identify(text.as_py()) for text in texts]
        langs, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.

    Documents marked ``held_out`` are never learned from, so their stored
    languages tell how good the predictions are.
    """
    docs = read(spark, data_dir, "documents")
    model = train(docs.where(id_remainder("doc_id", 3) != 1))
    found = docs.select(
        "doc_id",
        (id_remainder("doc_id", 3) == 1).alias("held_out"),
        language(spark, docs["text"], model).alias("found"),
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
