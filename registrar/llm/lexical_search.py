"""Ranking all documents for each of a set of texts by the rare terms they share.

Two passes over the documents: one counts the documents that hold each asked
term, the other ranks. Each task ranks its own documents in blocks and hands on
only the best of them, so what is shuffled grows with the tasks, not with the
documents.

In a block, the documents of an item are grouped by a mask with one bit for each
of the item's terms. A mask bounds the score of its documents: no term gives more
than it gives the best document of the block. Masks are evaluated from the highest
bound down, until the bound falls below the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.inputs import read, to_batches
from registrar.operators.numbering import top_k_per_group

ITEM_BYTES = 16 << 20
BLOCK_DOCS = 1 << 14
BLOCK_TERMS = 1 << 22
NO_ID = np.iinfo(np.int64).max
# Letters in lower case, digits and everything beyond ASCII stay; the rest separates terms.
_TERM_BYTES = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class Items:
    """The asked items: the number of each of their terms, and which of these each item has."""

    numbers: dict[bytes, int]
    terms: dict[int, np.ndarray]

    @classmethod
    def of(cls, rows: Iterable[tuple[int, bytes | None]]) -> Items:
        numbers: dict[bytes, int] = {}
        found: dict[int, set[int]] = {}
        for item, text in rows:
            held = {numbers.setdefault(term, len(numbers)) for term in terms_of(text)}
            found.setdefault(item, set()).update(held)
        return cls(numbers, {item: np.array(sorted(held), np.int64) for item, held in found.items() if held})


COUNTS = pa.schema([("term", pa.int32()), ("total", pa.int64())])
DOCUMENTS, LENGTHS = -1, -2


def count_documents(docs: DataFrame, items: Items) -> dict[int, int]:
    """Documents that hold each asked term, documents with any term, and all their terms."""
    shared = docs.sparkSession.sparkContext.broadcast(items.numbers)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        held = np.zeros(len(numbers), np.int64)
        total = length = 0
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                if words := terms_of(text.as_py()):
                    total, length = total + 1, length + len(words)
                    held[[numbers[word] for word in numbers.keys() & words]] += 1
        rows = [(DOCUMENTS, total), (LENGTHS, length), *((t, int(held[t])) for t in np.flatnonzero(held))]
        yield from to_batches(rows, COUNTS)

    counted = docs.select("text").mapInArrow(run, "term int, total long")
    return dict(counted.groupBy("term").agg(F.sum("total")).collect())


class Block:
    """Some documents with the asked terms they hold, ready to be ranked for any item."""

    def __init__(self, ids: list[int], sizes: list[int], held: list[list[int]], counts: dict[int, int], terms: int):
        self.ids = np.array(ids, np.int64)
        size = np.array(sizes, np.int64)
        m = 10 + (90 * size * counts[DOCUMENTS]) // counts[LENGTHS]
        doc = np.repeat(np.arange(len(held)), [len(h) for h in held])
        term = np.fromiter((t for h in held for t in h), np.int64, len(doc))
        # One entry per document and term, by document.
        pairs, times = np.unique(doc * terms + term, return_counts=True)
        doc, self.term = np.divmod(pairs, terms)
        self.part = (1_000_000_000 * times) // (1000 * times + 8 * m[doc])
        self.starts = np.searchsorted(doc, np.arange(len(ids) + 1))
        # The same by term: which documents hold it, and the most it gives any of them.
        by_term = np.argsort(self.term, kind="stable")
        self.holders = doc[by_term]
        self.bounds = np.searchsorted(self.term[by_term], np.arange(terms + 1))
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, self.term, self.part)

    def masks(self, terms: np.ndarray) -> np.ndarray:
        """The number of each document's mask, which says which of ``terms`` it holds."""
        group = np.zeros(len(self.ids), np.int64)
        for first in range(0, len(terms), 64):
            lane = np.zeros(len(self.ids), np.uint64)
            for bit, term in enumerate(terms[first : first + 64]):
                lane[self.holders[self.bounds[term] : self.bounds[term + 1]]] |= np.uint64(1 << bit)
            found, place = np.unique(lane, return_inverse=True)
            group = np.unique(group * len(found) + place, return_inverse=True)[1]
        return group

    def score(self, docs: np.ndarray, weights: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The sums over some documents' terms of weight times part."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.term[entries]] * parts[entries], ends - sizes)

    def rank(self, terms: np.ndarray, all_weights: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best``, rows of (score, id) from the best on, with this block's documents ranked in."""
        weights = np.zeros_like(all_weights)
        weights[terms] = all_weights[terms]
        group = self.masks(terms)
        by_group = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[by_group], np.arange(group.max() + 2))
        # Any document of a group shows which terms its mask has.
        bound = self.score(by_group[starts[:-1]], weights, self.most[self.term])
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        done, step = 0, 4
        while done < len(order) and (len(best) < k or bound[order[done]] >= best[-1, 0]):
            docs = np.concatenate([by_group[starts[g] : starts[g + 1]] for g in order[done : done + step]])
            found = np.stack([self.score(docs, weights, self.part), self.ids[docs]], axis=1)
            best = np.concatenate([best, found[found[:, 0] > 0]])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
            done, step = done + step, 2 * step
        return best


RANKED = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def rank_documents(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The best ``k`` documents of each task for each item."""
    counts = count_documents(docs, items)
    total = counts.get(DOCUMENTS, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * total + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(items.numbers))],
        np.int64,
    )
    shared = docs.sparkSession.sparkContext.broadcast((items, counts, weights))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        items, counts, weights = shared.value
        ids, sizes, held, entries = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                words = terms_of(text.as_py())
                if found := [items.numbers[word] for word in words if word in items.numbers]:
                    ids.append(NO_ID if doc_id is None else doc_id)
                    sizes.append(len(words))
                    held.append(found)
                    entries += len(found)
                if len(ids) >= BLOCK_DOCS or entries >= BLOCK_TERMS:
                    yield Block(ids, sizes, held, counts, len(weights))
                    ids, sizes, held, entries = [], [], [], 0
        if ids:
            yield Block(ids, sizes, held, counts, len(weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, _, weights = shared.value
        best = {item: np.zeros((0, 2), np.int64) for item in items.terms}
        for block in blocks(batches):
            for item, terms in items.terms.items():
                best[item] = block.rank(terms, weights, best[item], k)
        rows = ((item, None if i == NO_ID else i, s) for item, found in best.items() for s, i in found.tolist())
        yield from to_batches(rows, RANKED)

    return docs.select("doc_id", "text").mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Uses ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``items``. A rare term in a short document counts most. Equal scores are
    ranked by id, null ids last. Documents without any of an item's terms are not
    listed, so items that are null, empty or share nothing have no rows. Rows of
    ``docs`` are ranked one by one, even if they are equal; rows of ``items`` with
    one id are one item with the terms of all. Items without an id are left out.
    The items are taken in parts of at most about ITEM_BYTES.
    """
    spark = docs.sparkSession
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    ranked = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        chosen = Items.of(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator())
        if chosen.terms:
            ranked = ranked.union(rank_documents(docs, chosen, k))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("copy")]
    ranked = ranked.withColumn("copy", F.monotonically_increasing_id())
    best = top_k_per_group(ranked, ["item_id"], order, k, "rank")
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
