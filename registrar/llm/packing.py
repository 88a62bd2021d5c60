"""Packing token sequences into training sequences under several limits at once.

Every example asks for a vector of resources: tokens, one segment, and tokens
that bear loss. A sequence offers a vector of limits. The example placed next
is the one whose demand has the largest dot product with what is left, both
taken as shares of the limits, among those that fit. Where none fits, an
example is cut to fill the sequence, so little padding remains.

Each task packs the examples of its own partition, a bounded pool at a time,
so nothing is shuffled and no group of rows has to meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registrar.llm.encoding import share_tokenizer, text_encoder
from registrar.llm.inputs import read, to_batches

POOL = 8192
ID_BYTES = 4


@dataclass(frozen=True)
class Limits:
    """What one training sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass(frozen=True)
class Piece:
    """A stretch of one example's ids; the last ``loss`` of them bear loss."""

    source: tuple
    start: int
    ids: bytes
    loss: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the rest."""
        at = length * ID_BYTES
        tail_loss = min(self.loss, len(self) - length)
        return (
            Piece(self.source, self.start, self.ids[:at], self.loss - tail_loss),
            Piece(self.source, self.start + length, self.ids[at:], tail_loss),
        )

    def fitting(self, tokens: int, loss: int) -> int:
        """How many ids from the front fit into so many tokens and loss-bearing tokens."""
        return min(tokens, len(self) - self.loss + loss, len(self))


class Packer:
    """Packs pieces into sequences, one sequence at a time, from a bounded pool.

    Pieces with the same demand wait in one row of ``demands``; a row that
    runs empty is used again.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.row_of: dict[tuple[int, int], int] = {}
        self.pieces: list[list[Piece]] = []
        self.free: list[int] = []
        self.demands = np.zeros((POOL + 1, 2), dtype=np.int64)
        self.counts = np.zeros(POOL + 1, dtype=np.int64)
        self.waiting = 0

    def add(self, piece: Piece) -> None:
        demand = len(piece), piece.loss
        row = self.row_of.get(demand)
        if row is None:
            if self.free:
                row = self.free.pop()
            else:
                row = len(self.pieces)
                self.pieces.append([])
            self.row_of[demand] = row
            self.demands[row] = demand
        self.pieces[row].append(piece)
        self.counts[row] += 1
        self.waiting += 1

    def _take(self, row: int) -> Piece:
        piece = self.pieces[row].pop()
        if not self.pieces[row]:
            del self.row_of[len(piece), piece.loss]
            self.free.append(row)
        self.counts[row] -= 1
        self.waiting -= 1
        return piece

    def sequence(self) -> list[Piece]:
        """The next sequence; empty when no piece waits."""
        limits, chosen = self.limits, []
        counts = self.counts[: len(self.pieces)]
        length, bears = self.demands[: len(self.pieces)].T
        tokens, loss = limits.tokens, limits.loss_tokens
        while tokens and len(chosen) < limits.segments and self.waiting:
            room = (counts > 0) & (length <= tokens) & (bears <= loss)
            if room.any():
                segments = (limits.segments - len(chosen)) / limits.segments**2
                match = (
                    length * (tokens / limits.tokens**2)
                    + bears * (loss / limits.loss_tokens**2)
                    + segments
                )
                piece = self._take(int(np.where(room, match, -1.0).argmax()))
            else:
                # Nothing fits whole: fill up with the front of the piece that gives most.
                front = np.where(counts > 0, np.minimum(tokens, length - bears + loss), 0)
                best = int(front.argmax())
                if front[best] <= 0:
                    break
                piece, rest = self._take(best).cut(int(front[best]))
                chosen.append(piece)
                self.add(rest)
                break
            chosen.append(piece)
            tokens -= len(piece)
            loss -= piece.loss
        return chosen


def pack(pieces: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences that hold every id of ``pieces`` exactly once.

    What fills a sequence alone leaves at once; the rest waits in a pool of at
    most POOL pieces, from which sequences are drawn while they come out full.
    """
    packer = Packer(limits)
    for piece in pieces:
        while len(piece) > limits.tokens or piece.loss > limits.loss_tokens:
            front, piece = piece.cut(piece.fitting(limits.tokens, limits.loss_tokens))
            yield [front]
        if len(piece):
            packer.add(piece)
        if packer.waiting >= POOL:
            while packer.waiting > POOL // 2:
                yield packer.sequence()
    while packer.waiting:
        yield packer.sequence()


PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def pack_documents(
    docs: DataFrame,
    limits: Limits = Limits(),
    separator: int = 0,
    tokenizer: str | None = None,
    loss_tokens: str | None = None,
) -> DataFrame:
    """Training sequences over whole texts, one row per piece with its place and ids.

    Takes ``doc_id`` and ``text`` and ignores other columns. Each text's ids
    are followed by ``separator``; a null or empty text is the separator alone.
    The column ``loss_tokens`` tells how many ids at a document's end bear loss,
    its separator among them; all do where it is null or not given. Rows that repeat an id, or have none, are packed as
    documents of their own. ``start`` counts the ids before the piece in its
    document, ``offset`` those before it in its sequence, and ``doc_tokens``
    all ids of the document. ``sequence_id`` is unique in the result. ``ids``
    are little-endian unsigned 32-bit integers.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end = separator.to_bytes(ID_BYTES, "little")

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = text_encoder(definition.value)
        for batch in batches:
            for doc_id, text, bearing in zip(*batch.columns):
                ids = encode(text.as_py()) + end
                n = len(ids) // ID_BYTES
                loss = n if (given := bearing.as_py()) is None else min(max(given, 0), n)
                yield Piece((doc_id.as_py(), n), 0, ids, loss)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 40
        for number, sequence in enumerate(pack(examples(batches), limits)):
            offset = 0
            for piece in sequence:
                doc_id, doc_tokens = piece.source
                yield doc_id, piece.start, len(piece), doc_tokens, first + number, offset, piece.ids
                offset += len(piece)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(rows(batches), PIECES)

    bearing = F.lit(None) if loss_tokens is None else F.col(loss_tokens)
    examples_of = docs.select("doc_id", "text", bearing.cast("long").alias("loss_tokens"))
    return examples_of.mapInArrow(run, from_arrow_schema(PIECES))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece."""
    pieces = pack_documents(read(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
