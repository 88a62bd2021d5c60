"""Whitening embeddings with a covariance found from variances alone.

The covariance of two dimensions follows from three variances: that of their sum,
less those of each. So each task only adds up squares: of every centred dimension
and of the sum of every two. Vectors are made whole numbers first, and centred at
the whole number nearest to each mean, which makes every sum exact in any order.
What the rounded mean leaves is taken off exactly at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.inputs import read, to_batches

SCALE = 1024
OFFSET = 100_000
# Entries from here on are no embeddings; below it, no square leaves 64 bits.
TOO_LARGE = 1 << 19
# Directions with less than this share of all variance have none but rounding.
NO_VARIANCE = 1e-10
TOTALS = pa.schema(
    [("size", pa.int32()), ("one", pa.int32()), ("other", pa.int32()), ("total", pa.decimal128(38, 0))]
)


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with usable vectors and these as whole numbers, one pair for each vector length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        found = values[starts[rows][:, None] + np.arange(size)]
        usable = (np.abs(found) < TOO_LARGE).all(axis=1)  # false for nan, which nulls have become
        if usable.any():
            yield rows[usable], np.floor(SCALE * found[usable]).astype(np.int64) + OFFSET


def add_up(vectors: DataFrame, squares: Callable[[np.ndarray], dict[tuple[int, int], np.ndarray]]) -> dict:
    """Totals over all vectors by (vector length, dimension, other dimension).

    ``squares`` gives, for whole vectors of one length, totals for rows of
    dimensions: by the first pair, those of that pair and the ones following it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int, int], np.ndarray] = {}
        for batch in batches:
            for _, whole in whole_vectors(batch[0]):
                for (one, other), found in squares(whole).items():
                    key = (whole.shape[1], one, other)
                    # Python's numbers, which never overflow.
                    totals[key] = totals.get(key, 0) + found.astype(object)
        rows = (
            (size, one, other + place, Decimal(int(total)))
            for (size, one, other), found in totals.items()
            for place, total in enumerate(found)
        )
        yield from to_batches(rows, TOTALS)

    added = vectors.mapInArrow(run, "size int, one int, other int, total decimal(38,0)")
    added = added.groupBy("size", "one", "other").agg(F.sum("total").alias("total"))
    return {(r["size"], r["one"], r["other"]): int(r["total"]) for r in added.toLocalIterator()}


COUNT = -1


def sums(whole: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    return {(COUNT, COUNT): np.array([len(whole)]), (COUNT, 0): whole.sum(axis=0)}


def squared_sums(centred: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    """Squares of every dimension, and of the sums of every two, added up exactly."""
    size = centred.shape[1]
    peak = int(np.abs(centred).max()) or 1
    rows = max(1, (1 << 62) // (4 * peak * peak))
    found = {(i, i): 0 for i in range(size)}
    for first in range(0, len(centred), rows):
        columns = np.ascontiguousarray(centred[first : first + rows].T)
        for i in range(size):
            both = columns[i:] + columns[i]
            both[0] = columns[i]
            found[i, i] = found[i, i] + np.einsum("ij,ij->i", both, both).astype(object)
    return found


@dataclass
class Whitening:
    """How the vectors of one length are whitened."""

    count: int
    centre: np.ndarray
    rest: np.ndarray  # what the sums exceed count times centre by
    axes: np.ndarray
    explained: list[float]
    identity_error: float

    def deviations(self, centred: np.ndarray) -> list[Decimal]:
        """Squared distance of each vector, times the count, from the sum of all; exact."""
        far = self.count * centred - self.rest
        if len(far) and int(np.abs(far).max()) ** 2 * far.shape[1] >= 1 << 63:
            far = far.astype(object)
        return [Decimal(int(total)) for total in (far * far).sum(axis=1)]

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest / self.count) @ self.axes


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """A whitening for each vector length in the one column of ``vectors``."""
    first = add_up(vectors, sums)
    counts = {size: total for (size, one, other), total in first.items() if one == other == COUNT}
    totals = {size: [first[size, COUNT, i] for i in range(size)] for size in counts}
    centres = {s: np.array([round(t / counts[s]) for t in totals[s]], np.int64) for s in counts}
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    squares = add_up(vectors, lambda whole: squared_sums(whole - shared.value[whole.shape[1]]))
    fitted = {}
    for size, n in counts.items():
        rest = [total - n * int(middle) for total, middle in zip(totals[size], centres[size])]
        own = [n * squares[size, i, i] - rest[i] ** 2 for i in range(size)]
        covariance = np.diag([v / n**2 for v in own])
        for i in range(size):
            for j in range(i + 1, size):
                both = n * squares[size, i, j] - (rest[i] + rest[j]) ** 2
                covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
        variances, axes = np.linalg.eigh(covariance)
        trace = float(np.trace(covariance))
        largest = [i for i in range(size)[::-1][:components] if variances[i] > NO_VARIANCE * trace]
        axes = axes[:, largest] / np.sqrt(variances[largest])
        error = np.abs(axes.T @ covariance @ axes - np.eye(len(largest))).max(initial=0.0)
        shares = [float(variances[i] / trace) for i in largest]
        fitted[size] = Whitening(n, centres[size], np.array(rest, np.int64), axes, shares, float(error))
    return fitted


def whiten(table: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """Every usable vector of ``table`` on the axes along which all of them vary most.

    Columns: ``key``; ``n``, the number of vectors that the axes were found from;
    ``deviation``, the vector's squared distance from the mean, times n squared;
    ``whitened``, one value per axis with a variance of 1 over all vectors and
    no correlation with the others; ``explained``, each axis's share of all
    variance; and ``identity_error``, how far the covariance of the whitened
    values is from that.

    Vectors are first made whole numbers, ``floor(1024 * entry) + 100000``. Those
    that are null or empty, or hold null, non-finite or huge entries, are left out.
    Repeated rows count as often as they occur. Vectors of different lengths are
    whitened apart. Directions without any variance are no axes, so a single
    vector has an empty ``whitened``.
    """
    fitted = fit(table.select(vector), components)
    shared = table.sparkSession.sparkContext.broadcast(fitted)
    types = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    arrow = [pa.int64(), pa.decimal128(38, 0), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()]
    names = [part.split()[0] for part in types.split(", ")]

    @F.arrow_udf(types)
    def run(column: pa.Array) -> pa.Array:
        rows: list[tuple] = [(None,) * len(names)] * len(column)
        for places, whole in whole_vectors(column):
            model = shared.value[whole.shape[1]]
            centred = whole - model.centre
            found = zip(model.deviations(centred), model.whiten(centred).tolist())
            for place, (deviation, whitened) in zip(places, found):
                rows[place] = (model.count, deviation, whitened, model.explained, model.identity_error)
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow)], names=names)

    found = table.select(F.col(key), run(F.col(vector)).alias("found"))
    return found.where("found.n IS NOT NULL").select(key, "found.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight main axes, one row per vector and axis."""
    found = whiten(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "axis")
    return found.select("vec_id", "n", "deviation", "identity_error", axes).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        "axis.whitened",
        "axis.explained",
        "identity_error",
    )
