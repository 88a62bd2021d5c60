"""Linking near-equal embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again along random directions. Vectors
near a border go to both sides, and what counts as near depends on the cosine
asked for, not on how close a node's vectors lie. So near neighbours rarely
part, also in large groups of near copies. Within a leaf all vectors of one
label are compared by exact cosine. Several trees together miss next to nothing.

Two vectors often meet in several leaves. Only the first leaf they share, in a
fixed order of leaves, counts their link. So each vector's links can be summed
over the leaves, and no pair is ever written out: a leaf returns a row per
vector, however many of its vectors are alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.components import with_smallest
from registrar.llm.inputs import draw, read, save

TREES = 6
LEAF = 512
SAMPLE = 20_000
OVERLAP = 1.6
WORTH = 0.85
DIRECTIONS = 32
SPLIT_SAMPLE = 2000
FEW = 32
ROWS = 512
PART = 2048


@dataclass(frozen=True)
class Tree:
    """Directions as columns, and per node its direction, the borders of both sides and its first child.

    The second child follows the first. Leaves have 0 for their first child.
    """

    directions: np.ndarray
    axes: np.ndarray
    borders: np.ndarray
    children: np.ndarray

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves of unit vectors; a row may have several leaves."""
        along = units @ self.directions
        rows, nodes = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
        ended = []
        while len(rows):
            first = self.children[nodes]
            ended.append((rows[first == 0], nodes[first == 0]))
            rows, nodes, first = rows[first > 0], nodes[first > 0], first[first > 0]
            value, (left, right) = along[rows, self.axes[nodes]], self.borders[nodes].T
            down, up = value < right, value >= left
            rows = np.concatenate([rows[down], rows[up]])
            nodes = np.concatenate([first[down], first[up] + 1])
        rows, nodes = zip(*ended)
        return np.concatenate(rows), np.concatenate(nodes)


def single_leaf(size: int) -> Tree:
    """A tree without splits for vectors of ``size`` components."""
    return Tree(np.zeros((size, 1)), np.zeros(1, int), np.zeros((1, 2)), np.zeros(1, int))


def best_split(along: np.ndarray, overlap: float) -> tuple[float, int, float]:
    """Where two sides that share ``overlap`` leave the fewest pairs to compare.

    Returns the share of pairs left, the column of ``along`` and the middle.
    """
    middles = np.quantile(along, np.linspace(0.1, 0.9, 9), axis=0)
    down = (along < middles[:, None] + overlap / 2).mean(axis=1)
    up = (along >= middles[:, None] - overlap / 2).mean(axis=1)
    pairs = down**2 + up**2
    place, axis = np.unravel_index(pairs.argmin(), pairs.shape)
    return float(pairs[place, axis]), int(axis), float(middles[place, axis])


def grow(sample: np.ndarray, labels: np.ndarray, rows: int, least: float, seed: int) -> Tree:
    """A tree for ``rows`` vectors, fitted on a sample of them as unit vectors with numbered labels.

    Both sides of a split share a strip OVERLAP times as wide as two vectors
    at cosine ``least`` typically lie apart along a direction. So near copies
    stay together however many they are: a node that such a strip would mostly
    fill is not split further. Others are split until no label has more than
    about LEAF vectors in them.
    """
    directions = np.random.default_rng(seed).standard_normal((sample.shape[1], DIRECTIONS))
    directions *= np.sqrt(len(directions)) / np.linalg.norm(directions, axis=0)
    overlap = OVERLAP * np.sqrt(max(0.0, 2 - 2 * least))
    along = sample @ directions
    axes, borders, children = [0], [(0.0, 0.0)], [0]
    # Per node: its sample, how many vectors each of the sample stands for, and unused directions.
    waiting = [(0, np.arange(len(sample)), rows / max(1, len(sample)), np.arange(DIRECTIONS))]
    while waiting:
        node, own, weight, unused = waiting.pop()
        if not len(unused) or not len(own) or np.bincount(labels[own]).max() * weight <= LEAF:
            continue
        some = own[:: -(-len(own) // SPLIT_SAMPLE)]
        pairs, place, middle = best_split(along[np.ix_(some, unused)], overlap)
        if pairs > WORTH:
            continue
        axes[node], children[node] = unused[place], len(children)
        borders[node] = left, right = middle - overlap / 2, middle + overlap / 2
        values = along[own, axes[node]]
        for side in (values < right, values >= left):
            # Where few of the sample arrive, the node's own sample shows better how to go on.
            few = side.sum() < FEW
            waiting.append(
                (
                    len(children),
                    own if few else own[side],
                    weight * side.mean() if few else weight,
                    np.delete(unused, place),
                )
            )
            axes.append(0)
            borders.append((0.0, 0.0))
            children.append(0)
    return Tree(directions, np.array(axes), np.array(borders), np.array(children))


def to_units(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    found = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    # Scaling first keeps squares of very large and very small components finite.
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def compare(
    units: np.ndarray, forest: list[Tree], tree: int, leaf: int, least: float, halves: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of a leaf the links that count here, and the first vector of its group.

    With ``halves``, only vectors of different halves are compared.
    """
    earlier = []
    for other in range(tree + 1):
        rows, leaves = forest[other].leaves(units)
        order = np.argsort(leaves, kind="stable")
        cuts = np.flatnonzero(np.diff(leaves[order])) + 1
        for members in np.split(order, cuts):
            if other < tree or leaves[members[0]] < leaf:
                earlier.append(rows[members])
    counts, groups = np.zeros(len(units), dtype=np.int64), np.arange(len(units))
    for start in range(0, len(units), ROWS):
        block = slice(start, start + ROWS)
        linked = units[block] @ units.T >= least
        linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
        if halves is not None:
            linked &= halves[block, None] != halves
        for row in np.flatnonzero(linked.any(axis=1)):
            together = np.unique(groups[np.append(np.flatnonzero(linked[row]), start + row)])
            if len(together) > 1:
                groups[np.isin(groups, together)] = together[0]
        for members in earlier:
            own = members[(members >= start) & (members < start + ROWS)] - start
            linked[np.ix_(own, members)] = False
        counts[block] = linked.sum(axis=1)
    return counts, groups


def link_vectors(
    vectors: DataFrame, least: float = 0.93, trees: int = TREES, sample: int = SAMPLE
) -> DataFrame:
    """Every vector with its number of links and the smallest id that links lead to.

    Uses ``vec_id``, ``embedding`` and ``label``. Vectors are linked when their
    labels and lengths are equal and their cosine is at least ``least``. Vectors
    link with nothing if they or their label are null, if they are zero, or
    hold null or non-finite components. Repeated rows count as one vector, and
    each returns that vector's result; rows that only share an id are vectors
    of their own. Each length has trees of its own, fitted on at most twice
    ``sample`` vectors; all vectors are compared.
    """
    own = F.col("embedding")
    usable = (
        own.isNotNull()
        & F.col("label").isNotNull()
        & F.forall(own, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(own, lambda x: x != 0)
    )
    rows = save(
        vectors.select(
            "vec_id", "embedding", "label",
            F.when(usable, F.xxhash64("vec_id", "label", "embedding")).alias("node"),
        ),
        "vectors",
    )
    distinct = rows.where("node IS NOT NULL").withColumn("size", F.size("embedding"))
    if distinct.isEmpty():
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
        )
    distinct = distinct.select("node", "size", "label", "embedding").dropDuplicates(["node"])
    sizes = distinct.groupBy("size", "label").count().groupBy("size")
    sizes = sizes.agg(F.sum("count").alias("total"), F.max("count").alias("largest"))

    forests = {}
    for size, total, _ in sizes.where(F.col("largest") > LEAF).collect():
        drawn = draw(distinct.where(F.col("size") == size), "node", sample, total)
        drawn = drawn.select(F.xxhash64("label").alias("label"), "embedding").toArrow()
        labels = np.unique(drawn["label"].to_numpy(), return_inverse=True)[1]
        units = to_units(drawn["embedding"].combine_chunks())
        forests[size] = [grow(units, labels, total, least, tree) for tree in range(trees)]
    shared = vectors.sparkSession.sparkContext.broadcast(forests)

    @F.arrow_udf("array<struct<tree: int, leaf: long>>")
    def leaves(embeddings: pa.Array) -> pa.Array:
        places = [[] for _ in range(len(embeddings))]
        sizes = pc.list_value_length(embeddings).to_numpy()
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            units = to_units(embeddings.take(pa.array(own)))
            for number, tree in enumerate(shared.value.get(size) or [single_leaf(size)]):
                rows, found = tree.leaves(units)
                for row, leaf in zip(own[rows].tolist(), found.tolist()):
                    places[row].append({"tree": number, "leaf": leaf})
        return pa.array(places, pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int64())])))

    placed = save(distinct.select("*", F.explode(leaves("embedding")).alias("at")).select("*", "at.*").drop("at"), "leaves")
    links = save(compare_leaves(placed, shared, least), "vector-links")
    counts = save(links.groupBy(F.col("node").alias("of")).agg(F.sum("n_links").alias("n_links")), "link-counts")
    joined = links.where("root <> node").select("node", "root").distinct()
    return (
        with_smallest(rows.select("vec_id", "node"), joined, "vec_id")
        .join(counts, F.col("node") == F.col("of"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")
    )


def compare_leaves(placed: DataFrame, shared, least: float) -> DataFrame:
    """Links per vector and leaf. Leaves above PART vectors are compared part by part."""
    key = ["size", "tree", "label", "leaf"]
    large = save(
        placed.groupBy(*(F.col(name).alias(f"of_{name}") for name in key))
        .agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
        .where("parts > 1"),
        "large-leaves",
    )
    same = [F.col(name) == F.col(f"of_{name}") for name in key]
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    spread = (
        placed.join(large, same, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "node", "embedding", *key, "part",
            F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
        )
    )

    def run(table: pa.Table) -> pa.Table:
        tree, leaf = table["tree"][0].as_py(), table["leaf"][0].as_py()
        halves = None
        if table["one"][0] != table["two"][0]:
            halves = table["part"].to_numpy()
        units = to_units(table["embedding"].combine_chunks())
        forest = shared.value.get(units.shape[1]) or [single_leaf(units.shape[1])]
        counts, groups = compare(units, forest, tree, leaf, least, halves)
        nodes = table["node"].to_numpy()
        return pa.table({"node": nodes, "n_links": counts, "root": nodes[groups]})

    return spread.groupBy(*key, "one", "two").applyInArrow(run, "node long, n_links long, root long")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings; the smallest id of each group is kept."""
    found = link_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
