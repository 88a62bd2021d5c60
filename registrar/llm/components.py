"""Connected groups over links of any number, without gathering a group anywhere."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.inputs import save


class Forest:
    """Groups of numbered items that grow as items are joined."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def root(self, item: int) -> int:
        while self.above[item] != item:
            self.above[item] = item = self.above[self.above[item]]
        return item

    def join(self, one: int, other: int) -> None:
        one, other = self.root(one), self.root(other)
        self.above[max(one, other)] = min(one, other)

    def links(self, names: list[int]) -> Iterable[tuple[int, int]]:
        """One link per item that is not its group's first, from the item to that first one."""
        return ((names[i], names[r]) for i in range(len(names)) if (r := self.root(i)) != i)


def components(links: DataFrame) -> DataFrame:
    """Every ``node`` of ``links`` with the smallest node of its group as ``root``.

    ``links`` has two columns of longs without nulls. Links are rewired in
    turns: first each node hands the least node it knows to its larger
    neighbours, then to its smaller ones, until every group is a star around
    its least node. The turns needed grow with the logarithm of a group's
    size, each handles every link once, and a node with very many links is
    summed up before it is shuffled.
    """
    high, low = (F.col(name) for name in links.columns)
    current = links.where(high != low).select(
        F.greatest(high, low).alias("node"), F.least(high, low).alias("root")
    )
    current = save(current.distinct(), "links")
    while True:
        both = current.union(current.select("root", "node"))
        least = save(
            both.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least")), "links-least"
        )
        larger = both.join(least, F.col("node") == F.col("of")).where("root > node")
        handed = larger.select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        wide = save(handed.distinct(), "links-wide")
        least = save(
            wide.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least")), "links-least"
        )
        joined = wide.join(least, F.col("node") == F.col("of"))
        smaller = joined.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        following = save(smaller.union(least).distinct(), "links")
        # A star has one link per node, and no root is itself a node below another.
        roots = following.select(F.col("root").alias("node")).distinct()
        if smaller.isEmpty() and roots.join(following, "node", "left_semi").isEmpty():
            return following
        current = following


def with_smallest(rows: DataFrame, links: DataFrame, member: str) -> DataFrame:
    """``rows`` with ``component_id``, the smallest ``member`` among the rows of a group.

    ``rows`` has a long column ``node``; rows that share a node belong
    together, as do rows whose nodes ``links`` connects. A row without a node
    is a group of its own. Null members don't count.
    """
    found = components(links).withColumnRenamed("node", "linked")
    grouped = save(
        rows.join(found, F.col("node") == F.col("linked"), "left")
        .withColumn("group", F.coalesce("root", "node"))
        .drop("linked", "root"),
        "grouped",
    )
    smallest = save(
        grouped.where("group IS NOT NULL")
        .groupBy(F.col("group").alias("of"))
        .agg(F.min(member).alias("smallest")),
        "smallest",
    )
    return (
        grouped.join(smallest, F.col("group") == F.col("of"), "left")
        .withColumn("component_id", F.coalesce("smallest", member))
        .drop("group", "of", "smallest")
    )
