"""Mixing sources to target weights, with repeats where a source is small.

Sizes are counted in words. Each source has a weight, and the mix shares a
budget out by weight; a source can give at most ``most`` times its size, and
what it can't give goes to the others by their weights.

A target of 2.3 times a source's size takes every document twice and samples
the rest. The sample is drawn by Pareto order: each document has an inclusion
probability p and gets a uniform random number u, and documents are taken in
ascending order of (u / (1 - u)) / (p / (1 - p)) until the words are used up.
The probabilities grow with the square root of a document's length, and in
each source they are scaled so that the words expected of them are those to
be sampled. Documents that would come to 1 or more are certain and taken
whole. The order depends on ids and the seed only.

No source is ever sorted as a whole. Probabilities are worked out per class of
lengths, and a histogram of the ranks, with a fixed number of buckets per
source, shows in which bucket a sample ends; only that bucket's documents are
put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from registrar.llm.inputs import read, save

BUCKETS = 1 << 16
CLASSES = 8  # classes of lengths for each doubling of the length


@F.arrow_udf(LongType())
def n_words(texts: pa.Array) -> pa.Array:
    """Runs of anything but ASCII white space; a null text has none."""
    octets = texts.cast(pa.binary())
    return pa.array([len((t.as_py() or b"").split()) for t in octets], pa.int64())


def length_class(size: Column) -> Column:
    """Documents whose lengths differ by less than a tenth or so share a class."""
    return F.floor(F.log2(size + 1) * CLASSES).cast("int")


def inclusion(lengths: DataFrame) -> DataFrame:
    """``lengths`` with the probability ``chance`` that a sample includes a document.

    ``lengths`` has, for each ``source`` and ``length`` class, its ``words`` and
    the source's number of words to be ``sampled``. Chances grow with the
    square root of the length, and chance times words adds up to ``sampled``.
    """
    pull = F.pow(F.lit(2.0), F.col("length") / (2.0 * CLASSES))
    # The longest are certain first. A class is certain if its chance is no less
    # than 1 when it shares what the longer ones leave with all shorter ones.
    order = Window.partitionBy("source").orderBy(F.desc("length"))
    longer = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pulled = F.sum(F.col("pull") * F.col("words")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    scaled = lengths.withColumn("pull", pull).withColumn(
        "scale", F.coalesce(F.try_divide(F.col("sampled") - longer, pulled), F.lit(0.0))
    )
    open_class = F.when(F.col("scale") * F.col("pull") < 1, F.struct(-F.col("length"), "scale"))
    common = F.min(open_class).over(Window.partitionBy("source"))["scale"]
    certain = F.col("scale") * F.col("pull") >= 1
    chance = F.when(certain, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), common * F.col("pull")))
    return scaled.withColumn("chance", chance).drop("pull", "scale")


def pareto_rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, brought to the range from 0 to 1 in the same order."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    against = uniform * (1 - chance)
    return against / (against + (1 - uniform) * chance)


def share_out(sources: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """The words to take of each source, as column ``target``.

    ``sources`` has one row per ``source`` with its ``source_size``. The
    weights repeat over the sources in the order of their names, null last.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    everything = Window.partitionBy()
    weighed = sources.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
        .cast("double")
        .alias("weight"),
        (F.sum("source_size").over(everything) * share).alias("budget"),
        (F.col("source_size") * float(most)).alias("ceiling"),
    )
    # Sources reach their ceilings in the order of ceiling per weight. A source
    # is at its ceiling if its share of what the earlier ones leave is no less.
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)
    levelled = weighed.withColumn("level", level).withColumn("turn", F.row_number().over(order))
    full = F.col("level") * F.col("weight") >= F.col("ceiling")
    common = F.min(F.when(~full, F.struct("turn", "level"))).over(everything)
    return levelled.select(
        "source",
        "source_size",
        F.when(full, F.col("ceiling")).otherwise(common["level"] * F.col("weight")).alias("target"),
    )


def counted(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of each row as struct ``doc``, its ``size`` and a hash ``tie`` of its text."""
    # Spark would count the words again for each use of the size if it were free to.
    count_once = n_words.asNondeterministic()
    return docs.select(
        F.struct(*(docs[name] for name in keep)).alias("doc"),
        count_once(docs["text"]).alias("size"),
        F.xxhash64(docs["text"]).alias("tie"),
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """How many words the mix takes of each document; ``settings`` as for ``mix_counted``.

    Uses ``doc_id``, ``text`` and ``source``. Returns the whole input row as
    struct ``doc`` beside ``size``, ``source_size``, ``target`` (its source's),
    ``chance`` (of being in the sample that follows the whole copies) and
    ``taken``, so clashing column names do no harm. ``taken`` is a multiple of
    ``size`` but for the document of each source where the sample ends, which
    gives only the words still missing. Null texts have no words. A null source
    is a source of its own. Rows that share an id share a random number.
    """
    slim = save(counted(docs, ["doc_id", "source"]), "mix-sizes")
    return mix_counted(counted(docs, docs.columns), slim, **settings)


def mix_counted(
    sized: DataFrame,
    slim: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.0,
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix of rows ``sized`` that ``counted`` has made.

    ``slim`` holds the same rows, stored, with no more than their ids and
    sources; all decisions are taken on it. It may serve as ``sized`` too.
    """
    lengths = save(
        slim.groupBy("doc.source", length_class(F.col("size")).alias("length")).agg(F.sum("size").alias("words")),
        "mix-lengths",
    )
    sources = lengths.groupBy("source").agg(F.sum("words").alias("source_size"))
    times = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    plan = save(
        share_out(sources, weights, share, most)
        .withColumn("times", times)
        .withColumn("sampled", F.round(F.col("target") - times * F.col("source_size")).cast("long"))
        .withColumnRenamed("source", "of"),
        "mix-plan",
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    chances = save(
        inclusion(lengths.join(plan.select("of", "sampled"), same_source).drop("of")).select(
            F.col("source").alias("of"), "length", "chance"
        ),
        "mix-chances",
    )

    def ranked(rows: DataFrame) -> DataFrame:
        in_class = F.col("doc.source").eqNullSafe(F.col("of")) & (length_class(F.col("size")) == F.col("length"))
        return (
            rows.join(chances, in_class)
            .drop("of", "length")
            .withColumn("rank", pareto_rank(F.col("doc.doc_id"), F.col("chance"), seed))
            .withColumn("bucket", F.floor(F.col("rank") * BUCKETS).cast("int"))
        )

    counts = ranked(slim).groupBy("doc.source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        counts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(plan.select("of", "sampled"), same_source)
        .where("before < sampled")
        .groupBy("source")
        .agg(F.max("bucket").alias("last"), F.max("before").alias("before"))
    )
    limits = save(
        plan.join(ends, same_source, "left").select(
            "of", "source_size", "target", "times", "sampled",
            F.coalesce("last", F.lit(-1)).alias("last"), F.coalesce("before", F.lit(0)).alias("before"),
        ),
        "mix-limits",
    )
    placed = ranked(sized).join(limits, F.col("doc.source").eqNullSafe(F.col("of")))
    whole = placed.where("bucket <> last").withColumn(
        "sample", F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(0)
    )
    order = Window.partitionBy("doc.source").orderBy("rank", "doc.doc_id", "size", "tie")
    earlier = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    room = F.col("sampled") - F.col("before") - earlier
    ending = placed.where("bucket = last").withColumn(
        "sample", F.greatest(F.lit(0), F.least(room, F.col("size")))
    )
    return whole.unionByName(ending).select(
        "doc", "size", "source_size", "target", "chance",
        (F.col("times") * F.col("size") + F.col("sample")).alias("taken"),
    )


def mixed_rows(docs: DataFrame, **settings) -> DataFrame:
    """The mix as rows of ``docs``: each document as often as it is taken.

    Documents stay whole: one that the sample takes in part comes along if at
    least half of it is taken. Documents without words are left out.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix(docs, **settings).where(F.col("size") > 0).select("doc", copies.alias("copies"))
    repeated = taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix as large as the corpus takes of each document, the sources weighing 5, 2, 1."""
    slim = save(counted(read(spark, data_dir, "documents"), ["doc_id", "source"]), "mix-sizes")
    return mix_counted(slim, slim).select("doc.doc_id", "size", "source_size", "target", "taken")
