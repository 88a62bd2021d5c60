"""Linking texts that share most of their word shingles, exactly.

Two texts are linked when their shingle sets have a Jaccard similarity of at
least so many per cent. Then only a few shingles are in one of the sets alone.
Both sets are cut by hash into more pieces than that, so that some pieces must
be equal. A text is looked for only under pieces that occur elsewhere. As a piece
holds several shingles, texts that merely use the same phrases don't meet,
however many there are. Texts that meet under a piece form a search group.
Inside a group an inverted list per shingle tells which texts hold it. How often
a text occurs on another one's lists is their overlap.

Texts with equal sets are one class, so exact copies are never compared. The
classes of a search group above PART have much in common, be it the text that all
were made from or a passage that all quote. What tells them apart is how each
differs from the shingles that most of them hold. Those that differ little are
linked with the one that differs least. Any other link needs differences in
common, so the group is replaced by smaller ones that share a rare difference.

Should such a group still be above PART, it is split into parts, each with the
group's first class. Afterwards only classes that stand outside the group's main
component are searched for in all its parts, since links between classes that
are already connected add nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.components import Forest, components, with_smallest
from registrar.llm.inputs import read, save

PART = 256
REFERENCES = 64  # members that tell what a large group has in common
MARKS = 1 << 28
AT_ONCE = 1 << 20  # entries of inverted lists
BUCKET = 1 << 15  # bits in one of Spark's bitmaps
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of a text's distinct shingles of ``width`` words, in ascending order.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer words than ``width`` are one shingle; no words are none.
    """
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    found = np.full(max(0, len(words) - width + 1) if words else 0, width, np.uint64)
    for place in range(width):
        found = (found ^ codes[place : len(codes) - width + place + 1]) * _MIX
        found ^= found >> _SHIFT
    return np.unique(found)


def set_code(found: np.ndarray) -> int:
    """A signed 64-bit number for a whole shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def overlap_needed(size: int, per_cent: int) -> int:
    """The least overlap of a set of ``size`` with any set that is similar enough."""
    return -(-per_cent * size // 100)


class SizeClasses:
    """Set sizes cut into classes, so that similar enough sets are in the same or in adjacent ones."""

    def __init__(self, per_cent: int):
        self.per_cent, self.largest = per_cent, [1]

    def of(self, size: int) -> list[tuple[int, int, int]]:
        """The one or two classes where a set of ``size`` looks for partners.

        Each comes with its number, with how many shingles two similar enough
        sets up to its largest size may have apart, and how many pieces
        more than that a set is cut into.
        """
        top = 100 * size // self.per_cent
        while self.largest[-1] < top:
            self.largest.append(max(self.largest[-1] + 1, 100 * self.largest[-1] // self.per_cent))
        found = []
        for number in range(bisect_left(self.largest, size), bisect_left(self.largest, top) + 1):
            apart = 2 * self.largest[number] * (100 - self.per_cent) // (100 + self.per_cent)
            found.append((number, apart, apart // 4 + 1))
        return found


def piece_codes(found: np.ndarray, number: int, pieces: int) -> np.ndarray:
    """Cut a set into ``pieces`` by its shingles' hashes; a 64-bit number for what each one holds."""
    codes = (np.arange(1, pieces + 1, dtype=np.uint64) + np.uint64(number << 32)) * _MIX
    codes ^= codes >> _SHIFT
    np.add.at(codes, (found % np.uint64(pieces)).astype(np.intp), found * _MIX)
    codes *= _MIX
    return codes ^ (codes >> _SHIFT)


SKETCH = pa.schema(
    [
        ("size", pa.int64()),
        ("node", pa.int64()),
        ("expected", pa.int32()),
        ("pieces", pa.list_(pa.int64())),
    ]
)


def sketch(text: Column, width: int, per_cent: int) -> Column:
    """A struct of the set's size, its code ``node`` and the codes of its pieces.

    A shingle that only one of two sets holds changes one piece. With more
    pieces than there can be such shingles, a set has at least ``expected``
    pieces in common with any partner.
    """

    @F.arrow_udf("size long, node long, expected int, pieces array<long>")
    def run(texts: pa.Array) -> pa.Array:
        rows, classes = [], SizeClasses(per_cent)
        for text in texts:
            found = shingles(text.as_py(), width)
            if not len(found):
                rows.append((0, None, 1, []))
                continue
            places = classes.of(len(found))
            codes = [piece_codes(found, number, apart + spare) for number, apart, spare in places]
            rows.append((len(found), set_code(found), places[0][2], np.concatenate(codes).view(np.int64)))
        columns = zip(*rows) if rows else [()] * len(SKETCH)
        arrays = [pa.array(column, field.type) for column, field in zip(columns, SKETCH)]
        return pa.StructArray.from_arrays(arrays, fields=list(SKETCH))

    return run(text)


def search(sets: list[np.ndarray], asking: Iterable[int], per_cent: int) -> Forest:
    """Join each asking set with all sets similar enough."""
    sizes = np.array([len(found) for found in sets])
    ends = np.cumsum(sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    lists = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    lengths = np.bincount(shingle)
    starts = np.cumsum(lengths) - lengths
    groups = Forest(len(sets))
    for number in asking:
        size = int(sizes[number])
        own = shingle[ends[number] - size : ends[number]]
        own = own[lengths[own] > 1]
        if len(own) < overlap_needed(size, per_cent):
            continue
        shared = np.zeros(len(sets), np.int64)
        for some in np.array_split(own, 1 + int(lengths[own].sum()) // AT_ONCE):
            count = lengths[some]
            entries = np.arange(count.sum()) + np.repeat(starts[some] - np.cumsum(count) + count, count)
            shared += np.bincount(lists[entries], minlength=len(sets))
        for other in np.flatnonzero(100 * shared >= per_cent * (size + sizes - shared)).tolist():
            groups.join(number, other)
    return groups


def gather(texts: DataFrame, routes: DataFrame, place: list[str]) -> GroupedData:
    """Send the texts of nodes to where ``routes`` says, grouped by the columns ``place``."""
    # Small groups can take long, so they are dealt out by number and not by size.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return save(routes, "routes").join(texts, "node").repartition(tasks, *place).groupBy(*place)


def search_groups(texts: DataFrame, routes: DataFrame, width: int, per_cent: int) -> DataFrame:
    """Links found in search groups.

    ``texts`` has one ``text`` per ``node``. ``routes`` sends nodes to a
    ``group``, ``part`` and ``turn``, where those marked ``asks`` look for
    partners among all nodes sent there.
    """

    def run(table: pa.Table) -> pa.Table:
        asks: dict[int, bool] = {}
        sets = {}
        for node, text, ask in zip(table["node"].to_pylist(), table["text"], table["asks"].to_pylist()):
            asks[node] = asks.get(node, False) or ask
            if node not in sets:
                sets[node] = shingles(text.as_py(), width)
        nodes = sorted(sets)
        asking = [number for number, node in enumerate(nodes) if asks[node]]
        links = list(search([sets[n] for n in nodes], asking, per_cent).links(nodes))
        high, low = zip(*links) if links else ((), ())
        return pa.table({"node": pa.array(high, pa.int64()), "other": pa.array(low, pa.int64())})

    return gather(texts, routes, ["group", "part", "turn"]).applyInArrow(run, "node long, other long")


DIFFERENCES = pa.schema(
    [
        ("group", pa.int64()),
        ("node", pa.int64()),
        ("size", pa.int64()),
        ("apart", pa.list_(pa.int64())),
    ]
)


def differences(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The shingles ``apart`` that either a member or most of its group has, but not both.

    ``members`` has ``group``, ``node`` and the group's number of ``parts``.
    About REFERENCES members of a group are sent to all its parts, to tell what
    most of it has. Differences that are rare among them come first.
    """

    def run(table: pa.Table) -> pa.Table:
        refers = table["refers"].to_pylist()
        sets = [shingles(text.as_py(), width) for text in table["text"]]
        known = [found for found, reference in zip(sets, refers) if reference]
        held, counts = np.unique(np.concatenate([*known, np.empty(0, np.uint64)]), return_counts=True)
        most = 2 * counts > len(known)
        uses = dict(zip(held.tolist(), np.where(most, len(known) - counts, counts).tolist()))
        rows = []
        for group, node, found, reference in zip(
            table["group"].to_pylist(), table["node"].to_pylist(), sets, refers
        ):
            if not reference:
                apart = np.setxor1d(found, held[most], assume_unique=True).tolist()
                apart.sort(key=lambda shingle: (uses.get(shingle, 0), shingle))
                rows.append((group, node, len(found), np.array(apart, np.uint64).view(np.int64)))
        columns = zip(*rows) if rows else [()] * len(DIFFERENCES)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, DIFFERENCES)], schema=DIFFERENCES)

    own = members.select(
        "group", "node", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), F.lit(False).alias("refers")
    )
    chosen = F.pmod(F.xxhash64("node", F.lit(2)), F.ceil(F.col("parts") * PART / REFERENCES)) == 0
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    references = members.where(chosen).select("group", "node", every_part.alias("part"), F.lit(True).alias("refers"))
    sent = gather(texts, own.unionByName(references), ["group", "part"])
    return sent.applyInArrow(run, "group long, node long, size long, apart array<long>")


def finer_groups(
    texts: DataFrame, members: DataFrame, width: int, per_cent: int
) -> tuple[DataFrame, DataFrame]:
    """Links inside large groups, and smaller groups in which all others can be found.

    Two sets are similar enough if the shingles that only one of them holds,
    times ``each``, are at most ``spare`` times both sizes. A set's ``excess`` is
    the same for its differences from the common shingles. If the excesses of
    two sets add up to 0 or less, they are linked. Otherwise they are linked only
    if they share differences, at least the sum through ``2 * each``. As many less
    one may be left out at the end of both lists, and the two still meet.
    """
    each, spare = 100 + per_cent, 100 - per_cent
    apart = differences(texts, members, width)
    apart = save(apart.withColumn("excess", each * F.size("apart") - spare * F.col("size")), "differences")
    centre = apart.groupBy(F.col("group").alias("of")).agg(
        F.min("excess").alias("least"), F.min_by("node", F.struct("excess", "node")).alias("centre")
    )
    apart = apart.join(save(centre, "centres"), F.col("group") == F.col("of"))
    excess, least = F.col("excess"), F.col("least")
    links = apart.where(excess + least <= 0).select("node", F.col("centre").alias("other"))

    def listed(*shared: Column) -> Column:
        return F.size("apart") + 1 - F.greatest(F.lit(1), *(F.ceil(bound) for bound in shared))

    # Of two sets, the one with the larger excess asks. It isn't linked with the centre.
    # Its partner has at least the centre's excess, and is larger by 100 / per_cent at most.
    asked = listed((excess + F.greatest(excess, 1 - least)) / (2 * each))
    larger = (per_cent * excess - 100 * spare * F.col("size")) / (per_cent * each)
    asking = F.when(excess + least > 0, listed((excess + least) / (2 * each), larger)).otherwise(0)
    first = apart.select("node", "apart", asked.alias("asked"), asking.alias("asking"))
    first = first.select(
        "node", "asked", "asking", F.posexplode(F.slice("apart", 1, F.greatest("asked", "asking", F.lit(0)).cast("int")))
    )
    uses = first.groupBy("node", F.col("col").alias("shingle")).agg(
        F.max(F.col("pos") < F.col("asked")).alias("asked"), F.max(F.col("pos") < F.col("asking")).alias("asks")
    )
    uses = save(uses, "rare-differences")
    # A change of one word is several differences, shared by the same sets: these are one group.
    met = uses.groupBy(F.col("shingle").alias("of")).agg(
        F.bit_xor(F.xxhash64("node")).alias("group"),
        F.count("*").alias("sets"),
        F.max("asked").alias("asked"),
        F.max("asks").alias("asks"),
    )
    met = save(met.where("sets > 1 AND asked AND asks").select("of", "group"), "shared-differences")
    finer = uses.join(met, F.col("shingle") == F.col("of")).select("group", "node").distinct()
    return save(links, "centre-links"), save(finer, "finer-groups")


def group_parts(members: DataFrame) -> DataFrame:
    """The groups ``of`` more than PART members, with their ``first`` one and the number of ``parts`` they need."""
    sizes = members.groupBy(F.col("group").alias("of")).agg(
        F.min("node").alias("first"), F.ceil(F.count("*") / PART).cast("int").alias("parts")
    )
    return save(sizes.where("parts > 1"), "large-groups")


def shared_pieces(looked_up: DataFrame) -> DataFrame:
    """The pieces that two or more nodes are looked up under, with the least such node."""
    shared = looked_up.groupBy(F.col("piece").alias("of")).agg(
        F.min("node").alias("group"), F.max("node").alias("last"), F.count("*").alias("uses")
    )
    return save(shared.where(F.col("group") < F.col("last")).drop("last"), "shared-pieces")


CANDIDATE = pa.schema(
    [
        ("node", pa.int64()),
        ("key", pa.int64()),
        ("least", pa.int32()),
        ("shared", pa.list_(pa.int64())),
    ]
)


def candidates(sketches: DataFrame, shared: DataFrame) -> DataFrame:
    """Texts that may have enough pieces in common with others, with these pieces.

    One of MARKS bits is set for each piece in ``shared``, and a text's are
    looked up there. Most pieces occur in one text only and so never leave
    the task that reads them. Pieces may meet on a bit, so a few too many are
    listed, the more the more bits are set, but none is missed.
    """
    slot = F.pmod("of", F.lit(MARKS)) + 1
    parts = shared.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    marks = np.zeros((MARKS // BUCKET, BUCKET // 8), np.uint8)
    for bucket, bits in parts.toLocalIterator():
        marks[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared_marks = sketches.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared_marks.value
        for batch in batches:
            piece = batch["pieces"].flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy())
            slot = piece % MARKS
            marked = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
            counts = np.bincount(row[marked], minlength=len(batch))
            enough = counts >= batch["expected"].to_numpy()
            ends = np.concatenate([[0], np.cumsum(counts[enough])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, piece[marked & enough[row]])
            chosen = batch.filter(pa.array(enough))
            columns = [chosen["node"], chosen["text_key"], chosen["expected"], lists]
            yield pa.record_batch(columns, schema=CANDIDATE)

    rows = sketches.where("node IS NOT NULL").select("node", "text_key", "expected", "pieces")
    return rows.mapInArrow(run, "node long, key long, least int, shared array<long>")


def search_members(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes that may have enough pieces in common with others, and the search groups they belong to.

    The first result has a text's ``key`` per ``node``. A node that has n
    pieces in common with any partner may leave out the n - 1 of them that
    are used most, and still meets the partner under one of the others.
    """
    shared = shared_pieces(sketches.select("node", F.explode("pieces").alias("piece"))).select("of", "uses")
    chosen = save(candidates(sketches, shared).dropDuplicates(["node"]), "candidates")
    order = Window.partitionBy("node").orderBy(F.desc("uses"), "piece")
    kept = (
        chosen.select("node", "least", F.explode("shared").alias("piece"))
        .join(shared, F.col("piece") == F.col("of"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") >= F.col("least"))
        .select("node", "piece")
    )
    kept = save(kept, "search-pieces")
    groups = shared_pieces(kept).select("of", "group")
    members = save(
        kept.join(groups, F.col("piece") == F.col("of")).select("group", "node").distinct(), "search-groups"
    )
    return chosen.select("node", "key").join(members.select("node").distinct(), "node", "left_semi"), members


def split_large_groups(
    texts: DataFrame, members: DataFrame, width: int, per_cent: int
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Replace large groups by finer ones as long as that leaves half as many parts or fewer.

    Returns the members of all groups, the groups that are still large, and the links found.
    """
    links, most = [], None
    while True:
        large = group_parts(members)
        parts = large.agg(F.sum("parts")).first()[0]
        if not parts or (most is not None and parts > most):
            return members, large, links
        most = parts // 2
        crowded = members.join(large, F.col("group") == F.col("of"))
        near, finer = finer_groups(texts, crowded, width, per_cent)
        small = members.join(large, F.col("group") == F.col("of"), "left_anti")
        members = save(small.union(finer).distinct(), "search-groups")
        links.append(near)


def find_links(docs: DataFrame, sketches: DataFrame, width: int, per_cent: int) -> DataFrame:
    """Links that connect all classes whose sets are similar enough, directly or over others."""
    chosen, members = search_members(sketches)
    texts = save(
        docs.select(F.xxhash64("text").alias("text_key"), "text")
        .join(chosen, F.col("text_key") == F.col("key"))
        .select("node", "text")
        .dropDuplicates(["node"]),
        "search-texts",
    )
    members, large, near = split_large_groups(texts, members, width, per_cent)
    placed = (
        members.join(large, F.col("group") == F.col("of"), "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .drop("of")
    )
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    own_part = F.when(F.col("first") == F.col("node"), every_part).otherwise(F.array("part"))
    routes = placed.select(
        "group", "node", F.explode(own_part).alias("part"), F.lit(0).alias("turn"), F.lit(True).alias("asks")
    )
    links = save(search_groups(texts, routes, width, per_cent), "found-links")
    links = reduce(DataFrame.union, near, links)
    if large.isEmpty():
        return links

    found = components(links).withColumnRenamed("node", "linked")
    split = save(
        placed.where("parts > 1")
        .join(found, F.col("node") == F.col("linked"), "left")
        .select("group", "node", "part", "parts", F.coalesce("root", "node").alias("root")),
        "split-groups",
    )
    main = save(
        split.groupBy(F.col("group").alias("of"), F.col("root").alias("main"))
        .count()
        .groupBy("of")
        .agg(F.max_by("main", F.struct("count", "main")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
        .withColumn("turns", F.ceil((F.col("all") - F.col("most")) / PART).cast("int"))
        .where("turns > 0"),
        "main-components",
    )
    left = split.join(main, F.col("group") == F.col("of"))
    every_turn = F.sequence(F.lit(0), F.col("turns") - 1)
    listed = left.select("group", "node", "part", F.explode(every_turn).alias("turn"), F.lit(False).alias("asks"))
    strays = left.where("root <> main").withColumn(
        "turn", F.pmod(F.xxhash64("node", F.lit(1)), F.col("turns")).cast("int")
    )
    asking = strays.select("group", "node", F.explode(every_part).alias("part"), "turn", F.lit(True).alias("asks"))
    more = search_groups(texts, listed.unionByName(asking), width, per_cent)
    return links.union(save(more, "found-links"))


def sketch_documents(docs: DataFrame, width: int, per_cent: int) -> DataFrame:
    """Per row of ``docs`` its id, a hash of its text, and what is needed to find similar texts."""
    found = sketch(docs["text"], width, per_cent)
    sketches = docs.select("doc_id", F.xxhash64("text").alias("text_key"), found.alias("sketch"))
    return save(sketches.select("doc_id", "text_key", "sketch.*"), "sketches")


def similar_documents(docs: DataFrame, width: int = 5, per_cent: int = 80) -> DataFrame:
    """Every document with its number of shingles and the group of documents it is linked with.

    Uses ``doc_id`` and ``text``. One row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to.
    Texts that are null or have no words link with nothing. Rows that share an
    id are documents of their own; a null id never names a group that has
    others. Sets are told apart by 64-bit hashes.
    """
    sketches = sketch_documents(docs, width, per_cent)
    links = find_links(docs, sketches, width, per_cent)
    rows = sketches.select("doc_id", F.col("size").alias("n_shingles"), "node")
    return with_smallest(rows, links, "doc_id").drop("node")


def keep_one_per_group(docs: DataFrame, width: int = 5, per_cent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies, with all their columns.

    Of each group of linked texts the row with the smallest id stays; a null
    id comes last. Texts that are null or have no words all stay, but rows
    equal in id and text are one document.
    """
    sketches = sketch_documents(docs, width, per_cent)
    links = find_links(docs, sketches, width, per_cent)
    # A null id becomes the largest one, so that ids can be compared and joined.
    number = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    rows = sketches.select("node", F.struct(number.alias("id"), "text_key").alias("member"))
    first = with_smallest(rows, links, "member").where(F.col("component_id") == F.col("member"))
    kept = save(first.select("member.*").distinct(), "kept")
    whole = F.struct(*(docs[name] for name in docs.columns)).alias("doc")
    keyed = docs.select(number.alias("id"), F.xxhash64("text").alias("text_key"), whole)
    return keyed.join(kept, ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("doc.*")


def document_ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 per cent of their three-word shingles."""
    return similar_documents(read(spark, data_dir, "documents"), width=3, per_cent=90)
