"""University tables without names, addresses or ids of real people.

Ids are replaced by a keyed permutation of all 64-bit numbers: four rounds of a
Feistel network whose round function is SHA-256 over a secret round key. Equal
ids stay equal in all tables and different ones different, so no mapping is
ever computed, joined or stored, and without the key an id leads nowhere.

Spark shows literals in plans, and so the round keys, to those who may read its
event log. Courses, grades and memberships stay as they are: somebody who
knows what a person took can still recognise that person.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
LOW = (1 << 32) - 1
STAMP = "anonymous copy"
SYLLABLES = "ba be bi bo da de di do fa fe ga go ka ki ko la le li lo lu ma me mi mo na ne ni no ra re ri ro".split()


def _keyed(key: str, purpose: str) -> str:
    return hmac.new(key.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def _halves(old: Column) -> tuple[Column, Column]:
    return F.shiftrightunsigned(old.cast("long"), 32), old.cast("long").bitwiseAND(F.lit(LOW))


def _turned(high: Column, low: Column, round_key: str) -> tuple[Column, Column]:
    """The two halves of an id after one round."""
    digest = F.sha2(F.concat(F.lit(round_key), low.cast("string")), 256)
    return low, high.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))


def _joined(high: Column, low: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseOR(low)


def new_id(old: Column, key: str, kind: str) -> Column:
    """The id that stands for ``old`` among ids of this ``kind``; null stays null."""
    halves = _halves(old)
    for number in range(ROUNDS):
        halves = _turned(*halves, _keyed(key, f"{kind} id {number}"))
    return _joined(*halves)


def with_new_ids(df: DataFrame, id_col: str, key: str, kind: str) -> DataFrame:
    """``df`` with ``new_id`` in place of the ids in ``id_col``, for large tables.

    Each round is a column of its own, as a round uses the one before it twice
    and Spark may otherwise compute its digest as often.
    """
    halves = F.col("_high"), F.col("_low")
    turned = df.withColumns(dict(zip(("_high", "_low"), _halves(F.col(id_col)))))
    for number in range(ROUNDS):
        turn = _turned(*halves, _keyed(key, f"{kind} id {number}"))
        turned = turned.withColumns(dict(zip(("_high", "_low"), turn)))
    return turned.withColumn(id_col, _joined(*halves)).select(*df.columns)


def invented_name(person: Column) -> Column:
    """A given and a family name made of syllables, drawn by a person's new id."""
    syllables = F.array(*map(F.lit, SYLLABLES))

    def word(tag: str, length: int) -> Column:
        draws = (F.pmod(F.xxhash64(person, F.lit(f"{tag} {i}")), F.lit(len(SYLLABLES))) for i in range(length))
        return F.initcap(F.concat(*(F.element_at(syllables, (draw + 1).cast("int")) for draw in draws)))

    return F.concat_ws(" ", word("given", 2), word("family", 3))


def _person(people: DataFrame, id_col: str, kind: str, key: str) -> DataFrame:
    """People under new ids with invented names; those with an address get one at a reserved domain."""
    address = F.concat(F.lit(f"{kind}."), F.lower(F.hex(id_col)), F.lit("@example.org"))
    return (
        with_new_ids(people, id_col, key, kind)
        .withColumn("name", invented_name(F.col(id_col)))
        .withColumn("email", F.when(F.col("email").isNotNull(), address))
    )


def anonymous_tables(db: dict[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """The seven university tables ``db`` without personal data, each with its columns.

    Rows are put in the order of their new ids, in parts chosen by these ids, as
    the order of the stored rows would give the old ones away.
    """
    copy = {
        "departments": db["departments"].withColumn(
            "head_of_department", new_id(F.col("head_of_department"), key, "professor")
        ),
        "professors": _person(db["professors"], "professor_id", "professor", key),
        "students": _person(db["students"], "student_id", "student", key).withColumn("dob", F.trunc("dob", "year")),
        "courses": db["courses"],
        "enrollments": with_new_ids(
            with_new_ids(db["enrollments"], "student_id", key, "student"), "enrollment_id", key, "enrollment"
        ),
        "clubs": db["clubs"],
        "student_clubs": with_new_ids(db["student_clubs"], "student_id", key, "student"),
    }
    order = {name: df.columns[0] for name, df in copy.items()}
    return {
        name: df.withColumn("student_fullname", F.lit(STAMP))
        .repartition(order[name])
        .sortWithinPartitions(order[name], *(c for c in df.columns[1:2] if name == "student_clubs"))
        for name, df in copy.items()
    }


def key_from_data(tables: list[DataFrame]) -> str:
    """A key that only holders of exactly these rows can work out, whatever their order.

    Sums up 240 bits of a SHA-256 digest per row.
    """
    sums = []
    for df in tables:
        # A column of its own, so that each row is hashed once for all four parts.
        digests = df.select(F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("digest"))
        parts = [F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10).cast("long") for i in range(4)]
        # Halves of 30 bits add up in a long; whole parts would need slow decimals.
        high = [F.sum(F.shiftright(part, 30)) for part in parts]
        low = [F.sum(part.bitwiseAND(F.lit((1 << 30) - 1))) for part in parts]
        found = digests.agg(*high, *low).first()
        sums += [None if h is None else (h << 30) + l for h, l in zip(found[:4], found[4:])]
    return " ".join(map(str, sums))
