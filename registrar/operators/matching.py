"""Finding people on record by a name that may be misspelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import name_key

PARTS = 3  # of a name, each left out in turn


def _variants(name: Column, dob: Column) -> Column:
    """Codes of the name without any one of its parts.

    One added, removed or replaced character changes one part only. Parts are
    cut by the length of the shorter name, so each name is also cut as the
    longer one of a pair, with a character more in the part left out.
    """

    def without(part: int, more: int) -> Column:
        length = F.length(name) - more
        start, end = (F.floor(length * i / PARTS).cast("int") for i in (part, part + 1))
        rest = F.concat_ws("\n", F.substr(name, F.lit(1), start), F.substr(name, end + more + 1))
        return F.xxhash64(dob, length, F.lit(part), rest)

    return F.array(*(without(part, more) for more in (0, 1) for part in range(PARTS)))


def _keyed(people: DataFrame, id_col: str, side: str) -> DataFrame:
    keyed = people.select(F.col(id_col), F.col("dob").alias(f"{side}_dob"), name_key(F.col("name")).alias(f"{side}_name"))
    keyed = keyed.where(F.col(f"{side}_dob").isNotNull() & F.col(f"{side}_name").isNotNull())
    return keyed.withColumn("variant", F.explode(_variants(F.col(f"{side}_name"), F.col(f"{side}_dob"))))


def match_registrations(registrations: DataFrame, students: DataFrame) -> DataFrame:
    """Students that a registration may belong to: ``registration_id``, ``student_id``, ``edits``.

    Both need the same birth date, and names that are equal (0 edits) or one
    character apart (1), case and padding aside. Rows without a name or a birth
    date match nothing. Only rows that share a variant of a name meet, not all
    people born on one day.
    """
    pairs = _keyed(registrations, "registration_id", "new").join(_keyed(students, "student_id", "old"), "variant")
    edits = F.levenshtein("new_name", "old_name")
    return (
        pairs.where((F.col("new_dob") == F.col("old_dob")) & (edits <= 1))
        .select("registration_id", "student_id", edits.alias("edits"))
        .distinct()
    )
