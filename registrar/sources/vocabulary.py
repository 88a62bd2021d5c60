"""The name catalogue that generated datasets draw from.

The catalogue is JSON: objects with ``departments_courses`` (a map from a
department name to its course names) and ``club_names`` (a list). Files may
hold one object per line or objects indented over several lines. The former can
be split, so a large catalogue is read in parallel.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from registrar.sources.storage import literal_path

VOCABULARY_SCHEMA = StructType(
    [
        StructField("departments_courses", MapType(StringType(), ArrayType(StringType()))),
        StructField("club_names", ArrayType(StringType())),
    ]
)


# Strings, and what lies between them.
_JSON_PARTS = r'"(?:[^"\\]|\\.)*+"|[^"]++|"'


def _objects(spark: SparkSession, path: str) -> DataFrame:
    """Every object of every file at ``path``; anything that isn't one raises an error."""
    strict = {"mode": "FAILFAST"}
    checked = StructType([*VOCABULARY_SCHEMA, StructField("bad", StringType())])
    lines = spark.read.text(path).select("value", "_metadata.file_path").where(F.trim("value") != "")
    tried = F.from_json("value", checked, {"columnNameOfCorruptRecord": "bad"})
    # An object that goes over several lines is not one on any single line.
    indented = [row[0] for row in lines.where(tried["bad"].isNotNull()).select("file_path").distinct().collect()]
    by_line = lines.where(~F.col("file_path").isin(indented)).select(
        F.from_json("value", VOCABULARY_SCHEMA, strict).alias("object")
    )
    if not indented:
        return by_line.select("object.*")
    # Outside strings, only the end of an object can meet the start of another.
    joined = F.transform(
        F.regexp_extract_all("value", F.lit(_JSON_PARTS), F.lit(0)),
        lambda part: F.when(part.startswith('"'), part).otherwise(F.regexp_replace(part, r"\}\s*\{", "},{")),
    )
    listed = F.concat(F.lit("["), F.array_join(joined, ""), F.lit("]"))
    whole = spark.read.text([literal_path(unquote(name)) for name in indented], wholetext=True)
    objects = F.explode(F.from_json(listed, ArrayType(VOCABULARY_SCHEMA), strict)).alias("object")
    return by_line.unionByName(whole.select(objects)).select("object.*")


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Flatten the catalogue to rows (kind, department_name, name).

    kind is 'department' (name is the department), 'course' (a course the
    department offers) or 'club' (department_name NULL). Malformed files raise
    an error.
    """
    raw = _objects(spark, path)
    departments = raw.select(F.explode("departments_courses").alias("department_name", "courses"))
    courses = departments.select(
        F.lit("course").alias("kind"), "department_name", F.explode("courses").alias("name")
    )
    heads = departments.select(
        F.lit("department").alias("kind"), "department_name", F.col("department_name").alias("name")
    )
    clubs = raw.select(
        F.lit("club").alias("kind"),
        F.lit(None).cast("string").alias("department_name"),
        F.explode("club_names").alias("name"),
    )
    return heads.unionByName(courses).unionByName(clubs).distinct()


def write_vocabulary(
    departments_courses: DataFrame, club_names: DataFrame, path: str
) -> None:
    """Write a catalogue as JSON lines, one small object per course and club.

    ``departments_courses`` has (department_name, course_name); ``club_names``
    has (club_name). No group is collected, so any catalogue size works.
    """
    courses = departments_courses.select(
        F.create_map(F.col("department_name"), F.array(F.col("course_name"))).alias("departments_courses"),
        F.lit(None).cast("array<string>").alias("club_names"),
    )
    clubs = club_names.select(
        F.lit(None).cast("map<string,array<string>>").alias("departments_courses"),
        F.array(F.col("club_name")).alias("club_names"),
    )
    courses.unionByName(clubs).write.mode("errorifexists").json(path)
