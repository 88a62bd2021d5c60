"""Small file-system helpers over the Hadoop FileSystem API.

Publishing works by writing everything into a fresh folder and writing a
commit marker last; readers only trust folders that carry the marker. Nothing
here deletes or renames data.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_committed"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def literal_path(path: str) -> str:
    """``path`` as a pattern that matches nothing but itself."""
    return re.sub(r"([\\{}\[\]*?^])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()
    )


def write_marker(spark: SparkSession, folder: str, payload: dict) -> None:
    """Write the commit marker of ``folder``: a one-row JSON table.

    The marker counts as present once Spark's job commit created its
    ``_SUCCESS`` file, so a crash during the write leaves no marker.
    """
    rows = [(json.dumps(payload, sort_keys=True),)]
    spark.createDataFrame(rows, "payload string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{folder}/{COMMIT_MARKER}")


def read_marker(spark: SparkSession, folder: str) -> dict | None:
    """The payload of a committed folder, or None when it was never committed."""
    marker = f"{folder}/{COMMIT_MARKER}"
    if not exists(spark, f"{marker}/_SUCCESS"):
        return None
    text = spark.read.text(marker).first()
    return json.loads(text[0]) if text else {}


def new_run(parent: str) -> str:
    """A fresh, unique run folder under ``parent``."""
    return f"{parent.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def latest_committed_run(spark: SparkSession, parent: str) -> str | None:
    """The most recently committed run folder under ``parent``."""
    runs = committed_runs(spark, parent)
    if not runs:
        return None
    return max(runs, key=lambda run: run[1].get("committed_at", ""))[0]


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table; an existing folder is an error."""
    df.write.mode("errorifexists").parquet(path)


def committed_names(spark: SparkSession, parent: str) -> list[str]:
    """Names of the committed folders under ``parent``, found in one listing."""
    pattern = f"{literal_path(parent.rstrip('/'))}/*/{COMMIT_MARKER}/_SUCCESS"
    fs, p = _path(spark, pattern)
    return sorted(found.getPath().getParent().getParent().getName() for found in fs.globStatus(p) or [])


def committed_runs(spark: SparkSession, parent: str) -> list[tuple[str, dict]]:
    """Every committed run folder under ``parent`` with its marker payload.

    All payloads are read in one Spark read, so the cost does not grow by one
    job per run.
    """
    names = committed_names(spark, parent)
    if not names:
        return []
    rows = (
        spark.read.text([f"{parent}/{name}/{COMMIT_MARKER}" for name in names])
        .select(F.input_file_name().alias("file"), "value")
        .collect()
    )
    payloads = {}
    for row in rows:
        run_name = row["file"].rsplit(f"/{COMMIT_MARKER}/", 1)[0].rstrip("/").rsplit("/", 1)[-1]
        payloads[run_name] = json.loads(row["value"])
    return [(f"{parent}/{name}", payloads[name]) for name in names if name in payloads]
