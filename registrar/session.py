"""Session construction and the shared working folder.

Jobs that write intermediate tables or publish results take their folders from
the cluster's ``spark.checkpoint.dir`` (a folder every executor can reach).
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the package relies on: adaptive execution (runtime
# join choice, partition coalescing, skew splitting) and a fixed time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints go when the data frames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep little per-query metadata on the driver; long jobs run many plans.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "registrar",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults; extra ``conf`` wins."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, which is then set as the session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark has added a folder of its own to the one that was set.
        return current.rstrip("/").rpartition("/")[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder"
        )
    base = tempfile.mkdtemp(prefix="registrar-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/registrar/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint).

    Used where one intermediate result feeds several outputs, so that it is
    neither recomputed per output nor kept as an ever longer plan. The data
    goes to the shared checkpoint folder, so it survives losing executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
