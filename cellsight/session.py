"""Session helpers: a tuned builder and lineage cutting through the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold), coalesces small shuffle
# partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "cellsight", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the submitter decides; size
    ``shuffle_partitions`` to the data (AQE coalesces the excess).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Pin a DataFrame so later actions see exactly the same rows.

    With a shared checkpoint folder the lineage is cut by a reliable checkpoint,
    which also survives lost executors. Without one the rows are persisted to
    memory and disk; lost blocks are then recomputed from a deterministic plan.
    """
    if checkpoint_dir(df.sparkSession):
        # Persist first so the checkpoint write reuses the computed rows instead
        # of evaluating the plan a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        pinned = cached.checkpoint(eager=True)
        cached.unpersist(blocking=False)
        return pinned
    pinned = df.persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned
