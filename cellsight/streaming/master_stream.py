"""Master box update fed by a stream of night positions.

Position files are read with Structured Streaming. Every micro-batch is only staged, by
month and batch id (a replayed batch overwrites its own staging). After all files that are
there have been read, each month whose 90-day lateness horizon the stream has passed - by
the highest load_time seen - is processed once, in ascending order, by the monthly box job
(run date = first day of the next month, run time = that day 00:00 UTC) over the
month's rows that are not late; so the order and size of batches do not matter. Months
still open are processed when the caller says that the stream has ended. Processed months are recorded durably after their master append,
and the job itself is rerun-safe, so a stop at any point followed by a restart
neither skips nor repeats a month.

State (staging, processed months, the job's tables and the stream checkpoint)
lives under one folder that must be on shared storage on a cluster; by default a
folder below the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellsight.defaults import EPS, MIN_PTS, T1, T2, run_timestamp
from cellsight.functions.period import first_day_after, month_end_instant
from cellsight.plans.boxes import read_master_table, run_community_box_monthly_job
from cellsight.session import checkpoint_dir
from cellsight.sources.boxes import EDGES
from cellsight.sources.positions import classify_positions
from cellsight.sources.tables import SCHEMAS, table_path
from cellsight.sources.writers import write_partitions

LATE_DAYS = 90
# Files of a batch are read side by side; the bound only keeps a batch from growing without end.
FILES_PER_BATCH = 1000


def default_state_dir(spark: SparkSession) -> str:
    """A fresh folder below the shared checkpoint directory.

    In local mode without a checkpoint directory one is created first; on a
    cluster ``spark.checkpoint.dir`` must name shared storage.
    """
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for streaming state")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellsight-"))
        root = checkpoint_dir(spark)
    return os.path.join(root, f"master-stream-{uuid.uuid4().hex}")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class MasterStream:
    """Drives the stream and the month-by-month master update below ``state_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str, source_path: str | None = None,
                 late_days: int = LATE_DAYS, t1: float = T1, t2: float = T2, eps: float = EPS,
                 min_pts: int = MIN_PTS):
        self.spark, self.data_dir, self.state_dir = spark, data_dir, state_dir
        self.source_path = source_path or table_path(data_dir, "night_positions")
        self.late = dt.timedelta(days=late_days)
        self.params = dict(t1=t1, t2=t2, eps=eps, min_pts=min_pts)
        self.staged_dir = os.path.join(state_dir, "staged")
        self.processed_dir = os.path.join(state_dir, "processed")
        self.job_dir = os.path.join(state_dir, "job")

    def processed_months(self) -> set[str]:
        done = _read_or_none(self.spark, self.processed_dir)
        return set() if done is None else {r[0] for r in done.select("month").distinct().collect()}

    def staged_rows(self) -> DataFrame | None:
        """Every row read so far; a filter on the month reads only that month's files."""
        schema = StructType([*SCHEMAS["night_positions"], StructField("batch_id", LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.staged_dir)
        except AnalysisException:
            return None

    def process_ready_months(self, stream_ended: bool) -> list[str]:
        """Process every month that is complete and not processed yet, oldest first."""
        staged = self.staged_rows()
        if staged is None:
            return []
        latest = dict(staged.groupBy("month_id").agg(F.unix_micros(F.max("load_time"))).collect())
        high = max((t for t in latest.values() if t is not None), default=None)
        months = sorted(m for m in latest if m is not None)
        done = self.processed_months()
        ran = []
        for month in months:
            if month in done:
                continue
            horizon = month_end_instant(month) + self.late
            horizon_micros = int(horizon.timestamp()) * 1_000_000
            if not stream_ended and (high is None or high <= horizon_micros):
                break
            rows = staged.filter((F.col("month_id") == month) & (F.col("load_time") <= F.lit(horizon)))
            asof = first_day_after(month)
            run_community_box_monthly_job(self.spark, self.data_dir, self.job_dir, asof, run_timestamp(asof),
                                          classified=classify_positions(rows.drop("batch_id")), **self.params)
            marker = self.spark.createDataFrame([(month,)], "month string")
            write_partitions(marker.withColumn("month_key", F.lit(month)), self.processed_dir, ["month_key"])
            ran.append(month)
        return ran

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch_id", F.lit(batch_id)), self.staged_dir, ["month_id", "batch_id"])

    def run(self, max_files_per_trigger: int = FILES_PER_BATCH, stream_ended: bool = True) -> None:
        """Consume every available file, then close the months that are complete.

        With ``stream_ended`` false, more files are expected: months that late rows may
        still reach stay open for the next run. Rows that a later run finds for a month
        already closed came after its lateness horizon and are left out.
        """
        reader = (self.spark.readStream.schema(SCHEMAS["night_positions"])
                  .option("maxFilesPerTrigger", max_files_per_trigger))
        if os.path.isfile(self.source_path):
            # A file source watches a folder; a single-file table is its folder filtered to that file.
            reader = reader.option("pathGlobFilter", os.path.basename(self.source_path))
            stream = reader.parquet(os.path.dirname(self.source_path))
        else:
            stream = reader.parquet(self.source_path)
        query = (stream.writeStream.foreachBatch(self._on_batch)
                 .option("checkpointLocation", os.path.join(self.state_dir, "stream_checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.process_ready_months(stream_ended)

    def master(self) -> DataFrame:
        """The master after the stream: delivered rows plus every appended row."""
        table = read_master_table(self.spark, os.path.join(self.job_dir, "master"), self.data_dir)
        return table.select("xq_code", *EDGES, "insert_time")


def stream_master_update(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         source_path: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the positions, update the master month by month, return the final master."""
    driver = MasterStream(spark, data_dir, state_dir or default_state_dir(spark), source_path)
    driver.run(max_files_per_trigger)
    return driver.master()
