"""Writers: dated, rerun-safe Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite makes a rerun of the same date replace that
    date's files instead of adding to them or wiping earlier dates.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_dated(df: DataFrame, path: str, run_date: str, extra_partitions: list[str] | None = None) -> None:
    """Write ``df`` under ``run_date=<run_date>``, replacing everything written for that date before.

    The whole date is replaced, so a rerun with fewer partitions or without rows leaves
    nothing of the earlier run behind.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if extra_partitions:
        writer = writer.partitionBy(*extra_partitions)
    writer.parquet(f"{path}/run_date={run_date}")
