"""Intermediate tables in the cluster's shared checkpoint folder, and bounded labelled samples."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.session import checkpoint_dir

HASH_RANGE = float(2**63)


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    directory = checkpoint_dir(spark)
    if directory is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        directory = checkpoint_dir(spark)
    return directory


def staged(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet in the shared folder; returns the table read back and its path.

    Later steps read only the columns they need, and a lost executor costs no
    recomputation, because the files outlive it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_staged(spark: SparkSession, path: str) -> None:
    """Remove a table that ``staged`` wrote in this run and that no live DataFrame reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def unit_hash(*columns: Column, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) from the columns' values."""
    return F.abs(F.xxhash64(F.lit(seed), *columns).cast("double")) / F.lit(HASH_RANGE * (1 + 1e-15))


def id_remainder(column: Column, modulus: int) -> Column:
    """crc32 of the id written as decimal text, modulo ``modulus``: a fold that never moves."""
    return F.crc32(column.cast("string").cast("binary")) % modulus
