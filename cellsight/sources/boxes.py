"""Community boxes from the network team and the published master list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.sources.tables import read_table

EDGES = ["east_longitude", "west_longitude", "north_latitude", "south_latitude"]


def _finite(c: str):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def classify_source_boxes(boxes: DataFrame) -> DataFrame:
    """Attach ``missing_edges``: names of the missing or non-finite edges, none for a usable box."""
    names = F.array(*[F.when(~_finite(c), F.lit(c)) for c in EDGES])
    return boxes.select("*", F.array_compact(names).alias("missing_edges"))


def valid_source_boxes(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.size("missing_edges") == 0)
            .select("xq_code", *EDGES,
                    (F.col("east_longitude") - F.col("west_longitude")).alias("width"),
                    (F.col("north_latitude") - F.col("south_latitude")).alias("height")))


def source_box_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source boxes with four finite edges, with width and height (may be zero or negative)."""
    return valid_source_boxes(classify_source_boxes(read_table(spark, data_dir, "source_boxes")))


def source_box_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source boxes set aside, with the names of their missing edges."""
    classified = classify_source_boxes(read_table(spark, data_dir, "source_boxes"))
    return classified.filter(F.size("missing_edges") > 0)


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_boxes")


# Reference SQL (DuckDB): boxes with four present, finite edges.
SOURCE_BOX_VALIDATION_SQL = """
select xq_code, east_longitude, west_longitude, north_latitude, south_latitude,
       east_longitude - west_longitude as width, north_latitude - south_latitude as height
from source_boxes
where east_longitude is not null and isfinite(east_longitude)
  and west_longitude is not null and isfinite(west_longitude)
  and north_latitude is not null and isfinite(north_latitude)
  and south_latitude is not null and isfinite(south_latitude)"""
