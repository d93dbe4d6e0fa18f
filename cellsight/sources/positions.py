"""Night positions: fixed-schema scan, coordinate parsing and the month filter.

Coordinates arrive as text. A row is usable when both texts are plain numbers
(see ``functions.numeric``); other rows are set aside in a quarantine with the
reason, so output rows plus quarantined rows always equal the input rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.defaults import DEFAULT_ASOF
from cellsight.functions.numeric import is_numeric_text, parse_numeric_text
from cellsight.functions.period import previous_month
from cellsight.sources.tables import read_table

POSITION_COLUMNS = ["user_id", "xq_code", "month_id", "latitude", "longitude", "load_time"]


def classify_positions(raw: DataFrame) -> DataFrame:
    """Parse coordinates and attach ``reason`` (null for usable rows)."""
    lat_ok = is_numeric_text(F.col("pre_night_latitude"))
    lon_ok = is_numeric_text(F.col("pre_night_longitude"))
    reason = (F.when(~lat_ok & ~lon_ok, F.lit("latitude and longitude not numeric"))
              .when(~lat_ok, F.lit("latitude not numeric"))
              .when(~lon_ok, F.lit("longitude not numeric")))
    return raw.select(
        "*",
        parse_numeric_text(F.col("pre_night_latitude")).alias("latitude"),
        parse_numeric_text(F.col("pre_night_longitude")).alias("longitude"),
        reason.alias("reason"))


def valid_positions(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*POSITION_COLUMNS)


def quarantined_positions(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "user_id", "xq_code", "month_id", "pre_night_latitude",
        "pre_night_longitude", "load_time", "reason")


def read_positions_month(spark: SparkSession, data_dir: str, month: str | None) -> DataFrame:
    """Raw rows of one month (all months when ``month`` is None); the filter reaches the scan."""
    raw = read_table(spark, data_dir, "night_positions")
    return raw if month is None else raw.filter(F.col("month_id") == F.lit(month))


def night_positions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All night positions with numeric coordinates, repeats kept."""
    return valid_positions(classify_positions(read_table(spark, data_dir, "night_positions")))


def night_positions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night positions whose coordinate text is not numeric, with the reason."""
    return quarantined_positions(classify_positions(read_table(spark, data_dir, "night_positions")))


def last_month_positions(spark: SparkSession, data_dir: str,
                         asof: dt.date = DEFAULT_ASOF) -> DataFrame:
    """Parsed positions of the last full month before ``asof``, whatever their load time."""
    raw = read_positions_month(spark, data_dir, previous_month(asof))
    return valid_positions(classify_positions(raw))


# Reference SQL (DuckDB) for the scans: numeric text is an optional sign, digits
# with an optional point and fraction (or a point and a fraction), and an
# optional exponent, with white space around it. Month of the default run: 202606.
_NUMERIC_RE = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

NIGHT_POSITIONS_SCAN_SQL = rf"""
select user_id, xq_code, month_id,
       cast(regexp_replace(pre_night_latitude, '^\s+|\s+$', '', 'g') as double) as latitude,
       cast(regexp_replace(pre_night_longitude, '^\s+|\s+$', '', 'g') as double) as longitude,
       load_time
from night_positions
where regexp_full_match(coalesce(pre_night_latitude, ''), '{_NUMERIC_RE}')
  and regexp_full_match(coalesce(pre_night_longitude, ''), '{_NUMERIC_RE}')"""

LAST_MONTH_POSITIONS_SQL = NIGHT_POSITIONS_SCAN_SQL + "\n  and month_id = '202606'"
