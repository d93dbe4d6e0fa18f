"""The network team's monthly box deliveries: CSV lines without a header.

A line holds five fields: community code, east, west, north and south edge. A field may stand
in double quotes, inside which commas do not separate; any other double quote breaks the line.
Edges may be blank. Lines that do not fit are set aside whole, with the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.defaults import DEFAULT_ASOF
from cellsight.functions.numeric import is_numeric_text, parse_numeric_text
from cellsight.functions.period import month_id
from cellsight.sources.boxes import EDGES
from cellsight.sources.tables import read_table
from cellsight.sources.writers import write_dated

_FIELD = '("[^"]*"|[^",]*)'
DELIVERY_LINE = r"\A" + ",".join([_FIELD] * (1 + len(EDGES))) + r"\z"


def read_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, month_id, line) of the CSV files in ``folder``, named ``<anything><yyyyMM>.csv``.

    A file lists the communities of one month, so each is read as a whole to number its lines.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv").select(
        F.col("_metadata.file_name").alias("file_name"), F.posexplode(F.split("value", r"\r?\n")).alias("at", "line"))
    return files.select("file_name", (F.col("at") + 1).alias("line_no"),
                        F.regexp_extract("file_name", r"(\d{6})\.csv$", 1).alias("month_id"), "line")


def classify_deliveries(lines: DataFrame) -> DataFrame:
    """Attach xq_code, the four edges and ``reason``: null for a well-formed line; blank lines are left out."""
    fields = [F.regexp_replace(F.regexp_extract("line", DELIVERY_LINE, i + 1), '"', "") for i in range(1 + len(EDGES))]
    parsed = lines.filter(F.col("line").rlike(r"\S")).withColumn("_fields", F.array(*fields))
    edges = [F.col("_fields")[i + 1] for i in range(len(EDGES))]
    bad = F.lit(False)
    for e in edges:
        bad = bad | (e.rlike(r"\S") & ~is_numeric_text(e))
    reason = (F.when(~F.col("line").rlike(DELIVERY_LINE), "not five fields")
              .when(~F.col("_fields")[0].rlike(r"\S"), "no community code").when(bad, "edge not numeric"))
    return parsed.select(*lines.columns, F.col("_fields")[0].alias("xq_code"),
                         *[parse_numeric_text(e).alias(name) for e, name in zip(edges, EDGES)], reason.alias("reason"))


def current_boxes(classified: DataFrame) -> DataFrame:
    """One row per community: the edges of its newest well-formed line, and the month that delivered it."""
    newest_first = F.max(F.struct("month_id", "file_name", "line_no", *EDGES)).alias("_new")
    return classified.filter("reason is null").groupBy("xq_code").agg(newest_first).select(
        "xq_code", *[f"_new.{e}" for e in EDGES], F.col("_new.month_id").alias("delivered_month"))


def delivered_before(spark: SparkSession, data_dir: str, asof: dt.date) -> DataFrame:
    """Delivery lines of the months before the run date's."""
    return classify_deliveries(read_table(spark, data_dir, "box_deliveries").filter(F.col("month_id") < month_id(asof, 0)))


def source_box_delivery_job(spark: SparkSession, data_dir: str, asof: dt.date = DEFAULT_ASOF) -> DataFrame:
    """The current source box list, from all deliveries before the run date's month."""
    return current_boxes(delivered_before(spark, data_dir, asof))


def run_source_box_delivery_job(spark: SparkSession, data_dir: str, out_dir: str, asof: dt.date = DEFAULT_ASOF) -> DataFrame:
    """Write the current source box list and the broken lines, each replacing those of the same run date."""
    classified, stamp = delivered_before(spark, data_dir, asof), asof.strftime("%Y%m%d")
    broken = classified.filter("reason is not null").select("file_name", "line_no", "month_id", "line", "reason")
    write_dated(broken, f"{out_dir}/delivery_quarantine", stamp)
    boxes = current_boxes(classified)
    write_dated(boxes, f"{out_dir}/source_boxes", stamp)
    return boxes


# Reference SQL (DuckDB) for the default run (months before 202607).
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_LINE = ",".join([_FIELD] * (1 + len(EDGES)))
SOURCE_BOX_DELIVERY_JOB_SQL = f"""
with fields as (
  select *, [{", ".join(f"replace(regexp_extract(line, '^{_LINE}$', {i + 1}), '\"', '')" for i in range(1 + len(EDGES)))}] as f
  from box_deliveries where month_id < '202607' and regexp_full_match(line, '{_LINE}')
),
good as (
  select *, row_number() over (partition by f[1] order by month_id desc, file_name desc, line_no desc) as rn
  from fields
  where regexp_matches(f[1], '\\S')
    and len([x for x in f[2:] if regexp_matches(x, '\\S') and not regexp_full_match(x, '{_NUMBER}')]) = 0
)
select f[1] as xq_code, {", ".join(f"try_cast(f[{i + 2}] as double) as {e}" for i, e in enumerate(EDGES))},
       month_id as delivered_month
from good where rn = 1"""
