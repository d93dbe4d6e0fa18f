"""Which source boxes the network team should repair, and how.

A source box is at fault when it lacks edges, when a community with an estimated box has none, or
when the estimate shows that it lies elsewhere. The box estimated from residents' positions is the
proposed correction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight import defaults
from cellsight.plans.boxes import BOX_FALLBACK_SQL, BOX_RECONCILE_SQL, MonthlyBoxRun
from cellsight.sources.boxes import EDGES, classify_source_boxes
from cellsight.sources.tables import read_table


def repairs_of(sources: DataFrame, fallback: DataFrame, routed: DataFrame) -> DataFrame:
    """(xq_code, fault, missing_edges, edges) from all source boxes, the final boxes and their routes."""
    given = classify_source_boxes(sources)
    models = fallback.filter("status = 'model'").select("xq_code", *EDGES)
    none_missing = F.array().cast("array<string>").alias("missing_edges")
    incomplete = given.filter(F.size("missing_edges") > 0).select("xq_code", F.lit("incomplete").alias("fault"), "missing_edges")
    absent = models.join(given.select("xq_code"), "xq_code", "left_anti").select("xq_code", F.lit("absent").alias("fault"), none_missing)
    wrong = routed.filter("route = 'wrong'").select("xq_code", F.lit("wrong").alias("fault"), none_missing)
    return incomplete.unionByName(absent).unionByName(wrong).join(models, "xq_code", "left").select(
        "xq_code", "fault", "missing_edges", *EDGES)


def source_box_repair_job(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                          t1: float = defaults.T1, t2: float = defaults.T2,
                          eps: float = defaults.EPS, min_pts: int = defaults.MIN_PTS) -> DataFrame:
    """Communities whose source box is incomplete, absent or wrong, with the proposed box where there is one.

    The monthly box run writes the incomplete boxes to its quarantine.
    """
    run = MonthlyBoxRun(spark, data_dir, asof, t1=t1, t2=t2, eps=eps, min_pts=min_pts)
    return repairs_of(read_table(spark, data_dir, "source_boxes"), run.fallback, run.routed)


# Reference SQL (DuckDB) for the default run.
SOURCE_BOX_REPAIR_JOB_SQL = f"""
with final as ({BOX_FALLBACK_SQL}), route as ({BOX_RECONCILE_SQL}),
given as (select xq_code, [n for n in [{", ".join(f"case when {e} is null or not isfinite({e}) then '{e}' end" for e in EDGES)}]
                           if n is not null] as missing_edges from source_boxes),
faults as (
  select xq_code, 'incomplete' as fault, missing_edges from given where len(missing_edges) > 0
  union all
  select xq_code, 'absent', [] from final where status = 'model' and xq_code not in (select xq_code from given)
  union all
  select xq_code, 'wrong', [] from route where route = 'wrong'
)
select f.xq_code, f.fault, f.missing_edges, m.east_longitude, m.west_longitude, m.north_latitude, m.south_latitude
from faults f left join final m on m.xq_code = f.xq_code and m.status = 'model'"""
