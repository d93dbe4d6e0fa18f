"""Where the residents of the published community boxes are.

The position feed records a community for each user, but leaves some without one. Looking
every user up in the published boxes finds communities for those, and shows where the feed and
the boxes disagree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight import defaults
from cellsight.operators.spatial import points_in_boxes
from cellsight.plans.boxes import MONTH_POSITIONS_SQL
from cellsight.sources.boxes import EDGES, read_master
from cellsight.sources.positions import last_month_positions


def newest_boxes(master: DataFrame) -> DataFrame:
    """The box of each community that entered the master list last."""
    newest = master.groupBy("xq_code").agg(F.max(F.struct("insert_time", *EDGES)).alias("newest"))
    return newest.select("xq_code", *[f"newest.{e}" for e in EDGES])


def located_users(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """(user_id, xq_code, box_xq_code): each user with every box around the position, or with none."""
    users = positions.select("user_id", "xq_code", "latitude", "longitude").distinct()
    found = points_in_boxes(users, boxes.withColumnRenamed("xq_code", "box_xq_code"), "box_xq_code").select(
        "user_id", "xq_code", "box_xq_code")
    outside = users.select("user_id", "xq_code").join(found.select("user_id"), "user_id", "left_anti")
    return found.unionByName(outside, allowMissingColumns=True).distinct()


def resident_lookup_job(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Every user of the month in the newest published boxes, beside the community that the feed recorded.

    A point on an edge is outside. A user in several boxes has a row for each, one in no box a
    row with a null ``box_xq_code``.
    """
    return located_users(last_month_positions(spark, data_dir, asof), newest_boxes(read_master(spark, data_dir)))


# Reference SQL (DuckDB) for the default run: a nested loop over users and boxes.
RESIDENT_LOOKUP_JOB_SQL = MONTH_POSITIONS_SQL + """,
users as (select distinct user_id, xq_code, latitude, longitude from pos),
newest as (select distinct * exclude (insert_time) from master_boxes m
           where insert_time = (select max(insert_time) from master_boxes o where o.xq_code = m.xq_code))
select distinct u.user_id, u.xq_code, b.xq_code as box_xq_code
from users u left join newest b
  on b.west_longitude < u.longitude and u.longitude < b.east_longitude
 and b.south_latitude < u.latitude and u.latitude < b.north_latitude
 and not isnan(b.west_longitude) and not isnan(b.east_longitude)
 and not isnan(b.south_latitude) and not isnan(b.north_latitude)"""
