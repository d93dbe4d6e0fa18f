"""Who is about to replace the handset, judged by how long handsets of its brand stay in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight import defaults
from cellsight.sources.tables import read_table


def used_handsets(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """(change_id, user_id, term_brand, replaced, used_days) of handsets taken into use before ``moment``."""
    now = F.lit(moment).cast("timestamp")
    replaced = F.coalesce(F.col("end_time") < now, F.lit(False))
    seconds = F.unix_micros(F.when(replaced, F.col("end_time")).otherwise(now)) - F.unix_micros("start_time")
    sound = F.col("end_time").isNull() | (F.col("end_time") >= F.col("start_time"))
    return history.filter((F.col("start_time") < now) & sound).select(
        "change_id", "user_id", "term_brand", replaced.alias("replaced"), F.floor(seconds / 86_400_000_000).cast("int").alias("used_days"))


def survival(handsets: DataFrame) -> DataFrame:
    """(term_brand, from_day, to_day, kept): share of a brand's handsets still in use after each number of days.

    Handsets that are in use count for the days they have been. Days are at most as many as
    the history is long, so a brand's curve is small whatever the number of its handsets.
    """
    per_day = handsets.groupBy("term_brand", "used_days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("replaced").alias("replaced"))
    by_day = Window.partitionBy("term_brand").orderBy("used_days")
    at_least = F.sum("ended").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staying = per_day.select("term_brand", "used_days", (1 - F.col("replaced") / at_least).alias("_stay"))
    return staying.select("term_brand", F.col("used_days").alias("from_day"), F.lead("used_days").over(by_day).alias("to_day"),
                          F.product("_stay").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("kept"))


def renewal_chances(handsets: DataFrame, days: int) -> DataFrame:
    """(change_id, user_id, term_brand, used_days, p_renew) of the handsets in use."""
    last_day = F.coalesce(F.col("to_day") - 1, F.col("from_day") + days)
    each_day = survival(handsets).select("term_brand", F.explode(F.sequence("from_day", last_day)).alias("day"), "kept")
    now, later = each_day.alias("now"), each_day.alias("later")
    chances = now.join(later, F.col("now.term_brand").eqNullSafe(F.col("later.term_brand"))
                       & (F.col("now.day") + days == F.col("later.day"))).select(
        F.col("now.term_brand").alias("brand"), F.col("now.day").alias("day"), (1 - F.try_divide("later.kept", "now.kept")).alias("p_renew"))
    current = handsets.filter(~F.col("replaced"))
    return current.join(chances, F.col("term_brand").eqNullSafe(F.col("brand")) & (F.col("used_days") == F.col("day"))).select(
        "change_id", "user_id", "term_brand", "used_days", "p_renew")


def handset_renewal_job(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF, days: int = 90) -> DataFrame:
    """Chance that each handset in use is replaced within ``days``, to time offers."""
    return renewal_chances(used_handsets(read_table(spark, data_dir, "terminal_history"), defaults.run_timestamp(asof)), days)


# Reference SQL (DuckDB) for the default run (2026-07-08, 90 days): the curve by a running product of whole days.
HANDSET_RENEWAL_JOB_SQL = """
with h as (
  select *, coalesce(end_time < timestamptz '2026-07-08 00:00:00+00', false) as replaced
  from terminal_history
  where start_time < timestamptz '2026-07-08 00:00:00+00' and (end_time is null or end_time >= start_time)
),
used as (
  select change_id, user_id, term_brand, replaced, cast(floor((epoch_us(case when replaced then end_time
           else timestamptz '2026-07-08 00:00:00+00' end) - epoch_us(start_time)) / 86400000000) as integer) as used_days
  from h
),
days as (
  select b.term_brand, d.d, (select count(*) from used u where u.term_brand is not distinct from b.term_brand and u.used_days = d.d and u.replaced) as r,
         (select count(*) from used u where u.term_brand is not distinct from b.term_brand and u.used_days >= d.d) as n
  from (select distinct term_brand from used) b, (select unnest(range(0, 4000)) as d) d
),
curve as (
  select term_brand, d, product(case when n > 0 then 1 - r / n else 1 end)
           over (partition by term_brand order by d rows unbounded preceding) as s
  from days
)
select u.change_id, u.user_id, u.term_brand, u.used_days, 1 - l.s / c.s as p_renew
from used u join curve c on c.term_brand is not distinct from u.term_brand and c.d = u.used_days
join curve l on l.term_brand is not distinct from u.term_brand and l.d = u.used_days + 90
where not u.replaced"""
