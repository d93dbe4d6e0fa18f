"""One-dimensional density clustering (DBSCAN on a line) per group.

Works on a value-count table ``(keys..., value, cnt)``:

* a value is *core* when the rows within ``eps`` of it (itself and equal values
  included) number at least ``min_pts``;
* sorted core values whose gaps are at most ``eps`` form one cluster; clusters
  are numbered 0, 1, ... by ascending value;
* a non-core value within ``eps`` of a core joins that core's cluster, the
  lower-valued one when cores of two clusters are in reach; others are noise (-1).

A group is worked on in slices of its sorted values (see ``order_stats``), so its size does not
matter to a task. What a slice needs to know of the others is one small row: how many rows and
cluster starts lie below it, and the nearest cores on either side.

A group no wider than ``eps`` needs none of this: all its rows lie within reach of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.operators.order_stats import SLICE, join_keys, slice_offsets, sliced, within_slice
from cellsight.session import materialize


def rows_within(vc: DataFrame, keys: Sequence[str], eps: float, value: str = "value") -> DataFrame:
    """``(keys..., value, within)``: rows of the group no farther than ``eps`` from each value.

    Every value sends out two marks, at ``value - eps`` and ``value + eps``. Sorted in between
    the values, they see how many rows lie below them; the difference lies within.
    """
    keys = list(keys)
    # a mark below sorts before equal values, one above after them
    marks = F.array(F.struct((F.col(value) - eps).alias("_at"), F.lit(-1).alias("_kind"), F.lit(0).cast("long").alias("cnt")),
                    F.struct(F.col(value).alias("_at"), F.lit(0).alias("_kind"), F.col("cnt").alias("cnt")),
                    F.struct((F.col(value) + eps).alias("_at"), F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("cnt")))
    line = sliced(vc.select(*keys, value, F.inline(marks)), keys, "_at", "_kind")
    below = F.col("_before") + F.sum("cnt").over(within_slice(keys, "_at", "_kind"))
    counted = join_keys(line, slice_offsets(line, keys), [*keys, SLICE]).select(*keys, value, "_kind", (below * F.col("_kind")).alias("_share"))
    return counted.groupBy(*keys, value).agg(F.sum("_share").alias("within"))


def dbscan_labels(vc: DataFrame, keys: Sequence[str], eps: float, min_pts: int,
                  value: str = "value") -> DataFrame:
    """``(keys..., value, cnt, is_core, cluster)`` for every distinct value."""
    keys = list(keys)
    low, high = F.min(value), F.max(value)
    in_reach = (high - low <= eps) & (high - eps <= low) & (low + eps >= high) & (F.count(value) == F.count(F.lit(1)))
    groups = materialize(vc.groupBy(*keys).agg(F.coalesce(in_reach, F.lit(False)).alias("_narrow"), F.sum("cnt").alias("_n")))
    rows = join_keys(vc, groups, keys)
    is_core = F.col("_n") >= min_pts
    narrow = rows.filter("_narrow").select(*keys, value, "cnt", is_core.alias("is_core"), F.when(is_core, 0).otherwise(-1).alias("cluster"))
    wide = materialize(rows.filter("not _narrow").select(*vc.columns))
    return narrow.unionByName(_labels_by_distance(wide, keys, eps, min_pts, value))


def _labels_by_distance(vc: DataFrame, keys: list[str], eps: float, min_pts: int, value: str) -> DataFrame:
    rows = vc if SLICE in vc.columns else sliced(vc, keys, value)
    core = F.when(F.col("is_core"), F.col(value))
    cored = join_keys(rows, rows_within(rows, keys, eps, value).select(*keys, value, (F.col("within") >= min_pts).alias("is_core")),
                      [*keys, value])

    ordered = Window.partitionBy(*keys).orderBy(SLICE)
    nearest = cored.groupBy(*keys, SLICE).agg(F.min(core).alias("_low"), F.max(core).alias("_high")).select(
        *keys, SLICE, F.last("_high", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_core_before"),
        F.first("_low", ignorenulls=True).over(ordered.rowsBetween(1, Window.unboundedFollowing)).alias("_core_after"))
    own = Window.partitionBy(*keys, SLICE).orderBy(value)
    below = F.coalesce(F.last(core, ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.col("_core_before"))
    above = F.coalesce(F.first(core, ignorenulls=True).over(own.rowsBetween(1, Window.unboundedFollowing)), F.col("_core_after"))
    located = join_keys(cored, nearest, [*keys, SLICE]).select(*keys, SLICE, value, "cnt", "is_core", below.alias("_below"), above.alias("_above"))
    near_below = F.coalesce(F.col(value) - F.col("_below") <= eps, F.lit(False))
    started = located.withColumn("_start", (F.col("is_core") & ~near_below).cast("int"))

    # starts up to here, this row included: the cluster of the nearest core below is the last of
    # them. A core above that is in reach while none below is must start the next one.
    starts = F.col("_before") + F.sum("_start").over(within_slice(keys, value))
    cluster = (F.when(F.col("is_core") | near_below, starts - 1)
               .when(F.col("_above") - F.col(value) <= eps, starts).otherwise(-1))
    return join_keys(started, slice_offsets(started, keys, "_start"), [*keys, SLICE]).select(
        *keys, value, "cnt", "is_core", cluster.cast("int").alias("cluster"))


def cluster_extents(labels: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per cluster (>= 0): min and max member value, member and core row counts."""
    return (labels.filter(F.col("cluster") >= 0)
            .groupBy(*keys, "cluster")
            .agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"),
                 F.sum("cnt").alias("members"),
                 F.sum(F.when(F.col("is_core"), F.col("cnt")).otherwise(0)).alias("cores")))
