"""Community bounding boxes from night-time positions.

Chain for one month (all lazy, one Spark plan):

1. positions of the last full month, parsed (``sources.positions``);
2. one position per distinct coordinate pair (smallest user_id, then xq_code);
3. long form ``(xq_code, axis, user_id, value)`` and its value-count table;
4. per (community, axis): median and median absolute deviation; central points
   are those no farther from the median than that deviation;
5. gates: share of central points beyond ``t1`` standard deviations must stay
   below ``t2``, and 1-D density clustering must find a cluster on both axes;
6. edges: 20th / 80th percentiles by midpoint interpolation of the central points
   without the group extremes, or by linear interpolation of all central points
   when trimming empties an axis;
7. size gate, fallback to the source box, reconciliation against the source box,
   the corrected set, and user counts inside each corrected box.

All per-group statistics run on value-count tables (``operators.order_stats``),
so a community's cost is its number of distinct coordinate values.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellsight import defaults
from cellsight.functions.period import previous_month
from cellsight.operators.cluster1d import cluster_extents, dbscan_labels
from cellsight.operators.isolation import isolation_filter
from cellsight.operators.order_stats import (SLICE, UPTO, central_mask, median_and_mad, quantiles, ranked,
                                            value_counts)
from cellsight.operators.ranking import global_row_number
from cellsight.operators.spatial import points_in_boxes
from cellsight.session import materialize
from cellsight.sources.boxes import EDGES, read_master, source_box_quarantine, source_box_validation
from cellsight.sources.positions import (classify_positions, last_month_positions, quarantined_positions,
                                         read_positions_month, valid_positions)
from cellsight.sources.tables import SCHEMAS, read_table
from cellsight.sources.writers import write_dated

G = ["xq_code", "axis"]


def dedup_positions(positions: DataFrame) -> DataFrame:
    """One row per distinct (latitude, longitude) over all communities.

    The kept row is the one with the smallest user_id, then the smallest xq_code;
    rows without a community are left out first. A hash aggregate with partial
    combining, so a crowded spot costs one row per task before the shuffle.
    """
    firsts = (positions.filter(F.col("xq_code").isNotNull())
              .groupBy("latitude", "longitude")
              .agg(F.min(F.struct("user_id", "xq_code")).alias("_first")))
    return firsts.select("_first.user_id", "_first.xq_code", "latitude", "longitude")


def to_axes(dedup: DataFrame) -> DataFrame:
    """Long form: one row per position and axis ('lat' latitude, 'lon' longitude)."""
    return dedup.select("xq_code", "user_id", F.expr(
        "stack(2, 'lat', latitude, 'lon', longitude) as (axis, value)"))


@dataclass
class BoxEstimation:
    """Lazily built frames of one month's box estimation."""

    positions: DataFrame
    t1: float = defaults.T1
    t2: float = defaults.T2
    eps: float = defaults.EPS
    min_pts: int = defaults.MIN_PTS

    @cached_property
    def dedup(self) -> DataFrame:
        return dedup_positions(self.positions)

    @cached_property
    def axes(self) -> DataFrame:
        return to_axes(self.dedup)

    @cached_property
    def counts(self) -> DataFrame:
        """Value-count table, ranked and pinned: every statistic below reads it, not the positions."""
        return ranked(value_counts(self.axes, G), G)

    @cached_property
    def spread(self) -> DataFrame:
        """(xq_code, axis, median, mad, n), pinned like all totals per group that are joined to the value counts."""
        return materialize(median_and_mad(self.counts, G))

    @cached_property
    def central_counts(self) -> DataFrame:
        s = self.spread.select(*G, F.col("median").alias("_m"), F.col("mad").alias("_d"))
        return materialize(self.counts.join(s, G)
                           .filter(central_mask(F.col("value"), F.col("_m"), F.col("_d")))
                           .select(*G, "value", "cnt", SLICE, UPTO))

    @cached_property
    def central_totals(self) -> DataFrame:
        """(xq_code, axis, n, _mean, _lo, _hi) of the central points."""
        return materialize(self.central_counts.groupBy(*G).agg(
            F.sum("cnt").alias("n"),
            (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("_mean"),
            F.min("value").alias("_lo"), F.max("value").alias("_hi")))

    @cached_property
    def central_quantiles(self) -> DataFrame:
        """(xq_code, axis, median, p20, p80) of the central points."""
        return materialize(quantiles(self.central_counts, G, {
            "median": (0.5, "midpoint"), "p20": (0.2, "linear"), "p80": (0.8, "linear")}))

    @cached_property
    def central_rows(self) -> DataFrame:
        s = self.spread.select(*G, F.col("median").alias("_m"), F.col("mad").alias("_d"))
        return (self.axes.join(s, G)
                .filter(central_mask(F.col("value"), F.col("_m"), F.col("_d")))
                .select("xq_code", "axis", "user_id", "value"))

    @cached_property
    def outliers(self) -> DataFrame:
        """(xq_code, axis, n, outliers, ratio) over central points."""
        cc = self.central_counts
        sq = (cc.join(self.central_totals.select(*G, "n", "_mean"), G)
              .groupBy(*G).agg(F.first("n").alias("n"),
                               F.sum(F.col("cnt") * (F.col("value") - F.col("_mean")) ** 2).alias("_ss")))
        med = self.central_quantiles.select(*G, F.col("median").alias("_m"))
        stats = materialize(sq.join(med, G).select(*G, "n", "_m", F.sqrt(F.col("_ss") / F.col("n")).alias("_s")))
        far = F.when((F.col("_s") > 0)
                     & (F.abs(F.col("value") - F.col("_m")) / F.col("_s") > self.t1), F.col("cnt"))
        counted = (cc.join(stats, G).groupBy(*G)
                   .agg(F.first("n").alias("n"), F.coalesce(F.sum(far), F.lit(0)).alias("outliers")))
        return counted.select(*G, "n", F.col("outliers").cast("long"),
                              (F.col("outliers") / F.col("n")).alias("ratio"))

    @cached_property
    def dbscan(self) -> DataFrame:
        return dbscan_labels(self.central_counts, G, self.eps, self.min_pts)

    @cached_property
    def dbscan_rows(self) -> DataFrame:
        labels = self.dbscan.select(*G, "value", "is_core", "cluster")
        return self.central_rows.join(labels, G + ["value"]).select(
            "xq_code", "axis", "user_id", "value", "is_core", "cluster")

    @cached_property
    def extents(self) -> DataFrame:
        return cluster_extents(self.dbscan, G)

    @cached_property
    def trimmed_counts(self) -> DataFrame:
        bounds = self.central_totals.select(*G, "_lo", "_hi")
        return (self.central_counts.join(bounds, G)
                .filter((F.col("value") > F.col("_lo")) & (F.col("value") < F.col("_hi")))
                .select(*G, "value", "cnt", SLICE, UPTO))

    @cached_property
    def trimmed_rows(self) -> DataFrame:
        kept = self.trimmed_counts.select(*G, "value")
        return (self.central_rows.join(kept, G + ["value"], "left_semi")
                .select("xq_code", "axis", "user_id", "value"))

    @cached_property
    def pct_linear(self) -> DataFrame:
        return self.central_quantiles.select(*G, "p20", "p80")

    @cached_property
    def pct_midpoint(self) -> DataFrame:
        return quantiles(self.trimmed_counts, G, {"p20": (0.2, "midpoint"), "p80": (0.8, "midpoint")})

    @cached_property
    def boxes(self) -> DataFrame:
        """(xq_code, status, four edges): 'model' or 'skipped'."""
        communities = self.counts.select("xq_code").distinct()
        per_axis = (self.outliers.select(*G, "ratio")
                    .join(self.extents.groupBy(*G).agg(F.count(F.lit(1)).alias("_clusters")), G, "left")
                    .join(self.pct_midpoint.select(*G, F.col("p20").alias("_m20"), F.col("p80").alias("_m80")), G, "left")
                    .join(self.pct_linear.select(*G, F.col("p20").alias("_l20"), F.col("p80").alias("_l80")), G, "left"))

        def on(axis: str, col):
            return F.max(F.when(F.col("axis") == axis, col))

        ok = (F.col("ratio") < self.t2) & (F.coalesce(F.col("_clusters"), F.lit(0)) >= 1)
        wide = per_axis.groupBy("xq_code").agg(
            on("lat", ok.cast("int")).alias("_lat_ok"), on("lon", ok.cast("int")).alias("_lon_ok"),
            on("lat", F.col("_m20")).alias("_lat_m20"), on("lat", F.col("_m80")).alias("_lat_m80"),
            on("lon", F.col("_m20")).alias("_lon_m20"), on("lon", F.col("_m80")).alias("_lon_m80"),
            on("lat", F.col("_l20")).alias("_lat_l20"), on("lat", F.col("_l80")).alias("_lat_l80"),
            on("lon", F.col("_l20")).alias("_lon_l20"), on("lon", F.col("_l80")).alias("_lon_l80"))
        model = (F.col("_lat_ok") == 1) & (F.col("_lon_ok") == 1)
        trimmed_both = F.col("_lat_m20").isNotNull() & F.col("_lon_m20").isNotNull()

        def edge(mid: str, lin: str):
            return F.when(model, F.when(trimmed_both, F.col(mid)).otherwise(F.col(lin)))

        return materialize(communities.join(wide, "xq_code", "left").select(
            "xq_code",
            F.when(F.coalesce(model, F.lit(False)), "model").otherwise("skipped").alias("status"),
            edge("_lon_m80", "_lon_l80").alias("east_longitude"),
            edge("_lon_m20", "_lon_l20").alias("west_longitude"),
            edge("_lat_m80", "_lat_l80").alias("north_latitude"),
            edge("_lat_m20", "_lat_l20").alias("south_latitude")))

    @cached_property
    def size_gate(self) -> DataFrame:
        return size_gate(self.boxes.filter(F.col("status") == "model"))


def size_gate(model_boxes: DataFrame) -> DataFrame:
    """(xq_code, width, height, accepted): reject boxes too large, too thin or too small."""
    w = F.col("east_longitude") - F.col("west_longitude")
    h = F.col("north_latitude") - F.col("south_latitude")
    rejected = (((w > 0.015) & (h > 0.015)) | (w > 0.018) | (h > 0.018)
                | (w < 0.0003) | (h < 0.0003) | ((w < 0.0005) & (h < 0.0005)))
    return model_boxes.select("xq_code", w.alias("width"), h.alias("height"),
                              (~rejected).alias("accepted"))


def fallback_boxes(boxes: DataFrame, gate: DataFrame, sources: DataFrame,
                   run_ts: dt.datetime) -> DataFrame:
    """Final box per community: accepted model box, else its source box, else nothing."""
    src = (sources.groupBy("xq_code")
           .agg(F.min(F.struct(*EDGES)).alias("_src"))
           .select("xq_code", *[F.col(f"_src.{e}").alias(f"_s_{e}") for e in EDGES]))
    joined = (boxes.join(gate.select("xq_code", "accepted"), "xq_code", "left")
              .join(src, "xq_code", "left"))
    has_src = F.col("_s_east_longitude").isNotNull()
    status = (F.when(F.col("status") == "skipped", "skipped")
              .when(F.col("accepted"), "model")
              .when(has_src, "source")
              .otherwise("no_source"))
    edges = [F.when(status == "model", F.col(e)).when(status == "source", F.col(f"_s_{e}")).alias(e)
             for e in EDGES]
    return joined.select("xq_code", status.alias("status"), *edges,
                         F.lit(run_ts).cast("timestamp").alias("insert_time"))


def reconcile_routes(model_boxes: DataFrame, sources: DataFrame) -> DataFrame:
    """Route each (model box, source box) pair to original, right or wrong.

    Source is box 1, model box 2; a = width, b = height. The rules are tested in
    order and the first match wins; ``and`` binds before ``or``.
    """
    m = model_boxes.select("xq_code", *[F.col(e).alias(f"{e}_2") for e in EDGES], "insert_time")
    s = sources.select("xq_code", *[F.col(e).alias(f"{e}_1") for e in EDGES])
    pairs = m.join(s, "xq_code")
    e1, w1, n1, s1 = (F.col(f"{e}_1") for e in EDGES)
    e2, w2, n2, s2 = (F.col(f"{e}_2") for e in EDGES)
    a1, b1, a2, b2 = e1 - w1, n1 - s1, e2 - w2, n2 - s2
    disjoint = (e2 < w1) | (w2 > e1) | (s2 > n1) | (n2 < s1)
    disjoint_route = (
        F.when((a2 == 0) | ((b2 == 0) & (a1 - a2 > 0.02)) | (b1 - b2 > 0.02), "original")
        .when((b2 == 0) & (a1 - a2 < 0.01) & (b1 - b2 < 0.01), "right")
        .when((a2 - a1 > 0.015) | ((b2 - b1 > 0.015) & (b1 != 0) & (a1 != 0)), "right")
        .when((b2 != 0) | ((a1 == 0) & (b1 == 0) & (a2 != 0)), "wrong")
        .otherwise("right"))
    overlap_route = (
        F.when((a2 != 0) & (b2 != 0) & (a1 - a2 > 0.02) & (b1 - b2 > 0.02), "wrong")
        .when((a2 == 0) | ((b2 == 0) & (a1 - a2 <= 0.01) & (b1 - b2 <= 0.01)), "right")
        .when((b2 == 0) & (a1 - a2 > 0.02) & (b1 - b2 > 0.02), "original")
        .when((a1 <= 0.0005) | ((b1 <= 0.0005) & (a2 > 0.003) & (b2 > 0.003)), "original")
        .when((a1 <= 0.0005) | (b2 == 0), "right")
        .otherwise("wrong"))
    return pairs.select("*", F.when(disjoint, disjoint_route).otherwise(overlap_route).alias("route"))


def corrected_from_routes(routed: DataFrame) -> DataFrame:
    """Model edges where the source was wrong, source edges where it was right."""
    use_model = F.col("route") == "wrong"
    return routed.filter(F.col("route").isin("wrong", "right")).select(
        "xq_code",
        *[F.when(use_model, F.col(f"{e}_2")).otherwise(F.col(f"{e}_1")).alias(e) for e in EDGES],
        "insert_time", "route")


def count_users_in_boxes(boxes: DataFrame, positions: DataFrame,
                         low: int = defaults.MIN_BOX_USERS, high: int = defaults.MAX_BOX_USERS) -> DataFrame:
    """(xq_code, usr_count, keep): distinct users strictly inside each box; zero kept."""
    pts = positions.select("user_id", "latitude", "longitude")
    pairs = points_in_boxes(pts, boxes.select("xq_code", *EDGES))
    counted = pairs.groupBy("xq_code").agg(F.countDistinct("user_id").alias("usr_count"))
    out = boxes.select("xq_code").join(counted, "xq_code", "left").select(
        "xq_code", F.coalesce(F.col("usr_count"), F.lit(0)).cast("long").alias("usr_count"))
    return out.select("*", F.col("usr_count").between(low, high).alias("keep"))


@dataclass
class MonthlyBoxRun:
    """Every intermediate frame of one monthly box run, built lazily."""

    spark: SparkSession
    data_dir: str
    asof: dt.date = defaults.DEFAULT_ASOF
    run_ts: dt.datetime | None = None
    t1: float = defaults.T1
    t2: float = defaults.T2
    eps: float = defaults.EPS
    min_pts: int = defaults.MIN_PTS
    classified_override: DataFrame | None = None
    master_override: DataFrame | None = None

    def __post_init__(self):
        if self.run_ts is None:
            self.run_ts = defaults.run_timestamp(self.asof)

    @cached_property
    def classified(self) -> DataFrame:
        if self.classified_override is not None:
            return self.classified_override
        raw = read_positions_month(self.spark, self.data_dir, previous_month(self.asof))
        return classify_positions(raw)

    @cached_property
    def positions(self) -> DataFrame:
        return valid_positions(self.classified)

    @cached_property
    def estimation(self) -> BoxEstimation:
        return BoxEstimation(self.positions, self.t1, self.t2, self.eps, self.min_pts)

    @cached_property
    def sources(self) -> DataFrame:
        return source_box_validation(self.spark, self.data_dir)

    @cached_property
    def master(self) -> DataFrame:
        if self.master_override is not None:
            return self.master_override
        return read_master(self.spark, self.data_dir)

    @cached_property
    def fallback(self) -> DataFrame:
        e = self.estimation
        return fallback_boxes(e.boxes, e.size_gate, self.sources, self.run_ts)

    @cached_property
    def routed(self) -> DataFrame:
        return reconcile_routes(self.fallback.filter(F.col("status") == "model"), self.sources)

    @cached_property
    def corrected(self) -> DataFrame:
        """Corrected boxes, pinned: at most one per community, read by the range join."""
        return materialize(corrected_from_routes(self.routed))

    @cached_property
    def user_counts(self) -> DataFrame:
        return count_users_in_boxes(self.corrected, self.positions)

    @cached_property
    def kept(self) -> DataFrame:
        keep = self.user_counts.filter("keep").select("xq_code")
        return self.corrected.join(keep, "xq_code", "left_semi")

    @cached_property
    def new_boxes(self) -> DataFrame:
        """Kept boxes whose community is not in the master yet, stamped with the run time."""
        return (self.kept.join(self.master.select("xq_code"), "xq_code", "left_anti")
                .select("xq_code", *EDGES, "insert_time"))


# ---------------------------------------------------------------------------
# Queries: each takes (spark, data_dir) and returns a DataFrame.
# ---------------------------------------------------------------------------

def _estimation(spark, data_dir, asof, t1=defaults.T1, t2=defaults.T2,
                eps=defaults.EPS, min_pts=defaults.MIN_PTS) -> BoxEstimation:
    return BoxEstimation(last_month_positions(spark, data_dir, asof), t1, t2, eps, min_pts)


def position_dedup(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """One position per distinct coordinate pair of the month (shared spots count once)."""
    return _estimation(spark, data_dir, asof).dedup


def users_per_community(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Number of de-duplicated night positions per community in the month."""
    return (_estimation(spark, data_dir, asof).dedup
            .groupBy("xq_code").agg(F.count(F.lit(1)).alias("user_count")))


def axis_stats(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Per community and axis: count, median, population std, min and max."""
    est = _estimation(spark, data_dir, asof)
    simple = est.axes.groupBy(*G).agg(F.count(F.lit(1)).alias("n"),
                                      F.stddev_pop("value").alias("std_pop"),
                                      F.min("value").alias("min"), F.max("value").alias("max"))
    med = quantiles(est.counts, G, {"median": (0.5, "midpoint")})
    return simple.join(med, G).select(*G, "n", "median", "std_pop", "min", "max")


def central_half(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Per community and axis, the points within one median absolute deviation of the median."""
    return _estimation(spark, data_dir, asof).central_rows


def isolation_forest_filter(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                            trees: int = 100, sample_size: int = 256,
                            seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Per community and axis, the de-duplicated points a 1-D isolation forest finds hardest to isolate.

    The half of each group with the shortest mean path length is dropped (ties at
    the median stay). This is the forest form of the central filter: unlike the
    median-absolute-deviation rule it can keep two separate dense clumps of one
    community, at the price of training ``trees`` small trees per group.
    """
    axes = _estimation(spark, data_dir, asof).axes
    return isolation_filter(axes, G, ["user_id"], trees=trees, sample_size=sample_size, seed=seed).select(
        "xq_code", "axis", "user_id", "value", "path")


def outlier_ratio(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                  t1: float = defaults.T1) -> DataFrame:
    """Share of central points farther than t1 standard deviations from their median."""
    return _estimation(spark, data_dir, asof, t1=t1).outliers


def dbscan1d_labels(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                    eps: float = defaults.EPS, min_pts: int = defaults.MIN_PTS) -> DataFrame:
    """Core flag and cluster number (-1 noise) of every central point."""
    return _estimation(spark, data_dir, asof, eps=eps, min_pts=min_pts).dbscan_rows


def dbscan1d_extent(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                    eps: float = defaults.EPS, min_pts: int = defaults.MIN_PTS) -> DataFrame:
    """Extent, members and cores of each density cluster."""
    return _estimation(spark, data_dir, asof, eps=eps, min_pts=min_pts).extents


def trim_extremes(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Central points strictly between their group's minimum and maximum."""
    return _estimation(spark, data_dir, asof).trimmed_rows


def pct_linear(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """20th / 80th percentiles of central points, linear interpolation."""
    return _estimation(spark, data_dir, asof).pct_linear


def pct_midpoint(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """20th / 80th percentiles of trimmed central points, midpoint interpolation."""
    return _estimation(spark, data_dir, asof).pct_midpoint


def pct_approx(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
               accuracy: int = 10000) -> DataFrame:
    """Approximate 20th / 80th percentiles of de-duplicated positions (mergeable sketch).

    ``percentile_approx`` aggregates partially on every task, so it needs neither
    a sort nor one task per community; rank error is at most n / accuracy.
    """
    est = _estimation(spark, data_dir, asof)
    pct = F.percentile_approx("value", [0.2, 0.8], accuracy)
    return (est.axes.groupBy(*G).agg(pct.alias("_p"))
            .select(*G, F.col("_p")[0].alias("p20"), F.col("_p")[1].alias("p80")))


def community_boxes(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                    t1: float = defaults.T1, t2: float = defaults.T2,
                    eps: float = defaults.EPS, min_pts: int = defaults.MIN_PTS) -> DataFrame:
    """Estimated box per community ('model'), or 'skipped' with null edges."""
    return _estimation(spark, data_dir, asof, t1, t2, eps, min_pts).boxes


def box_size_gate(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Width, height and acceptance of every estimated box."""
    return _estimation(spark, data_dir, asof).size_gate


def box_fallback(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Final box per community with status model / source / no_source / skipped."""
    return MonthlyBoxRun(spark, data_dir, asof, run_ts).fallback


def box_reconcile(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Route of each accepted model box against its source box."""
    return MonthlyBoxRun(spark, data_dir, asof).routed.select("xq_code", "route")


ROUTES = ["original", "right", "wrong"]


def route_counts_of(routed: DataFrame) -> DataFrame:
    """(route, communities, share): how many reconciled communities took each route; zero kept."""
    counted = routed.groupBy("route").agg(F.count(F.lit(1)).alias("_c"))
    routes = routed.sparkSession.createDataFrame([(r,) for r in ROUTES], "route string")
    total = F.sum("communities").over(Window.partitionBy())
    # The three-row route table keeps routes nobody took; the share window runs
    # over those three rows only.
    return (routes.join(counted, "route", "left")
            .select("route", F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("communities"))
            .select("route", "communities",
                    F.when(total > 0, F.col("communities") / total).otherwise(F.lit(0.0)).alias("share")))


def box_route_counts(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Number and share of reconciled communities per route (original, right, wrong) in the month.

    A rising share of ``wrong`` means the source boxes drift from where the
    residents actually are at night.
    """
    return route_counts_of(MonthlyBoxRun(spark, data_dir, asof).routed)


def corrected_boxes(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Corrected box set: model box where the source was wrong, source box where it was right."""
    return MonthlyBoxRun(spark, data_dir, asof).corrected


def box_user_counts(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Distinct users strictly inside each corrected box, and whether the count is plausible."""
    return MonthlyBoxRun(spark, data_dir, asof).user_counts


def new_boxes_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid source boxes whose community is not yet in the master list."""
    master = read_master(spark, data_dir).select("xq_code")
    return (source_box_validation(spark, data_dir).join(master, "xq_code", "left_anti")
            .select("xq_code", *EDGES))


def added_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many communities entered the master list in each month ('yyyy-M', UTC)."""
    master = read_master(spark, data_dir)
    return added_per_month_of(master)


def added_per_month_of(master: DataFrame) -> DataFrame:
    session_tz = master.sparkSession.conf.get("spark.sql.session.timeZone")
    first = master.groupBy("xq_code").agg(F.min("insert_time").alias("_t"))
    utc = F.to_utc_timestamp(F.col("_t"), session_tz)
    month = F.concat_ws("-", F.year(utc).cast("string"), F.month(utc).cast("string"))
    return first.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("added"))


def community_box_monthly_job(spark: SparkSession, data_dir: str,
                              asof: dt.date = defaults.DEFAULT_ASOF,
                              run_ts: dt.datetime | None = None) -> DataFrame:
    """New boxes of the monthly run: kept corrected boxes absent from the master."""
    return MonthlyBoxRun(spark, data_dir, asof, run_ts).new_boxes


def read_master_table(spark: SparkSession, master_dir: str, data_dir: str) -> DataFrame:
    """The master table below ``master_dir``, seeded once from the delivered master list.

    The master is a Parquet table partitioned by ``run_date``: the seed sits in
    ``run_date=seed`` and every monthly run appends its own partition.
    """
    schema = StructType([*SCHEMAS["master_boxes"], StructField("run_date", StringType())])
    try:
        return spark.read.schema(schema).parquet(master_dir)
    except AnalysisException:
        write_dated(read_master(spark, data_dir), master_dir, "seed")
        return spark.read.schema(schema).parquet(master_dir)


def run_community_box_monthly_job(spark: SparkSession, data_dir: str, out_dir: str,
                                  asof: dt.date = defaults.DEFAULT_ASOF, run_ts: dt.datetime | None = None,
                                  t1: float = defaults.T1, t2: float = defaults.T2,
                                  eps: float = defaults.EPS, min_pts: int = defaults.MIN_PTS,
                                  classified: DataFrame | None = None) -> DataFrame:
    """Run the monthly box job and write every output below ``out_dir``, dated by the run.

    Outputs: quarantined positions and source boxes, boxes with status (model / source / no_source
    / skipped), reconciliation pairs per route, the corrected set, the master
    append, the monthly file of added boxes and the count log line. The new
    boxes are found against the master *without* this run's own partition, and
    each output replaces only this run's partition, so rerunning the same run
    date after a stop - finished or not - leaves every table as one run would.
    ``classified`` replaces the month's classified positions when given (streaming).
    """
    stamp = asof.strftime("%Y%m%d")
    master_dir = os.path.join(out_dir, "master")
    master = read_master_table(spark, master_dir, data_dir)
    earlier = master.filter(F.col("run_date").cast("string") != stamp)
    run = MonthlyBoxRun(spark, data_dir, asof, run_ts, t1, t2, eps, min_pts,
                        classified_override=classified, master_override=earlier)
    # The boxes, their routes and the corrected set are written from the same final boxes, one row per community.
    run.fallback = materialize(run.fallback)
    write_dated(quarantined_positions(run.classified), os.path.join(out_dir, "quarantine"), stamp)
    write_dated(source_box_quarantine(spark, data_dir), os.path.join(out_dir, "source_box_quarantine"), stamp)
    write_dated(run.fallback, os.path.join(out_dir, "boxes"), stamp)
    write_dated(run.routed, os.path.join(out_dir, "routes"), stamp, ["route"])
    write_dated(run.corrected, os.path.join(out_dir, "corrected"), stamp)
    new = materialize(run.new_boxes)
    write_dated(new, master_dir, stamp)
    write_dated(new, os.path.join(out_dir, "added"), stamp)
    month = f"{run.run_ts.year}-{run.run_ts.month}"
    log = new.agg(F.count(F.lit(1)).alias("added")).select(F.lit(month).alias("month"), "added")
    write_dated(log, os.path.join(out_dir, "count_log"), stamp)
    return new


def quarter_batches(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Night positions split into ``batches`` consecutive batches of near-equal size.

    Rows are numbered 1..N in the order user_id, month_id, load_time, then the
    other columns (nulls first) by a distributed sort; row k goes to batch
    1 + floor(batches * (k - 1) / N), so the first batches hold one row more
    when N does not divide evenly.
    """
    raw = read_table(spark, data_dir, "night_positions")
    order = ["user_id", "month_id", "load_time", "xq_code", "pre_night_latitude", "pre_night_longitude"]
    numbered = global_row_number(raw, [F.col(c).asc_nulls_first() for c in order], "_k")
    total = numbered.select(F.count(F.lit(1))).scalar()
    batch = (F.floor(F.lit(batches) * (F.col("_k") - 1) / total) + 1).cast("int")
    return numbered.select(*raw.columns, batch.alias("batch"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default run (asof 2026-07-08, month 202606,
# run time 2026-07-08 00:00 UTC, t1 1.5, t2 0.2, eps 0.18, min_pts 35), written
# independently of the Spark plans: row_number de-duplication, quantile
# functions, and brute-force neighbour counts for the density clustering.
# ---------------------------------------------------------------------------

_NUMERIC_RE = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

MONTH_POSITIONS_SQL = rf"""
with pos as (
  select user_id, xq_code, month_id,
         cast(regexp_replace(pre_night_latitude, '^\s+|\s+$', '', 'g') as double) as latitude,
         cast(regexp_replace(pre_night_longitude, '^\s+|\s+$', '', 'g') as double) as longitude,
         load_time
  from night_positions
  where month_id = '202606'
    and regexp_full_match(coalesce(pre_night_latitude, ''), '{_NUMERIC_RE}')
    and regexp_full_match(coalesce(pre_night_longitude, ''), '{_NUMERIC_RE}')
)
"""

_DEDUP_CTES = MONTH_POSITIONS_SQL + """,
ranked as (
  select *, row_number() over (partition by latitude, longitude order by user_id, xq_code) as rn
  from pos where xq_code is not null
),
dedup as (select user_id, xq_code, latitude, longitude from ranked where rn = 1),
axes as (
  select xq_code, 'lat' as axis, user_id, latitude as value from dedup
  union all
  select xq_code, 'lon' as axis, user_id, longitude as value from dedup
),
spread as (
  select xq_code, axis, median(value) as m from axes group by 1, 2
),
mad as (
  select a.xq_code, a.axis, s.m, median(abs(a.value - s.m)) as d
  from axes a join spread s using (xq_code, axis) group by 1, 2, 3
),
central as (
  select a.xq_code, a.axis, a.user_id, a.value
  from axes a join mad s using (xq_code, axis)
  where abs(a.value - s.m) <= s.d
)
"""

_CLUSTER_CTES = _DEDUP_CTES + """,
cored as (
  select c.*, (select count(*) from central b
               where b.xq_code = c.xq_code and b.axis = c.axis
                 and abs(b.value - c.value) <= 0.18) >= 35 as is_core
  from central c
),
core_values as (select distinct xq_code, axis, value from cored where is_core),
core_starts as (
  select *, case when value - lag(value) over (partition by xq_code, axis order by value) <= 0.18
                 then 0 else 1 end as st
  from core_values
),
core_clusters as (
  select xq_code, axis, value,
         cast(sum(st) over (partition by xq_code, axis order by value
                            rows between unbounded preceding and current row) - 1 as integer) as cl
  from core_starts
),
labelled as (
  select c.xq_code, c.axis, c.user_id, c.value, c.is_core,
         cast(coalesce(
           (select k.cl from core_clusters k where k.xq_code = c.xq_code and k.axis = c.axis
              and k.value <= c.value and c.value - k.value <= 0.18 order by k.value desc limit 1),
           (select k.cl from core_clusters k where k.xq_code = c.xq_code and k.axis = c.axis
              and k.value >= c.value and k.value - c.value <= 0.18 order by k.value limit 1),
           -1) as integer) as cluster
  from cored c
),
trimmed as (
  select * from (
    select *, min(value) over (partition by xq_code, axis) as lo,
              max(value) over (partition by xq_code, axis) as hi
    from central) where value > lo and value < hi
),
lin as (
  select xq_code, axis, quantile_cont(value, 0.2) as p20, quantile_cont(value, 0.8) as p80
  from central group by 1, 2
),
mid as (
  select xq_code, axis,
         (l[cast(floor((n - 1) * 0.2) as bigint) + 1] + l[cast(ceil((n - 1) * 0.2) as bigint) + 1]) / 2 as p20,
         (l[cast(floor((n - 1) * 0.8) as bigint) + 1] + l[cast(ceil((n - 1) * 0.8) as bigint) + 1]) / 2 as p80
  from (select xq_code, axis, list_sort(list(value)) as l, count(*) as n from trimmed group by 1, 2)
),
ratio as (
  select c.xq_code, c.axis, count(*) as n,
         count(*) filter (where st.s > 0 and abs(c.value - st.m) / st.s > 1.5) as outliers
  from central c join (select xq_code, axis, median(value) as m, stddev_pop(value) as s
                       from central group by 1, 2) st using (xq_code, axis)
  group by 1, 2
),
gate as (
  select r.xq_code, r.axis,
         r.outliers / r.n < 0.2
         and exists (select 1 from labelled l where l.xq_code = r.xq_code and l.axis = r.axis
                     and l.cluster >= 0) as ok
  from ratio r
),
est as (
  select d.xq_code,
         coalesce(bool_and(g.ok) filter (where g.axis = 'lat'), false)
           and coalesce(bool_and(g.ok) filter (where g.axis = 'lon'), false) as is_model,
         count(m.p20) filter (where m.axis = 'lat') > 0 and count(m.p20) filter (where m.axis = 'lon') > 0 as trimmed_both
  from (select distinct xq_code from dedup) d
  left join gate g on g.xq_code = d.xq_code
  left join mid m on m.xq_code = g.xq_code and m.axis = g.axis
  group by d.xq_code
),
boxes as (
  select e.xq_code, case when e.is_model then 'model' else 'skipped' end as status,
         case when e.is_model then (select case when e.trimmed_both then m.p80 else l.p80 end
              from lin l left join mid m using (xq_code, axis)
              where l.xq_code = e.xq_code and l.axis = 'lon') end as east_longitude,
         case when e.is_model then (select case when e.trimmed_both then m.p20 else l.p20 end
              from lin l left join mid m using (xq_code, axis)
              where l.xq_code = e.xq_code and l.axis = 'lon') end as west_longitude,
         case when e.is_model then (select case when e.trimmed_both then m.p80 else l.p80 end
              from lin l left join mid m using (xq_code, axis)
              where l.xq_code = e.xq_code and l.axis = 'lat') end as north_latitude,
         case when e.is_model then (select case when e.trimmed_both then m.p20 else l.p20 end
              from lin l left join mid m using (xq_code, axis)
              where l.xq_code = e.xq_code and l.axis = 'lat') end as south_latitude
  from est e
)
"""

_FINITE = " and ".join(f"{e} is not null and isfinite({e})" for e in EDGES)

_RECONCILE_CTES = _CLUSTER_CTES + f""",
gated as (
  select xq_code, east_longitude - west_longitude as width, north_latitude - south_latitude as height
  from boxes where status = 'model'
),
accepted as (
  select xq_code, not ((width > 0.015 and height > 0.015) or width > 0.018 or height > 0.018
                       or width < 0.0003 or height < 0.0003 or (width < 0.0005 and height < 0.0005)) as ok
  from gated
),
src as (select * from source_boxes where {_FINITE}),
fallback as (
  select b.xq_code,
         case when b.status = 'skipped' then 'skipped' when a.ok then 'model'
              when s.xq_code is not null then 'source' else 'no_source' end as status,
         case when b.status = 'model' and a.ok then b.east_longitude
              when b.status = 'model' then s.east_longitude end as east_longitude,
         case when b.status = 'model' and a.ok then b.west_longitude
              when b.status = 'model' then s.west_longitude end as west_longitude,
         case when b.status = 'model' and a.ok then b.north_latitude
              when b.status = 'model' then s.north_latitude end as north_latitude,
         case when b.status = 'model' and a.ok then b.south_latitude
              when b.status = 'model' then s.south_latitude end as south_latitude,
         timestamptz '2026-07-08 00:00:00+00' as insert_time
  from boxes b left join accepted a using (xq_code)
  left join (select * from (select *, row_number() over (partition by xq_code order by east_longitude,
                 west_longitude, north_latitude, south_latitude) as rn from src) where rn = 1) s
    using (xq_code)
),
pairs as (
  select m.xq_code, m.insert_time,
         s.east_longitude as e1, s.west_longitude as w1, s.north_latitude as n1, s.south_latitude as s1,
         m.east_longitude as e2, m.west_longitude as w2, m.north_latitude as n2, m.south_latitude as s2
  from fallback m join src s using (xq_code) where m.status = 'model'
),
routed as (
  select *, case
    when e2 < w1 or w2 > e1 or s2 > n1 or n2 < s1 then case
      when (e2 - w2) = 0 or ((n2 - s2) = 0 and (e1 - w1) - (e2 - w2) > 0.02) or (n1 - s1) - (n2 - s2) > 0.02 then 'original'
      when (n2 - s2) = 0 and (e1 - w1) - (e2 - w2) < 0.01 and (n1 - s1) - (n2 - s2) < 0.01 then 'right'
      when (e2 - w2) - (e1 - w1) > 0.015 or ((n2 - s2) - (n1 - s1) > 0.015 and (n1 - s1) <> 0 and (e1 - w1) <> 0) then 'right'
      when (n2 - s2) <> 0 or ((e1 - w1) = 0 and (n1 - s1) = 0 and (e2 - w2) <> 0) then 'wrong'
      else 'right' end
    else case
      when (e2 - w2) <> 0 and (n2 - s2) <> 0 and (e1 - w1) - (e2 - w2) > 0.02 and (n1 - s1) - (n2 - s2) > 0.02 then 'wrong'
      when (e2 - w2) = 0 or ((n2 - s2) = 0 and (e1 - w1) - (e2 - w2) <= 0.01 and (n1 - s1) - (n2 - s2) <= 0.01) then 'right'
      when (n2 - s2) = 0 and (e1 - w1) - (e2 - w2) > 0.02 and (n1 - s1) - (n2 - s2) > 0.02 then 'original'
      when (e1 - w1) <= 0.0005 or ((n1 - s1) <= 0.0005 and (e2 - w2) > 0.003 and (n2 - s2) > 0.003) then 'original'
      when (e1 - w1) <= 0.0005 or (n2 - s2) = 0 then 'right'
      else 'wrong' end
    end as route
  from pairs
),
corrected as (
  select xq_code,
         case when route = 'wrong' then e2 else e1 end as east_longitude,
         case when route = 'wrong' then w2 else w1 end as west_longitude,
         case when route = 'wrong' then n2 else n1 end as north_latitude,
         case when route = 'wrong' then s2 else s1 end as south_latitude,
         insert_time, route
  from routed where route in ('wrong', 'right')
),
user_counts as (
  select c.xq_code, count(distinct p.user_id) as usr_count
  from corrected c left join pos p
    on c.west_longitude < p.longitude and p.longitude < c.east_longitude
   and c.south_latitude < p.latitude and p.latitude < c.north_latitude
  group by c.xq_code
)
"""

POSITION_DEDUP_SQL = _DEDUP_CTES + "select * from dedup"
USERS_PER_COMMUNITY_SQL = _DEDUP_CTES + "select xq_code, count(*) as user_count from dedup group by 1"
AXIS_STATS_SQL = _DEDUP_CTES + """
select xq_code, axis, count(*) as n, median(value) as median, stddev_pop(value) as std_pop,
       min(value) as min, max(value) as max
from axes group by 1, 2"""
CENTRAL_HALF_SQL = _DEDUP_CTES + "select xq_code, axis, user_id, value from central"
OUTLIER_RATIO_SQL = _CLUSTER_CTES + "select xq_code, axis, n, outliers, outliers / n as ratio from ratio"
DBSCAN1D_LABELS_SQL = _CLUSTER_CTES + "select xq_code, axis, user_id, value, is_core, cluster from labelled"
DBSCAN1D_EXTENT_SQL = _CLUSTER_CTES + """
select xq_code, axis, cluster, min(value) as min_value, max(value) as max_value,
       count(*) as members, count(*) filter (where is_core) as cores
from labelled where cluster >= 0 group by 1, 2, 3"""
TRIM_EXTREMES_SQL = _CLUSTER_CTES + "select xq_code, axis, user_id, value from trimmed"
PCT_LINEAR_SQL = _CLUSTER_CTES + "select * from lin"
PCT_MIDPOINT_SQL = _CLUSTER_CTES + "select * from mid"
COMMUNITY_BOXES_SQL = _CLUSTER_CTES + "select * from boxes"
BOX_SIZE_GATE_SQL = _RECONCILE_CTES + "select g.xq_code, g.width, g.height, a.ok as accepted from gated g join accepted a using (xq_code)"
BOX_FALLBACK_SQL = _RECONCILE_CTES + "select * from fallback"
BOX_RECONCILE_SQL = _RECONCILE_CTES + "select xq_code, route from routed"
CORRECTED_BOXES_SQL = _RECONCILE_CTES + "select * from corrected"
BOX_USER_COUNTS_SQL = _RECONCILE_CTES + """
select xq_code, usr_count, usr_count between 2 and 3500 as keep from user_counts"""
COMMUNITY_BOX_MONTHLY_JOB_SQL = _RECONCILE_CTES + """
select c.xq_code, c.east_longitude, c.west_longitude, c.north_latitude, c.south_latitude, c.insert_time
from corrected c join user_counts u using (xq_code)
where u.usr_count between 2 and 3500
  and c.xq_code not in (select xq_code from master_boxes)"""
NEW_BOXES_ANTI_SQL = f"""
select xq_code, east_longitude, west_longitude, north_latitude, south_latitude
from source_boxes where {_FINITE}
  and xq_code not in (select xq_code from master_boxes)"""
ADDED_PER_MONTH_SQL = """
select strftime(t, '%Y') || '-' || cast(month(t) as varchar) as month, count(*) as added
from (select xq_code, min(insert_time at time zone 'UTC') as t from master_boxes group by 1)
group by 1"""
QUARTER_BATCHES_SQL = """
select user_id, xq_code, month_id, pre_night_latitude, pre_night_longitude, load_time,
       cast(1 + floor(4 * (row_number() over (order by user_id nulls first, month_id nulls first,
            load_time nulls first, xq_code nulls first, pre_night_latitude nulls first,
            pre_night_longitude nulls first) - 1) / count(*) over ()) as integer) as batch
from night_positions"""

BOX_ROUTE_COUNTS_SQL = f"""
with reconciled as ({BOX_RECONCILE_SQL}),
routes as (select * from (values ('original'), ('right'), ('wrong')) t(route)),
counted as (select r.route, count(x.route) as communities
            from routes r left join reconciled x on x.route = r.route group by r.route)
select route, communities,
       case when sum(communities) over () > 0 then communities / sum(communities) over () else 0.0 end as share
from counted"""
