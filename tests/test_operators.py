"""Operators on small rows built here, including odd rows, against their definitions."""

import datetime as dt
import math
import random

import numpy as np

import pytest
from pyspark.sql import functions as F

from cellsight.functions.numeric import parse_numeric_text
from cellsight.functions.period import first_day_after, previous_month, snapshot_day, two_previous_months
from cellsight.operators.binning import bin_by_class
from cellsight.operators.cluster1d import cluster_extents, dbscan_labels
from cellsight.operators.isolation import expected_depth, isolation_filter, isolation_path_lengths, tree_steps
from cellsight.operators.order_stats import SLICE, median_and_mad, quantiles, sliced, value_counts
from cellsight.operators.spatial import points_in_boxes
from cellsight.plans.boxes import count_users_in_boxes, reconcile_routes, size_gate


def test_periods():
    assert previous_month(dt.date(2020, 1, 8)) == "201912"
    assert previous_month(dt.date(2020, 3, 8)) == "202002"
    assert two_previous_months(dt.date(2020, 1, 8)) == ("201912", "201911")
    assert two_previous_months(dt.date(2020, 2, 8)) == ("202001", "201912")
    assert snapshot_day(dt.date(2020, 1, 31)) == dt.date(2019, 12, 28)
    assert snapshot_day(dt.date(2020, 8, 1)) == dt.date(2020, 7, 28)
    assert first_day_after("201912") == dt.date(2020, 1, 1)


def test_numeric_text(spark):
    texts = ["1", " 1 ", "1e5", "+.5", "2.", "0", "1_000", "1.0d", "nan", "NaN", "inf", "", "x", "-",
             "32,852616", "\\N", None, "0x1p3", "--1", "1e"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_numeric_text(F.col("t")).alias("v")).collect()}
    assert got["1"] == 1.0 and got[" 1 "] == 1.0 and got["1e5"] == 1e5
    assert got["+.5"] == 0.5 and got["2."] == 2.0 and got["0"] == 0.0
    for bad in texts[6:]:
        assert got[bad] is None, bad


def test_equal_width_bins(spark):
    rows = [(1, 0.0), (1, 2.0), (1, 2.1), (1, 10.0), (0, 5.0), (0, 5.0), (0, None)]
    df = spark.createDataFrame(rows, "c int, x double")
    got = bin_by_class(df, "x", "c", "b").collect()
    assert sorted((r["c"], r["x"], r["b"]) for r in got if r["x"] is not None) == \
        [(0, 5.0, 2), (0, 5.0, 2), (1, 0.0, 0), (1, 2.0, 0), (1, 2.1, 1), (1, 10.0, 4)]
    assert [r["b"] for r in got if r["x"] is None] == [None]


def _vc(spark, values, group="g"):
    df = spark.createDataFrame([(group, float(v)) for v in values], "g string, value double")
    return value_counts(df, ["g"])


def test_quantiles_fixture(spark):
    vc = _vc(spark, [3, 0, 4, 1, 2])
    row = quantiles(vc, ["g"], {"lin": (0.8, "linear"), "mid": (0.8, "midpoint"),
                                "med": (0.5, "midpoint")}).first()
    assert row["lin"] == pytest.approx(3.2) and row["mid"] == 3.5 and row["med"] == 2.0
    even = quantiles(_vc(spark, [1, 2, 3, 10]), ["g"], {"med": (0.5, "midpoint")}).first()
    assert even["med"] == 2.5


def test_quantiles_match_numpy_on_repeated_values(spark):
    import numpy as np
    rng = random.Random(3)
    values = [rng.choice([0.5, 1.25, 2.0, 7.0, 7.0, 9.5]) for _ in range(57)]
    row = quantiles(_vc(spark, values), ["g"], {"a": (0.2, "linear"), "b": (0.8, "midpoint")}).first()
    assert row["a"] == pytest.approx(np.percentile(values, 20, method="linear"))
    assert row["b"] == pytest.approx(np.percentile(values, 80, method="midpoint"))


def test_median_and_mad(spark):
    row = median_and_mad(_vc(spark, [1, 2, 3, 4, 100]), ["g"]).first()
    assert row["median"] == 3.0 and row["mad"] == 1.0 and row["n"] == 5


def _brute_dbscan(values, eps, min_pts):
    values = sorted(values)
    core = [sum(1 for y in values if abs(y - x) <= eps) >= min_pts for x in values]
    core_vals = sorted({v for v, c in zip(values, core) if c})
    cluster_of, cid, prev = {}, -1, None
    for v in core_vals:
        if prev is None or v - prev > eps:
            cid += 1
        cluster_of[v], prev = cid, v
    out = []
    for v, c in zip(values, core):
        if c:
            out.append((v, True, cluster_of[v]))
            continue
        below = [k for k in core_vals if k <= v and v - k <= eps]
        above = [k for k in core_vals if k >= v and k - v <= eps]
        lab = cluster_of[max(below)] if below else (cluster_of[min(above)] if above else -1)
        out.append((v, False, lab))
    return sorted(out)


def _labels(spark, values, eps, min_pts):
    labels = dbscan_labels(_vc(spark, values), ["g"], eps, min_pts)
    rows = []
    for r in labels.collect():
        rows += [(r["value"], r["is_core"], r["cluster"])] * r["cnt"]
    return sorted(rows)


def test_dbscan_fixture(spark):
    got = _labels(spark, [0, 1, 2, 10, 3], 1.0, 3)
    assert got == [(0.0, False, 0), (1.0, True, 0), (2.0, True, 0), (3.0, False, 0), (10.0, False, -1)]


def test_dbscan_matches_brute_force(spark):
    rng = random.Random(11)
    for trial in range(3):
        values = [rng.randint(0, 400) for _ in range(150)] + [1000, 1000, 1000, 1003]
        assert _labels(spark, values, 4.0, 4) == _brute_dbscan([float(v) for v in values], 4.0, 4), trial


def test_dbscan_of_a_group_spread_over_partitions(spark):
    gen = random.Random(12)
    values = [round(64 * gen.gauss(c, 3)) / 64 for c in (0, 0, 0, 40, 44, 90) for _ in range(300)] + [200.0, 201.0]
    small = [("s", 1.0)] * 5 + [(None, 2.0)] * 4
    df = spark.createDataFrame([("hot", v) for v in values] + small, "g string, value double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = sliced(value_counts(df, ["g"]), ["g"], "value")
        assert counts.filter("g = 'hot'").select(SLICE).distinct().count() > 3
        for eps, least in ((0.375, 12), (0.0625, 4), (500.0, 35)):
            found = dbscan_labels(counts, ["g"], eps, least).collect()
            got = sorted((r["value"], r["is_core"], r["cluster"]) for r in found if r["g"] == "hot" for _ in range(r["cnt"]))
            assert got == _brute_dbscan(values, eps, least)
            assert {(r["g"], r["is_core"]) for r in found if r["g"] != "hot"} == {("s", least <= 5), (None, least <= 4)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_dbscan_extent_counts(spark):
    ext = cluster_extents(dbscan_labels(_vc(spark, [0, 1, 2, 10, 3]), ["g"], 1.0, 3), ["g"]).collect()
    assert [(r["cluster"], r["min_value"], r["max_value"], r["members"], r["cores"]) for r in ext] == \
        [(0, 0.0, 3.0, 4, 2)]


def _box(name, w, e, s, n):
    return (name, float(e), float(w), float(n), float(s))


BOX_SCHEMA = "xq_code string, east_longitude double, west_longitude double, north_latitude double, " \
             "south_latitude double"


def test_size_gate_fixture(spark):
    sizes = [("a", 0.016, 0.016), ("b", 0.019, 0.01), ("c", 0.0002, 0.01), ("d", 0.0004, 0.0004),
             ("e", 0.01, 0.01)]
    df = spark.createDataFrame([_box(k, 100, 100 + w, 30, 30 + h) for k, w, h in sizes], BOX_SCHEMA)
    got = {r["xq_code"]: r["accepted"] for r in size_gate(df).collect()}
    assert got == {"a": False, "b": False, "c": False, "d": False, "e": True}


def _route(spark, source, model):
    src = spark.createDataFrame([_box("x", *source)], BOX_SCHEMA)
    mod = spark.createDataFrame([_box("x", *model)], BOX_SCHEMA).withColumn(
        "insert_time", F.lit(dt.datetime(2026, 7, 8)))
    return reconcile_routes(mod, src).first()["route"]


def test_reconcile_precedence_fixtures(spark):
    # disjoint, a2 = 0 alone sends the pair to 'original'
    assert _route(spark, (100.0, 100.01, 30.0, 30.01), (101.0, 101.0, 31.0, 31.01)) == "original"
    # overlapping, the literal '0 > 0' term never holds, so b2 != 0 decides 'wrong'
    assert _route(spark, (100.0, 100.01, 30.0, 30.0), (100.0, 100.002, 29.995, 30.005)) == "wrong"
    # overlapping, the model box is much smaller on both axes: 'wrong'
    assert _route(spark, (100.0, 100.05, 30.0, 30.05), (100.01, 100.02, 30.01, 30.02)) == "wrong"


def _brute_inside(points, boxes):
    pairs = set()
    for key, e, w, n, s in boxes:
        for user, lat, lon in points:
            if w < lon < e and s < lat < n:
                pairs.add((key, user))
    return pairs


def test_grid_join_equals_theta_join(spark):
    rng = random.Random(5)
    points = [(f"u{i % 60}", 30 + rng.random() * 0.3, 110 + rng.random() * 0.3) for i in range(600)]
    points += [("edge", 30.1, 110.1), ("far", 89.0, 179.0)]
    boxes = [_box(f"b{i}", 110 + x, 110 + x + rng.random() * 0.02, 30 + y, 30 + y + rng.random() * 0.02)
             for i, (x, y) in enumerate((rng.random() * 0.3, rng.random() * 0.3) for _ in range(25))]
    boxes += [_box("edgebox", 110.1, 110.2, 30.1, 30.2),       # a point on its corner is outside
              _box("big", 109.0, 111.5, 29.5, 31.0),            # coarse grid path
              _box("huge", 100.0, 180.0, 20.0, 90.0),           # covers the far point
              _box("inverted", 110.2, 110.1, 30.0, 30.2)]       # no extent, holds nobody
    pdf = spark.createDataFrame(points, "user_id string, latitude double, longitude double")
    bdf = spark.createDataFrame(boxes, BOX_SCHEMA)
    got = {(r["xq_code"], r["user_id"]) for r in points_in_boxes(pdf, bdf).collect()}
    assert got == _brute_inside(points, boxes)


def test_box_user_count_bounds(spark):
    boxes = spark.createDataFrame([_box(k, 100, 100.01, 30, 30.01) for k in ["one", "two"]]
                                  + [_box("many", 110, 110.01, 30, 30.01), _box("toomany", 120, 120.01, 30, 30.01),
                                     _box("none", 130, 130.01, 30, 30.01)], BOX_SCHEMA)
    rows = [("u1", 30.005, 100.005)]
    rows += [(f"m{i}", 30.005, 110.005) for i in range(3500)]
    rows += [(f"t{i}", 30.005, 120.005) for i in range(3501)]
    rows += [("u1", 30.005, 100.005)]  # a repeated position counts once
    pos = spark.createDataFrame(rows, "user_id string, latitude double, longitude double")
    got = {r["xq_code"]: (r["usr_count"], r["keep"]) for r in count_users_in_boxes(boxes, pos).collect()}
    assert got == {"one": (1, False), "two": (1, False), "many": (3500, True),
                   "toomany": (3501, False), "none": (0, False)}


def _descend_tree(values, rng, x):
    """Brute force: grow the same tree node by node and follow x down to its leaf."""
    ordered = sorted(values)
    max_depth = math.ceil(math.log2(max(len(ordered), 2)))
    nodes = {}

    def grow(part, depth, path):
        if depth >= max_depth or len(part) <= 1 or part[0] == part[-1]:
            nodes[path] = ("leaf", depth + expected_depth(len(part)))
            return
        cut = rng.uniform(part[0], part[-1])
        if cut >= part[-1]:
            cut = part[0]
        nodes[path] = ("cut", cut)
        grow([v for v in part if v <= cut], depth + 1, path + "L")
        grow([v for v in part if v > cut], depth + 1, path + "R")

    grow(ordered, 0, "")
    path = ""
    while nodes[path][0] == "cut":
        path += "L" if x <= nodes[path][1] else "R"
    return nodes[path][1]


def test_isolation_tree_steps_match_descent():
    gen = random.Random(5)
    for trial in range(20):
        values = [round(gen.gauss(0, 1), 2) for _ in range(gen.randint(1, 60))] + [3.0, 3.0]
        steps = tree_steps(np.array(values), np.random.default_rng(trial))
        for x in values + [-10.0, 10.0, 0.0]:
            via_steps = sum(d for at, d in steps if at < x)
            assert via_steps == pytest.approx(_descend_tree(values, np.random.default_rng(trial), x))


def test_expected_depth_values():
    assert expected_depth(1) == 0.0 and expected_depth(2) == 1.0
    assert expected_depth(256) == pytest.approx(10.2448, abs=1e-3)


def test_isolation_filter_drops_far_points(spark):
    gen = random.Random(3)
    rows = [("a", i, round(gen.uniform(0, 1), 3)) for i in range(300)]
    rows += [("a", 1000 + i, v) for i, v in enumerate([40.0, 55.0, -30.0, 80.0])]
    rows += [("b", i, 7.0) for i in range(5)]  # one repeated value: nothing to isolate
    rows += [("c", 0, 1.0), ("c", 1, 2.0), ("c", 2, 100.0)]
    df = spark.createDataFrame(rows, "k string, id int, value double")
    kept = isolation_filter(df, ["k"], ["id"], trees=50, sample_size=64, seed=1)
    got = {(r["k"], r["id"]) for r in kept.collect()}
    assert not any(("a", 1000 + i) in got for i in range(4))
    assert 152 <= sum(1 for k, _ in got if k == "a") <= 170
    assert {i for k, i in got if k == "b"} == set(range(5))
    assert ("c", 2) not in got and len([1 for k, _ in got if k == "c"]) >= 1
    again = isolation_filter(df.repartition(7), ["k"], ["id"], trees=50, sample_size=64, seed=1)
    assert {(r["k"], r["id"]) for r in again.collect()} == got
    paths = isolation_path_lengths(df, ["k"], ["id"], trees=50, sample_size=64, seed=1)
    by_value = {(r["k"], r["value"]): r["path"] for r in paths.collect()}
    assert max(by_value[("a", v)] for v in (40.0, 55.0, -30.0, 80.0)) < min(
        p for (k, v), p in by_value.items() if k == "a" and 0 <= v <= 1)


def test_quantiles_of_a_group_spread_over_partitions(spark):
    gen = random.Random(21)
    hot = [("hot", round(gen.uniform(0, 100), 2)) for _ in range(6000)]
    small = [("s1", 1.0), ("s1", 3.0), ("s2", 5.0), (None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(hot + small, "k string, value double")
    probs = {"p20": (0.2, "linear"), "med": (0.5, "midpoint")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = sliced(value_counts(df, ["k"]), ["k"], "value")
        assert counts.filter("k = 'hot'").select(SLICE).distinct().count() > 3
        got = {r["k"]: r for r in quantiles(counts, ["k"], probs, with_count=True).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for key, rows in (("hot", hot), ("s1", small[:2]), ("s2", small[2:3]), (None, small[3:])):
        vals = np.sort([v for _, v in rows])
        assert got[key]["n"] == len(vals)
        assert got[key]["p20"] == pytest.approx(np.percentile(vals, 20))
        h = (len(vals) - 1) * 0.5
        assert got[key]["med"] == pytest.approx((vals[math.floor(h)] + vals[math.ceil(h)]) / 2)
