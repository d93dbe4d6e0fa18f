"""Statistics per group that leave the value-count table where it is."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellsight.operators import cluster1d, order_stats
from cellsight.operators.cluster1d import dbscan_labels
from cellsight.operators.order_stats import median_and_mad, quantiles, ranked, value_counts


def _groups(spark, groups):
    return spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, value double")


def _count_sorted_rows(monkeypatch, module):
    """Rows given to ``sliced`` from now on, one number for each call."""
    seen, sliced = [], order_stats.sliced

    def counted(rows, *args):
        seen.append(rows.count())
        return sliced(rows, *args)

    monkeypatch.setattr(module, "sliced", counted)
    return seen


def test_quantiles_of_a_value_range_need_no_sort_and_no_move_of_the_table(spark):
    gen = random.Random(8)
    groups = {k: [round(gen.gauss(0, 3), 1) for _ in range(n)] for k, n in (("a", 400), ("b", 31), (None, 5))}
    table = ranked(value_counts(_groups(spark, groups), ["k"]), ["k"])
    found = quantiles(table.filter(F.abs("value") <= 2), ["k"], {"p": (0.2, "linear"), "m": (0.5, "midpoint")}, with_count=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Window" not in plan
    rows = {r["k"]: r for r in found.collect()}
    for k, values in groups.items():
        within = [v for v in values if abs(v) <= 2]
        assert rows[k]["n"] == len(within)
        assert rows[k]["p"] == pytest.approx(np.percentile(within, 20))
        assert rows[k]["m"] == pytest.approx(np.median(within))


def _middle(values):
    """Median with nulls first; null when a null stands in the middle."""
    ordered = sorted(values, key=lambda v: (v is not None, v or 0.0))
    pair = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
    return None if None in pair else sum(pair) / 2


def test_median_deviation_is_exact_for_small_skewed_and_incomplete_groups(spark):
    gen = random.Random(4)
    groups = {f"n{n}": [gen.expovariate(1) for _ in range(n)] for n in range(1, 14)}
    groups |= {f"t{n}": [float(gen.randrange(3)) for _ in range(n)] for n in range(1, 14)}
    groups |= {None: [1.0, 5.0, 6.0], "one unknown": [None, 1.0, 2.0, 4.0, 9.0], "infinite": [1.0, 2.0, 4.0, math.inf]}
    rows = {r["k"]: r for r in median_and_mad(value_counts(_groups(spark, groups), ["k"]), ["k"]).collect()}
    for k, values in groups.items():
        median = _middle(values)
        deviations = [None if v is None else abs(v - median) for v in values]
        assert (rows[k]["median"], rows[k]["mad"], rows[k]["n"]) == (median, _middle(deviations), len(values)), k


def test_median_deviation_sorts_only_values_that_can_hold_it(spark, monkeypatch):
    gen = random.Random(6)
    table = ranked(value_counts(_groups(spark, {"g": [gen.gauss(0, 1) for _ in range(2000)]}), ["k"]), ["k"])
    seen = _count_sorted_rows(monkeypatch, order_stats)
    median_and_mad(table, ["k"]).collect()
    assert len(seen) == 1 and seen[0] < 200


def test_clustering_sorts_only_groups_wider_than_eps(spark, monkeypatch):
    groups = {"narrow": [1.0, 1.1, 1.2, 1.2], None: [3.0, 3.25], "unknown": [None, 1.0], "wide": [0.0, 0.2, 0.4, 5.0]}
    seen = _count_sorted_rows(monkeypatch, cluster1d)
    found = dbscan_labels(value_counts(_groups(spark, groups), ["k"]), ["k"], 0.25, 3).collect()
    labels = {(r["k"], r["value"]): (r["cnt"], r["is_core"], r["cluster"]) for r in found}
    assert labels == {
        ("narrow", 1.0): (1, True, 0), ("narrow", 1.1): (1, True, 0), ("narrow", 1.2): (2, True, 0),
        (None, 3.0): (1, False, -1), (None, 3.25): (1, False, -1),
        ("unknown", None): (1, False, -1), ("unknown", 1.0): (1, False, -1),
        ("wide", 0.0): (1, False, 0), ("wide", 0.2): (1, True, 0), ("wide", 0.4): (1, False, 0), ("wide", 5.0): (1, False, -1)}
    assert max(seen) == 3 * 6  # two marks and the value itself, for the six values of the other groups
