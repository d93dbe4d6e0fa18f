"""Churn models over time: no later row takes part, and grid points equal single fits."""

import os

import numpy as np
from pyspark.sql import functions as F
from cellsight.plans import churn
from cellsight.plans.churn_backtest import calls_of, churn_backtest_job


def test_backtest_ignores_later_months(spark, sf001, scratch):
    rows = {(r["month_id"], r["scoring"]): r for r in churn_backtest_job(spark, sf001).collect()}
    assert len({m for m, _ in rows}) >= 2
    for r in rows.values():
        assert r["hits"] <= min(r["warned"], r["leavers"]) and max(r["warned"], r["leavers"]) <= r["scored"]
        assert r["scored"] < 500 or r["precision"] > r["leavers"] / r["scored"]
    cut = min(m for m, _ in rows)
    # labels and measures of later months are turned around
    lines = spark.read.parquet(os.path.join(sf001, "broadband_lines.parquet"))
    later = F.col("month_id") > cut
    lines.withColumn("if_loss", F.when(later, 1 - F.col("if_loss")).otherwise(F.col("if_loss"))).withColumn(
        "net_day1", F.when(later, -F.col("net_day1")).otherwise(F.col("net_day1"))).write.parquet(
            os.path.join(scratch, "broadband_lines.parquet"))
    again = {(r["month_id"], r["scoring"]): r for r in churn_backtest_job(spark, scratch).collect()}
    assert {k: r for k, r in again.items() if k[0] <= cut} == {k: r for k, r in rows.items() if k[0] <= cut}


def test_prediction_list_ignores_the_scored_label(spark, sf001, scratch):
    run = churn.ChurnModelling(spark, sf001)
    lines = spark.read.parquet(os.path.join(sf001, "broadband_lines.parquet")).filter("month_id = '202606'")
    given = {(r["scoring"], r["brand_id"]): r["probability"] for r in run.probabilities(lines).collect()}
    turned = run.probabilities(lines.withColumn("if_loss", 1 - F.col("if_loss"))).collect()
    assert {(r["scoring"], r["brand_id"]): r["probability"] for r in turned} == given


def test_calls(spark):
    # made-up accounts and lines
    warned = spark.createDataFrame([("a", 0.9), ("b", 0.6)], "brand_user string, label_prob_pred double")
    contracts = spark.createDataFrame(
        [("k1", "a", "2", 5), ("k1", "a", "10", 0), ("k1", "a", "2", 5), ("k2", "a", None, -1), ("k3", "other", "7", 3)],
        "cust_id string, fmyacctid string, acc_nbr string, exp_month int")
    assert sorted(map(tuple, calls_of(warned, contracts).collect()), key=str) == [
        ("a", 0.9, "k1", ["10", "2"], 5), ("a", 0.9, "k2", [], None), ("b", 0.6, None, [], None)]
