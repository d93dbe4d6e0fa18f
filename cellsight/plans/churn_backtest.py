"""How good past churn warnings would have been, and whom to call about the current ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight import defaults
from cellsight.plans.churn import ChurnModelling, churn_prediction_list, period_two_months
from cellsight.sources.tables import read_table

BACKTEST = ("month_id string, scoring string, scored long, leavers long, warned long, hits long, "
            "precision double, recall double")


def month_backtest(spark: SparkSession, data_dir: str, month: str, seed: int) -> list[tuple]:
    """One row per scoring rule for a month predicted from the two months before it; none if that can't be done.

    Only accounts that were not seen in those two months are scored, so no account is judged
    by a model that has learned from it.
    """
    first_day = dt.date(int(month[:4]), int(month[4:]), 1)
    run = ChurnModelling(spark, data_dir, first_day, seed)
    if run.train.select("label").distinct().count() < 2:
        return []
    seen = period_two_months(spark, data_dir, first_day).select("brand_id")
    lines = read_table(spark, data_dir, "broadband_lines").filter(F.col("month_id") == month).join(seen, "brand_id", "left_anti")
    left, warned = F.col("if_loss") == 1, F.col("probability") >= 0.5
    counts = run.probabilities(lines).groupBy("scoring").agg(
        F.count(F.lit(1)), F.count_if(left), F.count_if(warned), F.count_if(left & warned)).collect()
    run.rows.unpersist()
    return [(month, scoring, scored, leavers, n_warned, hits, hits / n_warned if n_warned else 0.0, hits / leavers if leavers else 0.0)
            for scoring, scored, leavers, n_warned, hits in counts]


def churn_backtest_job(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """For every month with history: accounts scored, leavers, accounts warned of and leavers among those.

    The model of a month is tuned and trained on the two months before it, as it would have
    been at that time; no row of the month itself or a later one takes part.
    """
    months = sorted(r["month_id"] for r in read_table(spark, data_dir, "broadband_lines").select("month_id").distinct().collect())
    return spark.createDataFrame([row for m in months for row in month_backtest(spark, data_dir, m, seed)], BACKTEST)


def calls_of(warned: DataFrame, contracts: DataFrame) -> DataFrame:
    """(brand_user, label_prob_pred, cust_id, acc_nbrs, months_left): the customers behind each warned account."""
    own = contracts.select(F.col("fmyacctid").alias("brand_user"), "cust_id", "acc_nbr", "exp_month").join(
        warned.select("brand_user"), "brand_user", "left_semi")
    customers = own.groupBy("brand_user", "cust_id").agg(
        F.sort_array(F.collect_set("acc_nbr")).alias("acc_nbrs"),
        F.min(F.when(F.col("exp_month") >= 1, F.col("exp_month"))).alias("months_left"))
    return warned.select("brand_user", "label_prob_pred").join(customers, "brand_user", "left").select(
        "brand_user", "label_prob_pred", "cust_id", F.coalesce("acc_nbrs", F.array().cast("array<string>")).alias("acc_nbrs"),
        "months_left")


def retention_call_job(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                       seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Whom to call about each account that the model tuned for F1 warns of, and how long their contracts run."""
    warned = churn_prediction_list(spark, data_dir, asof, seed).filter("scoring = 'f1'")
    return calls_of(warned, read_table(spark, data_dir, "contract_expiry"))
