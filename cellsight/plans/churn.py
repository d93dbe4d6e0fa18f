"""Broadband churn warning and contract-expiry risk list.

Features: equal-width bins of time on net per class (leavers vs stayers),
complete rows only, nine usage ratios standardised with the population
deviation. Model: L2 logistic regression tuned over C x tol by 8-fold
cross-validation once per scoring rule (macro precision, recall, F1). The split
into train/test and the folds are hashes of the account id, so every run on any
layout assigns the same accounts to the same side.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight import defaults
from cellsight.functions.hashing import fold_of, in_share, unit_hash
from cellsight.functions.period import previous_month, two_previous_months
from cellsight.operators.binning import bin_by_class, equal_width_bin
from cellsight.operators.metrics import classification_report, confusion_counts, macro_scores
from cellsight.operators.models import (assemble, class1_probability, cross_validate_logistic,
                                        fit_logistic)
from cellsight.operators.scaling import standardize
from cellsight.session import materialize
from cellsight.sources.tables import read_table
from cellsight.sources.writers import write_dated

FEATURES = ["net_day1", "net_day2", "flow_rate", "net_day_rate", "flow_avg_rate",
            "sqrt_flow1", "sqrt_flow2", "sqrt_flow_avg1", "sqrt_flow_avg2"]
MODEL_FEATURES = FEATURES + ["on_net_dur_cla"]
SCORINGS = ["precision", "recall", "f1"]
C_GRID = [1.0, 10.0, 100.0]
TOL_GRID = [0.1, 0.01, 0.001]
FOLDS = 8

# Expiry bands: months to contract end -> band, and the score interval of each band.
BAND_SCORE_INTERVALS = {1: (0.1, 0.275), 2: (0.306, 0.535), 3: (0.557, 0.795), 4: (0.819, 0.981)}


def period_two_months(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Broadband rows of the two full months before the run date (filter reaches the scan)."""
    months = list(two_previous_months(asof))
    return read_table(spark, data_dir, "broadband_lines").filter(F.col("month_id").isin(months))


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time on net in five equal-width right-closed bins, ranges per loss class."""
    lines = read_table(spark, data_dir, "broadband_lines")
    return bin_by_class(lines, "on_net_dur", "if_loss", "on_net_dur_cla").select(
        "brand_id", "month_id", "if_loss", "on_net_dur", "on_net_dur_cla")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine usage features standardised over the whole table (population deviation)."""
    lines = read_table(spark, data_dir, "broadband_lines").select("brand_id", "month_id", *FEATURES)
    return standardize(lines, FEATURES)


def complete_rows(lines: DataFrame) -> DataFrame:
    """Broadband rows with every measure, time on net binned per class."""
    binned = bin_by_class(lines, "on_net_dur", "if_loss", "on_net_dur_cla")
    return binned.dropna("any", subset=FEATURES + ["on_net_dur", "on_net_dur_cla"])


def features_of(lines: DataFrame) -> DataFrame:
    """Churn rows from broadband rows: bins per class, complete rows, scaled features."""
    complete = complete_rows(lines)
    scaled = standardize(complete, FEATURES)
    return scaled.select("brand_id", "month_id", *FEATURES, "on_net_dur_cla",
                         F.col("if_loss").cast("double").alias("if_loss"))


def churn_features(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF) -> DataFrame:
    """Training rows of the two months before the run date."""
    return features_of(period_two_months(spark, data_dir, asof))


def split_flag(seed: int):
    return in_share(F.col("brand_id"), seed=seed, share=0.7)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Repeatable 70/30 assignment of accounts: a hash of brand_id and the seed."""
    ids = read_table(spark, data_dir, "broadband_lines").select("brand_id").distinct()
    return ids.select("brand_id", split_flag(seed).alias("is_train"))


@dataclass
class ChurnModelling:
    """Tuning, evaluation and scoring of the churn model for one run."""

    spark: SparkSession
    data_dir: str
    asof: dt.date = defaults.DEFAULT_ASOF
    seed: int = defaults.DEFAULT_SEED

    @cached_property
    def rows(self) -> DataFrame:
        feats = churn_features(self.spark, self.data_dir, self.asof)
        data = assemble(feats, MODEL_FEATURES).select(
            "brand_id", "month_id", "features", F.col("if_loss").alias("label"),
            split_flag(self.seed).alias("is_train"),
            fold_of(F.col("brand_id"), seed=self.seed, folds=FOLDS).alias("fold"))
        return materialize(data)

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.filter("is_train")

    @cached_property
    def test(self) -> DataFrame:
        return self.rows.filter(~F.col("is_train"))

    @cached_property
    def grid_search(self) -> DataFrame:
        grid = [(c, t) for c in C_GRID for t in TOL_GRID]
        fits = cross_validate_logistic(self.train, "fold", FOLDS, grid)
        counts = self.spark.createDataFrame(fits, "c double, tol double, fold int, tp long, fp long, fn long, tn long")
        scored = macro_scores(counts)
        long = scored.select("c", "tol", "fold", F.expr(
            "stack(3, 'precision', precision, 'recall', recall, 'f1', f1) as (scoring, score)"))
        summary = long.groupBy("scoring", "c", "tol").agg(
            F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score"))
        best_first = Window.partitionBy("scoring").orderBy(F.desc("mean_score"), F.asc("c"), F.desc("tol"))
        return materialize(summary.select("*", (F.row_number().over(best_first) == 1).alias("best")))

    @cached_property
    def best_params(self) -> dict[str, tuple[float, float]]:
        rows = self.grid_search.filter("best").select("scoring", "c", "tol").collect()
        return {r["scoring"]: (r["c"], r["tol"]) for r in rows}

    @cached_property
    def models(self) -> dict:
        """Best model per scoring, refit on the whole training part.

        Scoring rules that pick the same parameters share one fit; distinct fits
        run as concurrent Spark jobs.
        """
        params = sorted(set(self.best_params.values()))
        with ThreadPoolExecutor(max_workers=len(params)) as pool:
            by_params = dict(zip(params, pool.map(lambda ct: fit_logistic(self.train, *ct), params)))
        return {scoring: by_params[self.best_params[scoring]] for scoring in SCORINGS}

    def holdout_report(self) -> DataFrame:
        parts = [self.models[s].transform(self.test).select(F.lit(s).alias("scoring"), "label", "prediction")
                 for s in SCORINGS]
        preds = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return classification_report(confusion_counts(preds, ["scoring"]), ["scoring"])

    def predictions(self) -> DataFrame:
        """Accounts of the month before the run date predicted to leave, per scoring."""
        month = previous_month(self.asof)
        scoring_rows = self.rows.filter(F.col("month_id") == month).select("brand_id", "features")
        parts = []
        for s in SCORINGS:
            pred = self.models[s].transform(scoring_rows)
            parts.append(pred.select(F.lit(s).alias("scoring"), F.col("brand_id").alias("brand_user"),
                                     F.col("prediction").cast("int").alias("label_pred"),
                                     class1_probability(pred).alias("label_prob_pred")))
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return out.filter(F.col("label_pred") == 1).dropDuplicates(["scoring", "brand_user"])

    def probabilities(self, lines: DataFrame) -> DataFrame:
        """(scoring, brand_id, if_loss, probability) of the accounts in ``lines``, scored without their own label.

        Measures are scaled like the training rows; time on net is binned over all scored
        rows together, so accounts with equal measures get equal probabilities. Rows without
        every measure are left out, and repeated accounts count once.
        """
        complete = lines.dropna("any", subset=FEATURES + ["on_net_dur"])
        low, high = complete.agg(F.min("on_net_dur"), F.max("on_net_dur")).first()
        binned = complete.withColumn("on_net_dur_cla", equal_width_bin(F.col("on_net_dur"), F.lit(low), F.lit(high)))
        training = complete_rows(period_two_months(self.spark, self.data_dir, self.asof))
        rows = materialize(assemble(standardize(binned, FEATURES, like=training), MODEL_FEATURES)
                           .select("brand_id", "if_loss", "features").dropDuplicates(["brand_id"]))
        scored = [(pred := self.models[s].transform(rows)).select(
            F.lit(s).alias("scoring"), "brand_id", "if_loss", class1_probability(pred).alias("probability")) for s in SCORINGS]
        return scored[0].unionByName(scored[1]).unionByName(scored[2])

    def prediction_list(self) -> DataFrame:
        """Accounts of the month before the run date likely to leave, whatever their own label says."""
        lines = read_table(self.spark, self.data_dir, "broadband_lines").filter(F.col("month_id") == previous_month(self.asof))
        return self.probabilities(lines).filter("probability >= 0.5").select(
            "scoring", F.col("brand_id").alias("brand_user"), F.lit(1).alias("label_pred"), F.col("probability").alias("label_prob_pred"))


def churn_prediction_list(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                          seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Accounts predicted to leave, per scoring rule, whatever their own label says."""
    return ChurnModelling(spark, data_dir, asof, seed).prediction_list()


def churn_grid_search(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                      seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Cross-validated macro scores of logistic regression over C x tol, per scoring rule."""
    return ChurnModelling(spark, data_dir, asof, seed).grid_search


def churn_holdout_report(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                         seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Hold-out report of each tuned model: per-class scores, means, accuracy, counts."""
    return ChurnModelling(spark, data_dir, asof, seed).holdout_report()


def churn_warning_job(spark: SparkSession, data_dir: str, asof: dt.date = defaults.DEFAULT_ASOF,
                      seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Accounts predicted to leave, per scoring rule, with the class-1 probability."""
    return ChurnModelling(spark, data_dir, asof, seed).predictions()


def run_churn_warning_job(spark: SparkSession, data_dir: str, out_dir: str,
                          asof: dt.date = defaults.DEFAULT_ASOF, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Run the monthly churn warning and write its outputs below ``out_dir``.

    Writes the cross-validation summary, the hold-out report, one saved model per
    scoring rule and run date, and the prediction list per scoring and run date.
    Every output of a run date is replaced by a rerun of that date.
    """
    run = ChurnModelling(spark, data_dir, asof, seed)
    stamp = asof.strftime("%Y%m%d")
    write_dated(run.grid_search, os.path.join(out_dir, "cv_summary"), stamp)
    write_dated(run.holdout_report(), os.path.join(out_dir, "holdout_report"), stamp)
    for scoring, model in run.models.items():
        model.write().overwrite().save(os.path.join(out_dir, "models", f"{scoring}_{stamp}"))
    preds = run.predictions()
    write_dated(preds, os.path.join(out_dir, "predictions"), stamp, ["scoring"])
    write_dated(run.prediction_list(), os.path.join(out_dir, "prediction_list"), stamp, ["scoring"])
    return preds


def exp_month_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract holders banded by months to contract end (1: 9+, 2: 6-8, 3: 3-5, 4: 1-2)."""
    expiry = read_table(spark, data_dir, "contract_expiry")
    m = F.col("exp_month")
    band = (F.when(m >= 9, 1).when(m >= 6, 2).when(m >= 3, 3).when(m >= 1, 4))
    return expiry.filter(m >= 1).select("cust_id", "fmyacctid", "acc_nbr", "exp_month", band.alias("band"))


def risk_band_list(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """One row per distinct contract line with a repeatable score drawn in its band's interval.

    The score is a hash draw from the line and the seed, not a model output.
    """
    lines = (exp_month_bands(spark, data_dir)
             .groupBy("cust_id", "fmyacctid", "acc_nbr").agg(F.max("band").alias("band")))
    lo = F.element_at(F.create_map(*[x for b, (a, _) in BAND_SCORE_INTERVALS.items() for x in (F.lit(b), F.lit(a))]), F.col("band"))
    hi = F.element_at(F.create_map(*[x for b, (_, z) in BAND_SCORE_INTERVALS.items() for x in (F.lit(b), F.lit(z))]), F.col("band"))
    u = unit_hash(F.col("cust_id"), F.col("fmyacctid"), F.col("acc_nbr"), seed=seed)
    return lines.select(F.col("cust_id").alias("cust"), F.col("fmyacctid").alias("phone"),
                        F.col("acc_nbr").alias("band_user"), (lo + (hi - lo) * u).alias("p_score"))


def churn_risk_list_job(spark: SparkSession, data_dir: str, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """The risk list in a repeatable shuffled order (order carries no meaning)."""
    listed = risk_band_list(spark, data_dir, seed)
    return listed.orderBy(F.xxhash64(F.lit(seed), "cust", "phone", "band_user"))


def run_churn_risk_list_job(spark: SparkSession, data_dir: str, out_dir: str,
                            asof: dt.date = defaults.DEFAULT_ASOF, seed: int = defaults.DEFAULT_SEED) -> DataFrame:
    """Write the risk list dated by the run, replacing an earlier list of the same date."""
    listed = churn_risk_list_job(spark, data_dir, seed)
    write_dated(listed, os.path.join(out_dir, "risk_list"), asof.strftime("%Y%m%d"))
    return listed


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default run (asof 2026-07-08: months 202606 and
# 202605). Hash-seeded outputs (split, folds, scores) have no SQL twin.
# ---------------------------------------------------------------------------

def _bin_sql(x: str, lo: str, hi: str) -> str:
    w = f"(({hi} - {lo}) / 5)"
    steps = " ".join(f"when {x} <= {lo} + {k + 1} * {w} then {k}" for k in range(4))
    return f"case when {x} is null then null when {lo} = {hi} then 2 {steps} else 4 end"


def _scaled_cols() -> str:
    return ", ".join(
        f"case when {c} is null then null when stddev_pop({c}) over () = 0 then 0.0 "
        f"else ({c} - avg({c}) over ()) / stddev_pop({c}) over () end as {c}" for c in FEATURES)


PERIOD_TWO_MONTHS_SQL = "select * from broadband_lines where month_id in ('202606', '202605')"

EQUAL_WIDTH_BINS_SQL = f"""
with r as (select if_loss, min(on_net_dur) as lo, max(on_net_dur) as hi
           from broadband_lines where on_net_dur is not null group by 1)
select b.brand_id, b.month_id, b.if_loss, b.on_net_dur,
       cast({_bin_sql('b.on_net_dur', 'r.lo', 'r.hi')} as integer) as on_net_dur_cla
from broadband_lines b left join r using (if_loss)"""

STANDARD_SCALE_SQL = f"select brand_id, month_id, {_scaled_cols()} from broadband_lines"

_NOT_NULL = " and ".join(f"{c} is not null and not isnan({c})" for c in FEATURES)

CHURN_FEATURES_SQL = f"""
with p as (select * from broadband_lines where month_id in ('202606', '202605')),
r as (select if_loss, min(on_net_dur) as lo, max(on_net_dur) as hi
      from p where on_net_dur is not null group by 1),
binned as (select p.*, cast({_bin_sql('p.on_net_dur', 'r.lo', 'r.hi')} as integer) as on_net_dur_cla
           from p left join r using (if_loss)),
kept as (select * from binned where {_NOT_NULL} and on_net_dur is not null and on_net_dur_cla is not null),
scaled as (select brand_id, month_id, {_scaled_cols()}, on_net_dur_cla,
                  cast(if_loss as double) as if_loss from kept)
select * from scaled"""

EXP_MONTH_BANDS_SQL = """
select cust_id, fmyacctid, acc_nbr, exp_month,
       case when exp_month >= 9 then 1 when exp_month >= 6 then 2 when exp_month >= 3 then 3 else 4 end as band
from contract_expiry where exp_month >= 1"""
