"""Model-backed queries: repeatable splits, grid and report shapes, laws and quality."""

import pytest
from pyspark.sql import functions as F

from cellsight.plans import churn, prospects


def test_train_test_split_share_and_seed(spark, data_root):
    import os
    big = os.path.join(data_root, "sf0.1")
    a = churn.train_test_split(spark, big, seed=3)
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    n = a.count()
    assert n >= 10_000 and abs(share - 0.7) <= 0.01
    b = churn.train_test_split(spark, big, seed=4)
    diff = a.join(b, "brand_id").filter(a.is_train != b.is_train).count()
    assert diff > 0


@pytest.fixture(scope="module")
def churn_run(spark, sf001):
    return churn.ChurnModelling(spark, sf001)


def test_churn_grid_search(churn_run):
    grid = churn_run.grid_search.collect()
    assert len(grid) == 27
    assert all(0 <= r["mean_score"] <= 1 and 0 <= r["std_score"] <= 1 for r in grid)
    best = [r for r in grid if r["best"]]
    assert sorted(r["scoring"] for r in best) == ["f1", "precision", "recall"]


def test_churn_holdout_laws(churn_run):
    report = churn_run.holdout_report().collect()
    test_rows = churn_run.test.count()
    for scoring in churn.SCORINGS:
        rows = {r["report_row"]: r for r in report if r["scoring"] == scoring}
        assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
        r = rows["accuracy"]
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == test_rows
        assert rows["0"]["support"] + rows["1"]["support"] == test_rows
        majority = max(rows["0"]["support"], rows["1"]["support"]) / test_rows
        baseline_f1 = majority / (1 + majority)  # macro F1 of always predicting the majority class
        assert rows["macro avg"]["f1"] > baseline_f1


def test_churn_predictions(churn_run):
    preds = churn_run.predictions().collect()
    assert preds and all(r["label_pred"] == 1 and 0.5 <= r["label_prob_pred"] <= 1 for r in preds)
    assert len({(r["scoring"], r["brand_user"]) for r in preds}) == len(preds)


@pytest.fixture(scope="module")
def prospect_run(spark, sf001):
    return prospects.ProspectRun(spark, sf001, "logistic", seed=5)


def test_kmeans_laws(spark, prospect_run):
    import numpy as np
    rows = prospect_run.segmented.select("cluster_label", *prospects.MODEL_FEATURES).toPandas()
    x = rows[prospects.MODEL_FEATURES].to_numpy(float)
    labels = rows["cluster_label"].to_numpy()
    assert set(labels) <= set(range(6))
    centres = {k: x[labels == k].mean(axis=0) for k in set(labels)}
    for xi, k in zip(x, labels):
        own = ((xi - centres[k]) ** 2).sum()
        best = min(((xi - c) ** 2).sum() for c in centres.values())
        assert own <= best * (1 + 1e-6) + 1e-9


def test_forest_importances(prospect_run):
    imp = prospect_run.importance_frame().collect()
    for k in prospect_run.clusters:
        values = [r["importance"] for r in sorted(imp, key=lambda r: r["feature_rank"]) if r["cluster_label"] == k]
        assert len(values) == 11 and all(v >= 0 for v in values)
        assert values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-9


def test_prospect_segment_report_laws(prospect_run):
    report = prospect_run.segment_report().collect()
    test = prospect_run.predictions.filter(~F.col("is_train"))
    sizes = {r["cluster_label"]: r["count"] for r in test.groupBy("cluster_label").count().collect()}
    assert {r["cluster_label"] for r in report} == set(sizes)
    for r in report:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == sizes[r["cluster_label"]]
        assert 0.5 <= r["majority_share"] <= 1
    assert len(report) == 5 * len(sizes)


def test_prospect_quality(prospect_run):
    preds = prospect_run.predictions.filter(~F.col("is_train"))
    stats = preds.groupBy("cluster_label").agg(
        F.avg((F.col("label_pred") == F.col("is_target")).cast("double")).alias("acc"),
        F.avg(F.col("is_target").cast("double")).alias("pos"), F.count(F.lit(1)).alias("n")).collect()
    # a segment of n hold-out rows may fall short of the majority share by sampling noise
    for r in stats:
        assert r["n"] < 30 or r["acc"] >= max(r["pos"], 1 - r["pos"]) - 2 / r["n"] ** 0.5, r
    wide = prospect_run.wide_result()
    assert wide.columns == prospects.WIDE_COLUMNS
    assert wide.count() == prospect_run.rows.count()
    assert wide.filter((F.col("label_prob_pred") >= 0.5) != (F.col("label_pred") == 1)).count() == 0


def test_prediction_list_ignores_the_label(spark, sf0001):
    listed = churn.churn_prediction_list(spark, sf0001)
    rows = listed.collect()
    assert {r["scoring"] for r in rows} <= set(churn.SCORINGS)
    assert all(0.5 <= r["label_prob_pred"] <= 1 and r["label_pred"] == 1 for r in rows)
    assert len({(r["scoring"], r["brand_user"]) for r in rows}) == len(rows)
