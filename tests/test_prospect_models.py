"""Models of the prospect segments."""

import random

from cellsight.plans import prospects


def test_the_features_of_all_segments_are_chosen_once(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(str(i), i % 3, i % 4 != 0, rng.randint(0, 1), *[rng.random() for _ in prospects.MODEL_FEATURES]) for i in range(240)]
    columns = ["user_id string", "cluster_label int", "is_train boolean", "is_target int",
               *[f"{f} double" for f in prospects.MODEL_FEATURES]]
    for variant, choice, size in (("logistic", "forest_importances", 11), ("forest", "anova_f", 12)):
        calls, choose = [], getattr(prospects, choice)
        monkeypatch.setattr(prospects, choice, lambda *a, **b: calls.append(1) or choose(*a, **b))
        run = prospects.ProspectRun(spark, "", variant)
        run.__dict__["segmented"] = spark.createDataFrame(rows, ", ".join(columns))
        assert [len(run.models[c].stages[0].getInputCols()) for c in (0, 1, 2)] == [size] * 3
        assert len(calls) == 1
