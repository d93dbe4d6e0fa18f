import numpy as np
import pytest

from cellsight.operators.isolation import _tree_seed, isolation_path_lengths, tree_steps


def test_path_length_of_a_small_group_is_the_mean_over_its_trees(spark):
    values = [0.0, 1.0, 1.0, 1.5, 2.0, 9.0]
    rows = spark.createDataFrame([("g", i, v) for i, v in enumerate(values)], "g string, id int, value double")
    found = {r["value"]: r["path"] for r in isolation_path_lengths(rows, ["g"], ["id"], trees=20, seed=3).collect()}
    forest = [tree_steps(np.array(values), np.random.default_rng(_tree_seed(3, ["g"], t))) for t in range(20)]
    for v in set(values):
        # values at or below a cut lie left of it
        mean = np.mean([sum(delta for at, delta in tree if at < v) for tree in forest])
        assert found[v] == pytest.approx(mean, abs=1e-4)
    assert len(found) == len(set(values))
