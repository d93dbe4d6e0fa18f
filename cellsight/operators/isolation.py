"""One-dimensional isolation forest per group, trained on samples and scored by Spark.

An isolation tree on one axis is a chain of random cuts; its leaves are disjoint
intervals of the line, and the path length of a value is the depth of the leaf
holding it plus the expected depth of the points still together in that leaf.
The forest is therefore a step function of the value, which keeps the work in
Spark at any group size:

1. **sampling** - each tree sees ``sample_size`` rows of its group, drawn
   without replacement by a seeded hash of the row, so a hot group contributes
   only about ``sample_size`` rows per tree to the shuffle; a group no larger
   than one sample is shipped once and every tree sees all of it;
2. **training** - ``applyInPandas`` over the group keys: every Python call holds
   the samples of one group's trees (at most about ``trees * sample_size`` values,
   whatever the group's size) and returns each tree as step rows ``(at, delta)``:
   the path length left of all cuts, then its change at each cut (values greater
   than the cut take the right leaf); a group seen whole returns one step per value;
3. **scoring** - the steps of all trees and the group's distinct values are
   merged in value order and summed up slice by slice (see ``order_stats``),
   giving the mean path length of every distinct value; no task holds a group.

Short mean path lengths mark values that are easy to isolate. ``isolation_filter``
keeps the rows whose mean path length is at least the group's median (linear
interpolation over rows), i.e. drops the half that is isolated most easily; ties
at the median are kept. Draws depend only on the seed and the row's keys, so the
result does not change with partitioning or task retries.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from cellsight.operators.order_stats import SLICE, join_keys, quantiles, slice_offsets, sliced, within_slice
from cellsight.session import materialize

EULER_GAMMA = 0.5772156649015329
FINENESS = 1 << 20  # path lengths are summed as whole numbers of this fraction


@lru_cache(maxsize=4096)
def expected_depth(n: int) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def tree_steps(values: np.ndarray, rng: np.random.Generator) -> list[tuple[float, float]]:
    """Grow one isolation tree on ``values``; return it as ``(at, delta)`` steps.

    The first step sits at minus infinity and carries the leftmost leaf's path
    length; each further step is a cut and the change of path length across it.
    Values at or below a cut go left.
    """
    # Plain lists: a cut looks at single values, which are slow to take from arrays.
    ordered = np.sort(np.asarray(values, dtype=float)).tolist()
    draws = iter(rng.random(len(ordered)).tolist())
    max_depth = int(math.ceil(math.log2(max(len(ordered), 2))))
    leaves: list[tuple[float | None, float]] = []  # (cut on the left of the leaf, path length)

    def grow(lo: int, hi: int, depth: int, left_cut: float | None) -> None:
        size = hi - lo
        low, high = ordered[lo], ordered[hi - 1]
        if depth >= max_depth or size <= 1 or low == high:
            leaves.append((left_cut, depth + expected_depth(size)))
            return
        cut = low + (high - low) * next(draws)
        if cut >= high:
            cut = low
        split = bisect_right(ordered, cut, lo, hi)
        grow(lo, split, depth + 1, left_cut)
        grow(split, hi, depth + 1, cut)

    grow(0, len(ordered), 0, None)
    steps = [(-math.inf, leaves[0][1])]
    for (_, before), (cut, after) in zip(leaves, leaves[1:]):
        steps.append((float(cut), after - before))
    return steps


def _tree_seed(seed: int, key_values: Sequence, tree: int) -> list[int]:
    text = "\x1f".join("" if v is None else str(v) for v in key_values)
    return [seed, zlib.crc32(text.encode("utf-8")), int(tree)]


def isolation_path_lengths(rows: DataFrame, keys: Sequence[str], row_id: Sequence[str],
                           value: str = "value", trees: int = 100, sample_size: int = 256,
                           seed: int = 42) -> DataFrame:
    """``(keys..., value, cnt, path)``: mean isolation path length of each distinct value (as double)."""
    keys, row_id = list(keys), list(row_id)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Keep-probability per tree: enough rows for a full sample with a margin of
    # six standard deviations; every row when the group is small.
    want = sample_size + 6.0 * math.sqrt(sample_size) + 10.0
    p = F.least(F.lit(1.0), F.lit(want) / F.col("_n"))
    ident = [F.col(c) for c in keys + row_id + [value]]

    def draw(t):
        u = F.pmod(F.xxhash64(F.lit(f"iforest:{seed}"), t, *ident), F.lit(1 << 40)).cast("double") / float(1 << 40)
        return F.struct(t.alias("tree"), u.alias("u"))

    # A group no larger than one sample gives every tree all of its rows: those
    # rows travel once, marked for all trees (-1), instead of once per tree.
    every_tree = F.array(F.struct(F.lit(-1).alias("tree"), F.lit(0.0).alias("u")))
    per_tree = F.filter(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), draw), lambda s: s["u"] < p)
    drawn = F.when(F.col("_n") <= sample_size, every_tree).otherwise(per_tree)
    samples = (rows.join(sizes, keys)
               .select(*keys, F.col(value).cast("double").alias("_v"), F.explode(drawn).alias("_d"))
               .select(*keys, "_v", "_d.tree", "_d.u"))

    key_fields = [rows.schema[k] for k in keys]
    step_schema = StructType(key_fields + [StructField("tree", IntegerType()),
                                           StructField("at", DoubleType()),
                                           StructField("delta", LongType())])

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        key_values = [pdf[k].iloc[0] for k in keys]
        whole = bool((pdf["tree"] == -1).all())
        if whole:
            samples = [(t, pdf["_v"].to_numpy()) for t in range(trees)]
        else:
            kept = pdf.sort_values(["tree", "u"], kind="stable").groupby("tree", sort=True).head(sample_size)
            samples = [(int(t), part["_v"].to_numpy()) for t, part in kept.groupby("tree", sort=True)]
        trees_out, ats, deltas = [], [], []
        for tree, values in samples:
            rng = np.random.default_rng(_tree_seed(seed, key_values, int(tree)))
            cuts, changes = zip(*tree_steps(values, rng))
            lengths = np.rint(np.cumsum(changes) * FINENESS).astype("i8")
            trees_out += [int(tree)] * len(cuts)
            ats += cuts
            deltas += np.diff(lengths, prepend=0).tolist()
        if whole:
            # All values of the group are here: the cuts of all trees between two of them are one step.
            points = np.concatenate([[-math.inf], np.unique(pdf["_v"])])
            sums = np.zeros(len(points), "i8")
            np.add.at(sums, np.searchsorted(points, ats, side="right") - 1, np.array(deltas, "i8"))
            trees_out, ats, deltas = [-1] * len(points), points.tolist(), sums.tolist()
        out = pd.DataFrame({k: [v] * len(ats) for k, v in zip(keys, key_values)})
        out["tree"] = trees_out
        out["at"] = ats
        out["delta"] = deltas
        return out

    # One Python call per group holds all its tree samples: at most about
    # ``trees * sample_size`` rows, however large the group is.
    steps = samples.groupBy(*keys).applyInPandas(train, step_schema)

    counts = rows.groupBy(*keys, F.col(value).cast("double").alias("_at")).agg(F.count(F.lit(1)).alias("cnt"))
    # Order within a value: the left-of-all-cuts step first, then the points,
    # then cuts at that value (a cut sends values equal to it to the left leaf).
    step_rows = steps.select(*keys, F.col("at").alias("_at"),
                             F.when(F.col("at") == -math.inf, -1).otherwise(1).alias("_kind"),
                             "tree", "delta", F.lit(0).cast("long").alias("cnt"))
    point_rows = counts.select(*keys, "_at", F.lit(0).alias("_kind"), F.lit(-1).alias("tree"),
                               F.lit(0).cast("long").alias("delta"), "cnt")
    # Path lengths are whole numbers here, so their sums do not depend on where slices end.
    merged = sliced(step_rows.unionByName(point_rows), keys, "_at", "_kind")
    totals = join_keys(merged, slice_offsets(merged, keys, "delta"), [*keys, SLICE]).withColumn(
        "_total", F.col("_before") + F.sum("delta").over(within_slice(keys, "_at", "_kind")))
    return totals.filter(F.col("_kind") == 0).select(*keys, F.col("_at").alias(value), "cnt",
                                                     (F.col("_total") / (FINENESS * trees)).alias("path"))


def isolation_filter(rows: DataFrame, keys: Sequence[str], row_id: Sequence[str],
                     value: str = "value", trees: int = 100, sample_size: int = 256,
                     seed: int = 42) -> DataFrame:
    """Rows of ``rows`` whose mean isolation path length is at least the group median."""
    keys = list(keys)
    # The rows feed the group sizes, the samples, the value counts and the final
    # selection; pinning them computes the input plan once.
    rows = materialize(rows.withColumn(value, F.col(value).cast("double")))
    paths = isolation_path_lengths(rows, keys, row_id, value, trees, sample_size, seed)
    path_counts = paths.groupBy(*keys, "path").agg(F.sum("cnt").alias("cnt"))
    medians = quantiles(path_counts, keys, {"_median_path": (0.5, "linear")}, value="path")
    kept = (paths.join(medians, keys)
            .filter(F.col("path") >= F.col("_median_path"))
            .select(*keys, value, "path"))
    return rows.join(kept, keys + [value])
