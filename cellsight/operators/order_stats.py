"""Exact per-group order statistics on value-count tables, whatever a group's size.

Rows are first reduced to ``(keys..., value, cnt)``: one row per distinct value of
a group. That reduction is an ordinary aggregation with map-side combining, so a
hot group costs no more than its number of *distinct* values (for coordinates:
the resolution of the positions over the community's extent), not its row count.

The table is then sorted by group and value across all tasks. What one task holds of a
group is a slice of it. Slice totals, one small row each, tell how many rows lie below a
slice. A rank therefore falls into one slice, and only that slice is looked at row by row.

A table that many statistics read is ranked once instead: each row then says how many of its
group's rows lie up to it, and a quantile is a plain aggregate. Totals per group are pinned before
they are joined, so that Spark knows their size and, while they are small, leaves the table where it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsight.session import materialize

SLICE = "_slice"
UPTO = "_upto"


def value_counts(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """``(keys..., value, cnt)``: how many rows hold each value of each group."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def sliced(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """``rows`` sorted by group and ``order`` and pinned, with the number of the slice each row is in.

    Slices of a group are in its order. Filtering the result keeps that, so a table needs to
    be sliced only once.
    """
    return materialize(rows.orderBy(*keys, *order).select("*", F.spark_partition_id().alias(SLICE)))


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, a null being a key like any other; the keys come from ``left``."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def slice_offsets(rows: DataFrame, keys: Sequence[str], amount: Column | str = "cnt") -> DataFrame:
    """``(keys..., _slice, _own, _before, _n)``: sum of ``amount`` in each slice, in the group's earlier ones, and in all."""
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*keys, SLICE).agg(F.sum(amount).alias("_own")).select(
        *keys, SLICE, "_own", F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"), F.sum("_own").over(group).alias("_n"))


def within_slice(keys: Sequence[str], *order: str) -> Window:
    """A slice's rows from its first up to the current one."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def ranked(vc: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """A value-count table sliced and pinned, with ``_upto``: the group's rows up to this value, it included.

    Filtering the result to a range of values keeps it fit for ``quantiles``; other filters do not.
    """
    rows = sliced(vc, keys, value)
    offsets = materialize(slice_offsets(rows, keys).select(*keys, SLICE, "_before"))
    upto = F.col("_before") + F.sum("cnt").over(within_slice(keys, value))
    return materialize(join_keys(rows, offsets, [*keys, SLICE]).select(*rows.columns, upto.alias(UPTO)))


def _value_at_rank(rank: Column, value: str) -> Column:
    """Aggregate: the value whose running-count interval (cum - cnt, cum] holds ``rank``."""
    hit = (F.col("_cum") - F.col("cnt") < rank) & (rank <= F.col("_cum"))
    return F.max(F.when(hit, F.col(value)))


def quantiles(vc: DataFrame, keys: Sequence[str], probs: dict[str, tuple[float, str]],
              value: str = "value", with_count: bool = False) -> DataFrame:
    """Exact quantiles per group from a value-count table, ranked, sliced or neither.

    ``probs`` maps an output name to ``(p, method)``. With values sorted as
    v0..v(n-1) and h = (n-1)p: ``linear`` gives v(floor h) + (h - floor h)
    (v(ceil h) - v(floor h)); ``midpoint`` gives (v(floor h) + v(ceil h)) / 2;
    ``lower`` gives v(floor h) and ``higher`` v(ceil h).
    The median is ``(0.5, 'midpoint')``. Groups with no rows do not appear.
    """
    keys = list(keys)
    n, aggs, finals, hit = F.col("_n"), [], [], F.lit(False)
    for name, (p, method) in probs.items():
        h = (n - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        for rank in (lo + 1, hi + 1):
            hit = hit | ((F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_own")))
        aggs += [_value_at_rank(lo + 1, value).alias(f"_{name}_lo"),
                 _value_at_rank(hi + 1, value).alias(f"_{name}_hi"),
                 F.first(h - lo).alias(f"_{name}_frac")]
        v_lo, v_hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        if method == "linear":
            finals.append((v_lo + F.col(f"_{name}_frac") * (v_hi - v_lo)).alias(name))
        elif method == "midpoint":
            finals.append(((v_lo + v_hi) / 2).alias(name))
        elif method in ("lower", "higher"):
            finals.append((v_lo if method == "lower" else v_hi).alias(name))
        else:
            raise ValueError(f"unknown interpolation {method!r}")
    if UPTO in vc.columns:
        start = F.min(F.col(UPTO) - F.col("cnt"))
        spans = materialize(vc.groupBy(*keys).agg(start.alias("_start"), (F.max(UPTO) - start).alias("_n")))
        counted = join_keys(vc, spans, keys).withColumn("_cum", F.col(UPTO) - F.col("_start"))
    else:
        rows = vc if SLICE in vc.columns else sliced(vc, keys, value)
        wanted = join_keys(rows, slice_offsets(rows, keys).filter(hit), [*keys, SLICE])
        counted = wanted.withColumn("_cum", F.col("_before") + F.sum("cnt").over(within_slice(keys, value)))
    out = counted.groupBy(*keys).agg(*aggs, F.first(n).alias("n")).select(*keys, *finals, "n")
    return out if with_count else out.drop("n")


def median_and_mad(vc: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per group: n, median m and median absolute deviation d = median(|x - m|).

    The values between the quartiles are half of the group. So d is at least the distance from m
    to the nearer quartile and at most that to the farther one. Deviations beyond these bounds are
    set to them, which leaves d as it is, and equal ones are added up before they are sorted.
    """
    quartiles = {"_q1_low": (0.25, "lower"), "_q1_high": (0.25, "higher"), "_q3_low": (0.75, "lower"), "_q3_high": (0.75, "higher")}
    around = materialize(quantiles(vc, keys, {"median": (0.5, "midpoint"), "_least": (0.0, "lower"), **quartiles}, value, with_count=True))
    m = F.col("median")
    nearer = F.least(m - F.col("_q1_high"), F.col("_q3_low") - m)
    farther = F.greatest(m - F.col("_q1_low"), F.col("_q3_high") - m)
    deviation = F.abs(F.col(value) - m)
    # Nulls sort first: a group whose least value is known has none, and only then do the bounds hold.
    bounded = F.when(F.col("_least").isNotNull(), F.greatest(F.least(deviation, farther), nearer)).otherwise(deviation)
    deviations = (join_keys(vc, around, keys).select(*keys, bounded.alias("_dev"), "cnt")
                  .groupBy(*keys, "_dev").agg(F.sum("cnt").alias("cnt")))
    return join_keys(around.select(*keys, "median", "n"), quantiles(deviations, keys, {"mad": (0.5, "midpoint")}, "_dev"), keys)


def central_mask(value: Column, median: Column, mad: Column) -> Column:
    """Central rows: no farther from the median than the median absolute deviation."""
    return F.abs(value - median) <= mad
