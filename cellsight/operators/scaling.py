"""Standardisation: whole-table (one aggregate row) or per class (broadcast of a tiny table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, cols: Sequence[str], sample: bool = False,
                zero_when_constant: bool = True, like: DataFrame | None = None) -> DataFrame:
    """Replace each column by (x - mean) / std over the whole frame.

    All means and deviations come from one aggregate over the input (partial
    aggregation on every task, one row at the end), which the plan then carries
    as constants. ``sample`` picks the sample deviation, else the population one.
    They are those of ``like`` if given, as when new rows are scored by a fitted model.
    A zero deviation gives 0 (or null when ``zero_when_constant`` is false).
    """
    cols = list(cols)
    std = F.stddev_samp if sample else F.stddev_pop
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), std(c).alias(f"s{i}")]
    stats = (df if like is None else like).agg(*aggs).first()
    scaled = {}
    for i, c in enumerate(cols):
        mean, dev = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or dev is None:
            scaled[c] = F.lit(None).cast("double")
            continue
        if dev == 0:
            z = F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.lit(0.0 if zero_when_constant else None))
        else:
            z = (F.col(c) - F.lit(float(mean))) / F.lit(float(dev))
        scaled[c] = z.cast("double")
    return df.withColumns(scaled)


def standardize_by_class(df: DataFrame, cols: Sequence[str], by: str, sample: bool = True) -> DataFrame:
    """Replace each column by its z-score within the row's ``by`` class.

    ``by`` is a label with a handful of values; its statistics table is broadcast.
    A zero or undefined deviation gives null.
    """
    std = F.stddev_samp if sample else F.stddev_pop
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), std(c).alias(f"_std_{c}")]
    stats = df.groupBy(by).agg(*aggs)
    joined = df.join(F.broadcast(stats), by, "left")
    scaled = {c: F.when(F.col(f"_std_{c}") != 0,
                        (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_std_{c}")).cast("double")
              for c in cols}
    return joined.withColumns(scaled).select(*df.columns)
