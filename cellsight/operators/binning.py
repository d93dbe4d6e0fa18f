"""Equal-width binning computed separately per class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int = 5) -> Column:
    """Right-closed equal-width bin 0..bins-1 of x over [lo, hi].

    Bin 0 holds x <= lo + w; bin k holds lo + k*w < x <= lo + (k+1)*w; the last
    bin takes the rest. When lo = hi every value falls in the middle bin. Null x
    gives null.
    """
    w = (hi - lo) / bins
    chain = None
    for k in range(bins - 1):
        cond = x <= lo + (k + 1) * w
        chain = F.when(cond, F.lit(k)) if chain is None else chain.when(cond, F.lit(k))
    binned = chain.otherwise(F.lit(bins - 1))
    return F.when(x.isNull(), F.lit(None)).when(lo == hi, F.lit(bins // 2)).otherwise(binned).cast("int")


def bin_by_class(df: DataFrame, value: str, by: str, out: str, bins: int = 5) -> DataFrame:
    """Add ``out``: the equal-width bin of ``value`` with range taken per ``by`` class.

    ``by`` is a label column with a handful of values, so its range table is
    broadcast: a join on two keys must not shuffle all rows into two tasks.
    """
    ranges = (df.filter(F.col(value).isNotNull()).groupBy(by)
              .agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")))
    joined = df.join(F.broadcast(ranges), by, "left")
    return joined.select(*df.columns, equal_width_bin(F.col(value), F.col("_lo"), F.col("_hi"), bins).alias(out))
