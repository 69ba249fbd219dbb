"""Exact medians per group, in the same few steps for groups of any size.

Spark's exact ``percentile`` keeps a value-to-count map per group, so one hot
group with many distinct values needs that whole map in one task. Here an
approximate quantile sketch, whose rank error is bounded, first names two
values that enclose the median. The values between them, about a five-hundredth of
the group, are then counted and put in order, and those below only counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How many times the sketch's rank error the enclosing values lie from the middle.
MARGIN = 10


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    accuracy: int = 10_000,
    attach: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Exact median of ``value`` per ``keys``: the middle value, or the mean of
    the two middle values for an even count. Groups without a non-null value
    are absent.

    The sketch's rank error is at most a group's size divided by ``accuracy``.
    ``attach(df, per_group)`` joins a frame with one row per group to the
    rows. Pass one that keeps hot groups spread over tasks; the default joins on ``keys``.
    """
    keys = list(keys)
    attach = attach or (lambda rows, per_group: rows.join(per_group, keys))
    v = F.col(value).cast("double")
    near = [0.5 - MARGIN / accuracy, 0.5 + MARGIN / accuracy]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(v, near, accuracy).alias("_near"), F.count(v).alias("_n"))
    rows = attach(df, bounds.filter(F.col("_n") > 0)).filter(v <= F.col("_near")[1])
    # All values below the enclosed ones count as one, which comes first.
    enclosed = F.when(v >= F.col("_near")[0], v)
    counts = rows.groupBy(*keys, enclosed.alias("_v")).agg(F.count(F.lit(1)).alias("_c"), F.max("_n").alias("_n"))
    return _middle(counts, keys)


def _middle(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Median per group of ``_n`` values, from how often (``_c``) each value ``_v`` occurs."""
    upto = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*keys, "_v", "_c", "_n", F.sum("_c").over(upto).alias("_cum"))

    def at_rank(k: Column) -> Column:
        return F.max(F.when((F.col("_cum") - F.col("_c") < k) & (k <= F.col("_cum")), F.col("_v")))

    middle = at_rank(F.floor((F.col("_n") + 1) / 2)) + at_rank(F.floor(F.col("_n") / 2) + 1)
    return ranked.groupBy(*keys).agg((middle.cast("double") / F.lit(2.0)).alias("median"))


def discrete_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median per group for values with few distinct levels.

    One aggregation counts each distinct value per group (a partial
    aggregation, so a hot group costs one row per distinct value per task);
    a running count over that small histogram finds the middle ranks. Memory
    per group is bounded by its number of distinct values, which suits whole
    millisecond intervals or other quantised readings; use
    :func:`group_median` for continuous values.
    """
    keys = list(keys)
    hist = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    sizes = F.sum("_c").over(Window.partitionBy(*keys))
    return _middle(hist.withColumn("_n", sizes), keys)
