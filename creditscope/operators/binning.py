"""Tiers and bins: row-level projections against a handful of broadcast cut points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.functions.tiers import TIER4_LABELS, TIER6_LABELS, label_of, tier4_order, tier6_order
from creditscope.operators.quantiles import quantiles, quartile_fences, scalars


def with_tier6(df: DataFrame, col: str, fences: DataFrame | None = None, k: float = 1.5) -> DataFrame:
    """Adds ``tier_order`` 1..6 and ``tier`` cut at the fences and quartiles of ``col``."""
    fences = fences if fences is not None else quartile_fences(df, col, k)
    lo, q1, q2, q3, hi = scalars(fences, "lower_fence", "q1", "q2", "q3", "upper_fence")
    x = F.col(col)
    return df.withColumn("tier_order", tier6_order(x, lo, q1, q2, q3, hi)).withColumn(
        "tier", label_of(F.col("tier_order"), TIER6_LABELS)
    )


def with_tier4(df: DataFrame, col: str, fences: DataFrame | None = None) -> DataFrame:
    """Adds ``tier_order`` 1..4 and ``tier`` cut at the quartiles; ties share a tier (not ``ntile``)."""
    fences = fences if fences is not None else quartile_fences(df, col)
    q1, q2, q3 = scalars(fences, "q1", "q2", "q3")
    return df.withColumn("tier_order", tier4_order(F.col(col), q1, q2, q3)).withColumn(
        "tier", label_of(F.col("tier_order"), TIER4_LABELS)
    )


def with_quantile_bands(
    df: DataFrame, col: str, probs: list[float], labels: list[str], label_col: str, order_col: str
) -> DataFrame:
    """Right-closed bands at the given quantiles: first label if x <= c1, then <= c2, ..., else last."""
    q = quantiles(df, col, {f"c{i}": p for i, p in enumerate(probs)})
    cuts = scalars(q, *[f"c{i}" for i in range(len(probs))])
    x = F.col(col)
    order = F.when(x.isNull(), F.lit(None).cast("int"))
    for i, c in enumerate(cuts):
        order = order.when(x <= c, F.lit(i + 1))
    order = order.otherwise(F.lit(len(labels)))
    return df.withColumn(order_col, order).withColumn(label_col, label_of(F.col(order_col), labels))


def range_of(df: DataFrame, col: str) -> DataFrame:
    """One row: a = min and b = max of ``col`` as doubles."""
    return df.agg(F.min(col).cast("double").alias("a"), F.max(col).cast("double").alias("b"))


def equal_width_edges(a: Column, b: Column, n: int, k: Column, lower_pad: float = 0.0) -> Column:
    """Edge ``k`` of n equal bins over [a, b]: a + (b - a) k / n; edge 0 lowered by pad * (b - a)."""
    edge = a + (b - a) * k / F.lit(n)
    if lower_pad:
        edge = F.when(k == 0, a - (b - a) * F.lit(lower_pad)).otherwise(edge)
    return edge


def with_equal_width_bin(
    df: DataFrame, col: str, n: int, lower_pad: float = 0.001, closed: str = "right"
) -> tuple[DataFrame, DataFrame]:
    """Assign each value to one of ``n`` equal-width bins spanning its range.

    ``closed='right'``: bin k is (edge k, edge k+1] with edge 0 lowered by
    ``lower_pad`` of the range, so the minimum lands in bin 0.
    ``closed='left'``: bin k is [edge k, edge k+1) and the maximum joins the
    last bin.  The index comes from arithmetic and is then checked against the
    edges themselves, so rounding can never put a value on the wrong side of an
    edge.  Returns (rows with ``bin``, the full bin table with ``lo`` and ``hi``).
    """
    ab = range_of(df, col)
    a, b = scalars(ab, "a", "b")
    x = F.col(col).cast("double")
    pad = lower_pad if closed == "right" else 0.0

    def edge(k: Column) -> Column:
        return equal_width_edges(a, b, n, k, pad)

    width = b - a
    if closed == "right":
        guess = F.when(width == 0, F.lit(0)).otherwise(F.ceil((x - a) * F.lit(n) / width) - 1)
    else:
        guess = F.when(width == 0, F.lit(0)).otherwise(F.floor((x - a) * F.lit(n) / width))
    g = F.least(F.greatest(guess.cast("int"), F.lit(0)), F.lit(n - 1))
    if closed == "right":
        fixed = F.when((g > 0) & (x <= edge(g)), g - 1).when((g < n - 1) & (x > edge(g + 1)), g + 1).otherwise(g)
    else:
        fixed = F.when((g > 0) & (x < edge(g)), g - 1).when((g < n - 1) & (x >= edge(g + 1)), g + 1).otherwise(g)
    rows = df.withColumn("bin", F.when(x.isNull(), F.lit(None).cast("int")).otherwise(fixed.cast("int")))
    spark: SparkSession = df.sparkSession
    k = F.col("id").cast("int")
    bins = spark.range(n).select(k.alias("bin"), edge(k).alias("lo"), edge(k + 1).alias("hi"))
    return rows, bins


def fixed_step_bin(x: Column, start: int, stop: int, step: int) -> Column:
    """Right-closed integer bins (start + step k, start + step (k+1)] over (start, stop]; null outside."""
    inside = (x > start) & (x <= stop)
    k = F.floor((x.cast("long") - F.lit(start) + F.lit(step - 1)) / F.lit(step)).cast("int") - 1
    return F.when(inside, k)


def fixed_step_bins(spark: SparkSession, start: int, stop: int, step: int) -> DataFrame:
    """Table of all bins of ``fixed_step_bin`` with integer ``lo`` and ``hi``."""
    n = (stop - start) // step
    k = F.col("id").cast("int")
    return spark.range(n).select(
        k.alias("bin"),
        (F.lit(start) + k * step).cast("int").alias("lo"),
        (F.lit(start) + (k + 1) * step).cast("int").alias("hi"),
    )
