"""Quantiles, outlier fences and the transforms that depend on them.

Exact quantiles use ``percentile``, which interpolates linearly at position
p(n - 1) of the sorted values, as the analysis expects.  Its partial
aggregates keep one count per distinct value, so its memory is bounded by the
value domain (integer balances have about 115,000 distinct values whatever the
row count).  ``approx_quantiles`` is the option for unbounded real-valued
domains.

Global results are one-row DataFrames.  ``scalars`` turns their columns into
scalar subqueries, which Spark evaluates once per query and inlines like
literals: no join, and no value passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantiles(df: DataFrame, col: str, probs: dict[str, float], by: list[str] | None = None) -> DataFrame:
    """Linear-interpolation quantiles of ``col`` over non-null values, one column per name in ``probs``."""
    names = list(probs)
    exprs = [
        F.count(col).alias("n"),
        F.percentile(F.col(col), [float(probs[k]) for k in names]).alias("_q"),
    ]
    grouped = df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)
    return grouped.select(*(by or []), "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def quartile_fences(df: DataFrame, col: str, k: float = 1.5, by: list[str] | None = None) -> DataFrame:
    """n, q1, q2, q3, iqr and the fences q1 - k iqr, q3 + k iqr of ``col``."""
    q = quantiles(df, col, {"q1": 0.25, "q2": 0.5, "q3": 0.75}, by)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *(by or []),
        "n",
        "q1",
        "q2",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def approx_quantiles(
    df: DataFrame, col: str, probs: dict[str, float], relative_error: float = 0.001
) -> DataFrame:
    """Quantiles within a rank error of ``relative_error`` * n, each a value present in the data."""
    names = list(probs)
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.agg(
        F.count(col).alias("n"),
        F.percentile_approx(F.col(col), [float(probs[k]) for k in names], accuracy).alias("_q"),
    ).select("n", *[F.col("_q")[i].cast("double").alias(k) for i, k in enumerate(names)])


def scalars(one_row: DataFrame, *cols: str) -> list[Column]:
    """Scalar-subquery columns for the given columns of a one-row DataFrame."""
    return [one_row.select(c).scalar() for c in cols]


def flag_outliers(df: DataFrame, col: str, fences: DataFrame) -> DataFrame:
    """Rows strictly outside the fences, with ``side`` 'low' or 'high'; fence values are not outliers."""
    lo, hi = scalars(fences, "lower_fence", "upper_fence")
    x = F.col(col)
    side = F.when(x < lo, F.lit("low")).when(x > hi, F.lit("high"))
    return df.withColumn("side", side).where(F.col("side").isNotNull())


def drop_outliers(df: DataFrame, col: str, fences: DataFrame) -> DataFrame:
    """Rows within the fences, fences included; null values are dropped."""
    lo, hi = scalars(fences, "lower_fence", "upper_fence")
    return df.where(F.col(col).between(lo, hi))


def cap_outliers(df: DataFrame, col: str, fences: DataFrame, out: str) -> DataFrame:
    """``out`` = the value clipped to the fences; adds ``capped`` when it changed."""
    lo, hi = scalars(fences, "lower_fence", "upper_fence")
    x = F.col(col).cast("double")
    capped = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return df.withColumn(out, capped).withColumn(
        "capped", F.when(x.isNull(), F.lit(False)).otherwise((x < lo) | (x > hi))
    )


def log_shift(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = ln(x + |m| + 1) with m the minimum non-null value of ``col``."""
    (m,) = scalars(df.agg(F.min(col).cast("double").alias("m")), "m")
    return df.withColumn(out, F.log(F.col(col).cast("double") + F.abs(m) + F.lit(1.0)))


def standardize(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = (x - mean) / sample standard deviation; null when the deviation is 0 or undefined."""
    stats = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s"))
    m, s = scalars(stats, "m", "s")
    z = F.when(s.isNull() | (s == 0), F.lit(None).cast("double")).otherwise(
        (F.col(col).cast("double") - m) / s
    )
    return df.withColumn(out, z)
