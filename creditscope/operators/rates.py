"""Rates, outcome counts and comparisons per group.

Every aggregate here is a ``groupBy`` with partial (map-side) aggregation, so a
hot group costs one partial row per task before the shuffle.  Post-processing
windows run over the small result (tiers, bins, segments), never over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate(num: Column, den: Column, scale: float = 100.0) -> Column:
    """scale * num / den; null when den is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))


def outcome_counts(df: DataFrame, flag: str, by: list[str]) -> DataFrame:
    """positives, negatives, total and rate (percent) of a 0/1 ``flag`` per group; empty-positive groups stay."""
    out = df.groupBy(*by).agg(
        F.count_if(F.col(flag) == 1).alias("positives"),
        F.count_if(F.col(flag) != 1).alias("negatives"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.withColumn("rate", rate(F.col("positives"), F.col("total")))


def tier_summary(df: DataFrame, tier: str, order: str, flag: str, value: str) -> DataFrame:
    """Clients, defaulters, rate and value range per tier (one row per non-empty tier)."""
    return (
        df.where(F.col(tier).isNotNull())
        .groupBy(tier, order)
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.sum(F.col(flag).cast("long")).alias("defaulters"),
            F.min(value).alias("min_balance"),
            F.max(value).alias("max_balance"),
        )
        .withColumn("default_rate", rate(F.col("defaulters"), F.col("clients")))
    )


def rate_by_bin(rows: DataFrame, bins: DataFrame, flag: str, bin_col: str = "bin") -> DataFrame:
    """Clients, defaulters and rate per bin, keeping empty bins with clients 0 and a null rate.

    ``bins`` is the full bin table (a ``spark.range`` list); rows outside every
    bin (null ``bin``) are dropped.
    """
    counts = (
        rows.where(F.col(bin_col).isNotNull())
        .groupBy(bin_col)
        .agg(F.count(F.lit(1)).alias("clients"), F.sum(F.col(flag).cast("long")).alias("defaulters"))
    )
    out = bins.join(counts, on=bin_col, how="left")
    return out.select(
        *bins.columns,
        F.coalesce(F.col("clients"), F.lit(0)).cast("long").alias("clients"),
        F.coalesce(F.col("defaulters"), F.lit(0)).cast("long").alias("defaulters"),
        rate(F.col("defaulters"), F.col("clients")).alias("default_rate"),
    )


def crosstab(df: DataFrame, a: str, b: str, a_levels: list, b_levels: list) -> DataFrame:
    """Zero-filled contingency counts of ``a`` by ``b`` over declared level lists."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("clients"))
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = df.sparkSession.createDataFrame(
        [(x, y) for x in a_levels for y in b_levels], f"`{a}` {fields[a]}, `{b}` {fields[b]}"
    )
    return cells.join(counts, on=[a, b], how="left").withColumn(
        "clients", F.coalesce(F.col("clients"), F.lit(0)).cast("long")
    )


def pct_change_scan(df: DataFrame, rate_col: str, order_col: str) -> DataFrame:
    """Percent change of a rate from each row to the next in ``order_col``, over a small bin table.

    Empty rates take the last non-null rate before them; the first row and 0 to
    0 give 0; a rise from 0 gives null.
    """
    w = Window.orderBy(order_col)
    filled = F.last(F.col(rate_col), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_filled", filled)
    prev = F.lag("_filled").over(w)
    cur = F.col("_filled")
    change = (
        F.when(prev.isNull() & cur.isNull(), F.lit(0.0))
        .when(prev.isNull(), F.lit(0.0))
        .when(cur.isNull(), F.lit(0.0))
        .when((prev == 0) & (cur == 0), F.lit(0.0))
        .when(prev == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(100.0) * (cur - prev) / prev)
    )
    return df.withColumn("pct_change", change).drop("_filled")


def waterfall(df: DataFrame, value: str, order_col: str) -> DataFrame:
    """The first row's value, then successive differences, and their running sum, over a tier table."""
    w = Window.orderBy(order_col)
    step = F.when(F.lag(order_col).over(w).isNull(), F.col(value)).otherwise(
        F.col(value) - F.lag(value).over(w)
    )
    return df.withColumn("step", step).withColumn(
        "cumulative", F.sum("step").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def change_vs_control(df: DataFrame, key: str, control: str, metrics: list[str]) -> DataFrame:
    """100 x (segment - control) / control for each metric, against the control row's values."""
    ctrl = df.where(F.col(key) == control)
    base = {m: ctrl.select(m).scalar() for m in metrics}
    out = df.where(F.col(key) != control)
    for m in metrics:
        out = out.withColumn(
            f"{m}_change",
            F.try_divide(F.lit(100.0) * (F.col(m) - base[m]), base[m].cast("double")),
        )
    return out
