"""The numbers behind histograms, density curves, box plots and scatter plots.

Each works on rows collapsed to (group, value, count) first, so its cost
follows the number of distinct values, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditscope.operators.binning import with_equal_width_bin
from creditscope.operators.sizing import materialize


def histogram(df: DataFrame, col: str, bins: int, by: str, levels: list) -> DataFrame:
    """Counts in ``bins`` equal left-closed bins over the shared range (maximum in the last bin).

    One row per bin and group level, zero counts included, with edges ``lo``, ``hi``.
    """
    rows, table = with_equal_width_bin(df.where(F.col(col).isNotNull()), col, bins, lower_pad=0.0, closed="left")
    counts = rows.groupBy("bin", by).agg(F.count(F.lit(1)).alias("clients"))
    grid = table.select("bin", "lo", "hi", F.explode(F.array(*[F.lit(v) for v in levels])).alias(by))
    grid = grid.withColumn(by, F.col(by).cast(df.schema[by].dataType))
    return grid.join(counts, on=["bin", by], how="left").select(
        "bin", by, "lo", "hi", F.coalesce(F.col("clients"), F.lit(0)).cast("long").alias("clients")
    )


def auto_bin_count(df: DataFrame, col: str) -> DataFrame:
    """One row: the automatic equal-width bin count, the narrower of Sturges and Freedman-Diaconis widths.

    Sturges' width is range / (log2 n + 1); Freedman-Diaconis' is 2 IQR n^(-1/3).
    The count is ceil(range / width), at least 1.
    """
    x = F.col(col).cast("double")
    s = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("a"), F.max(x).alias("b"),
        F.percentile(x, [0.25, 0.75]).alias("q"),
    )
    rng = F.col("b") - F.col("a")
    sturges = rng / (F.log2(F.col("n")) + 1)
    fd = F.lit(2.0) * (F.col("q")[1] - F.col("q")[0]) * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3))
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.ceil(rng / width), F.lit(1))).otherwise(F.lit(1))
    return s.select(bins.cast("int").alias("bins"))


def column_histograms(df: DataFrame, columns: list[str], least_width: float = 1.0) -> DataFrame:
    """A histogram of each of several numeric ``columns``, all in one pass over the table.

    The bars of a column are equally wide and as many as its values suggest: the narrower of
    the widths by Sturges and by Freedman and Diaconis counts, never below
    ``least_width``.  Bars are closed on the left, the last one on both sides.  One row per column and
    bar, empty ones included; nulls are left out, and a column without values has no row.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    counts = materialize(df.select(F.inline(values)).where("x is not null").groupBy("column_name", "x").agg(F.count("*").alias("c")))
    shape = counts.groupBy("column_name").agg(
        F.sum("c").alias("n"), F.min("x").alias("a"), F.max("x").alias("b"), F.percentile("x", [0.25, 0.75], F.col("c")).alias("q")
    )
    sturges = F.expr("(b - a) / (log2(n) + 1)")
    spread = F.expr("if(q[1] > q[0], 2 * (q[1] - q[0]) / pow(n, 1 / 3D), null)")
    width = F.greatest(F.least(sturges, spread), F.lit(least_width))
    bars = materialize(shape.select("column_name", "a", "b", F.when(F.col("b") > F.col("a"), F.ceil((F.col("b") - F.col("a")) / width)).otherwise(1).cast("int").alias("m")))
    place = F.expr("if(b > a, least(int(floor((x - a) * m / (b - a))), m - 1), 0)").alias("bin")
    held = counts.join(F.broadcast(bars), "column_name").groupBy("column_name", place).agg(F.sum("c").alias("clients"))
    grid = bars.select("*", F.explode(F.expr("sequence(0, m - 1)")).alias("bin"))
    edges = F.expr("a + (b - a) * bin / m").alias("lo"), F.expr("a + (b - a) * (bin + 1) / m").alias("hi")
    return grid.join(held, ["column_name", "bin"], "left").select("column_name", "bin", *edges, F.coalesce("clients", F.lit(0)).alias("clients"))


def kde(df: DataFrame, col: str, by: str, grid: int = 200, pad: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` points from min - ``pad`` h to max + ``pad`` h.

    h = s * n^(-1/5) (s the sample standard deviation); each point's density is
    a count-weighted sum over distinct values, so the work is distinct values x
    grid points.  Groups with fewer than two distinct values get no rows.
    """
    counts = materialize(
        df.where(F.col(col).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("c"))
    )
    x = F.col(col).cast("double")
    stats = (
        df.where(F.col(col).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp(x).alias("s"),
            F.min(x).alias("a"),
            F.max(x).alias("b"),
        )
        .join(counts.groupBy(by).agg(F.count(F.lit(1)).alias("distinct")), on=by, how="inner")
        .where(F.col("distinct") >= 2)
    )
    n = F.col("n").cast("double")
    stats = stats.withColumn("h", F.col("s") * F.pow(n, F.lit(-0.2)))
    stats = stats.withColumn("g0", F.col("a") - F.lit(pad) * F.col("h")).withColumn(
        "step", (F.col("b") + F.lit(pad) * F.col("h") - F.col("g0")) / F.lit(grid - 1)
    )
    joined = counts.join(stats.select(by, "n", "h", "g0", "step"), on=by, how="inner")
    points = F.sequence(F.lit(0), F.lit(grid - 1))
    contrib = F.transform(
        points,
        lambda j: F.col("c")
        * F.exp(-F.pow((F.col("g0") + j * F.col("step") - x) / F.col("h"), 2) / F.lit(2.0)),
    )
    exploded = joined.select(by, "n", "h", "g0", "step", F.posexplode(contrib).alias("point", "w"))
    dens = exploded.groupBy(by, "point", "n", "h", "g0", "step").agg(F.sum("w").alias("w"))
    return dens.select(
        by,
        F.col("point").cast("int").alias("point"),
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.col("w") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per group: n, q1, median, q3 (linear interpolation), whiskers within the 1.5 IQR fences, outliers."""
    counts = materialize(
        df.where(F.col(col).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("c"))
    )
    q = counts.groupBy(by).agg(
        F.sum("c").alias("n"), F.percentile(F.col(col), [0.25, 0.5, 0.75], F.col("c")).alias("_q")
    )
    q = q.select(
        by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lo", F.col("q1") - F.lit(1.5) * iqr).withColumn("_hi", F.col("q3") + F.lit(1.5) * iqr)
    joined = counts.join(q.select(by, "_lo", "_hi"), on=by, how="inner")
    v = F.col(col)
    whisk = joined.groupBy(by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("c")).otherwise(F.lit(0))).alias("outliers"),
    )
    return q.drop("_lo", "_hi").join(whisk, on=by, how="inner")
