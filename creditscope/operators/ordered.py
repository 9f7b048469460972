"""Running totals in a global order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task.
Instead, rows are cut into buckets along the order key at approximate
quantiles (only the cut points reach the driver), running totals are computed
inside each bucket, and each bucket's offset - the totals of all earlier
buckets - comes from a tiny per-bucket table that is broadcast back.  Equal
keys always share a bucket, so ties stay together.

Callers collapse rows to distinct keys with counts first, so a hot value such
as a balance of 0 is one row here, not a tenth of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditscope.operators.sizing import join_small, materialize


def _bucket_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, parts * 2)


def running_totals(
    df: DataFrame,
    key: str,
    sums: list[str],
    tiebreak: list[Column] | None = None,
    by: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum) and ``before_<c>`` (exclusive) for each column in ``sums``.

    Order is ``key`` ascending (numeric), then ``tiebreak``; totals restart for
    each combination of ``by``.  With ``buckets=1`` each ``by`` group is one
    window partition, for groups already bounded in size.  Rows with equal ``key`` and ``tiebreak`` get a
    deterministic but arbitrary order among themselves, so collapse them first.
    """
    by = by or []
    tiebreak = tiebreak or []
    n = buckets or _bucket_count(df)
    bucketed = df
    if n > 1:
        probs = [i / n for i in range(1, n)]
        cuts_row = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10000).alias("c")).first()
        cuts = sorted(set(float(c) for c in (cuts_row["c"] or []) if c is not None))
    else:
        cuts = []
    if cuts:
        cut_array = F.array(*[F.lit(c) for c in cuts])
        bucket = F.size(F.filter(cut_array, lambda c: c < F.col(key).cast("double")))
    else:
        bucket = F.lit(0)
    bucketed = bucketed.withColumn("_bucket", bucket.cast("int"))

    order = [F.col(key).asc()] + tiebreak
    w = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = bucketed
    for c in sums:
        local = local.withColumn(f"_in_{c}", F.sum(c).over(w))

    if n == 1:
        out = local
        for c in sums:
            out = out.withColumn(f"cum_{c}", F.col(f"_in_{c}"))
            out = out.withColumn(f"before_{c}", F.col(f"cum_{c}") - F.col(c))
        return out.drop("_bucket", *[f"_in_{c}" for c in sums])
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    wb = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        totals.select(
            *by,
            "_bucket",
            *[F.coalesce(F.sum(f"_tot_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in sums],
        )
    )
    # One row per (group, bucket): broadcast only when it measures small.
    out = join_small(local, offsets, on=[*by, "_bucket"], how="left")
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
        out = out.withColumn(f"before_{c}", F.col(f"cum_{c}") - F.col(c))
    drop = ["_bucket"] + [f"_in_{c}" for c in sums] + [f"_off_{c}" for c in sums]
    return out.drop(*drop)
