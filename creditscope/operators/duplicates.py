"""Copied records: groups of rows equal in every non-key column, nulls equal.

All operators aggregate instead of ranking inside a window.  A window
partitioned by the record columns would sort every copy of a record in one
task; an aggregate combines copies map-side, so even a record repeated across a
third of the table costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditscope.operators.sizing import broadcast_threshold, materialize, measured_bytes

#: Copies of one record that are emitted from one array.
CHUNK = 10_000


def _cols(cols: list[str]):
    return [F.col(f"`{c}`") for c in cols]


def duplicate_groups(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Combinations of ``cols`` seen on two or more rows: the values, ``copies`` and ``min_id``."""
    return (
        df.groupBy(*_cols(cols))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("min_id"))
        .where(F.col("copies") > 1)
    )


def dedupe(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """One row per group of rows equal in ``cols``: the values with the lowest non-null key.

    The kept row is exactly an input row (its columns are the group's values),
    exact repeats collapse, and applying it twice changes nothing.
    """
    kept = df.groupBy(*_cols(cols)).agg(F.min(key).alias(key))
    return kept.select(*_cols(df.columns))


def _with_repeated_hash(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` without most of the rows that have no copy.

    Equal records have equal hashes, so a row whose hash occurs once has no copy.  Only
    hashes are shuffled to find the repeated ones; when those are many, all rows stay.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*_cols(cols)))
    repeated = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    if measured_bytes(repeated) > broadcast_threshold(df):
        return df
    return hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(*_cols(df.columns))


def duplicate_rows(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """The rows a dedupe removes: every row of a group but one row with its lowest key.

    Rows are ordered by key ascending, null keys last; a group of c rows gives
    c - 1 rows of (key, kept key).  Counting per (record, key) first keeps the
    shuffles small and lets a massively repeated row be emitted by ``explode``.
    """
    df = _with_repeated_hash(df, cols)
    per_key = df.groupBy(*_cols(cols), F.col(key)).agg(F.count(F.lit(1)).alias("_n"))
    groups = (
        per_key.groupBy(*_cols(cols))
        .agg(F.sum("_n").alias("_copies"), F.min(key).alias("_kept"))
        .where(F.col("_copies") > 1)
    )
    cond = [per_key[c].eqNullSafe(groups[c]) for c in cols]
    joined = per_key.join(groups, cond, "inner").select(
        per_key[key].alias(key), F.col("_kept"), F.col("_n")
    )
    emit = F.col("_n") - F.when(F.col(key).eqNullSafe(F.col("_kept")), F.lit(1)).otherwise(F.lit(0))
    # Copies are emitted in chunks dealt over all tasks, so neither an array nor a task grows with one record.
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_emit") - 1) / CHUNK))
    parts = joined.withColumn("_emit", emit).where(F.col("_emit") > 0).withColumn("_chunk", F.explode(chunks))
    parts = parts.repartition(F.col(key), F.col("_chunk"))
    size = F.least(F.lit(CHUNK), F.col("_emit") - F.col("_chunk") * CHUNK).cast("int")
    return parts.withColumn("_one", F.explode(F.array_repeat(F.lit(1), size))).select(key, F.col("_kept").alias("kept_id"))


def remove_matching(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``ids`` (delete by subquery); null keys stay."""
    listed = ids.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(listed, on=key, how="left_anti")
