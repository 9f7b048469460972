"""Joins and sums over event time that split one busy key over many tasks.

Rows are dealt out by their key and by cells of time.  What a cell needs from
its neighbours is carried or copied into it: the last row before it, the rows
within reach of an interval, or the part of a rolling window that began earlier.
So no task ever holds all rows of a key.  Times count in whole microseconds,
without a time zone; rows with a null key or time match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def micros(rows: DataFrame, time: str) -> Column:
    """Microseconds since 1970 of a timestamp column; those without a zone are taken as they read."""
    if isinstance(rows.schema[time].dataType, T.TimestampType):
        return F.unix_micros(F.col(time))
    since = F.col(time) - F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return (since.cast("interval second").cast("decimal(20,6)") * SECOND).cast("long")


def _cell(width: int) -> Column:
    return F.floor(F.col("_t") / F.lit(width))


def latest_before(rows: DataFrame, others: DataFrame, by: str, time: str, order: str, cell: int = 6 * HOUR) -> DataFrame:
    """``rows`` with ``latest``: that row of ``others`` with the same ``by`` and the greatest ``time`` strictly before.

    Equal times are settled by the greatest ``order``.  ``latest`` is a struct of
    ``time`` and ``order``, null if there is no such row.  Every cell finds the latest
    row inside it; the latest one before the cell is carried over from the
    cells' own maxima, of which a key has one for each cell.
    """
    timed = rows.withColumn("_t", micros(rows, time))
    asked = timed.where(F.col(by).isNotNull() & F.col("_t").isNotNull()).select(F.col(by).alias("_by"), "_t", F.struct(*rows.columns).alias("_row"))
    found = F.struct(micros(others, time).alias("t"), F.col(order).alias("id"), F.col(time).alias("time"))
    known = others.select(F.col(by).alias("_by"), found.alias("_found")).where("_by is not null and _found.t is not null").withColumn("_t", F.col("_found.t"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_cell", _cell(cell))
    inside = Window.partitionBy("_by", "_cell").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    within = both.withColumn("_inside", F.max("_found").over(inside)).where("_row is not null")
    earlier = Window.partitionBy("_by").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_by", "_cell").agg(F.max("_found").alias("_last")).withColumn("_before", F.max("_last").over(earlier)).drop("_last")
    latest = F.coalesce("_inside", "_before")
    named = F.when(latest.isNotNull(), F.struct(latest["time"].alias(time), latest["id"].alias(order)))
    joined = within.join(carried, ["_by", "_cell"]).select("_row.*", named.alias("latest"))
    return joined.unionByName(timed.where(F.col(by).isNull() | F.col("_t").isNull()).drop("_t"), allowMissingColumns=True)


def within_interval(rows: DataFrame, earlier: DataFrame, by: str, time: str, reach: int) -> DataFrame:
    """Pairs (row, earlier, micros) with equal ``by`` whose times differ by more than 0 and at most ``reach`` microseconds.

    Cells are as wide as the interval.  An earlier row stays in its own cell and
    the later one looks into two, so each pair meets exactly once.
    """
    side = lambda df, name: df.select(F.col(by).alias("_by"), micros(df, time).alias("_t"), F.struct(*df.columns).alias(name)).where("_by is not null and _t is not null")
    late = side(rows, "row").withColumn("_cell", F.explode(F.array(_cell(reach), _cell(reach) - 1)))
    early = side(earlier, "earlier").withColumn("_cell", _cell(reach)).withColumnRenamed("_t", "_u")
    gap = F.col("_t") - F.col("_u")
    return late.join(early, ["_by", "_cell"]).where((gap > 0) & (gap <= reach)).select("row", "earlier", gap.alias("micros"))


def rolling_sums(rows: DataFrame, by: str, time: str, sums: dict[str, Column], reach: int) -> DataFrame:
    """Rows with a key and a time, with each of ``sums`` over the rows of the same ``by`` in the last ``reach`` microseconds.

    The window ends with the row's own time, rows of equal time included, and
    leaves out what is exactly ``reach`` old.  Cells are as wide as the window, so it
    covers the current cell up to the row and the end of the cell before.  Rows of
    that cell are copied, moved by ``reach``: those still ahead of the row are in its window.
    Both parts are running totals, so nothing is subtracted and no row is read twice.
    """
    values = [F.coalesce(v, F.lit(0)).alias(f"_{name}") for name, v in sums.items()]
    own = rows.select(F.col(by).alias("_by"), micros(rows, time).alias("_t"), F.struct(*rows.columns).alias("_row"), *values)
    own = own.where("_by is not null and _t is not null")
    copies = own.withColumn("_t", F.col("_t") + reach).withColumn("_row", F.lit(None).cast(own.schema["_row"].dataType))
    both = own.unionByName(copies).withColumn("_cell", _cell(reach))
    cell = Window.partitionBy("_by", "_cell")
    up_to = cell.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    ahead = cell.orderBy(F.col("_t").desc()).rangeBetween(Window.unboundedPreceding, -1)
    here = F.col("_row").isNotNull()
    for name in sums:
        both = both.withColumn(f"_up_{name}", F.sum(F.when(here, F.col(f"_{name}"))).over(up_to))
    for name in sums:
        both = both.withColumn(f"_ahead_{name}", F.sum(F.when(~here, F.col(f"_{name}"))).over(ahead))
    totals = [(F.coalesce(f"_up_{name}", F.lit(0)) + F.coalesce(f"_ahead_{name}", F.lit(0))).alias(name) for name in sums]
    return both.where(here).select("_row.*", *totals)
