"""Materialising small tables and broadcasting them only behind a measured size.

A lookup built by an aggregate (donor values, fences, bin tables) is usually
tiny, but its size is not bounded by the schema: dirty keys such as free-text
job values grow with the data.  ``materialize`` cuts its lineage with a
reliable checkpoint, and ``join_small`` measures the materialised rows and
broadcasts them only when they fit the threshold, falling back to a shuffle
join (with AQE skew handling) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.session import ensure_checkpoint_dir

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with a one-node lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _items_bytes(items: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
        return F.aggregate(items, F.lit(0).cast("long"), lambda total, item: total + _value_bytes(item, kind))
    return F.size(items).cast("long") * 8


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes of one value; text, arrays, maps and structs count by what they hold."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        held = F.octet_length(value).cast("long")
    elif isinstance(kind, T.ArrayType):
        held = _items_bytes(value, kind.elementType)
    elif isinstance(kind, T.MapType):
        held = _items_bytes(F.map_keys(value), kind.keyType) + _items_bytes(F.map_values(value), kind.valueType)
    elif isinstance(kind, T.StructType):
        held = sum((_value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(0).cast("long"))
    else:
        return F.lit(8).cast("long")
    return F.coalesce(held, F.lit(0).cast("long")) + 8


def _row_bytes(schema: T.StructType) -> Column:
    return sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields), F.lit(0).cast("long"))


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the rows of a (materialised) DataFrame, measured in one aggregate."""
    row = df.agg(F.sum(_row_bytes(df.schema)).alias("b")).first()
    return int(row["b"] or 0)


def broadcast_threshold(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.creditscope.broadcast.maxBytes", None)
    return int(raw) if raw else DEFAULT_BROADCAST_BYTES


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``big`` to a materialised ``small`` side, broadcasting it only if it measures small."""
    limit = broadcast_threshold(big) if max_bytes is None else max_bytes
    side = F.broadcast(small) if measured_bytes(small) <= limit else small
    return big.join(side, on, how)
