"""Profiling: column inventories, null/blank/untrimmed audits, key checks, value counts, summaries.

Every audit is one aggregate pass per table, unpivoted afterwards with
``stack``; row-level reports are one narrow projection with ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.operators.sizing import join_small, materialize


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def unpivot_row(one_row: DataFrame, label: str, groups: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Turn one wide row into one row per group: ``groups`` maps a label to (output name, input column)."""
    structs = []
    for key, pairs in groups.items():
        structs.append(F.struct(F.lit(key).alias(label), *[_q(src).alias(dst) for dst, src in pairs]))
    return one_row.select(F.inline(F.array(*structs)))


def table_info(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null and total_rows for every column, in schema order."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(_q(f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("total_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*structs)))


def quality_audit(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: total_rows, null_count, blank_count and untrimmed_count, in one pass.

    Blank means equal to ''; untrimmed means a non-null text value that differs
    from its trimmed form (a blank is not untrimmed).  Both are 0 for non-text
    columns, which are never compared with text.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if _is_text(df, f.name):
            aggs.append(F.count_if(c == F.lit("")).alias(f"_blank{i}"))
            aggs.append(F.count_if(c != F.trim(c)).alias(f"_untrim{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        text = _is_text(df, f.name)
        fields = [F.lit(f.name).alias("column_name"), F.col("_rows").alias("total_rows"),
                  F.col(f"_null{i}").alias("null_count"),
                  (F.col(f"_blank{i}") if text else F.lit(0).cast("long")).alias("blank_count"),
                  (F.col(f"_untrim{i}") if text else F.lit(0).cast("long")).alias("untrimmed_count")]
        if table_name is not None:
            fields.insert(0, F.lit(table_name).alias("table_name"))
        structs.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Nulls per column in one pass: column_name, null_count."""
    cols = cols or df.columns
    wide = df.agg(*[F.count_if(_q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                           for i, c in enumerate(cols)]))
    )


def missing_rows(df: DataFrame, key: str, cols: list[str] | None = None) -> DataFrame:
    """One row per (row, column) that is missing: kind 'null', or 'blank' for text equal to ''."""
    cols = cols or df.columns
    items = []
    for c in cols:
        kind = F.when(_q(c).isNull(), F.lit("null"))
        if _is_text(df, c):
            kind = kind.when(_q(c) == F.lit(""), F.lit("blank"))
        items.append(F.struct(F.lit(c).alias("column_name"), kind.alias("kind")))
    found = F.filter(F.array(*items), lambda s: s["kind"].isNotNull())
    return df.select(_q(key).alias(key), F.explode(found).alias("_m")).select(
        key, F.col("_m.column_name").alias("column_name"), F.col("_m.kind").alias("kind")
    )


def untrimmed_rows(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per (row, text column) whose value has leading or trailing spaces."""
    items = [
        F.struct(F.lit(c).alias("column_name"), _q(c).alias("value"), F.trim(_q(c)).alias("trimmed"))
        for c in cols
    ]
    found = F.filter(F.array(*items), lambda s: s["value"] != s["trimmed"])
    return df.select(_q(key).alias(key), F.explode(found).alias("_u")).select(
        key, "_u.column_name", "_u.value", "_u.trimmed"
    )


def key_check(df: DataFrame, key: str) -> DataFrame:
    """Repeated keys and the null-key group: key, occurrences, identical.

    The count per key is a narrow shuffle of the key alone.  The repeated keys are
    written and measured, so that the rows stay where they are unless those keys are
    many; only the rows that have them are compared in full.  ``identical`` tells whether all
    rows of the group agree in every column, nulls equal.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = materialize(counts.where((F.col("occurrences") > 1) | F.col(key).isNull()).select(_q(key).alias("_repeated")))
    rows = join_small(df, repeated, _q(key).eqNullSafe(F.col("_repeated")), "left_semi")
    others = [c for c in df.columns if c != key]
    whole = F.struct(*[_q(c) for c in others])
    detail = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
    )
    return detail.select(key, "occurrences", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def value_combinations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct raw combinations of ``cols`` (null is a value) with their row counts."""
    return df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, col: str, dropna: bool = False) -> DataFrame:
    """Rows and percent share per value of ``col``; the null group is kept unless ``dropna``."""
    base = df.where(_q(col).isNotNull()) if dropna else df
    counts = base.groupBy(_q(col)).agg(F.count(F.lit(1)).alias("rows"))
    (total,) = [counts.agg(F.sum("rows").alias("t")).select("t").scalar()]
    return counts.withColumn("share", F.lit(100.0) * F.col("rows") / total)


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """count, mean, std (sample), min, q1, median, q3 and max per column (and group), long form.

    Quartiles interpolate linearly at position p(count - 1).
    """
    by = by or []
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(_q(c)).alias(f"count{i}"),
            F.avg(_q(c)).alias(f"mean{i}"),
            F.stddev_samp(_q(c)).alias(f"std{i}"),
            F.min(_q(c)).alias(f"min{i}"),
            F.percentile(_q(c), [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(_q(c)).alias(f"max{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"count{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").cast("double").alias("min"),
                F.col(f"q{i}")[0].alias("q1"),
                F.col(f"q{i}")[1].alias("median"),
                F.col(f"q{i}")[2].alias("q3"),
                F.col(f"max{i}").cast("double").alias("max"),
            )
        )
    return wide.select(*by, F.inline(F.array(*structs)))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)
