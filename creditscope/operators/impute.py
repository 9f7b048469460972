"""Group-wise imputation: a statistic per group from non-null donors, joined back, nulls only.

Donor tables hold one row per key combination, so they are small, but dirty
keys make their size data-dependent.  Each fill materialises its donor table
(a reliable checkpoint) and broadcasts it only after measuring it.  A chain of
fills runs on the distinct combinations of the columns it touches, so it reads
the rows twice however many fills it has.  A row with a null key, or in a group
without donors, keeps its null; non-null values never change.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions.flags import norm_key
from creditscope.operators.sizing import join_small, materialize

STATISTICS = ("mode", "median_floor", "mean_round")


@dataclass(frozen=True)
class FillStep:
    """One fill: ``column`` from the ``statistic`` of donors sharing ``by``.

    ``normalize`` compares keys as trimmed, lower-cased text.
    """

    column: str
    by: tuple[str, ...]
    statistic: str = "mode"
    normalize: bool = False
    name: str = field(default="")

    def label(self) -> str:
        return self.name or f"{self.column}_by_{'_'.join(self.by)}"


def _keys(by, normalize: bool) -> list[Column]:
    return [
        (norm_key(F.col(f"`{k}`")) if normalize else F.col(f"`{k}`")).alias(f"_k{i}")
        for i, k in enumerate(by)
    ]


def _votes(df: DataFrame, column: str, by, normalize: bool, rows: Column) -> DataFrame:
    """Rows (``votes``) of each non-null value ``_v`` per group ``_k0..``."""
    keys = _keys(by, normalize)
    present = F.col(f"`{column}`").isNotNull()
    for k in keys:
        present = present & k.isNotNull()
    return df.where(present).groupBy(*keys, F.col(f"`{column}`").alias("_v")).agg(F.sum(rows).alias("votes"))


def _top() -> Column:
    """Most frequent value; ties go to the lowest in binary (code-point) order."""
    return F.min_by(F.col("_v"), F.struct(-F.col("votes"), F.col("_v")))


def _stat(statistic: str) -> Column:
    if statistic == "mode":
        return _top()
    if statistic == "median_floor":
        return F.floor(F.percentile("_v", F.lit(0.5), F.col("votes")))
    if statistic == "mean_round":
        return F.round(F.sum(F.col("_v") * F.col("votes")) / F.sum("votes"), 0)
    raise ValueError(f"unknown statistic {statistic!r}; use one of {STATISTICS}")


def donors(df: DataFrame, step: FillStep, rows: Column | None = None) -> DataFrame:
    """One row per key combination with a donor: ``_k0..`` keys, ``donors`` and the ``_fill`` value.

    ``rows`` says how many rows each row of ``df`` stands for (one by default).
    """
    votes = _votes(df, step.column, step.by, step.normalize, F.lit(1) if rows is None else rows)
    return votes.groupBy(*[f"_k{i}" for i in range(len(step.by))]).agg(
        F.sum("votes").alias("donors"),
        _stat(step.statistic).cast(df.schema[step.column].dataType).alias("_fill"),
    )


def group_mode(df: DataFrame, column: str, by: list[str], normalize: bool = False) -> DataFrame:
    """Most frequent non-null ``column`` per group (keys ``_k0..``): ``top``, its ``votes`` and all ``donors``."""
    votes = _votes(df, column, by, normalize, F.lit(1))
    return votes.groupBy(*[f"_k{i}" for i in range(len(by))]).agg(
        _top().alias("top"), F.max("votes").alias("votes"), F.sum("votes").alias("donors")
    )


def fill(df: DataFrame, step: FillStep, table: DataFrame | None = None) -> DataFrame:
    """``df`` with nulls of ``step.column`` replaced from the donor table.

    Adds a boolean ``_filled__<label>`` marker of the rows this step filled.
    """
    table = table if table is not None else materialize(donors(df, step))
    keyed = df.select("*", *_keys(step.by, step.normalize))
    names = [f"_k{i}" for i in range(len(step.by))]
    joined = join_small(keyed, table.select(*names, "_fill"), on=names, how="left")
    c = F.col(f"`{step.column}`")
    marker = c.isNull() & F.col("_fill").isNotNull()
    out = joined.select(
        *[
            (F.coalesce(c, F.col("_fill")).alias(step.column) if x == step.column else F.col(f"`{x}`"))
            for x in df.columns
        ],
        marker.alias(f"_filled__{step.label()}"),
    )
    return out


def fill_chain(df: DataFrame, steps: list[FillStep]) -> tuple[DataFrame, list[str]]:
    """Apply fills in order, each seeing the previous result; returns the frame and marker columns.

    All steps run on the distinct combinations of the columns they name, with
    row counts as weights; the rows then take their values in one null-safe join
    with the combinations that changed.
    """
    touched = sorted({c for step in steps for c in (step.column, *step.by)})
    filled_columns = sorted({step.column for step in steps})
    markers = [f"_filled__{step.label()}" for step in steps]
    combinations = materialize(df.groupBy(*[F.col(f"`{c}`") for c in touched]).agg(F.count(F.lit(1)).alias("_rows")))
    current = combinations.select("*", *[F.col(f"`{c}`").alias(f"_raw__{c}") for c in touched])
    for step in steps:
        current = fill(current, step, materialize(donors(current, step, F.col("_rows"))))
    changed = materialize(
        current.where(F.greatest(*[F.col(f"`{m}`") for m in markers], F.lit(False))).select(
            *[f"`_raw__{c}`" for c in touched],
            *[F.col(f"`{c}`").alias(f"_new__{c}") for c in filled_columns],
            *[f"`{m}`" for m in markers],
        )
    )
    same = reduce(and_, [F.col(f"`{c}`").eqNullSafe(F.col(f"`_raw__{c}`")) for c in touched])
    values = [
        F.coalesce(F.col(f"`{c}`"), F.col(f"`_new__{c}`")).alias(c) if c in filled_columns else F.col(f"`{c}`")
        for c in df.columns
    ]
    marks = [F.coalesce(F.col(f"`{m}`"), F.lit(False)).alias(m) for m in markers]
    return join_small(df, changed, same, "left").select(*values, *marks), markers


def impute_preview(df: DataFrame, step: FillStep, key: str, show: list[str]) -> DataFrame:
    """Dry run: each row with a null ``step.column`` and the value the fill would give it."""
    table = materialize(donors(df, step))
    names = [f"_k{i}" for i in range(len(step.by))]
    nulls = df.where(F.col(f"`{step.column}`").isNull()).select(
        F.col(key), *[F.col(f"`{s}`") for s in show], *_keys(step.by, step.normalize)
    )
    joined = join_small(nulls, table.select(*names, "_fill"), on=names, how="left")
    return joined.select(key, *show, F.col("_fill").alias(f"proposed_{step.column}"))


def rank_in_group(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Counts of ``value`` within each group ranked by frequency (ties by value), with the group's distinct values.

    The window runs over the aggregated (group, value) table, partitioned by the group.
    """
    present = F.col(value).isNotNull()
    for b in by:
        present = present & F.col(b).isNotNull()
    counts = df.where(present).groupBy(*by, value).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*by).orderBy(F.col("rows").desc(), F.col(value).asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "values_in_group", F.count(F.lit(1)).over(Window.partitionBy(*by)).cast("int")
    )
