"""Tier and band expressions: ``when`` chains that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six balance tiers, cut at the lower fence, Q1, Q2, Q3 and the upper fence.
TIER6_LABELS = ["very_low", "low", "mid_low", "mid_high", "high", "very_high"]
# Four quartile tiers, cut at Q1, Q2 and Q3.
TIER4_LABELS = ["low", "mid_low", "mid_high", "high"]
# Age bands on the cut points 18, 30, 40, 50, 60 and 100.
AGE_BANDS = ["18-30", "31-40", "41-50", "51-60", "60+"]
AGE_CUTS = [18, 30, 40, 50, 60, 100]


def tier6_order(x: Column, lower: Column, q1: Column, q2: Column, q3: Column, upper: Column) -> Column:
    """Ordinal 1..6 by strict ``<`` against each cut; a value equal to the upper fence is tier 6.

    A null value has no tier.
    """
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(x < lower, F.lit(1))
        .when(x < q1, F.lit(2))
        .when(x < q2, F.lit(3))
        .when(x < q3, F.lit(4))
        .when(x < upper, F.lit(5))
        .otherwise(F.lit(6))
    )


def tier4_order(x: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """Ordinal 1..4 by strict ``<`` against the quartiles; equal values share a tier."""
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(x < q1, F.lit(1))
        .when(x < q2, F.lit(2))
        .when(x < q3, F.lit(3))
        .otherwise(F.lit(4))
    )


def label_of(order: Column, labels: list[str]) -> Column:
    """Label for a 1-based ordinal; null ordinal gives null."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), order)


def age_band(age: Column, closed: str = "right") -> Column:
    """Age band on the cuts 18, 30, 40, 50, 60, 100.

    ``closed='right'`` puts 30 in ``18-30`` and leaves 18 without a band;
    ``closed='left'`` puts 18 in ``18-30``, 30 in ``31-40`` and leaves 100 out.
    """
    expr = None
    for label, lo, hi in zip(AGE_BANDS, AGE_CUTS[:-1], AGE_CUTS[1:]):
        cond = (age > lo) & (age <= hi) if closed == "right" else (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def band_order(band: Column, labels: list[str]) -> Column:
    """1-based position of ``band`` in ``labels``; null when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), band).cast("int")
    return F.when(pos > 0, pos)
