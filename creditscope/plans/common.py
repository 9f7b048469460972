"""Shared loading and derivation steps of the bank-marketing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.functions.flags import flag, is_yes
from creditscope.sources.extracts import extract_path, read_extract

FIRST = "bank_marketing"
SECOND = "bank_marketing_v2"
THIRD = "bank_marketing_v3"

# Mortgage x personal-loan segments, in report order.
SEGMENTS = ["neither", "mortgage", "loan", "both"]


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Raw extract ``table`` of ``data_dir`` with its declared schema."""
    return read_extract(spark, extract_path(data_dir, table))


def balances_with_default(raw: DataFrame, *keep: str) -> DataFrame:
    """Rows with a balance, with ``is_default`` 0/1 from the raw default flag."""
    return raw.where(F.col("balance").isNotNull()).select(
        *keep, "balance", flag("default").alias("is_default")
    )


def segment_order(housing: str = "housing", loan: str = "loan") -> F.Column:
    """1 neither, 2 mortgage only, 3 loan only, 4 both; flags are yes when trimmed lower-case 'yes'."""
    h, l_ = is_yes(housing), is_yes(loan)
    return F.when(~h & ~l_, F.lit(1)).when(h & ~l_, F.lit(2)).when(~h & l_, F.lit(3)).otherwise(F.lit(4))


def segment_label(order: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), order)


def is_test_row(id_col: str = "id") -> F.Column:
    """The 30% hold-out: id mod 10 in {0, 1, 2}; a null id is never a test row."""
    return F.coalesce(F.pmod(F.col(id_col), F.lit(10)).isin(0, 1, 2), F.lit(False))
