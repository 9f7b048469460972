"""Mortgage x personal-loan segment jobs on the second extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.functions.flags import is_yes
from creditscope.operators.distributions import box_stats, kde
from creditscope.operators.rates import change_vs_control, rate
from creditscope.operators.stat_tests import dunn_test, kruskal_wallis
from creditscope.plans.common import SECOND, SEGMENTS, load, segment_label, segment_order


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, SECOND)
    order = segment_order()
    return raw.select(
        "balance",
        order.alias("segment_order"),
        segment_label(order).alias("segment"),
        is_yes("default").cast("int").alias("is_default"),
    )


def _segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _segmented(spark, data_dir)
        .groupBy("segment", "segment_order")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.avg("balance").alias("mean_balance"),
            F.median("balance").alias("median_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            F.sum("is_default").cast("long").alias("defaulters"),
        )
        .withColumn("default_rate", rate(F.col("defaulters"), F.col("clients")))
    )


def mortgage_loan_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, balance statistics and default rate of the four mortgage x loan segments."""
    s = _segment_stats(spark, data_dir)
    return s.select(
        "segment", F.col("segment_order").cast("int").alias("segment_order"), "clients", "mean_balance",
        F.col("median_balance").cast("double").alias("median_balance"), "min_balance", "max_balance",
        "defaulters", "default_rate",
    )


def segment_change_vs_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent difference of mean balance and default rate of each segment against 'neither'."""
    s = _segment_stats(spark, data_dir).select("segment", "mean_balance", "default_rate")
    out = change_vs_control(s, "segment", "neither", ["mean_balance", "default_rate"])
    return out.select(
        "segment", "mean_balance", "default_rate",
        F.col("mean_balance_change").alias("balance_change"), F.col("default_rate_change").alias("rate_change"),
    )


def balance_rank_test_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of balance across the four segments."""
    return kruskal_wallis(_segmented(spark, data_dir), "balance", "segment")


def balance_dunn_pairs_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dunn's pairwise balance comparisons between segments, Bonferroni adjusted."""
    return dunn_test(_segmented(spark, data_dir), "balance", "segment", order=SEGMENTS)


def balance_density_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of balance on 200 points per segment."""
    return kde(_segmented(spark, data_dir).select("segment", "balance"), "balance", "segment", 200)


def segment_balance_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of balance per segment."""
    b = box_stats(_segmented(spark, data_dir).select("segment", "balance"), "balance", "segment")
    return b.select("segment", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
