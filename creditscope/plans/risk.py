"""Low-balance risk jobs on the first extract: fences, outliers, tiers, odds, tests and the logit.

Every job reads only the columns it needs (the scan prunes the rest) and
computes its cut points in one aggregate that Spark runs as a scalar subquery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditscope.functions.flags import flag
from creditscope.functions.tiers import TIER4_LABELS, TIER6_LABELS, tier6_order
from creditscope.operators.binning import with_equal_width_bin, with_tier4, with_tier6
from creditscope.operators.distributions import histogram, kde
from creditscope.operators.models import logistic_probability, logistic_regression
from creditscope.operators.quantiles import (
    cap_outliers,
    flag_outliers,
    log_shift,
    quartile_fences,
    standardize,
)
from creditscope.operators.rates import crosstab, rate, rate_by_bin, waterfall
from creditscope.operators.sizing import materialize
from creditscope.operators.stat_tests import chi_square, odds_ratios
from creditscope.plans.common import FIRST, SECOND, THIRD, balances_with_default, is_test_row, load
from creditscope.session import run_folder
from creditscope.sources.sinks import write_csv


def _rows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return balances_with_default(load(spark, data_dir, FIRST), *keep)


def balance_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR and 1.5 IQR fences of the first extract's balances."""
    return quartile_fences(load(spark, data_dir, FIRST), "balance")


def balance_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows strictly outside the balance fences, marked 'low' or 'high'."""
    raw = load(spark, data_dir, FIRST)
    out = flag_outliers(raw.select("id", "balance", "default"), "balance", quartile_fences(raw, "balance"))
    return out.select("id", "balance", "default", "side")


def balance_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share, sides and extremes of the balance outliers."""
    raw = load(spark, data_dir, FIRST).select("balance")
    fences = quartile_fences(raw, "balance")
    lo, hi = fences.select("lower_fence").scalar(), fences.select("upper_fence").scalar()
    b = F.col("balance")
    out_b = F.when((b < lo) | (b > hi), b)
    return raw.where(b.isNotNull()).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(out_b).alias("outliers"),
        F.count_if(b < lo).alias("low_outliers"),
        F.count_if(b > hi).alias("high_outliers"),
        (F.lit(100.0) * F.count(out_b) / F.count(F.lit(1))).alias("outlier_share"),
        F.avg(out_b).alias("mean_outlier_balance"),
        F.min(out_b).alias("min_outlier_balance"),
        F.max(out_b).alias("max_outlier_balance"),
    )


def log_shift_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(balance + |min| + 1) for every row."""
    raw = load(spark, data_dir, FIRST).select("id", "balance")
    return log_shift(raw, "balance", "balance_log")


def cap_balance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances clipped to the 1.5 IQR fences, with a flag of the changed rows."""
    raw = load(spark, data_dir, FIRST).select("id", "balance")
    return cap_outliers(raw, "balance", quartile_fences(raw, "balance"), "balance_capped")


def standardize_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance z-scores with the sample standard deviation."""
    raw = load(spark, data_dir, FIRST).select("id", "balance")
    return standardize(raw, "balance", "balance_z")


def log_balance_tier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate in six tiers of the shifted log balance."""
    rows = log_shift(_rows(spark, data_dir), "balance", "x")
    t = with_tier6(rows, "x")
    return (
        t.groupBy("tier", "tier_order")
        .agg(F.count(F.lit(1)).alias("clients"), F.sum(F.col("is_default").cast("long")).alias("defaulters"))
        .withColumn("default_rate", rate(F.col("defaulters"), F.col("clients")))
        .select("tier", F.col("tier_order").cast("int").alias("tier_order"), "clients", "defaulters", "default_rate")
    )


def _tier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per quartile tier and default flag: all that the tier tables and tests need of the rows."""
    t = with_tier4(_rows(spark, data_dir), "balance")
    return t.groupBy("tier", F.col("tier_order").cast("int").alias("tier_order"), "is_default").agg(
        F.count(F.lit(1)).alias("clients")
    )


def _tier4_counts(cells: DataFrame) -> DataFrame:
    clients, yes = F.col("clients"), F.col("is_default") == 1
    counts = cells.groupBy("tier", "tier_order").agg(
        F.sum(F.when(yes, clients).otherwise(0)).alias("defaulters"),
        F.sum(F.when(yes, 0).otherwise(clients)).alias("non_defaulters"),
        F.sum(clients).alias("total"),
    )
    return counts.withColumn("default_rate", rate(F.col("defaulters"), F.col("total")))


def default_counts_by_quartile_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulters, non-defaulters, total and rate per quartile tier (tiers without defaulters kept)."""
    return _tier4_counts(_tier_cells(spark, data_dir))


def default_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of the four quartile tiers by default 0/1."""
    t = with_tier4(_rows(spark, data_dir), "balance").select("tier", "is_default")
    return crosstab(t, "tier", "is_default", TIER4_LABELS, [0, 1])


def chi_square_default_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of default against the four quartile tiers."""
    return chi_square(_tier_cells(spark, data_dir), "tier", "is_default")


def odds_ratios_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds per quartile tier and each tier's odds over the next higher tier's."""
    c = _tier4_counts(_tier_cells(spark, data_dir))
    return odds_ratios(c, "tier_order", "defaulters", "non_defaulters").select(
        "tier", "tier_order", "defaulters", "non_defaulters", "odds", "odds_ratio", "ratio_pct"
    )


def odds_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first tier's odds, then each step's change, with the running total."""
    c = _tier4_counts(_tier_cells(spark, data_dir)).withColumn(
        "odds", F.try_divide(F.col("defaulters").cast("double"), F.col("non_defaulters").cast("double"))
    )
    return waterfall(c, "odds", "tier_order").select("tier", "tier_order", "odds", "step", "cumulative")


def compare_four_and_six_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-tier rate minus six-tier rate on the shared labels low, mid_low, mid_high, high."""
    rows = _rows(spark, data_dir)
    fences = quartile_fences(rows, "balance")
    four = with_tier4(rows, "balance", fences).groupBy("tier").agg(
        rate(F.sum(F.col("is_default").cast("long")), F.count(F.lit(1))).alias("rate4")
    )
    six = with_tier6(rows, "balance", fences).groupBy("tier").agg(
        rate(F.sum(F.col("is_default").cast("long")), F.count(F.lit(1))).alias("rate6")
    )
    return four.join(six, on="tier", how="inner").select(
        "tier", "rate4", "rate6", (F.col("rate4") - F.col("rate6")).alias("difference")
    )


def equal_width_bin_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate in 15 equal-width right-closed bins over the balance range."""
    rows, bins = with_equal_width_bin(_rows(spark, data_dir), "balance", 15, lower_pad=0.001, closed="right")
    return rate_by_bin(rows, bins, "is_default")


def log_balance_equal_width_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate in 10 equal-width right-closed bins of the shifted log balance."""
    rows = log_shift(_rows(spark, data_dir), "balance", "x")
    rows, bins = with_equal_width_bin(rows, "x", 10, lower_pad=0.001, closed="right")
    return rate_by_bin(rows, bins, "is_default")


def balance_histogram_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance counts in 40 equal bins shared by defaulters and non-defaulters."""
    rows = _rows(spark, data_dir).withColumn("is_default", F.col("is_default").cast("tinyint"))
    return histogram(rows, "balance", 40, "is_default", [0, 1])


def balance_density_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of balance on 200 points for defaulters and non-defaulters."""
    rows = _rows(spark, data_dir).withColumn("is_default", F.col("is_default").cast("tinyint"))
    return kde(rows, "balance", "is_default", 200)


def drop_rows_missing_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both a balance and a (possibly blank) default value."""
    raw = load(spark, data_dir, FIRST).select("id", "balance", "default")
    return raw.dropna(subset=["balance", "default"])


def default_logit_on_balance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logit of default on balance fitted on the training rows; test rows are scored and written."""
    rows = _rows(spark, data_dir, "id")
    train = rows.where(~is_test_row())
    model, table = logistic_regression(train, "balance", "is_default")
    folder = out_dir or run_folder(spark, "default_logit_on_balance")
    scored = logistic_probability(model, rows.where(is_test_row()), "balance")
    scored.write.mode("errorifexists").parquet(f"{folder}/test_scores")
    return table


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, FIRST).where(F.col("balance").isNotNull())
    rows = raw.select("id", "age", "job", "marital", "education", flag("default").alias("default"), "balance")
    rows = log_shift(rows, "balance", "balance_log")
    return with_tier6(rows, "balance").drop("tier_order")


def export_finance_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The enriched finance rows (flag, log balance, tier) written as CSV and read back."""
    target = target or f"{run_folder(spark, 'export_finance_csv')}/finance_csv"
    return write_csv(_enriched(spark, data_dir), target)


def balance_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole low-balance risk job: tier counts, rates, odds and ratios, with the chi-square test.

    Also writes the tier table, the logit summary and the enriched CSV into one run folder.
    """
    folder = run_folder(spark, "balance_risk_report")
    cells = materialize(_tier_cells(spark, data_dir))
    tiers = odds_ratios(_tier4_counts(cells), "tier_order", "defaulters", "non_defaulters")
    test = chi_square(cells, "tier", "is_default")
    stat, dof, p = [test.select(c).scalar() for c in ("statistic", "dof", "p_value")]
    out = tiers.select(
        "tier",
        "tier_order",
        "defaulters",
        "non_defaulters",
        "default_rate",
        "odds",
        "odds_ratio",
        stat.alias("chi_square"),
        dof.alias("dof"),
        p.alias("p_value"),
    )
    out.write.mode("errorifexists").parquet(f"{folder}/tiers")
    default_logit_on_balance(spark, data_dir, folder).write.mode("errorifexists").parquet(f"{folder}/logit")
    export_finance_csv(spark, data_dir, f"{folder}/finance_csv")
    return spark.read.parquet(f"{folder}/tiers")


def tier_carryover_across_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client share and default rate of the first extract's six balance tiers in all three extracts, empty tiers included."""
    extracts = [FIRST, SECOND, THIRD]
    cuts = quartile_fences(load(spark, data_dir, FIRST), "balance").first()
    order = tier6_order(F.col("balance"), *[F.lit(cuts[c]) for c in ("lower_fence", "q1", "q2", "q3", "upper_fence")])
    rows = [balances_with_default(load(spark, data_dir, x)).withColumn("extract", F.lit(x)) for x in extracts]
    counts = reduce(DataFrame.union, rows).groupBy("extract", order.alias("tier_order")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum(F.col("is_default").cast("long")).alias("defaulters")
    )
    grid = spark.createDataFrame(
        [(x, tier, i) for x in extracts for i, tier in enumerate(TIER6_LABELS, 1)], "extract string, tier string, tier_order int"
    )
    full = grid.join(counts, ["extract", "tier_order"], "left").fillna(0, ["clients", "defaulters"])
    share = rate(F.col("clients"), F.sum("clients").over(Window.partitionBy("extract")))
    return full.select(
        "extract", "tier", "tier_order", "clients", share.alias("client_share"), "defaulters",
        rate(F.col("defaulters"), F.col("clients")).alias("default_rate"),
    )


def balance_histogram_with_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty histogram bars of balance (x is the left edge) and the density curve over them, both as client counts."""
    rows = load(spark, data_dir, FIRST).where(F.col("balance").isNotNull()).select("balance", F.lit("curve").alias("series"))
    s = rows.agg(F.count(F.lit(1)).alias("n"), F.min("balance").alias("a"), F.max("balance").alias("b")).first()
    if not s["n"]:
        return spark.createDataFrame([], "series string, point int, x double, clients double")
    width = s["b"] - s["a"]
    place = F.least(F.floor((F.col("balance").cast("long") - s["a"]) * 40 / F.lit(width or 1)), F.lit(39)).cast("int")
    counts = rows.groupBy(place.alias("point")).agg(F.count(F.lit(1)).cast("double").alias("clients"))
    edges = spark.createDataFrame([(k, s["a"] + width * k / 40) for k in range(40)], "point int, x double")
    bars = edges.join(counts, "point", "left").select(F.lit("bar").alias("series"), "point", "x", F.coalesce("clients", F.lit(0.0)).alias("clients"))
    curve = kde(rows, "balance", "series", 200, pad=0.0)
    return bars.union(curve.select("series", "point", "x", (F.col("density") * F.lit(s["n"] * width / 40)).alias("clients")))
