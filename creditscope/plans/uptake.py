"""Product uptake jobs on the first extract: who takes deposits, mortgages and loans."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditscope.functions.flags import is_yes, norm_key
from creditscope.functions.tiers import age_band
from creditscope.operators.models import Z_975, fit_weighted_logit
from creditscope.operators.rates import rate
from creditscope.operators.sizing import join_small, materialize
from creditscope.plans.common import FIRST, is_test_row, load
from creditscope.session import run_folder

# Month abbreviations of the last contact, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Weekday names, Monday first, as ISO numbers them 1 to 7.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
PRODUCTS = ["deposit", "housing", "loan"]


def _dimensions(df: DataFrame) -> F.Column:
    dims = {
        "age_band": age_band(F.col("age"), closed="right"),
        "job": F.col("job"),
        "marital": F.col("marital"),
        "education": F.col("education"),
    }
    return F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), v.alias("level")) for k, v in dims.items()]))


def product_uptake_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptake rate of deposit, mortgage and loan per level of age band, job, marital and education.

    One pass: each row expands to its four (dimension, level) pairs and three
    product flags, and one grouped aggregate (partial on the map side) makes all
    twelve tables.
    """
    raw = load(spark, data_dir, FIRST)
    flags = F.array(*[F.struct(F.lit(p).alias("product"), is_yes(p).cast("int").alias("took")) for p in PRODUCTS])
    long = raw.select(_dimensions(raw).alias("_d"), F.explode(flags).alias("_f")).select(
        "_d.dimension", "_d.level", "_f.product", "_f.took"
    )
    return (
        long.where(F.col("level").isNotNull())
        .groupBy("dimension", "level", "product")
        .agg(F.count(F.lit(1)).alias("clients"), F.sum("took").cast("long").alias("takers"))
        .withColumn("rate", rate(F.col("takers"), F.col("clients")))
    )


def multi_product_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of age band, job, marital and education among customers holding two or more products."""
    raw = load(spark, data_dir, FIRST)
    held = sum(is_yes(p).cast("int") for p in PRODUCTS)
    multi = raw.where(held >= 2)
    long = multi.select(_dimensions(multi).alias("_d")).select("_d.dimension", "_d.level").where(
        F.col("level").isNotNull()
    )
    counts = long.groupBy("dimension", "level").agg(F.count(F.lit(1)).alias("clients"))
    totals = long.groupBy("dimension").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(F.broadcast(totals), on="dimension").select(
        "dimension", "level", "clients", rate(F.col("clients"), F.col("_n")).alias("share")
    )


def multi_product_profile_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of age band, education and job among customers holding two or more products, most common first in rank.

    Combinations are ranked through their distinct sizes, so no window holds more rows than there are sizes.
    """
    held = sum(is_yes(p).cast("int") for p in PRODUCTS)
    keys = ["age_band", "education", "job"]
    multi = load(spark, data_dir, FIRST).where(held >= 2).select(age_band(F.col("age"), closed="right").alias("age_band"), "education", "job")
    counts = materialize(multi.dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("clients")))
    sizes = counts.groupBy("clients").agg(F.count(F.lit(1)).alias("_same"))
    larger = F.sum("_same").over(Window.orderBy(F.col("clients").desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = materialize(sizes.select("clients", (F.coalesce(larger, F.lit(0)) + 1).cast("int").alias("rank")))
    total = counts.agg(F.sum("clients").alias("n")).select("n").scalar()
    return join_small(counts, ranks, "clients").select(*keys, "clients", rate(F.col("clients"), total).alias("share"), "rank")


def deposit_rate_by_duration_and_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit uptake by last-call length in whole minutes (10+ pooled) and raw contact channel."""
    raw = load(spark, data_dir, FIRST).where(F.col("duration").isNotNull())
    minutes = F.floor(F.col("duration") / F.lit(60))
    band = F.when(minutes >= 10, F.lit("10+")).otherwise(minutes.cast("string"))
    return (
        raw.groupBy(band.alias("duration_band"), F.col("contact"))
        .agg(F.count(F.lit(1)).alias("clients"), F.sum(is_yes("deposit").cast("int")).cast("long").alias("takers"))
        .withColumn("rate", rate(F.col("takers"), F.col("clients")))
    )


def deposit_rate_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit uptake by job and education, with subtotals for each of them and for everyone.

    ``level`` tells a subtotal from a group of clients whose job or education is null.
    """
    level = F.element_at(F.array(*map(F.lit, ("job_education", "job", "education", "total"))), F.grouping_id().cast("int") + 1)
    return (
        load(spark, data_dir, FIRST)
        .select(norm_key("job").alias("job"), norm_key("education").alias("education"), is_yes("deposit").cast("int").alias("took"))
        .cube("job", "education")
        .agg(level.alias("level"), F.count(F.lit(1)).alias("clients"), F.sum("took").alias("takers"))
        .select("level", "job", "education", "clients", "takers", rate(F.col("takers"), F.col("clients")).alias("rate"))
    )


def deposit_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit uptake by normalised month of last contact, January first."""
    raw = load(spark, data_dir, FIRST)
    m = F.lower(F.trim(F.col("month")))
    order = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), m).cast("int")
    return (
        raw.select(m.alias("month"), order.alias("month_order"), is_yes("deposit").cast("int").alias("took"))
        .where(F.col("month_order") > 0)
        .groupBy("month", "month_order")
        .agg(F.count(F.lit(1)).alias("clients"), F.sum("took").cast("long").alias("takers"))
        .withColumn("rate", rate(F.col("takers"), F.col("clients")))
    )


def deposit_rate_by_weekday(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    """Deposit uptake by weekday of last contact, dating day and month in a caller-supplied year.

    The extracts carry no year, so the weekday is only meaningful for the year
    the campaign ran; impossible dates (such as 30 February) are left out.
    """
    raw = load(spark, data_dir, FIRST)
    m = F.lower(F.trim(F.col("month")))
    text = F.format_string("%04d-%s-%02d", F.lit(year), m, F.col("day"))
    date = F.try_to_date(text, "yyyy-MMM-dd")
    iso = ((F.dayofweek(date) + 5) % 7 + 1).cast("int")
    return (
        raw.select(iso.alias("weekday_order"), is_yes("deposit").cast("int").alias("took"))
        .where(F.col("weekday_order").isNotNull())
        .groupBy("weekday_order")
        .agg(F.count(F.lit(1)).alias("clients"), F.sum("took").cast("long").alias("takers"))
        .withColumn("weekday", F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday_order")))
        .withColumn("rate", rate(F.col("takers"), F.col("clients")))
        .select("weekday", "weekday_order", "clients", "takers", "rate")
    )


def campaign_response_model(spark: SparkSession, data_dir: str, max_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Odds of a deposit by minutes on the phone and contact channel together: an unpenalised logit on the training rows.

    The test rows are scored with it and written to ``test_scores`` below ``out_dir``, a
    fresh run folder if none is given.

    The baseline channel is cellular.  Raises ``RuntimeError`` if the likelihood
    has no unique finite maximum: a channel is missing, has takers only or none,
    or the fit does not converge.
    """
    channel = F.lower(F.trim("contact"))
    known = load(spark, data_dir, FIRST).where(F.col("duration").isNotNull())
    rows = known.where(~is_test_row())
    group = F.when(channel == "telephone", "telephone").when(channel == "cellular", "cellular").otherwise("unknown")
    counts = materialize(
        rows.groupBy("duration", group.alias("channel"), is_yes("deposit").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    cells = counts.groupBy("channel", "label").agg(F.sum("w").alias("w")).collect()
    if len(cells) < 6:
        raise RuntimeError("the model has no finite maximum: every channel needs clients with and without a deposit")
    terms = [F.col("duration") / F.lit(60.0), *[(F.col("channel") == c).cast("double") for c in ("telephone", "unknown")]]
    data = counts.select(array_to_vector(F.array(*terms)).alias("features"), "label", "w")
    model, errors, _, _ = fit_weighted_logit(data, "w", max_iter, tol=1e-9)
    names, values = ["intercept", "minutes", "telephone", "unknown"], [model.intercept, *model.coefficients]
    fitted = [(name, float(b), e) for name, b, e in zip(names, values, errors[-1:] + errors[:-1], strict=True)]
    effect = dict(zip(names, map(float, values), strict=True))
    eta = F.lit(effect["intercept"]) + F.lit(effect["minutes"]) * F.col("duration") / 60 + F.when(group == "cellular", 0.0).when(group == "telephone", effect["telephone"]).otherwise(effect["unknown"])
    scored = known.where(is_test_row()).select("id", "duration", "contact", is_yes("deposit").alias("took"), (1 / (1 + F.exp(-eta))).alias("probability"))
    scored.write.mode("errorifexists").parquet(f"{out_dir or run_folder(spark, 'campaign_response_model')}/test_scores")
    half = F.lit(Z_975) * F.col("std_error")
    return spark.createDataFrame(fitted, "term string, estimate double, std_error double").select(
        "term", "estimate", "std_error", F.exp("estimate").alias("odds_ratio"),
        F.exp(F.col("estimate") - half).alias("ci_low"), F.exp(F.col("estimate") + half).alias("ci_high"),
        F.lit(int(sum(r["w"] for r in cells))).cast("long").alias("n"),
    )
