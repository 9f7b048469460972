"""Threshold jobs on the third extract: which balances signal default risk."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditscope.functions.flags import flag, is_yes, norm_key
from creditscope.operators.binning import fixed_step_bin, fixed_step_bins, with_tier6
from creditscope.operators.distributions import box_stats
from creditscope.operators.models import (
    classification_report,
    cumulative_gain,
    bagged_forest,
    forest_scores,
    profile_tree,
    tree_thresholds,
)
from creditscope.operators.ordered import running_totals
from creditscope.operators.profile import describe
from creditscope.operators.quantiles import approx_quantiles, drop_outliers, quartile_fences
from creditscope.operators.rates import outcome_counts, pct_change_scan, rate_by_bin, tier_summary
from creditscope.operators.sizing import join_small, materialize
from creditscope.operators.stat_tests import change_point, dunn_test, kruskal_wallis, two_proportion_z
from creditscope.plans.common import SECOND, THIRD, balances_with_default, is_test_row, load
from creditscope.session import run_folder, tables_root
from creditscope.sources.versions import current_version, read_current, write_version


def default_rate_by_balance_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate, size and balance range of six tiers cut at the quartiles and 1.5 IQR fences."""
    rows = balances_with_default(load(spark, data_dir, THIRD))
    tiered = with_tier6(rows, "balance")
    out = tier_summary(tiered, "tier", "tier_order", "is_default", "balance")
    return out.select(
        "tier",
        F.col("tier_order").cast("int").alias("tier_order"),
        "clients",
        "defaulters",
        "default_rate",
        F.col("min_balance").cast("int").alias("min_balance"),
        F.col("max_balance").cast("int").alias("max_balance"),
    )


def _rows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return balances_with_default(load(spark, data_dir, THIRD), *keep)


def balance_bin_default_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate in 100-wide right-closed bins over (-1700, 500], with the percent change scanning down."""
    rows = _rows(spark, data_dir).withColumn("bin", fixed_step_bin(F.col("balance"), -1700, 500, 100))
    table = rate_by_bin(rows, fixed_step_bins(spark, -1700, 500, 100), "is_default")
    table = table.withColumn("scan_order", (F.lit(22) - F.col("bin")).cast("int"))
    return pct_change_scan(table, "default_rate", "scan_order").select(
        "bin", "lo", "hi", "scan_order", "clients", "defaulters", "default_rate", "pct_change"
    )


def drop_balance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third-extract rows with balance within the 1.5 IQR fences, fences included."""
    raw = load(spark, data_dir, THIRD)
    return drop_outliers(raw, "balance", quartile_fences(raw, "balance"))


def describe_balance_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance summary statistics of defaulters and non-defaulters."""
    rows = _rows(spark, data_dir).withColumn("is_default", F.col("is_default").cast("tinyint"))
    d = describe(rows, ["balance"], by=["is_default"])
    return d.select(
        "is_default", "count", "mean", "std", F.col("min").cast("int").alias("min"), "q1", "median", "q3",
        F.col("max").cast("int").alias("max"),
    )


def balance_box_stats_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of balance for defaulters and non-defaulters."""
    rows = _rows(spark, data_dir).withColumn("is_default", F.col("is_default").cast("tinyint"))
    return box_stats(rows, "balance", "is_default").select(
        "is_default", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def test_split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 70/30 split by row key: id mod 10 in {0, 1, 2} is the test side."""
    raw = load(spark, data_dir, THIRD)
    return raw.select("id", "balance", "default", is_test_row().alias("is_test"))


def _bin_rate_score(rows: DataFrame) -> DataFrame:
    """Stand-in score: the mean default flag of all rows in the row's floor(balance / 100) bin."""
    b = F.floor(F.col("balance") / F.lit(100)).cast("long")
    with_bin = rows.withColumn("_sbin", b)
    rates = with_bin.groupBy("_sbin").agg(F.avg(F.col("is_default").cast("double")).alias("score"))
    return join_small(with_bin, materialize(rates), "_sbin", "inner").drop("_sbin")


def attach_labels_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test rows joined to the true labels by id (unmatched rows keep a null label)."""
    raw = load(spark, data_dir, THIRD)
    scored = _bin_rate_score(balances_with_default(raw, "id")).where(is_test_row()).select("id", "balance", "score")
    labels = raw.where(F.col("id").isNotNull()).select("id", flag("default").alias("label"))
    return scored.join(labels, on="id", how="left").select("id", "balance", "score", "label")


def score_cumulative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gain of the bin-rate score over all rows, one row per distinct score."""
    bins = _rows(spark, data_dir).groupBy(F.floor(F.col("balance") / F.lit(100)).alias("bin")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum(F.col("is_default").cast("long")).alias("defaulters")
    )
    scored = bins.withColumn("score", F.col("defaulters") / F.col("clients"))
    return cumulative_gain(scored, "score", "defaulters", count=F.col("clients"))


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the rule 'balance < -400 predicts default' on the test rows."""
    rows = _rows(spark, data_dir, "id").where(is_test_row())
    pred = F.when(F.col("balance") < -400, F.lit(1)).otherwise(F.lit(0))
    return classification_report(rows.withColumn("prediction", pred), "is_default", "prediction")


def default_change_point_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of rows ordered by balance that best separates low and high default rates."""
    cp = change_point(_rows(spark, data_dir), "balance", "is_default", jump=5, min_size=2)
    return cp.select(
        "split_index",
        F.col("balance_after").cast("int").alias("balance_after"),
        "cost",
        F.col("left_mean").alias("left_rate"),
        F.col("right_mean").alias("right_rate"),
    )


def two_proportion_default_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-test of the default rate of negative against non-negative balances."""
    rows = _rows(spark, data_dir).withColumn(
        "sign", F.when(F.col("balance") < 0, F.lit("negative")).otherwise(F.lit("non_negative"))
    )
    counts = outcome_counts(rows, "is_default", ["sign"])
    t = two_proportion_z(counts, "sign", "negative", "non_negative", "positives", "total")
    return t.select(
        F.col("n_1").alias("n_negative"),
        F.col("rate_1").alias("rate_negative"),
        F.col("n_2").alias("n_non_negative"),
        F.col("rate_2").alias("rate_non_negative"),
        "z",
        "p_value",
    )


def default_tree_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 Gini tree of default on balance over the training rows, one row per node."""
    train = _rows(spark, data_dir, "id").where(~is_test_row())
    return tree_thresholds(train, "balance", "is_default", max_depth=3)


def default_tree_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 Gini tree of default on balance, age, job and personal loan together, over the training rows."""
    train = load(spark, data_dir, THIRD).where(~is_test_row())
    rows = train.select("balance", "age", norm_key("job").alias("job"), norm_key("loan").alias("loan"), flag("default").alias("is_default"))
    return profile_tree(rows, "is_default", ["balance", "age"], {"job": None, "loan": ["yes"]})


def default_rate_by_exact_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate (a fraction) at each distinct balance."""
    return (
        _rows(spark, data_dir)
        .groupBy("balance")
        .agg(F.count(F.lit(1)).alias("clients"), F.sum(F.col("is_default").cast("long")).alias("defaulters"))
        .withColumn("default_rate", F.col("defaulters") / F.col("clients"))
    )


def approx_balance_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance quartiles within 0.1% rank error, and the fences computed from them."""
    q = approx_quantiles(load(spark, data_dir, THIRD), "balance", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, 0.0005)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "n", "q1", "q2", "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("upper_fence"),
    )


def approx_distinct_balances_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct balances per raw job value (HyperLogLog++, 1% target error).

    Small groups are counted exactly: below 100 distinct values the sketch's
    linear-counting range is exact in practice, and an exact count of the
    distinct (job, balance) pairs of such groups makes it certain.
    """
    raw = load(spark, data_dir, THIRD)
    approx = raw.groupBy("job").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("balance", 0.01).alias("_approx")
    )
    small = approx.where(F.col("_approx") < 200).select("job")
    exact = (
        raw.join(small, raw["job"].eqNullSafe(small["job"]), "left_semi")
        .where(F.col("balance").isNotNull())
        .select("job", "balance")
        .distinct()
        .groupBy("job")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = approx.join(exact, approx["job"].eqNullSafe(exact["job"]), "left").select(
        approx["job"], "rows", "_approx", "_exact"
    )
    return joined.select(
        "job", "rows", F.coalesce(F.col("_exact"), F.col("_approx")).cast("long").alias("distinct_balances")
    )


def _forest_name(data_dir: str) -> str:
    return f"default_forest_{crc32(data_dir.rstrip('/').encode()):08x}"


def saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default forest saved last for this data folder (tree, value, share); fitted and saved first if there is none."""
    if current_version(spark, tables_root(spark), _forest_name(data_dir)) is None:
        default_forest_scoring(spark, data_dir)
    return read_current(spark, tables_root(spark), _forest_name(data_dir))


def default_forest_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """100-tree random forest on balance over the training rows; probability and class per test row.

    The fitted model (the values of each tree's sample) is written to the run folder and
    becomes the saved forest of this data folder, which ``saved_forest`` reads.
    """
    rows = _rows(spark, data_dir, "id").withColumn("is_default", F.col("is_default").cast("tinyint"))
    test = rows.where(is_test_row())
    folder = out_dir or run_folder(spark, "default_forest_scoring")
    probs = bagged_forest(
        rows.where(~is_test_row()), "balance", "is_default", score=test, trees=100, folder=f"{folder}/model"
    )
    write_version(spark.read.parquet(f"{folder}/model/values"), tables_root(spark), _forest_name(data_dir))
    by_balance = probs.select(F.col("balance").cast("int").alias("balance"), "probability")
    scored = join_small(test, materialize(by_balance), on="balance", how="inner")
    prediction = F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
    return scored.select("id", "balance", "is_default", "probability", prediction.alias("prediction"))


def _forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(default_forest_scoring(spark, data_dir))


def forest_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the forest's predictions on the test rows."""
    return classification_report(_forest_scores(spark, data_dir), "is_default", "prediction")


def forest_cumulative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain curve of the forest's probabilities on the test rows."""
    return cumulative_gain(_forest_scores(spark, data_dir), "probability", "is_default")


def forest_probability_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change point of the forest's probability along balance, reported as a balance threshold."""
    cp = change_point(_forest_scores(spark, data_dir).select("balance", "probability"), "balance", "probability")
    return cp.select(
        "split_index",
        F.col("balance_after").cast("int").alias("balance_threshold"),
        "cost",
        F.col("left_mean").alias("left_probability"),
        F.col("right_mean").alias("right_probability"),
    )


def forest_score_rank_test_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis over 100-wide balance bins of the forest's probability, with Dunn pairs."""
    return _rank_tests(_forest_scores(spark, data_dir))


def _rank_tests(scores: DataFrame) -> DataFrame:
    scores = scores.withColumn("bin", fixed_step_bin(F.col("balance"), -1700, 500, 100)).where(F.col("bin").isNotNull())
    kw = kruskal_wallis(scores, "probability", "bin")
    pairs = dunn_test(scores, "probability", "bin")
    summary = kw.select(
        F.lit("kruskal_wallis").alias("test"), F.lit(None).cast("string").alias("bin_a"),
        F.lit(None).cast("string").alias("bin_b"), F.col("h").alias("statistic"), "p_value",
        F.lit(None).cast("double").alias("p_adjusted"), F.lit(None).cast("boolean").alias("significant"),
    )
    detail = pairs.select(
        F.lit("dunn").alias("test"), F.col("segment_a").alias("bin_a"), F.col("segment_b").alias("bin_b"),
        F.col("z").alias("statistic"), F.col("p_raw").alias("p_value"), "p_adjusted", "significant",
    )
    return summary.unionByName(detail)


def threshold_discovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole threshold job: each component is written to one run folder; returns a summary of findings.

    Components: tier summary, bin scan, tree thresholds, forest scores, gains,
    rank tests and change points.  The summary has one row per finding with a
    balance threshold (or statistic) and the component it came from.
    """
    folder = run_folder(spark, "threshold_discovery_report")
    parts = {
        "tiers": default_rate_by_balance_tier(spark, data_dir),
        "bin_scan": balance_bin_default_scan(spark, data_dir),
        "tree": default_tree_thresholds(spark, data_dir),
        "gain": score_cumulative_gain(spark, data_dir),
        "change_point": default_change_point_by_balance(spark, data_dir),
        "two_proportion": two_proportion_default_test(spark, data_dir),
    }
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    forest = default_forest_scoring(spark, data_dir, f"{folder}/forest")
    forest.write.mode("errorifexists").parquet(f"{folder}/forest_scores")
    scores = spark.read.parquet(f"{folder}/forest_scores")
    classification_report(scores, "is_default", "prediction").write.parquet(f"{folder}/forest_report")
    cumulative_gain(scores, "probability", "is_default").write.parquet(f"{folder}/forest_gain")
    _rank_tests(scores).write.parquet(f"{folder}/rank_tests")
    change_point(scores, "balance", "probability").write.parquet(f"{folder}/forest_change_point")
    written = lambda name: spark.read.parquet(f"{folder}/{name}")
    none = F.lit(None).cast("double").alias("balance")
    tenth = F.max(F.when(F.col("share_reviewed") <= 0.1, F.col("share_found"))).alias("value")
    read = {n: spark.read.parquet(f"{folder}/{n}") for n in parts}
    tree = read["tree"].where(F.col("node_id") == 1)
    cp = read["change_point"]
    scan = read["bin_scan"].where(F.col("pct_change").isNotNull())
    jump = scan.agg(F.max_by(F.col("hi"), F.col("pct_change")).alias("t"), F.max("pct_change").alias("v"))
    rows = [
        tree.select(F.lit("tree_root_split").alias("finding"), F.col("threshold").alias("balance"), F.col("gini").alias("value")),
        cp.select(F.lit("default_change_point").alias("finding"), F.col("balance_after").cast("double").alias("balance"), F.col("cost").alias("value")),
        jump.select(F.lit("largest_rate_jump").alias("finding"), F.col("t").cast("double").alias("balance"), F.col("v").alias("value")),
        read["tiers"].where(F.col("tier") == "very_low").select(
            F.lit("very_low_tier_rate").alias("finding"), F.col("max_balance").cast("double").alias("balance"),
            F.col("default_rate").alias("value")),
        read["two_proportion"].select(F.lit("negative_balance_z").alias("finding"), F.lit(0.0).alias("balance"), F.col("z").alias("value")),
        read["gain"].agg(tenth).select(F.lit("bin_rate_gain_first_tenth").alias("finding"), none, "value"),
        written("forest_gain").agg(tenth).select(F.lit("forest_gain_first_tenth").alias("finding"), none, "value"),
        written("forest_report").where("row_name = '1'").select(F.lit("forest_recall").alias("finding"), none, F.col("recall").alias("value")),
        written("forest_change_point").select(
            F.lit("forest_change_point").alias("finding"), F.col("balance_after").cast("double").alias("balance"), F.col("cost").alias("value")),
        written("rank_tests").where("test = 'kruskal_wallis'").select(
            F.lit("forest_rank_test_h").alias("finding"), none, F.col("statistic").alias("value")),
        written("rank_tests").where("test = 'dunn'").agg(F.count_if("significant").cast("double").alias("value")).select(
            F.lit("forest_bin_pairs_that_differ").alias("finding"), none, "value"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def forest_score_profile_by_bin(spark: SparkSession, data_dir: str, empty_value: float = 0.0) -> DataFrame:
    """Mean forest probability per 100-wide balance bin over (-1700, 500] of the test rows.

    Empty bins keep their count of 0 and get ``empty_value`` as their mean, as
    the probability chart of the threshold study draws them.
    """
    scores = _forest_scores(spark, data_dir).withColumn("bin", fixed_step_bin(F.col("balance"), -1700, 500, 100))
    per_bin = scores.where(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("clients"), F.avg("probability").alias("mean_probability")
    )
    bins = fixed_step_bins(spark, -1700, 500, 100)
    out = bins.join(per_bin, on="bin", how="left")
    return out.select(
        "bin", "lo", "hi",
        F.coalesce(F.col("clients"), F.lit(0)).cast("long").alias("clients"),
        F.coalesce(F.col("mean_probability"), F.lit(empty_value)).alias("mean_probability"),
    )


def forest_feature_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances at which trees of the saved forest cut, with the number of trees that do.

    An unpruned tree cuts halfway between neighbouring values of its sample,
    unless both hold one and the same class only.
    """
    by_tree = Window.partitionBy("t").orderBy("x")
    pairs = saved_forest(spark, data_dir).select(
        "t", "x", "share", F.lag("x").over(by_tree).alias("below"), F.lag("share").over(by_tree).alias("share_below")
    )
    pure = (F.col("share") == F.col("share_below")) & F.col("share").isin(0.0, 1.0)
    cuts = pairs.where(F.col("below").isNotNull() & ~pure)
    return cuts.groupBy(((F.col("below") + F.col("x")) / 2).alias("threshold")).agg(F.count(F.lit(1)).cast("int").alias("trees"))


def _predicted(scored: DataFrame) -> DataFrame:
    prediction = F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
    return scored.select("id", "balance", "is_default", "probability", prediction.alias("prediction"))


def score_second_extract_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every second-extract client with a balance, by the forest saved from the third extract.

    The scored clients and the classification report against their own default
    values are written to one run folder; returns the scored clients.
    """
    rows = balances_with_default(load(spark, data_dir, SECOND), "id")
    folder = run_folder(spark, "score_second_extract_with_saved_forest")
    _predicted(forest_scores(saved_forest(spark, data_dir), rows, "balance")).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    classification_report(scored, "is_default", "prediction").write.parquet(f"{folder}/report")
    return scored


def threshold_study_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per 100-wide balance bin over (-1600, 900] beside a forest's mean probability, both without outliers.

    The forest learns from the kept training rows; the classification report of
    the kept test rows and the change point of their probability are written to
    one run folder.
    """
    kept = materialize(balances_with_default(drop_balance_outliers(spark, data_dir), "id"))
    folder = run_folder(spark, "threshold_study_without_outliers")
    test = kept.where(is_test_row())
    probs = bagged_forest(kept.where(~is_test_row()), "balance", "is_default", score=test, folder=f"{folder}/model")
    probs = materialize(probs.withColumn("balance", F.col("balance").cast("int")))
    scored = materialize(_predicted(join_small(test, probs, "balance", "inner")))
    classification_report(scored, "is_default", "prediction").write.parquet(f"{folder}/report")
    change_point(scored, "balance", "probability").write.parquet(f"{folder}/change_point")

    low, high, step = -1600, 900, 100
    bins, bin_ = fixed_step_bins(spark, low, high, step), fixed_step_bin(F.col("balance"), low, high, step)
    scan = rate_by_bin(kept.withColumn("bin", bin_), bins, "is_default")
    scan = pct_change_scan(scan.withColumn("scan_order", (F.lit(25) - F.col("bin")).cast("int")), "default_rate", "scan_order")
    means = scored.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("tested"), F.avg("probability").alias("mean"))
    return scan.join(means, "bin", "left").select(
        "bin", "lo", "hi", "scan_order", "clients", "defaulters", "default_rate", "pct_change",
        F.coalesce("tested", F.lit(0)).cast("long").alias("test_clients"), F.coalesce("mean", F.lit(0.0)).alias("mean_probability"),
    )


def joint_change_point_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance at which the rates of default, mortgage, personal loan and deposit together change most.

    For each measure the squared deviations left after the split are divided by
    those before it; the threshold with the lowest sum wins, the highest on ties.
    """
    measures = ["default", "housing", "loan", "deposit"]
    raw = load(spark, data_dir, THIRD).where(F.col("balance").isNotNull())
    per = materialize(raw.groupBy("balance").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(is_yes(m)).alias(m) for m in measures]
    ))
    total = per.agg(*[F.sum(c).alias(c) for c in ("n", *measures)], F.max("balance").alias("highest")).first()
    runs = running_totals(per, "balance", ["n", *measures]).where(F.col("balance") < F.lit(total["highest"]))
    below = F.col("cum_n").cast("double")
    above = F.lit(total["n"]) - below
    cost = F.lit(0.0)
    for m in measures:
        whole = total[m] - total[m] ** 2 / total["n"] if total["n"] else 0
        if whole > 0:
            left, right = F.col(f"cum_{m}").cast("double"), F.lit(total[m]) - F.col(f"cum_{m}")
            cost += (left - left * left / below + right - right * right / above) / F.lit(whole)
    rates = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            (F.lit(100.0) * F.col(f"cum_{m}") / below).alias("rate_below"),
            (F.lit(100.0) * (F.lit(total[m]) - F.col(f"cum_{m}")) / above).alias("rate_above"),
        )
        for m in measures
    ])
    split = F.struct(F.col("balance").alias("threshold"), cost.alias("cost"), rates.alias("rates"))
    best = runs.agg(F.min_by(split, F.struct(cost, -F.col("balance"))).alias("b")).where(F.col("b").isNotNull())
    return best.select("b.threshold", "b.cost", F.inline("b.rates")).select("measure", "threshold", "cost", "rate_below", "rate_above")
