"""Studies on top of the saved forest, the combined report, and bounded copies and broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditscope.operators.duplicates import duplicate_rows
from creditscope.operators.sizing import measured_bytes
from creditscope.plans import customers, risk, thresholds, uptake
from creditscope.sources.extracts import EXTRACT_SCHEMA


def test_saved_forest_scores_the_second_extract_and_names_its_cuts(spark, sf0001):
    first = thresholds.default_forest_scoring(spark, sf0001).select("balance", "probability").distinct()
    scored = thresholds.score_second_extract_with_saved_forest(spark, sf0001)
    rows = spark.read.parquet(f"{sf0001}/bank_marketing_v2.parquet").where("balance is not null")
    assert scored.count() == rows.count()
    both = scored.select("balance", F.col("probability").alias("p")).join(first, "balance")
    assert both.count() > 0 and both.where(F.abs(F.col("p") - F.col("probability")) > 1e-12).count() == 0
    cuts = thresholds.forest_feature_thresholds(spark, sf0001).toPandas()
    assert len(cuts) and cuts.threshold.is_unique and cuts.trees.between(1, 100).all() and ((cuts.threshold * 2) % 1 == 0).all()


def test_study_without_outliers_counts_every_kept_row_in_range(spark, sf0001):
    study = thresholds.threshold_study_without_outliers(spark, sf0001).toPandas().set_index("bin")
    kept = thresholds.drop_balance_outliers(spark, sf0001).where("balance > -1600 and balance <= 900")
    assert sorted(study.index) == list(range(25)) and study.lo[0] == -1600 and study.hi[24] == 900
    assert study.clients.sum() == kept.count()
    assert study.test_clients.sum() == kept.where("id % 10 < 3").count()
    assert study.mean_probability.between(0, 1).all() and study.scan_order[24] == 1


def test_report_holds_each_component(spark, sf0001):
    found = {r.finding: r for r in thresholds.threshold_discovery_report(spark, sf0001).collect()}
    assert len(found) == 11
    point = thresholds.default_change_point_by_balance(spark, sf0001).first()
    assert found["default_change_point"].balance == point.balance_after
    z = thresholds.two_proportion_default_test(spark, sf0001).first().z
    assert found["negative_balance_z"].value == pytest.approx(z)
    assert 0 <= found["forest_recall"].value <= 1 and found["forest_rank_test_h"].value > 0


def test_histogram_and_curve_share_the_count_scale(spark, sf0001):
    chart = risk.balance_histogram_with_density(spark, sf0001).toPandas()
    bars, curve = chart[chart.series == "bar"], chart[chart.series == "curve"].sort_values("point")
    balances = spark.read.parquet(f"{sf0001}/bank_marketing.parquet").where("balance is not null").toPandas().balance
    assert len(bars) == 40 and len(curve) == 200 and bars.clients.sum() == len(balances)
    assert curve.x.iloc[0] == balances.min() and curve.x.iloc[-1] == pytest.approx(balances.max())
    h, x = balances.std() * len(balances) ** -0.2, curve.x.iloc[7]
    width = (balances.max() - balances.min()) / 40
    want = width / h * (2.718281828459045 ** (-(((x - balances) / h) ** 2) / 2)).sum() / (2 * 3.141592653589793) ** 0.5
    assert curve.clients.iloc[7] == pytest.approx(want)


def test_response_model_solves_the_score_equations(spark, sf0001):
    fit = {r.term: r for r in uptake.campaign_response_model(spark, sf0001).collect()}
    d = spark.read.parquet(f"{sf0001}/bank_marketing.parquet").where("duration is not null and not coalesce(id % 10 < 3, false)").toPandas()
    text = lambda c: d[c].fillna("").str.strip(" ").str.lower()
    x = {"intercept": 1.0, "minutes": d.duration / 60, "telephone": (text("contact") == "telephone") * 1.0, "unknown": (~text("contact").isin(["telephone", "cellular"])) * 1.0}
    p = 1 / (1 + 2.718281828459045 ** -sum(fit[k].estimate * v for k, v in x.items()))
    assert fit["minutes"].n == len(d)
    for v in x.values():
        assert ((p - (text("deposit") == "yes")) * v).sum() == pytest.approx(0, abs=1e-4)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """A folder with a first extract made up for the tests: 600,000 clients who share 20 balances and call lengths."""
    folder = str(tmp_path_factory.mktemp("crowded"))
    i, u = F.col("id"), F.pmod(F.xxhash64("id"), F.lit(10_000))
    values = {
        "id": i, "balance": i % 20 * 100, "duration": i % 20 * 30, "default": F.when(u < 200 - i % 20 * 9, "yes").otherwise("no"),
        "deposit": F.when(u < 20 + i % 20 * 20, "yes").otherwise("no"),
        "contact": F.element_at(F.array(*map(F.lit, ("cellular", "telephone", "unknown"))), (i % 3 + 1).cast("int")),
    }
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA]
    spark.range(600_000).select(*columns).write.parquet(f"{folder}/bank_marketing.parquet")
    return folder


def test_response_model_of_calls_of_equal_length(spark, crowded):
    fit = {r.term: r for r in uptake.campaign_response_model(spark, crowded).collect()}
    d = spark.read.parquet(f"{crowded}/bank_marketing.parquet").where("id % 10 >= 3").toPandas()
    x = {"intercept": 1.0, "minutes": d.duration / 60, "telephone": (d.contact == "telephone") * 1.0, "unknown": (d.contact == "unknown") * 1.0}
    p = 1 / (1 + 2.718281828459045 ** -sum(fit[k].estimate * v for k, v in x.items()))
    for v in x.values():
        assert ((p - (d.deposit == "yes")) * v).sum() == pytest.approx(0, abs=1e-3)


def test_risk_report_of_clients_with_equal_balances(spark, crowded):
    tiers = risk.balance_risk_report(spark, crowded).collect()
    assert [r.tier_order for r in sorted(tiers, key=lambda r: r.tier_order)] == [1, 2, 3, 4]
    assert sum(r.defaulters + r.non_defaulters for r in tiers) == 600_000


def test_segments_in_spanish_and_by_seed(spark, sf0001):
    shown = customers.customer_segments_in_spanish(spark, sf0001).toPandas()
    assert len(shown) == customers.customer_value_scores(spark, sf0001).count()
    assert "Casado" in set(shown.marital) and "married" not in set(shown.marital) and set(shown.cluster) == {0, 1, 2, 3}
    seeds = customers.kmeans_stability_by_seed(spark, sf0001).toPandas().groupby("seed")
    assert len(seeds) == 10 and (seeds.client_count.sum() == len(shown)).all()
    assert (seeds.cluster_cost.sum() - seeds.total_cost.first()).abs().max() < 1e-6


def test_features_of_thousands_of_jobs(spark):
    rows = [(1, "18-30", f"job {i:04}", None, "x", "low") for i in range(3000)]
    scored = spark.createDataFrame(rows, "total_score int, age_group string, job string, marital string, education string, balance_category string")
    got = customers.with_features(scored).orderBy("job").select("features").collect()
    assert len(got[0].features) == 1 + 4 + 2999 + 0 + 0 + 2
    assert sum(got[0].features) == 1 and all(got[i].features[4 + i] == 1 for i in (1, 2, 2999))


def test_features_take_no_step_per_level(spark, capsys):
    columns = "total_score int, age_group string, job string, marital string, education string, balance_category string"
    rows = [(2, "31-40", "a", "x", None, "high"), (1, None, "b", None, "p", "low"), (0, "18-30", "c", "y", "q", "medium")]
    got = customers.with_features(spark.createDataFrame(rows, columns))
    got.explain()
    assert "lambda" not in capsys.readouterr().out
    assert [r.features for r in got.orderBy("job").collect()] == [
        [2, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1],
        [1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0],
        [0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 0],
    ]


def test_many_copies_of_one_record(spark):
    df = spark.range(25_001).selectExpr("id", "'same' as v")
    got = duplicate_rows(df.union(spark.createDataFrame([(0, "same")] * 20_500, df.schema)), ["v"], "id")
    assert got.count() == 45_500 and got.where("id = 0").count() == 20_500 and got.where("kept_id <> 0").count() == 0


def test_arrays_count_by_their_content(spark):
    wide = spark.range(10).select(F.array_repeat(F.lit(1.0), 60).alias("a"), F.array(F.lit("x" * 100)).alias("b"), F.struct(F.lit("y" * 50)).alias("c"))
    assert 10 * (480 + 100 + 50) <= measured_bytes(wide) <= 10 * 700
