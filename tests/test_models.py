"""Model-fed jobs on the smallest tables: laws that hold whatever the random start."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from creditscope.plans import customers, thresholds


def test_forest_scores_are_probabilities_and_equal_for_equal_balance(spark, sf0001):
    scored = thresholds.default_forest_scoring(spark, sf0001).cache()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    per_balance = scored.groupBy("balance").agg(F.countDistinct("probability").alias("k"))
    assert per_balance.where(F.col("k") > 1).count() == 0
    bad = scored.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count()
    assert bad == 0


def test_kmeans_segments_are_a_lloyd_fixpoint(spark, sf0001):
    assigned, centres = customers.segment_customers(spark, sf0001, 4)
    rows = assigned.select("features", "cluster", "total_score").collect()
    dim = len(rows[0].features)
    means = []
    for c in range(4):
        members = [r.features for r in rows if r.cluster == c]
        assert members, "every cluster is non-empty"
        means.append([sum(v[i] for v in members) / len(members) for i in range(dim)])

    def d(v, m):
        return sum((a - b) ** 2 for a, b in zip(v, m))

    for r in rows:
        own = d(r.features, means[r.cluster])
        assert all(own <= d(r.features, m) + 1e-9 for m in means)
    avg = [sum(r.total_score for r in rows if r.cluster == c) / sum(1 for r in rows if r.cluster == c) for c in range(4)]
    assert avg == sorted(avg)


def test_elbow_costs_are_bounded_by_total_sum_of_squares(spark, sf0001):
    costs = {r.k: r.cost for r in customers.kmeans_elbow_costs(spark, sf0001).collect()}
    assert sorted(costs) == list(range(1, 11))
    assert all(0 <= costs[k] <= costs[1] * (1 + 1e-9) for k in costs)


def test_segmentation_profile_laws(spark, sf0001):
    profile = customers.customer_value_segmentation(spark, sf0001).collect()
    scored = customers.scored_customers(spark, sf0001)
    n, total = scored.agg(F.count(F.lit(1)), F.sum("balance")).first()
    assert sum(r.client_count for r in profile) == n
    assert sum(r.total_balance for r in profile) == total
    ordered = sorted(profile, key=lambda r: r.cluster)
    assert [r.avg_total_score for r in ordered] == sorted(r.avg_total_score for r in ordered)


def test_logit_slope_is_negative_on_balance(spark, sf0001):
    from creditscope.plans import risk

    table = {r.term: r for r in risk.default_logit_on_balance(spark, sf0001).collect()}
    assert table["balance"].estimate < 0
    assert table["balance"].ci_low < table["balance"].estimate < table["balance"].ci_high
    assert 0 <= table["balance"].pseudo_r2 <= 1


def test_forest_report_and_gain_agree_with_the_scored_rows(spark, sf0001):
    scored = thresholds.default_forest_scoring(spark, sf0001).toPandas()
    report = {r.row_name: r for r in thresholds.forest_classification_report(spark, sf0001).collect()}
    right = ((scored.prediction == 1) & (scored.is_default == 1)).sum()
    assert report["1"].support == scored.is_default.sum()
    assert report["1"].recall == pytest.approx(right / scored.is_default.sum())
    assert thresholds.forest_cumulative_gain(spark, sf0001).count() > 0
    assert thresholds.forest_probability_change_point(spark, sf0001).count() == 1
    tests = thresholds.forest_score_rank_test_by_bin(spark, sf0001).toPandas()
    assert (tests.test == "kruskal_wallis").sum() == 1 and tests.p_value.dropna().between(0, 1).all()


def _unpruned_tree(points, asked):
    """Brute force: split at the midpoint with the lowest Gini impurity until a node is pure or has one value."""
    values = sorted({x for x, _ in points})
    pos = sum(y for _, y in points)
    if len(values) < 2 or pos in (0, len(points)):
        return {x: pos / len(points) for x in asked}
    best = None
    for a, b in zip(values, values[1:]):
        sides = [[y for x, y in points if x <= a], [y for x, y in points if x > a]]
        score = sum((sum(s) ** 2 + (len(s) - sum(s)) ** 2) / len(s) for s in sides)
        if best is None or score > best[0] + 1e-12:
            best = (score, (a + b) / 2)
    cut = best[1]
    low = _unpruned_tree([p for p in points if p[0] <= cut], [x for x in asked if x <= cut])
    return low | _unpruned_tree([p for p in points if p[0] > cut], [x for x in asked if x > cut])


def test_forest_without_bootstrap_is_the_unpruned_gini_tree(spark, tmp_path):
    from creditscope.operators.models import bagged_forest, forest_scores

    draw = random.Random(5)
    rows = [(draw.randrange(60), draw.randrange(2)) for _ in range(80)] + [(None, 1), (4, None)]
    train = spark.createDataFrame(rows, "x int, y int")
    score = spark.createDataFrame([(x,) for x in range(-5, 70)] + [(None,)], "x int")
    got = {r.x: r.probability for r in bagged_forest(train, "x", "y", score=score, trees=3, bootstrap=False, folder=str(tmp_path / "m")).collect()}
    want = _unpruned_tree([p for p in rows if None not in p], range(-5, 70))
    assert got == pytest.approx(want)
    rescored = {r.x: r.probability for r in forest_scores(spark.read.parquet(str(tmp_path / "m" / "values")), score, "x", trees=3).collect()}
    assert rescored.pop(None) is None
    assert rescored == pytest.approx(want)


def test_bootstrap_does_not_depend_on_the_partitioning(spark):
    from creditscope.operators.models import bagged_forest

    train = spark.range(300).selectExpr("id % 50 as x", "cast(id % 7 = 0 as int) as y")
    once, again = ({r.x: r.probability for r in bagged_forest(t, "x", "y", trees=20).collect()} for t in (train, train.repartition(5)))
    assert once == pytest.approx(again)
    assert len(set(once.values())) > 10


def test_vectors_hold_only_numbers_other_than_zero_however_many_levels_there_are(spark):
    rows = [(1 + i % 3, "18-30", f"job {i:03d}", "single", None, "low") for i in range(300)]
    names = "total_score int, age_group string, job string, marital string, education string, balance_category string"
    scored = spark.createDataFrame(rows, names)
    dense = {r.job: r.features for r in customers.with_features(scored).collect()}
    for r in customers._weighted_vectors(scored).collect():
        assert len(r.entries) <= 2 and r.features.numNonzeros() == len(r.entries)
        assert list(r.features.toArray()) == dense[r.job]
