"""Operators on small hand-checkable inputs built here (all values made up for the tests)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditscope.functions.flags import flag
from creditscope.functions.tiers import age_band
from creditscope.operators.binning import fixed_step_bin, with_equal_width_bin, with_tier6
from creditscope.operators.duplicates import dedupe, duplicate_rows
from creditscope.operators.impute import FillStep, fill, fill_chain
from creditscope.operators.models import (
    classification_report,
    cumulative_gain,
    kmeans_fit,
    logistic_regression,
    total_sum_of_squares,
    tree_thresholds,
)
from creditscope.operators.ordered import running_totals
from creditscope.operators.profile import key_check
from creditscope.operators.quantiles import flag_outliers, log_shift, quartile_fences
from creditscope.operators.rates import pct_change_scan
from creditscope.operators.stat_tests import change_point, chi_square, dunn_test, kruskal_wallis, odds_ratios

FENCE_VALUES = [-3000, 0, 122, 300, 550, 900, 1708, 4087, 9000]


def ints(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_flags_yes_no_null_blank(spark):
    df = spark.createDataFrame([("yes",), ("no",), (None,), ("",), (" YES ",)], "f string")
    assert [r[0] for r in df.select(flag("f")).collect()] == [1, 0, 0, 0, 1]


def test_quartile_fences_interpolate(spark):
    f = quartile_fences(ints(spark, FENCE_VALUES), "x").first()
    assert (f.q1, f.q2, f.q3) == (122.0, 550.0, 1708.0)
    assert (f.lower_fence, f.upper_fence) == (-2257.0, 4087.0)


def test_outliers_exclude_fence_values(spark):
    df = ints(spark, FENCE_VALUES)
    out = flag_outliers(df, "x", quartile_fences(df, "x")).collect()
    assert sorted((r.x, r.side) for r in out) == [(-3000, "low"), (9000, "high")]


def test_six_tiers_upper_fence_is_top_tier(spark):
    df = ints(spark, FENCE_VALUES)
    got = [r.tier for r in with_tier6(df, "x").orderBy("x").collect()]
    assert got == ["very_low", "low", "mid_low", "mid_low", "mid_high", "mid_high", "high", "very_high", "very_high"]


def test_log_shift_uses_absolute_minimum(spark):
    got = [r.l for r in log_shift(ints(spark, [-5, 0, 4]), "x", "l").orderBy("x").collect()]
    assert got == pytest.approx([0.0, math.log(6), math.log(10)])


def test_fixed_step_bins_right_closed(spark):
    df = ints(spark, [-1700, -1600, 0, 500, 501])
    got = [r.b for r in df.select(fixed_step_bin(F.col("x"), -1700, 500, 100).alias("b")).orderBy("x").collect()]
    assert got == [None, 0, 16, 21, None]


def test_age_bands_both_closings(spark):
    df = ints(spark, [18, 30, 60, 100], "age")
    right = [r[0] for r in df.select(age_band(F.col("age"), "right")).orderBy(F.col("age")).collect()]
    left = [r[0] for r in df.select(age_band(F.col("age"), "left")).orderBy(F.col("age")).collect()]
    assert right == [None, "18-30", "51-60", "60+"]
    assert left == ["18-30", "31-40", "60+", None]


def test_equal_width_bins_right_closed_edges(spark):
    rows, bins = with_equal_width_bin(ints(spark, [0, 5, 10, 15]), "x", 3, lower_pad=0.001, closed="right")
    got = sorted((r.x, r.bin) for r in rows.collect())
    assert got == [(0, 0), (5, 0), (10, 1), (15, 2)]
    assert bins.count() == 3


def test_dedupe_keeps_lowest_id_nulls_equal(spark):
    df = spark.createDataFrame([(3, None, "a"), (1, None, "a"), (2, None, "a"), (4, 5, "b")], "id long, v int, s string")
    kept = sorted((r.id, r.v) for r in dedupe(df, ["v", "s"], "id").collect())
    assert kept == [(1, None), (4, 5)]
    copies = sorted((r.id, r.kept_id) for r in duplicate_rows(df, ["v", "s"], "id").collect())
    assert copies == [(2, 1), (3, 1)]
    assert dedupe(dedupe(df, ["v", "s"], "id"), ["v", "s"], "id").count() == 2


def test_exact_repeat_of_kept_row_is_a_copy(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "id long, s string")
    copies = sorted(((r.id is None, r.id), r.kept_id) for r in duplicate_rows(df, ["s"], "id").collect())
    assert copies == [((False, 1), 1), ((True, None), 1)]


def test_copies_are_sought_only_among_rows_with_a_repeated_hash(spark, capsys):
    df = spark.createDataFrame([(i, i, None) for i in range(1, 50)] + [(50, None, 1), (51, 7, None)], "id long, v long, w long")
    copies = duplicate_rows(df, ["v", "w"], "id")
    copies.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert [tuple(r) for r in copies.collect()] == [(51, 7)]  # 1, null is no copy of null, 1


def test_mode_fill_ties_to_lowest_and_null_keys_stay(spark):
    df = spark.createDataFrame(
        [("g", "single"), ("g", "married"), ("g", None), (None, None), ("h", None)], "job string, marital string"
    )
    out = fill(df, FillStep("marital", ("job",), "mode")).collect()
    got = sorted(((r.job or ""), r.marital or "-") for r in out)
    assert got == [("", "-"), ("g", "married"), ("g", "married"), ("g", "single"), ("h", "-")]


def test_median_and_mean_fill(spark):
    df = spark.createDataFrame([("g", 30), ("g", 31), ("g", None)], "job string, age int")
    med = fill(df, FillStep("age", ("job",), "median_floor")).where(F.col("_filled__age_by_job")).first()
    mean = fill(df, FillStep("age", ("job",), "mean_round")).where(F.col("_filled__age_by_job")).first()
    assert (med.age, mean.age) == (30, 31)


def test_fallback_fills_at_second_level(spark):
    df = spark.createDataFrame(
        [(30, "a", "x", None), (30, "a", "y", "yes"), (30, "a", "y", "yes")], "age int, job string, education string, housing string"
    )
    steps = [
        FillStep("housing", ("age", "job", "education"), "mode", normalize=True),
        FillStep("housing", ("age", "job"), "mode", normalize=True, name="fallback"),
    ]
    out, markers = fill_chain(df, steps)
    row = out.where(F.col("education") == "x").first()
    assert row.housing == "yes" and not row[markers[0]] and row[markers[1]]


def test_pct_change_scan_example(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 2.0), (4, None), (5, 3.0)], "o int, r double")
    got = [r.pct_change for r in pct_change_scan(df, "r", "o").orderBy("o").collect()]
    assert got[:2] == [0.0, 0.0] and got[2] is None and got[3] == 0.0 and got[4] == pytest.approx(50.0)


def test_published_contingency_table(spark):
    # The four tiers' counts that reproduce the published odds and p-value.
    cells = [("low", 1, 137), ("low", 0, 2646), ("mid_low", 1, 17), ("mid_low", 0, 2777),
             ("mid_high", 1, 12), ("mid_high", 0, 2781), ("high", 1, 2), ("high", 0, 2790)]
    df = spark.createDataFrame(cells, "tier string, y int, clients long")
    t = chi_square(df, "tier", "y").first()
    assert t.statistic == pytest.approx(294.917106, rel=1e-6)
    assert t.dof == 3
    assert t.p_value == pytest.approx(1.2526e-63, rel=1e-3)
    tiers = spark.createDataFrame(
        [(1, 137, 2646), (2, 17, 2777), (3, 12, 2781), (4, 2, 2790)], "o int, pos long, neg long"
    )
    ratios = [r.odds_ratio for r in odds_ratios(tiers, "o", "pos", "neg").orderBy("o").collect()]
    assert ratios[:3] == pytest.approx([8.45780534, 1.41870724, 6.01941748], rel=1e-7)
    assert ratios[3] is None


def test_yates_correction_with_one_degree_of_freedom(spark):
    df = spark.createDataFrame([("a", 0, 10), ("a", 1, 20), ("b", 0, 20), ("b", 1, 10)], "g string, y int, clients long")
    t = chi_square(df, "g", "y").first()
    assert t.statistic == pytest.approx(5.4) and t.p_value == pytest.approx(0.020137, rel=1e-4)


def _kw_groups(spark):
    rows = [("A", 0.0), ("A", 0.0), ("A", 0.1), ("B", 0.1), ("B", 0.2), ("B", 0.3), ("C", 0.3), ("C", 0.8), ("C", 0.9)]
    return spark.createDataFrame(rows, "g string, v double")


def test_kruskal_wallis_with_ties(spark):
    r = kruskal_wallis(_kw_groups(spark), "v", "g").first()
    assert r.h == pytest.approx(6.586895, rel=1e-6) and r.p_value == pytest.approx(0.037126, rel=1e-4)


def test_dunn_pairs(spark):
    got = {(r.segment_a, r.segment_b): r for r in dunn_test(_kw_groups(spark), "v", "g").collect()}
    assert got[("A", "B")].z == pytest.approx(1.283247, rel=1e-6)
    assert got[("A", "B")].p_adjusted == pytest.approx(0.598216, rel=1e-5)
    assert got[("A", "C")].z == pytest.approx(2.566495, rel=1e-6)
    assert got[("A", "C")].p_adjusted == pytest.approx(0.030820, rel=1e-4)
    assert got[("A", "C")].significant and not got[("B", "C")].significant


def test_change_point_separates_blocks(spark):
    df = spark.createDataFrame([(i, 0 if i < 10 else 1) for i in range(20)], "x int, y int")
    r = change_point(df, "x", "y").first()
    assert r.split_index == 10 and r.cost == pytest.approx(0.0) and r.x_after == 10


def test_change_point_matches_brute_force(spark):
    # Ties in x and odd run lengths; candidates are multiples of 5.
    xs = [(i * 7) % 13 for i in range(53)]
    ys = [1 if (i * 5) % 7 < 3 else 0 for i in range(53)]
    df = spark.createDataFrame(list(zip(xs, ys, range(53))), "x int, y int, id int")
    rows = sorted(zip(xs, ys, range(53)))
    n, s = len(rows), sum(y for _, y, _ in rows)
    best = None
    for k in range(5, n - 1, 5):
        sl = sum(y for _, y, _ in rows[:k])
        cost = (sl - sl * sl / k) + ((s - sl) - (s - sl) ** 2 / (n - k))
        if best is None or cost < best[0] - 1e-12 or abs(cost - best[0]) <= 1e-12:
            best = (cost, k)
    r = change_point(df, "x", "y").first()
    assert r.split_index == best[1] and r.cost == pytest.approx(best[0]) and r.x_after == rows[best[1]][0]


def test_running_totals_match_python(spark):
    values = [(i % 17, 1 + i % 3) for i in range(200)]
    df = spark.createDataFrame(values, "k int, c int").groupBy("k").agg(F.sum("c").alias("c"))
    got = {r.k: r.cum_c for r in running_totals(df, "k", ["c"], buckets=5).collect()}
    totals = {}
    for k, c in values:
        totals[k] = totals.get(k, 0) + c
    run = 0
    for k in sorted(totals):
        run += totals[k]
        assert got[k] == run


def test_key_check_leaves_the_rows_where_they_are(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, None), (3, "b"), (None, "c")], "id long, v string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large for Spark to broadcast
    try:
        found = key_check(df, "id")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {tuple(r) for r in found.collect()} == {(1, 2, True), (2, 2, False), (None, 1, True)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_logit_recovers_known_fit(spark):
    rows = [(0, 1)] * 20 + [(0, 0)] * 10 + [(1, 1)] * 10 + [(1, 0)] * 20
    df = spark.createDataFrame(rows, "x int, y int")
    _, table = logistic_regression(df, "x", "y")
    got = {r.term: r for r in table.collect()}
    assert got["intercept"].estimate == pytest.approx(0.693147, rel=1e-5)
    assert got["intercept"].std_error == pytest.approx(0.387298, rel=1e-4)
    assert got["x"].estimate == pytest.approx(-1.386294, rel=1e-5)
    assert got["x"].std_error == pytest.approx(0.547723, rel=1e-4)


def test_logit_converges_on_values_that_many_rows_share(spark):
    # Made up for the test: 20 values, each held by up to 60,000 rows, with few positives.
    cells = [(x, y, 60_000 - 2_000 * x if y == 0 else 400 - 19 * x) for x in range(20) for y in (0, 1)]
    df = spark.createDataFrame(cells, "x int, y int, n int")
    rows = df.select("x", "y", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    got = {r.term: r for r in logistic_regression(rows, "x", "y")[1].collect()}
    x, y, n = np.array(cells, float).T
    design = np.stack([np.ones_like(x), x], axis=1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ b))
        information = (design * (n * p * (1 - p))[:, None]).T @ design
        b += np.linalg.solve(information, design.T @ (n * (y - p)))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    likelihood = float(np.sum(n * np.log(np.where(y == 1, p, 1 - p))))
    for i, term in enumerate(["intercept", "x"]):
        assert got[term].estimate == pytest.approx(b[i], rel=1e-7)
        assert got[term].std_error == pytest.approx(errors[i], rel=1e-6)
        assert got[term].log_likelihood == pytest.approx(likelihood, rel=1e-9)


def test_tree_single_split(spark):
    df = spark.createDataFrame([(-500, 1), (-400, 1), (-329, 0), (0, 0)], "x int, y int")
    nodes = {r.node_id: r for r in tree_thresholds(df, "x", "y", 3).collect()}
    assert nodes[1].threshold == -364.5 and not nodes[1].is_leaf
    assert nodes[2].is_leaf and nodes[3].is_leaf and set(nodes) == {1, 2, 3}


def test_tree_matches_exhaustive_search(spark):
    xs = [(i * 37) % 101 - 50 for i in range(120)]
    ys = [1 if (x < -20 and i % 3) or (x > 30 and i % 5 == 0) else 0 for i, x in enumerate(xs)]
    df = spark.createDataFrame(list(zip(xs, ys)), "x int, y int")
    root = {r.node_id: r for r in tree_thresholds(df, "x", "y", 1).collect()}[1]
    values = sorted(set(xs))
    best = None
    for a, b in zip(values, values[1:]):
        t = (a + b) / 2
        left = [y for x, y in zip(xs, ys) if x <= t]
        right = [y for x, y in zip(xs, ys) if x > t]

        def g(part):
            p = sum(part) / len(part)
            return len(part) * (1 - p * p - (1 - p) ** 2)

        imp = g(left) + g(right)
        if best is None or imp < best[0] - 1e-12:
            best = (imp, t)
    assert root.threshold == best[1]


def test_classification_report_counts(spark):
    rows = [(1, 1)] + [(0, 1)] + [(1, 0)] * 3 + [(0, 0)] * 5
    got = {r.row_name: r for r in classification_report(spark.createDataFrame(rows, "y int, p int"), "y", "p").collect()}
    assert (got["1"].precision, got["1"].recall) == (0.5, 0.25)
    assert got["1"].f1 == pytest.approx(1 / 3)
    assert got["accuracy"].precision == pytest.approx(0.6)


def test_cumulative_gain_rises_to_one(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0)], "s double, y int")
    got = [(r.share_reviewed, r.share_found) for r in cumulative_gain(df, "s", "y").orderBy("rank").collect()]
    assert got == [(0.25, 0.5), (0.5, 0.5), (0.75, 1.0), (1.0, 1.0)]


def test_kmeans_costs_on_points(spark):
    vectors = spark.createDataFrame([([0.0], 1.0), ([2.0], 1.0), ([10.0], 1.0), ([12.0], 1.0)], "features array<double>, w double")
    assert total_sum_of_squares(vectors) == pytest.approx(104.0)
    _, cost = kmeans_fit(vectors, 2, seed=1)
    assert cost == pytest.approx(4.0)


def test_recode_replace_and_map(spark):
    from creditscope.functions.flags import recode

    df = spark.createDataFrame([("married",), ("single",), ("other",), (None,)], "m string")
    mapping = {"married": "casado", "single": "soltero"}
    kept = [r[0] for r in df.select(recode("m", mapping, True)).collect()]
    mapped = [r[0] for r in df.select(recode("m", mapping, False)).collect()]
    assert kept == ["casado", "soltero", "other", None]
    assert mapped == ["casado", "soltero", None, None]


def test_auto_bin_count_takes_narrower_width(spark):
    from creditscope.operators.distributions import auto_bin_count

    df = ints(spark, list(range(1, 101)))
    # Sturges: 99 / (log2 100 + 1) = 12.9; Freedman-Diaconis: 2 * 49.5 / 100^(1/3) = 21.3.
    assert auto_bin_count(df, "x").first().bins == 8
