"""The tree on several columns against trying every split, and the scores that the model jobs write."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from creditscope.functions.flags import is_yes
from creditscope.operators.models import profile_tree
from creditscope.plans import thresholds, uptake
from creditscope.plans.common import is_test_row

COLUMNS = ["balance", "age", "job", "loan"]


def best_split(rows):
    """The condition with the least exact impurity; equal ones in order of column and value."""
    tried = []
    for i, name in enumerate(COLUMNS):
        seen = sorted({r[i] for r in rows if r[i] is not None})
        if i < 2:
            tests = [((a + b) / 2, lambda r, t=(a + b) / 2, i=i: r[i] <= t) for a, b in zip(seen, seen[1:])]
        else:
            tests = [(v, lambda r, v=v, i=i: r[i] == v) for v in seen if i == 2 or v == "yes"]
        for value, met in tests:
            sides = [[r[4] for r in rows if met(r)], [r[4] for r in rows if not met(r)]]
            if all(sides):
                impurity = sum(len(s) - Fraction(sum(s) ** 2 + (len(s) - sum(s)) ** 2, len(s)) for s in sides)
                tried.append((impurity, i, value, met))
    return min(tried, key=lambda t: t[:2] + (t[2],), default=None) if tried else None


def grown(rows, node=1, depth=0):
    split = best_split(rows) if depth < 3 and 0 < sum(r[4] for r in rows) < len(rows) else None
    table = {node: (depth, split and COLUMNS[split[1]], split and split[2], len(rows), sum(r[4] for r in rows))}
    if split:
        table |= grown([r for r in rows if split[3](r)], 2 * node, depth + 1)
        table |= grown([r for r in rows if not split[3](r)], 2 * node + 1, depth + 1)
    return table


def test_tree_on_several_columns_equals_trying_every_split(spark):
    for seed in range(3):
        draw = random.Random(seed)
        rows = []
        for _ in range(250):
            b, a = draw.randint(-20, 40), draw.choice([20, 30, 40, 50])
            job, loan = draw.choice(["a", "b", "c", "", None]), draw.choice(["yes", "no", None, ""])
            risk = 0.1 + 0.5 * (b < 0) + 0.2 * (loan == "yes") + 0.15 * (job == "b")
            rows.append((b, a, job, loan, int(draw.random() < risk)))
        odd = [(None, 30, "a", "yes", 1), (3, None, "a", "yes", 1)]
        df = spark.createDataFrame(rows + odd, "balance int, age int, job string, loan string, y int")
        got = {}
        for r in profile_tree(df, "y", ["balance", "age"], {"job": None, "loan": ["yes"]}).collect():
            got[r.node_id] = (r.depth, r.split_column, r.threshold if r.level is None else r.level, r.clients, r.defaulters)
            p = r.defaulters / r.clients
            assert math.isclose(r.gini, 1 - p * p - (1 - p) ** 2, abs_tol=1e-12)
        assert got == grown(rows)


def test_default_tree_counts_every_training_row(spark, sf001):
    nodes = {r.node_id: r for r in thresholds.default_tree_by_profile(spark, sf001).collect()}
    train = spark.read.parquet(f"{sf001}/bank_marketing_v3.parquet").where(~is_test_row()).dropna(subset=["balance", "age"])
    assert nodes[1].clients == train.count()
    assert all(n.clients == nodes[2 * k].clients + nodes[2 * k + 1].clients for k, n in nodes.items() if n.split_column)


def test_campaign_model_scores_every_test_row(spark, sf0001, tmp_path):
    fit = {r.term: r.estimate for r in uptake.campaign_response_model(spark, sf0001, out_dir=str(tmp_path)).collect()}
    scores = spark.read.parquet(f"{tmp_path}/test_scores").collect()
    raw = spark.read.parquet(f"{sf0001}/bank_marketing.parquet").where(is_test_row() & F.col("duration").isNotNull())
    assert len(scores) == raw.count() and sum(r.took for r in scores) == raw.where(is_yes("deposit")).count()
    for r in scores:
        channel = (r.contact or "").strip().lower()
        extra = 0 if channel == "cellular" else fit["telephone"] if channel == "telephone" else fit["unknown"]
        assert math.isclose(r.probability, 1 / (1 + math.exp(-(fit["intercept"] + fit["minutes"] * r.duration / 60 + extra))), rel_tol=1e-9)


def test_score_profile_averages_the_forest_in_each_bin(spark, sf0001):
    scores = [(r.balance, r.probability) for r in thresholds.default_forest_scoring(spark, sf0001).collect()]
    profile = thresholds.forest_score_profile_by_bin(spark, sf0001).orderBy("lo").collect()
    assert [(r.lo, r.hi) for r in profile] == [(lo, lo + 100) for lo in range(-1700, 500, 100)]
    for r in profile:
        inside = [p for b, p in scores if r.lo < b <= r.hi]
        assert r.clients == len(inside)
        assert math.isclose(r.mean_probability, sum(inside) / len(inside) if inside else 0.0, rel_tol=1e-9, abs_tol=1e-12)
