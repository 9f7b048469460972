"""Reports and estimates against values recomputed from the rows, and the cost of chained fills."""

from __future__ import annotations

import calendar
import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditscope.operators.impute import FillStep, fill, fill_chain
from creditscope.operators.profile import preview
from creditscope.plans import risk, thresholds, uptake
from creditscope.sources import sinks


def extract(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


# Made-up clients; each value repeats so that weights matter.
CLIENTS = [
    (30, "a", "x", "yes"), (30, "a", "x", "yes"), (40, "a", "x", "no"), (None, "a", "x", None), (None, "a", "x", None),
    (50, "a", None, "no"), (20, "b", "y", None), (None, "b", None, "no"), (None, None, None, None), (21, "b", "y", "yes"),
]
STEPS = [
    FillStep("marital", ("job",)),
    FillStep("age", ("job", "marital"), "median_floor"),
    FillStep("housing", ("age", "job"), "mode", normalize=True),
    FillStep("housing", ("job",), "mode", name="fallback"),
]
SCHEMA = "age int, job string, marital string, housing string"


def test_chained_fills_equal_single_fills_in_order(spark):
    rows = spark.createDataFrame(CLIENTS, SCHEMA)
    chained, markers = fill_chain(rows, STEPS)
    single = rows
    for step in STEPS:
        single = fill(single, step)
    assert chained.columns == single.columns and len(markers) == 4
    assert chained.exceptAll(single).count() == 0 and single.exceptAll(chained).count() == 0


def test_more_fills_read_the_rows_no_more_often(spark):
    def rows_read(steps: list[FillStep]) -> int:
        read = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch

        fill_chain(spark.createDataFrame(CLIENTS, SCHEMA).mapInPandas(count, SCHEMA), steps)[0].collect()
        return read.value

    assert rows_read(STEPS) == rows_read(STEPS[:1]) == 2 * len(CLIENTS)


def test_fingerprint_tells_where_a_null_stands(spark):
    one, other = (spark.createDataFrame([r], "a string, b string") for r in [("x", None), (None, "x")])
    assert sinks._fingerprint(one) != sinks._fingerprint(other)
    assert sinks._fingerprint(one) != sinks._fingerprint(one.union(one))


def test_risk_report_joins_tiers_and_test(spark, sf0001):
    report = risk.balance_risk_report(spark, sf0001).toPandas().set_index("tier")
    odds = risk.odds_ratios_by_tier(spark, sf0001).toPandas().set_index("tier")
    test = risk.chi_square_default_by_tier(spark, sf0001).first()
    assert report.defaulters.to_dict() == odds.defaulters.to_dict()
    assert (report.defaulters + report.non_defaulters).sum() == extract(sf0001, "bank_marketing").balance.notna().sum()
    assert report.chi_square.unique() == pytest.approx([test.statistic])
    assert report.p_value.unique() == pytest.approx([test.p_value])


def test_approximate_quartiles_keep_their_rank_error(spark, sf001):
    got = thresholds.approx_balance_quartiles(spark, sf001).first()
    balance = extract(sf001, "bank_marketing_v3").balance.dropna()
    assert got.n == len(balance)
    for share, value in ((0.25, got.q1), (0.5, got.q2), (0.75, got.q3)):
        assert (balance < value).mean() - 0.001 <= share <= (balance <= value).mean() + 0.001
    assert got.upper_fence == got.q3 + 1.5 * (got.q3 - got.q1)


def test_approximate_distinct_balances(spark, sf001):
    got = {r.job: r for r in thresholds.approx_distinct_balances_by_job(spark, sf001).collect()}
    groups = extract(sf001, "bank_marketing_v3").groupby("job", dropna=False).balance
    want = {None if pd.isna(k) else k: n for k, n in groups.nunique().items()}
    assert got.keys() == want.keys()
    for job, n in want.items():
        assert got[job].distinct_balances == (n if n < 100 else pytest.approx(n, rel=0.05))
    assert sum(r.rows for r in got.values()) == len(extract(sf001, "bank_marketing_v3"))


def test_deposit_rate_by_weekday(spark, sf0001):
    rows = extract(sf0001, "bank_marketing")
    months = {m.lower(): i for i, m in enumerate(calendar.month_abbr) if m}
    counts: dict[int, list[int]] = {}
    for day, month, deposit in zip(rows.day, rows.month, rows.deposit):
        number = months.get(str(month).strip(" ").lower())
        if number and not pd.isna(day) and 1 <= day <= calendar.monthrange(2008, number)[1]:
            cell = counts.setdefault(datetime.date(2008, number, int(day)).isoweekday(), [0, 0])
            cell[0] += 1
            cell[1] += str(deposit).strip(" ").lower() == "yes"
    got = uptake.deposit_rate_by_weekday(spark, sf0001).collect()
    assert {r.weekday_order: [r.clients, r.takers] for r in got} == counts


def test_preview_takes_the_first_rows(spark):
    assert [r.id for r in preview(spark.range(50).orderBy(F.desc("id")), ["id"], 3).collect()] == [0, 1, 2]
