"""Every job that has reference SQL returns exactly the rows of that SQL (run by DuckDB)."""

from __future__ import annotations

import duckdb
import pytest

from creditscope.plans import cleaning, customers, events, oracles, risk, segments, thresholds, uptake
from creditscope.streaming import events as event_streams
from creditscope.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.conftest import data_root

MODULES = [cleaning, customers, events, risk, segments, thresholds, uptake, streaming, event_streams]
TABLES = ["bank_marketing", "bank_marketing_v2", "bank_marketing_v3", "events"]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = f"{data_root()}/{request.param}"
    return folder, _duck(folder)


@pytest.mark.parametrize("name", oracles.available())
def test_job_matches_reference_sql(name, spark, dataset):
    folder, duck = dataset
    result = duck.execute(oracles.reference_sql(name))
    want_cols = [d[0] for d in result.description]
    want = result.fetchall()
    df = job(name)(spark, folder)
    assert df.columns == want_cols
    assert_same_rows([tuple(r) for r in df.collect()], want)
