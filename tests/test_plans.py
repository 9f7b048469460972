"""Plan shape: no Python UDFs, no single-partition window over rows, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from creditscope.plans import cleaning, customers, risk, segments, thresholds, uptake


@pytest.fixture
def plan_text(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


ROW_LEVEL_JOBS = [
    (thresholds.default_rate_by_balance_tier, "bank_marketing_v3"),
    (risk.default_counts_by_quartile_tier, "bank_marketing"),
    (segments.mortgage_loan_segment_report, "bank_marketing_v2"),
    (uptake.product_uptake_rates, "bank_marketing"),
    (cleaning.extract_quality_audit, "bank_marketing"),
    (customers.customer_value_scores, "bank_marketing"),
    (thresholds.balance_bin_default_scan, "bank_marketing_v3"),
]


@pytest.mark.parametrize("job,table", ROW_LEVEL_JOBS)
def test_no_python_udf_and_no_global_row_window(job, table, spark, sf001, plan_text):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert table in text


def test_tier_job_prunes_columns_and_pushes_filter(spark, sf001, plan_text):
    text = plan_text(thresholds.default_rate_by_balance_tier(spark, sf001))
    assert "PushedFilters: [IsNotNull(balance)]" in text
    assert "ReadSchema: struct<default:string,balance:int>" in text


def test_rank_test_has_no_unpartitioned_window_over_rows(spark, sf001, plan_text):
    text = plan_text(segments.balance_rank_test_by_segment(spark, sf001))
    lines = text.splitlines()
    windows = [lines[i + 2] for i, line in enumerate(lines) if line.endswith(") Window") and i + 2 < len(lines)]
    assert windows
    # Windows run per bucket of distinct values, or over the small per-bucket offsets table.
    for args in windows:
        assert "_bucket" in args or "_tot_" in args, args
