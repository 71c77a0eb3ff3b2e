"""Physical plan checks: no Python evaluation anywhere, pruned scans, and no
window over a whole table in one task where ranks are computed."""

import re

import pytest

from riskdesk.plans import credit_book, loan_book, price_series, storage_book
from riskdesk.plans.catalog import JOBS

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")

LAZY = [n for n in JOBS if n not in {
    "ingest_price_marks", "value_storage_book", "price_forecast", "ingest_loan_book",
    "refresh_loan_book", "attach_scores", "expected_loss_per_loan", "logistic_pd_run",
    "rated_pd_run", "rating_only_pd_run", "score_refreshed_book", "boosted_pd_run",
    "rating_model_comparison", "refit_pd_model", "book_loss_report",
    "best_storage_schedule", "loss_distribution", "monotone_pd_calibration", "price_change_points",
    "late_quote_alerts", "mergeable_loan_stats",  # numpy inside tasks
    "stream_price_marks", "stream_loan_updates", "stream_portfolio_expected_loss"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(loan_book.loans_by_credit_lines(spark, sf0001))
    assert _read_schemas(plan) == ["credit_lines_outstanding:int,default:int"]
    plan = _plan(storage_book.value_storage_book_lazy(spark, sf0001))
    for schema in _read_schemas(plan):
        assert "notes" not in schema and "line_no" not in schema and "counterparty" not in schema
    plan = _plan(price_series.price_trend(spark, sf0001))
    assert all("line_no" not in s for s in _read_schemas(plan))


def test_model_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(credit_book.confusion_matrix(spark, sf0001))
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,pd_retail_v3)" in plan


def test_ranks_use_partitioned_windows(spark, sf0001):
    plan = _plan(credit_book.rank_expected_loss(spark, sf0001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
    # the per-range running count is partitioned by range; only the window over the
    # small per-range totals table has no partition
    assert any("_range" in w for w in windows)
    assert "WindowGroupLimit" not in plan
