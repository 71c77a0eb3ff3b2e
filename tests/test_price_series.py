import pytest

from riskdesk.plans import price_series as ps
from tests.oracle import assert_same

CASES = [
    ("price_trend", ps.price_trend, ps.PRICE_TREND_SQL, ["series_id"]),
    ("price_seasonality", ps.price_seasonality, ps.PRICE_SEASONALITY_SQL, ["series_id", "month"]),
    ("price_forecast", ps.price_forecast, ps.PRICE_FORECAST_SQL, ["series_id", "horizon"]),
    ("price_series_coverage", ps.price_series_coverage, ps.PRICE_SERIES_COVERAGE_SQL, ["series_id"]),
    ("first_price_rows", ps.first_price_rows, ps.FIRST_PRICE_ROWS_SQL, ["series_id", "position"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, key):
    assert assert_same(job(spark, tables), sql, tables, key) > 0


def test_seasonal_residuals_sum_to_zero(spark, sf001):
    from pyspark.sql import functions as F
    season = ps.price_seasonality(spark, sf001)
    worst = (season.groupBy("series_id").agg(F.sum(F.col("n") * F.col("mean_residual")).alias("s"))
             .agg(F.max(F.abs("s"))).first()[0])
    assert worst < 1e-6
