"""Jobs over the price series: trend, seasonality, forecast, coverage, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk.operators import change_points, series
from riskdesk.plans.sql_common import PRICE_TABLE_SQL, VALID_QUOTES_SQL
from riskdesk.sources import prices as price_source
from riskdesk.sources import store
from riskdesk.sources.tables import read_raw


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed price table, materialised once in the checkpoint folder.

    It is far smaller than the raw quotes (one row per series and date) and
    most jobs use it in several branches, so it is computed once and read back
    instead of validating the raw quotes again in each branch.
    """
    store.checkpoint_root(spark)
    return price_source.price_table(read_raw(spark, data_dir, "price_marks")).checkpoint()


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price trend per series."""
    return series.price_trend(_prices(spark, data_dir))


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deviation from trend per series and calendar month."""
    return series.price_seasonality(_prices(spark, data_dir))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month trend-plus-season forecast per series, written as a table."""
    out = store.new_run_dir(spark, "price_forecast")
    store.write_table(series.price_forecast(_prices(spark, data_dir), horizon=12), out)
    return spark.read.parquet(out)


def price_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors over each series' last twelve months, against last year's prices."""
    return series.forecast_backtest(_prices(spark, data_dir))


def price_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted, missing, off-month-end, rejected and corrected counts per series."""
    raw = read_raw(spark, data_dir, "price_marks")
    return series.series_coverage(price_source.validate_price_marks(raw))


def first_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest prices of every series."""
    return series.first_rows(_prices(spark, data_dir), 5)


_TREND_SQL = f"""
WITH prices AS ({PRICE_TABLE_SQL}),
x AS (
  SELECT p.*, f.first_date,
         CAST((year(price_date) - year(f.first_date)) * 12
              + month(price_date) - month(f.first_date) AS DOUBLE) AS t
  FROM prices p JOIN (SELECT series_id, min(price_date) AS first_date FROM prices
                      GROUP BY series_id) f USING (series_id)
)
SELECT series_id, count(*) AS n, min(price_date) AS first_date, max(price_date) AS last_date,
       CASE WHEN count(*) >= 2 THEN regr_slope(price, t) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_slope(price, t) IS NOT NULL
            THEN regr_intercept(price, t) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(price, t) > 0 AND regr_syy(price, t) > 0
            THEN regr_sxy(price, t) * regr_sxy(price, t) / (regr_sxx(price, t) * regr_syy(price, t))
       END AS r2
FROM x GROUP BY series_id
"""

def price_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates at which the trend of a series broke, and the trend before and after."""
    return change_points.price_change_points(_prices(spark, data_dir))


PRICE_TREND_SQL = _TREND_SQL

_SEASON_SQL = f"""
WITH prices AS ({PRICE_TABLE_SQL}), trend AS ({_TREND_SQL})
SELECT p.series_id, CAST(month(p.price_date) AS INTEGER) AS month, count(*) AS n,
       avg(p.price - (tr.intercept + tr.slope * ((year(p.price_date) - year(tr.first_date)) * 12
                                                 + month(p.price_date) - month(tr.first_date))))
         AS mean_residual
FROM prices p JOIN trend tr ON tr.series_id = p.series_id AND tr.slope IS NOT NULL
GROUP BY 1, 2
"""

PRICE_SEASONALITY_SQL = _SEASON_SQL

PRICE_FORECAST_SQL = f"""
WITH trend AS ({_TREND_SQL}), season AS ({_SEASON_SQL}),
steps AS (
  SELECT tr.*, h.horizon,
         last_day(date_trunc('month', tr.last_date) + to_months(h.horizon)) AS price_date
  FROM trend tr CROSS JOIN (SELECT CAST(range AS INTEGER) AS horizon FROM range(1, 13)) h
  WHERE tr.slope IS NOT NULL
)
SELECT s.series_id, s.horizon, CAST(s.price_date AS DATE) AS price_date,
       s.intercept + s.slope * ((year(s.price_date) - year(s.first_date)) * 12
                                + month(s.price_date) - month(s.first_date))
         + coalesce(se.mean_residual, 0) AS forecast
FROM steps s LEFT JOIN season se
  ON se.series_id = s.series_id AND se.month = month(s.price_date)
"""

PRICE_SERIES_COVERAGE_SQL = f"""
WITH v AS ({VALID_QUOTES_SQL}),
d AS (
  SELECT series_id, price_date, min(price) AS low, max(price) AS high
  FROM v WHERE reason IS NULL GROUP BY 1, 2
),
s AS (
  SELECT series_id, min(price_date) AS first_date, max(price_date) AS last_date,
         count(*) AS quoted, count_if(price_date = last_day(price_date)) AS me,
         count_if(price_date <> last_day(price_date)) AS off_month_end,
         count_if(low <> high) AS corrected
  FROM d GROUP BY 1
),
r AS (SELECT series_id, count_if(reason IS NOT NULL) AS rejected FROM v GROUP BY 1),
e AS (
  SELECT r.series_id, s.first_date, s.last_date, coalesce(s.quoted, 0) AS quoted,
         greatest(0, (year(s.last_date) - year(s.first_date)) * 12 + month(s.last_date)
                  - month(s.first_date)
                  + CASE WHEN s.last_date = last_day(s.last_date) THEN 1 ELSE 0 END) AS expected,
         coalesce(s.me, 0) AS me, coalesce(s.off_month_end, 0) AS off_month_end,
         r.rejected, coalesce(s.corrected, 0) AS corrected
  FROM r LEFT JOIN s ON s.series_id = r.series_id
)
SELECT series_id, first_date, last_date, quoted, CAST(expected AS BIGINT) AS expected,
       CAST(expected - me AS BIGINT) AS missing, off_month_end, rejected, corrected
FROM e
"""

FIRST_PRICE_ROWS_SQL = f"""
SELECT series_id, CAST(position AS INTEGER) AS position, price_date, price FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY price_date) AS position
  FROM ({PRICE_TABLE_SQL}) p
) x WHERE position <= 5
"""
