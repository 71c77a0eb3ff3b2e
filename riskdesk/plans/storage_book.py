"""Jobs over the gas storage book: typed prices, priced legs, cash flows,
inventory, unpriced legs and contract valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk.operators import schedules, series, storage
from riskdesk.plans.sql_common import PRICE_TABLE_SQL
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


def _book(spark: SparkSession, data_dir: str):
    return (read_raw(spark, data_dir, "contract_legs"),
            read_raw(spark, data_dir, "storage_contracts"),
            _prices(spark, data_dir))


def ingest_price_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered quote rows, quarantine the bad ones and write the
    typed month-end price table (one price per series and date)."""
    out = store.new_run_dir(spark, "ingest_price_marks")
    return price_source.ingest_price_marks(spark, read_raw(spark, data_dir, "price_marks"), out)


def priced_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg of a known contract with its series' price on exactly the leg date."""
    return storage.priced_legs(*_book(spark, data_dir))


def storage_leg_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash of every leg: gas bought (negative) or sold (positive) at the leg's price,
    and the transport and injection or withdrawal fee charged on that leg."""
    return storage.leg_cash_flows(*_book(spark, data_dir))


def storage_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running inventory per contract, flagged against capacity and zero."""
    return storage.inventory_check(read_raw(spark, data_dir, "contract_legs"),
                                   read_raw(spark, data_dir, "storage_contracts"))


def legs_without_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs that cannot be priced, with the reason, checked before valuation."""
    return storage.legs_without_price(*_book(spark, data_dir))


def value_storage_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every storage contract and write the valuation table.

    Quotes are parsed once and legs are priced once; both are written and read back for the
    tables that follow from them. Writes ``checked`` (quotes), ``prices``, ``quarantine``, ``legs``,
    ``valuation`` and ``unpriced_legs`` under a fresh run folder and returns the written valuation.
    """
    out = store.new_run_dir(spark, "value_storage_book")
    raw = read_raw(spark, data_dir, "price_marks")
    prices = price_source.ingest_price_marks(spark, raw, out)
    legs = read_raw(spark, data_dir, "contract_legs")
    contracts = read_raw(spark, data_dir, "storage_contracts")
    store.write_table(storage.leg_table(legs, contracts, prices), f"{out}/legs")
    priced = spark.read.parquet(f"{out}/legs")
    store.write_table(storage.unpriced_legs(priced, prices), f"{out}/unpriced_legs")
    store.write_table(storage.value_legs(priced).select(*storage.VALUATION_COLUMNS), f"{out}/valuation")
    return spark.read.parquet(f"{out}/valuation")


def storage_value_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract value totals per price series."""
    return storage.value_by_series(storage.value_contracts_detail(*_book(spark, data_dir)))


def storage_contract_seasonal_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the planned schedule of every contract, with forecast prices for legs after the last quote.

    Writes ``legs`` (each with its price, marked quoted, forecast or unpriced) and ``valuation`` under a
    fresh run folder and returns the written valuation.
    """
    out = store.new_run_dir(spark, "storage_contract_seasonal_value")
    prices = _prices(spark, data_dir)
    legs = storage.leg_table(read_raw(spark, data_dir, "planned_legs"), read_raw(spark, data_dir, "storage_contracts"), prices)
    store.write_table(storage.with_forecasts(legs, prices), f"{out}/legs")
    valuation = storage.value_legs(spark.read.parquet(f"{out}/legs")).select(*storage.FORECAST_VALUATION_COLUMNS)
    store.write_table(valuation, f"{out}/valuation")
    return spark.read.parquet(f"{out}/valuation")


def best_storage_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to inject and withdraw over the next twelve months to earn the most at forecast prices."""
    return schedules.best_schedules(read_raw(spark, data_dir, "storage_contracts"),
                                    series.price_forecast(_prices(spark, data_dir)))


def storage_lot_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gas of every withdrawal and the injections it came from, oldest first, with the margin."""
    return storage.match_lots(*_book(spark, data_dir))


def value_storage_book_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valuation as one lazy plan, without writing tables."""
    return storage.value_contracts(*_book(spark, data_dir))


INGEST_PRICE_MARKS_SQL = PRICE_TABLE_SQL

_LEGS_SQL = "SELECT DISTINCT contract_id, leg_no, side, leg_date FROM contract_legs"

PRICED_LEGS_SQL = f"""
WITH prices AS ({PRICE_TABLE_SQL}), legs AS ({_LEGS_SQL})
SELECT l.contract_id, l.leg_no, l.side, l.leg_date, c.series_id, p.price
FROM legs l JOIN storage_contracts c ON c.contract_id = l.contract_id
LEFT JOIN prices p ON p.series_id = c.series_id AND p.price_date = l.leg_date
"""

STORAGE_LEG_CASH_FLOWS_SQL = f"""
WITH prices AS ({PRICE_TABLE_SQL}), legs AS ({_LEGS_SQL}),
x AS (
  SELECT l.contract_id, l.leg_no, l.side, l.leg_date, p.price,
         CAST(CASE l.side WHEN 'inject' THEN c.injection_rate
                          WHEN 'withdraw' THEN c.withdrawal_rate END AS BIGINT) AS volume,
         CAST(c.transport_fee + CASE l.side WHEN 'inject' THEN c.injection_fee
                                            WHEN 'withdraw' THEN c.withdrawal_fee END AS DOUBLE) AS leg_fee
  FROM legs l JOIN storage_contracts c ON c.contract_id = l.contract_id
  LEFT JOIN prices p ON p.series_id = c.series_id AND p.price_date = l.leg_date
)
SELECT contract_id, leg_no, side, leg_date, price, volume,
       CASE side WHEN 'inject' THEN -1.0 WHEN 'withdraw' THEN 1.0 END * price * volume AS gas_cash,
       leg_fee,
       CASE side WHEN 'inject' THEN -1.0 WHEN 'withdraw' THEN 1.0 END * price * volume - leg_fee AS net_cash
FROM x
"""

STORAGE_INVENTORY_CHECK_SQL = f"""
WITH legs AS ({_LEGS_SQL}),
x AS (
  SELECT l.contract_id, l.leg_no, l.side, l.leg_date, c.max_inventory,
         CAST(SUM(CASE l.side WHEN 'inject' THEN c.injection_rate
                              WHEN 'withdraw' THEN -c.withdrawal_rate ELSE 0 END)
              OVER (PARTITION BY l.contract_id ORDER BY l.leg_date, l.leg_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS inventory_after
  FROM legs l JOIN storage_contracts c ON c.contract_id = l.contract_id
  WHERE l.leg_date IS NOT NULL
)
SELECT contract_id, leg_no, side, leg_date, inventory_after,
       inventory_after > max_inventory AS over_capacity, inventory_after < 0 AS below_zero
FROM x
"""

LEGS_WITHOUT_PRICE_SQL = f"""
WITH prices AS ({PRICE_TABLE_SQL}), legs AS ({_LEGS_SQL}),
span AS (SELECT series_id, min(price_date) AS first_date, max(price_date) AS last_date
         FROM prices GROUP BY series_id),
x AS (
  SELECT l.contract_id, l.leg_no, l.side, l.leg_date, c.series_id,
         c.contract_id IS NOT NULL AS known, s.first_date, s.last_date, p.price
  FROM legs l LEFT JOIN storage_contracts c ON c.contract_id = l.contract_id
  LEFT JOIN span s ON s.series_id = c.series_id
  LEFT JOIN prices p ON p.series_id = c.series_id AND p.price_date = l.leg_date
)
SELECT contract_id, leg_no, side, leg_date, series_id,
       CASE WHEN NOT known THEN 'no_contract'
            WHEN series_id IS NULL OR first_date IS NULL THEN 'no_series'
            WHEN leg_date IS NULL THEN 'no_date'
            WHEN leg_date <> last_day(leg_date) THEN 'not_month_end'
            WHEN leg_date < first_date OR leg_date > last_date THEN 'outside_series'
            ELSE 'missing_quote' END AS reason
FROM x WHERE price IS NULL
"""

_VALUATION_DETAIL_SQL = f"""
WITH prices AS ({PRICE_TABLE_SQL}), legs AS ({_LEGS_SQL}),
x AS (
  SELECT l.contract_id, l.side, l.leg_date, c.series_id, c.injection_rate, c.withdrawal_rate,
         c.injection_fee, c.withdrawal_fee, c.transport_fee, c.monthly_storage_fee, p.price
  FROM legs l JOIN storage_contracts c ON c.contract_id = l.contract_id
  LEFT JOIN prices p ON p.series_id = c.series_id AND p.price_date = l.leg_date
),
a AS (
  SELECT contract_id, any_value(series_id) AS series_id,
         any_value(injection_fee) AS injection_fee, any_value(withdrawal_fee) AS withdrawal_fee,
         any_value(transport_fee) AS transport_fee,
         any_value(monthly_storage_fee) AS monthly_storage_fee,
         count(*) AS n_legs, count_if(side = 'inject') AS n_inject,
         count_if(side = 'withdraw') AS n_withdraw, count_if(price IS NULL) AS unpriced_legs,
         sum(CASE WHEN side = 'inject' THEN price * injection_rate END) AS purchase,
         sum(CASE WHEN side = 'withdraw' THEN price * withdrawal_rate END) AS sale,
         min(CASE WHEN side = 'inject' THEN leg_date END) AS first_inject,
         max(CASE WHEN side = 'withdraw' THEN leg_date END) AS last_withdraw
  FROM x GROUP BY contract_id
),
b AS (
  SELECT *,
         CASE WHEN unpriced_legs = 0 THEN coalesce(purchase, 0.0) END AS purchase_cost,
         CASE WHEN unpriced_legs = 0 THEN coalesce(sale, 0.0) END AS sale_revenue,
         coalesce(greatest(0, (year(last_withdraw) - year(first_inject)) * 12
                  + month(last_withdraw) - month(first_inject)
                  + CASE WHEN last_withdraw = last_day(last_withdraw) THEN 1 ELSE 0 END), 0)
           AS storage_months
  FROM a
)
SELECT series_id, contract_id, CAST(n_inject AS INTEGER) AS n_inject,
       CAST(n_withdraw AS INTEGER) AS n_withdraw, CAST(unpriced_legs AS INTEGER) AS unpriced_legs,
       purchase_cost, sale_revenue, sale_revenue - purchase_cost AS gross_margin,
       CAST(storage_months AS INTEGER) AS storage_months,
       CAST(storage_months * monthly_storage_fee AS DOUBLE) AS storage_cost,
       CAST(transport_fee * n_legs + injection_fee * n_inject + withdrawal_fee * n_withdraw
            AS DOUBLE) AS handling_cost,
       sale_revenue - purchase_cost - CAST(storage_months * monthly_storage_fee AS DOUBLE)
         - CAST(transport_fee * n_legs + injection_fee * n_inject + withdrawal_fee * n_withdraw
                AS DOUBLE) AS net_value
FROM b
"""

VALUE_STORAGE_BOOK_SQL = f"""
SELECT contract_id, n_inject, n_withdraw, unpriced_legs, purchase_cost, sale_revenue,
       gross_margin, storage_months, storage_cost, handling_cost, net_value
FROM ({_VALUATION_DETAIL_SQL}) v
"""

STORAGE_VALUE_BY_SERIES_SQL = f"""
SELECT series_id, count(*) AS contracts, count(net_value) AS valued,
       count_if(unpriced_legs > 0) AS unpriced_contracts,
       sum(gross_margin) AS total_gross_margin, sum(storage_cost) AS total_storage_cost,
       sum(handling_cost) AS total_handling_cost, sum(net_value) AS total_net_value
FROM ({_VALUATION_DETAIL_SQL}) v
GROUP BY series_id
"""
