"""Streaming jobs run to completion over the rows of a table folder.

Each job streams its table from ``data_dir`` with an available-now trigger,
writes the changed rows of each batch and returns the current table
once every row has arrived. Given the state folder of an earlier run,
stopped or finished, a job goes on where that one ended. The same functions run continuously
against a landing folder when started without the available-now trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk.operators import credit
from riskdesk.sources import prices as price_source
from riskdesk.sources import loans as loan_source
from riskdesk.sources import store
from riskdesk.sources.tables import read_raw
from riskdesk.streaming import late_quotes, upserts


def stream_price_marks(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The typed month-end price table maintained from streamed quote rows."""
    out = state_dir or store.new_run_dir(spark, "stream_price_marks")
    raw = read_raw(spark, data_dir, "price_marks")
    upserts.run_to_end(upserts.start_price_stream(
        spark, upserts.read_stream(spark, data_dir, "price_marks"), out))
    current = upserts.current_rows(spark, f"{out}/prices", ["series_id", "price_date"])
    return current if current is not None else price_source.price_table(raw.limit(0))


def late_quote_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every month-end quote that did not come in time, from streamed quote rows."""
    out = state_dir or store.new_run_dir(spark, "late_quote_alerts")
    late_quotes.start_quote_watch(spark, upserts.read_stream(spark, data_dir, "price_marks"), out).awaitTermination()
    return late_quotes.late_quotes(spark, out)


def stream_loan_updates(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current loan book maintained from streamed update rows."""
    out = state_dir or store.new_run_dir(spark, "stream_loan_updates")
    book = read_raw(spark, data_dir, "loan_book")
    upserts.run_to_end(upserts.start_loan_stream(
        spark, upserts.read_stream(spark, data_dir, "loan_updates"), out))
    current = upserts.current_rows(spark, f"{out}/loans", ["customer_id"], book)
    return current.select(*loan_source.CURRENT_COLUMNS) if "as_of" in current.columns else loan_source.merge_updates(
        book, read_raw(spark, data_dir, "loan_updates").limit(0))


def stream_portfolio_expected_loss(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Expected loss per portfolio maintained from streamed scores."""
    out = state_dir or store.new_run_dir(spark, "stream_portfolio_expected_loss")
    book = read_raw(spark, data_dir, "loan_book")
    upserts.run_to_end(upserts.start_score_stream(
        spark, upserts.read_stream(spark, data_dir, "pd_scores"), out))
    current = upserts.portfolio_totals(spark, book, out)
    return current if current is not None else credit.portfolio_loss(credit.scored_book(
        book, read_raw(spark, data_dir, "pd_scores").limit(0)))
