"""Month-end price quotes: validation, quarantine and the typed price table.

Raw quote rows arrive as text exactly as delivered. A row is valid when its
date reads as month/day/two-digit year naming a real day and its price reads
as a finite decimal above zero. For every (series, date) the typed table keeps
the valid quote received last, ties going to the larger price, so a late
correction replaces an earlier quote and loading a file twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions import parse_quote_date, parse_quote_price, trim_space
from riskdesk.sources import store

PRICE_COLUMNS = ["series_id", "price_date", "price", "received_at", "source_file"]
REJECT_COLUMNS = ["source_file", "line_no", "series_id", "dates", "prices", "received_at", "reason"]


def validate_price_marks(raw: DataFrame) -> DataFrame:
    """Raw quotes with trimmed text, the parsed ``price_date`` and ``price``, and
    ``reason``: null for a valid row, else the first failed check."""
    series = trim_space(F.col("series_id"))
    dates = trim_space(F.col("dates"))
    prices = trim_space(F.col("prices"))
    price_date = parse_quote_date(dates)
    price = parse_quote_price(prices)
    reason = (F.when(series.isNull() | (series == ""), "missing_series")
              .when(dates.isNull() | (dates == ""), "missing_date")
              .when(price_date.isNull(), "bad_date")
              .when(prices.isNull() | (prices == ""), "missing_price")
              .when(price.isNull(), "bad_price"))
    return raw.select(
        series.alias("series_id"), dates.alias("dates"), prices.alias("prices"),
        "source_file", "line_no", "received_at",
        price_date.alias("price_date"), price.alias("price"), reason.alias("reason"))


def valid_quotes(raw: DataFrame) -> DataFrame:
    """Valid rows only. A row has no rejection reason exactly when its trimmed
    series is non-empty and both its date and price parse, which is a cheaper
    predicate than the full reason."""
    v = validate_price_marks(raw)
    return v.where((F.col("series_id") != "") & F.col("price_date").isNotNull()
                   & F.col("price").isNotNull())


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Quarantine rows: where each rejected row came from and why."""
    return validate_price_marks(raw).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def latest_quotes(valid: DataFrame) -> DataFrame:
    """One row per (series_id, price_date): the quote with the latest
    ``received_at``, ties going to the larger price.

    A grouped ``max`` over a struct ordered (received_at, price, source_file)
    is combined map-side before the shuffle, so a series or date holding a
    large share of the rows is reduced in every task before it moves.
    """
    winner = F.max(F.struct("received_at", "price", "source_file"))
    return (valid.groupBy("series_id", "price_date").agg(winner.alias("w"))
            .select("series_id", "price_date", "w.price", "w.received_at", "w.source_file"))


def price_table(raw: DataFrame) -> DataFrame:
    """The typed month-end price table of raw quote rows."""
    return latest_quotes(valid_quotes(raw))


def ingest_price_marks(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate, quarantine and write the typed price table under ``out_dir``.

    The rows are parsed once, into ``out_dir/checked``. ``out_dir/prices`` and
    ``out_dir/quarantine`` are made from that table. All are written with overwrite, so a run
    restarted after a stop leaves exactly one copy of each row. Returns the written price table.
    """
    store.write_table(validate_price_marks(raw), f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    store.write_table(checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), f"{out_dir}/quarantine")
    store.write_table(latest_quotes(checked.where(F.col("reason").isNull())), f"{out_dir}/prices")
    return spark.read.parquet(f"{out_dir}/prices")
