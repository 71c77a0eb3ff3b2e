"""Headered CSV files: a two-column price file and a loan file.

Columns are bound by their header names, never by position, so a file with its
columns in another order reads the same. Every field is read as text and
converted with the same parsing rules as the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions import parse_quote_date, parse_quote_price, trim_space
from riskdesk.sources.loans import typed_loans


def _text_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_price_csv(spark: SparkSession, path: str, series_id: str,
                   date_column: str = "Dates", price_column: str = "Prices") -> DataFrame:
    """A ``Dates,Prices`` file (``6/30/21``, ``1.01E+01``) as
    ``(series_id, price_date, price)``; unreadable rows give null date or price."""
    raw = _text_csv(spark, path)
    return raw.select(F.lit(series_id).alias("series_id"),
                      parse_quote_date(trim_space(F.col(date_column))).alias("price_date"),
                      parse_quote_price(trim_space(F.col(price_column))).alias("price"))


def read_quote_csv(spark: SparkSession, path: str, series_id: str,
                   date_column: str = "Dates", price_column: str = "Prices") -> DataFrame:
    """A ``Dates,Prices`` file as raw quote rows shaped like ``price_marks``, so it
    can go through validation, quarantine and the typed price table.

    A quote was received when its file was last changed, so reading an old file again
    doesn't override a later correction."""
    raw = _text_csv(spark, path).select("*", "_metadata.file_modification_time")
    return raw.select(F.lit(series_id).alias("series_id"), F.col(date_column).alias("dates"),
                      F.col(price_column).alias("prices"),
                      F.input_file_name().alias("source_file"),
                      F.lit(None).cast("int").alias("line_no"),
                      F.col("file_modification_time").alias("received_at"))


def read_loan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered loan file with the loan book columns in any order, typed by name."""
    return typed_loans(_text_csv(spark, path))
