"""Fixed schemas of the raw tables and typed readers.

Tables are read with an explicit schema, never inferred, and columns are bound
by name, so a file whose columns arrive in another order still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_MARKS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("dates", T.StringType()),
    T.StructField("prices", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

STORAGE_CONTRACTS = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("counterparty", T.StringType()),
    T.StructField("signed_on", T.DateType()),
    T.StructField("injection_rate", T.LongType()),
    T.StructField("withdrawal_rate", T.LongType()),
    T.StructField("max_inventory", T.LongType()),
    T.StructField("injection_fee", T.DecimalType(18, 2)),
    T.StructField("withdrawal_fee", T.DecimalType(18, 2)),
    T.StructField("transport_fee", T.DecimalType(18, 2)),
    T.StructField("monthly_storage_fee", T.DecimalType(18, 2)),
    T.StructField("notes", T.StringType()),
])

CONTRACT_LEGS = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("leg_no", T.IntegerType()),
    T.StructField("side", T.StringType()),
    T.StructField("leg_date", T.DateType()),
])

LOAN_COLUMNS = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("portfolio", T.StringType()),
    T.StructField("credit_lines_outstanding", T.IntegerType()),
    T.StructField("loan_amt_outstanding", T.DoubleType()),
    T.StructField("total_debt_outstanding", T.DoubleType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("years_employed", T.IntegerType()),
    T.StructField("fico_score", T.IntegerType()),
    T.StructField("default", T.IntegerType()),
]

LOAN_BOOK = T.StructType(LOAN_COLUMNS)

LOAN_UPDATES = T.StructType(LOAN_COLUMNS + [
    T.StructField("as_of", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])

PD_SCORES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("pd", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCHEMAS = {
    "price_marks": PRICE_MARKS,
    "storage_contracts": STORAGE_CONTRACTS,
    "contract_legs": CONTRACT_LEGS,
    "planned_legs": CONTRACT_LEGS,
    "loan_book": LOAN_BOOK,
    "loan_updates": LOAN_UPDATES,
    "pd_scores": PD_SCORES,
}

LOAN_BOOK_COLUMNS = [f.name for f in LOAN_COLUMNS]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
