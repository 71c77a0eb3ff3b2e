"""Month-end quotes that did not come in time, told while quotes arrive as a stream.

Each micro-batch is reduced to the first arrival of each quote in it, and written to a folder named by the
batch. A batch that is repeated after a stop writes the same folder again. Alerts are read from all folders,
so neither the order of arrival nor restarts change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskdesk.functions import is_month_end
from riskdesk.sources import store
from riskdesk.sources.prices import validate_price_marks

#: A quote is in time until the end of so many days after its month-end (UTC).
DAYS = 10
_SEEN = "series_id string, price_date date, first_received_at timestamp, batch int"


def start_quote_watch(spark: SparkSession, quotes: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first arrivals of month-end quotes in ``state_dir`` while ``quotes`` stream in."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = validate_price_marks(batch)
        valid = F.col("reason").isNull() & is_month_end(F.col("price_date"))
        first = rows.where(valid).groupBy("series_id", "price_date").agg(F.min("received_at").alias("first_received_at"))
        # a row without a series holds the latest arrival of any row
        latest = rows.agg(F.max("received_at").alias("first_received_at")).where("first_received_at is not null")
        store.write_table(first.unionByName(latest, allowMissingColumns=True), f"{state_dir}/seen/batch={batch_id}")

    writer = quotes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{state_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def late_quotes(spark: SparkSession, state_dir: str, days: int = DAYS) -> DataFrame:
    """Every month-end whose quote was not in time, with its first arrival (null if it never came).

    A series is expected to have a quote for each month-end from its first quoted one to the one after its last.
    A month-end is only reported once any row has arrived after its limit.
    """
    if not store.path_exists(spark, f"{state_dir}/seen"):
        return spark.createDataFrame([], _SEEN).drop("batch")
    seen = spark.read.schema(_SEEN).parquet(f"{state_dir}/seen")
    latest = seen.where("series_id is null").agg(F.max(F.unix_seconds("first_received_at"))).scalar()
    came = seen.where("series_id is not null").groupBy("series_id", "price_date").agg(
        F.min("first_received_at").alias("first_received_at"))
    months = F.sequence(F.trunc(F.min("price_date"), "month"), F.add_months(F.trunc(F.max("price_date"), "month"), 1),
                        F.expr("interval 1 month"))
    expected = came.groupBy("series_id").agg(months.alias("months")).select(
        "series_id", F.explode("months").alias("month")).select("series_id", F.last_day("month").alias("price_date"))
    limit = (F.unix_date("price_date") + days + 1) * 86400
    return expected.join(came, ["series_id", "price_date"], "left").where(
        (latest >= limit) & (F.col("first_received_at").isNull() | (F.unix_seconds("first_received_at") >= limit)))
