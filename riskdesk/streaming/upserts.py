"""Streaming upserts: typed prices, the current loan book and expected loss per
portfolio, kept current while rows arrive in any order and any batches.

Each stream keeps the winning row per key in Spark's state store with a
grouped ``max`` over an ordering struct (latest time first, then the
tie-breakers), in update mode, so each micro-batch emits only the keys whose
winner changed. A ``foreachBatch`` sink writes just those rows as plain Parquet
in ``batch=<batch id>``; ``current_rows`` takes the newest row of each key.
Progress and state live in the checkpoint folder, so a restarted query resumes
from the last committed batch, and a replayed batch replaces its own rows.

Rejected rows go to a quarantine table through a second query on the same
source, written by the file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskdesk.operators import credit
from riskdesk.sources import loans as loan_source
from riskdesk.sources import prices as price_source
from riskdesk.sources import store
from riskdesk.sources.tables import LOAN_BOOK_COLUMNS, SCHEMAS


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start stateful queries with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions when it first starts
    (later restarts keep the number recorded in its checkpoint), so it is chosen
    on purpose rather than inherited from whatever the session uses for batch
    shuffles. The default is the cluster's default parallelism, one state
    partition per core. The session setting is restored once the query has
    started.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, before)


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder`` with its fixed schema.

    When ``<folder>/<table>.parquet`` is a directory (a table written by Spark),
    every Parquet file in it is streamed as it appears. Otherwise files of
    ``folder`` named ``<table>.parquet`` or ``<table>-*.parquet`` are.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table_dir = f"{folder.rstrip('/')}/{table}.parquet"
    if store.is_directory(spark, table_dir):
        return reader.option("pathGlobFilter", "*.parquet").parquet(table_dir)
    return reader.option("pathGlobFilter", f"{{{table}.parquet,{table}-*.parquet}}").parquet(folder)


def current_rows(spark: SparkSession, root: str, keys: list[str], initial: DataFrame | None = None) -> DataFrame | None:
    """The newest row per key of all batches under ``root``, over the rows of ``initial`` (with missing columns
    null). None if there are neither."""
    rows = None if initial is None else initial.withColumn("batch", F.lit(-1).cast("long"))
    if any(n.startswith("batch=") for n in store.list_children(spark, root)):
        changed = spark.read.parquet(root).withColumn("batch", F.col("batch").cast("long"))
        rows = changed if rows is None else changed.unionByName(rows, allowMissingColumns=True)
    if rows is None:
        return None
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")


def _write_changes(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_table(batch, f"{root}/batch={batch_id}")
    return write


def start_price_stream(spark: SparkSession, source: DataFrame, out_dir: str,
                       available_now: bool = True,
                       partitions: int | None = None) -> list[StreamingQuery]:
    """Keep ``out_dir/prices`` (changed rows) current from a stream of raw quote rows
    and append rejected rows to ``out_dir/quarantine``."""
    validated = price_source.validate_price_marks(source)
    rejects = (validated.where(F.col("reason").isNotNull()).select(*price_source.REJECT_COLUMNS)
               .writeStream.format("parquet")
               .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine"))
    winners = price_source.latest_quotes(validated.where(F.col("reason").isNull()))
    upsert = (winners.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/prices")
              .foreachBatch(_write_changes(f"{out_dir}/prices")))
    if available_now:
        rejects = rejects.trigger(availableNow=True)
        upsert = upsert.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return [rejects.start(f"{out_dir}/quarantine"), upsert.start()]


def start_loan_stream(spark: SparkSession, source: DataFrame, out_dir: str,
                      available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Keep in ``out_dir/loans`` the update that counts for each borrower, to be laid
    over the loan book by ``current_rows``: per borrower the latest ``as_of``, ties to the
    larger ``batch_id``; late older rows never replace newer ones."""
    order = F.struct(F.col("as_of"), F.col("batch_id"),
                     *[F.col(c) for c in LOAN_BOOK_COLUMNS if c != "customer_id"])
    winners = source.groupBy("customer_id").agg(F.max(order).alias("w")).select(
        "customer_id", *[F.col(f"w.{c}").alias(c) for c in loan_source.CURRENT_COLUMNS
                         if c != "customer_id"])

    query = (winners.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/loans")
             .foreachBatch(_write_changes(f"{out_dir}/loans")))
    if available_now:
        query = query.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return query.start()


def start_score_stream(spark: SparkSession, source: DataFrame, out_dir: str,
                            model: str = credit.PRIMARY_MODEL,
                            available_now: bool = True,
                            partitions: int | None = None) -> StreamingQuery:
    """Keep the latest score per borrower of ``model`` in ``out_dir/scores``, from which
    ``portfolio_totals`` adds up the expected losses.

    A newer score replaces an older one; a late score with an older
    ``scored_at`` does not. An unusable latest score removes the borrower from
    the totals until a newer usable score arrives.
    """
    number = F.col("pd").isNotNull() & ~F.isnan(F.col("pd"))
    order = F.struct(F.col("scored_at"), number.alias("is_number"),
                     F.when(number, F.col("pd")).alias("pd_value"), F.col("pd"))
    winners = (source.where(F.col("model") == model).groupBy("customer_id")
               .agg(F.max(order).alias("w"))
               .select("customer_id", F.col("w.pd").alias("pd"),
                       F.col("w.scored_at").alias("scored_at")))
    query = (winners.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/scores")
             .foreachBatch(_write_changes(f"{out_dir}/scores")))
    if available_now:
        query = query.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return query.start()


def portfolio_totals(spark: SparkSession, book: DataFrame, out_dir: str) -> DataFrame | None:
    """Expected loss per portfolio by the scores that have arrived; None before the first."""
    scores = current_rows(spark, f"{out_dir}/scores", ["customer_id"])
    if scores is None:
        return None
    usable = scores.where(F.col("pd").isNotNull() & ~F.isnan("pd") & F.col("pd").between(0.0, 1.0))
    return credit.portfolio_loss(credit.expected_losses(book.join(usable.select("customer_id", "pd"), "customer_id")))


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising any query error."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
