import os

import duckdb
import pytest

from riskdesk.plans import credit_book as cb
from riskdesk.plans import loan_book as lb
from riskdesk.plans import storage_book as sb
from riskdesk.plans import streams
from riskdesk.sources.tables import read_raw
from riskdesk.streaming import upserts
from tests.oracle import assert_same


def _land_chunks(data_dir, table, folder, order_sql, chunks, first, last):
    """Write rows of ``table`` (in ``order_sql`` order) as numbered files
    ``first..last`` out of ``chunks`` into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = os.path.join(data_dir, f"{table}.parquet")
    for i in range(first, last + 1):
        con.execute(f"""
            COPY (SELECT * EXCLUDE (rn, bucket) FROM (
                    SELECT *, row_number() OVER (ORDER BY {order_sql}) AS rn,
                           ntile({chunks}) OVER (ORDER BY {order_sql}) AS bucket
                    FROM read_parquet('{src}')) WHERE bucket = {i})
            TO '{folder}/{table}-{i:04d}.parquet' (FORMAT parquet)""")
    con.close()


def test_price_stream_with_restart_and_late_rows(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # newest quotes arrive first, so corrections and late quotes come out of order
    order = "received_at DESC, source_file, line_no"
    _land_chunks(sf001, "price_marks", landing, order, 6, 1, 3)
    upserts.run_to_end(upserts.start_price_stream(
        spark, upserts.read_stream(spark, landing, "price_marks", 1), out))
    _land_chunks(sf001, "price_marks", landing, order, 6, 4, 6)
    upserts.run_to_end(upserts.start_price_stream(
        spark, upserts.read_stream(spark, landing, "price_marks", 2), out))
    prices = upserts.current_rows(spark, f"{out}/prices", ["series_id", "price_date"])
    assert_same(prices, sb.INGEST_PRICE_MARKS_SQL, sf001, ["series_id", "price_date"])
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    from riskdesk.sources.prices import rejected_quotes
    assert rejected == rejected_quotes(read_raw(spark, sf001, "price_marks")).count()


def test_loan_stream_with_restart(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    order = "batch_id DESC, customer_id"
    book = read_raw(spark, sf001, "loan_book")
    _land_chunks(sf001, "loan_updates", landing, order, 4, 1, 2)
    upserts.run_to_end(upserts.start_loan_stream(
        spark, upserts.read_stream(spark, landing, "loan_updates", 1), out))
    _land_chunks(sf001, "loan_updates", landing, order, 4, 3, 4)
    upserts.run_to_end(upserts.start_loan_stream(
        spark, upserts.read_stream(spark, landing, "loan_updates", 1), out))
    current = upserts.current_rows(spark, f"{out}/loans", ["customer_id"], book)
    assert_same(current, lb.REFRESH_LOAN_BOOK_SQL, sf001, ["customer_id"])


def test_score_stream_with_restart(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    order = "scored_at DESC, customer_id, model"
    book = read_raw(spark, sf001, "loan_book")
    _land_chunks(sf001, "pd_scores", landing, order, 5, 1, 3)
    upserts.run_to_end(upserts.start_score_stream(
        spark, upserts.read_stream(spark, landing, "pd_scores", 1), out))
    # replaying the same files after a restart must not count them twice
    upserts.run_to_end(upserts.start_score_stream(
        spark, upserts.read_stream(spark, landing, "pd_scores", 1), out))
    _land_chunks(sf001, "pd_scores", landing, order, 5, 4, 5)
    upserts.run_to_end(upserts.start_score_stream(
        spark, upserts.read_stream(spark, landing, "pd_scores", 1), out))
    totals = upserts.portfolio_totals(spark, book, out)
    assert_same(totals, cb.PORTFOLIO_EXPECTED_LOSS_SQL, sf001, ["portfolio"])


@pytest.mark.parametrize("job,sql,key", [
    ("stream_price_marks", sb.INGEST_PRICE_MARKS_SQL, ["series_id", "price_date"]),
    ("stream_loan_updates", lb.REFRESH_LOAN_BOOK_SQL, ["customer_id"]),
    ("stream_portfolio_expected_loss", cb.PORTFOLIO_EXPECTED_LOSS_SQL, ["portfolio"]),
])
def test_stream_jobs_equal_batch(spark, tables, job, sql, key):
    assert_same(getattr(streams, job)(spark, tables), sql, tables, key)


def test_stream_jobs_read_tables_written_as_folders(spark, sf0001, tmp_path):
    from riskdesk.sources import loans as ls
    folder = str(tmp_path / "tables")
    for t in ("loan_book", "loan_updates", "pd_scores", "price_marks"):
        read_raw(spark, sf0001, t).repartition(3).write.parquet(f"{folder}/{t}.parquet")
    current = streams.stream_loan_updates(spark, folder)
    batch = ls.refresh_loan_book(read_raw(spark, sf0001, "loan_book"),
                                 read_raw(spark, sf0001, "loan_updates"))
    assert current.count() == batch.count()
    assert current.exceptAll(batch).count() == 0
    assert streams.stream_price_marks(spark, folder).count() > 0
    assert streams.stream_portfolio_expected_loss(spark, folder).count() > 0


def test_stream_jobs_with_no_rows(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tables")
    for t in ("loan_book", "loan_updates", "pd_scores", "price_marks"):
        df = read_raw(spark, sf0001, t)
        (df if t == "loan_book" else df.limit(0)).write.parquet(f"{folder}/{t}.parquet")
    assert streams.stream_price_marks(spark, folder).count() == 0
    current = streams.stream_loan_updates(spark, folder)
    assert current.count() == read_raw(spark, sf0001, "loan_book").count()
    assert current.where("as_of IS NOT NULL").count() == 0
    assert streams.stream_portfolio_expected_loss(spark, folder).count() == 0


def test_stream_job_goes_on_from_its_state(spark, sf0001, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    folder, order = f"{data}/price_marks.parquet", "received_at DESC, source_file, line_no"
    _land_chunks(sf0001, "price_marks", folder, order, 4, 1, 2)
    streams.stream_price_marks(spark, data, state)
    _land_chunks(sf0001, "price_marks", folder, order, 4, 3, 4)
    before = len(os.listdir(f"{state}/prices"))
    assert_same(streams.stream_price_marks(spark, data, state), sb.INGEST_PRICE_MARKS_SQL, sf0001, ["series_id", "price_date"])
    files = len(os.listdir(f"{state}/prices"))
    assert files > before
    streams.stream_price_marks(spark, data, state)  # nothing new
    assert len(os.listdir(f"{state}/prices")) == files


def test_newest_batch_of_each_key_counts(spark, tmp_path):
    root, schema = str(tmp_path / "table"), "id long, value string"
    write, initial = upserts._write_changes(root), spark.range(100).selectExpr("id", "'old' AS value")
    want = {i: "old" for i in range(100)}
    for batch_id, (key, value) in enumerate([(1, "a"), (2, "b"), (1, "c"), (200, "d"), (2, "e")]):
        want[key] = value
        for _ in range(2):  # a replayed batch changes nothing
            write(spark.createDataFrame([(key, value)], schema), batch_id)
        assert dict(upserts.current_rows(spark, root, ["id"], initial).collect()) == want
    assert spark.read.parquet(f"{root}/batch=2").count() == 1
