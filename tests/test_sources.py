import os
import datetime

from pyspark.sql import functions as F

from riskdesk.operators import storage
from riskdesk.sources import csv_files
from riskdesk.sources.prices import price_table
from riskdesk.sources.tables import LOAN_BOOK_COLUMNS, read_raw


def test_loan_csv_round_trip_by_name(spark, sf0001, tmp_path):
    book = read_raw(spark, sf0001, "loan_book")
    # columns written in reverse order: the reader must bind them by name
    out = str(tmp_path / "loans_csv")
    book.select(*reversed(LOAN_BOOK_COLUMNS)).write.option("header", True).csv(out)
    back = csv_files.read_loan_csv(spark, out)
    assert back.columns == LOAN_BOOK_COLUMNS
    assert back.exceptAll(book).count() == 0 and book.exceptAll(back).count() == 0


def test_price_csv_reads_unpadded_dates_and_scientific_prices(spark, tmp_path):
    path = tmp_path / "prices.csv"
    # a small made-up price file in the delivered layout, with unreadable rows
    path.write_text("Dates,Prices\n10/31/20,1.01E+01\n11/30/20,10.3\n 12/31/20 ,1.1E+01 \n"
                    "2021-01-31,1.2E+01\n2/31/21,1.2E+01\n3/31/21,N/A\n")
    rows = csv_files.read_price_csv(spark, str(path), "NG").orderBy("price_date").collect()
    got = [(r["price_date"], r["price"]) for r in rows]
    assert (datetime.date(2020, 10, 31), 10.1) in got
    assert (datetime.date(2020, 11, 30), 10.3) in got
    assert (datetime.date(2020, 12, 31), 11.0) in got
    assert sum(1 for d, p in got if d is None or p is None) == 3


def test_quote_csv_feeds_the_price_table(spark, tmp_path):
    path = tmp_path / "quotes.csv"
    # made-up quotes: one valid row per month and one unreadable date
    path.write_text("Prices,Dates\n1.00E+01,6/30/21\n1.01E+01,7/31/21\n9.9,13/31/21\n")
    table = price_table(csv_files.read_quote_csv(spark, str(path), "NG"))
    assert table.count() == 2


def test_golden_contract_is_worth_890000(spark):
    # the worked example: three injections and three withdrawals of 500,000 units
    prices = spark.createDataFrame(
        [("NG", datetime.date(2021, 6, 30), 10.0), ("NG", datetime.date(2021, 7, 31), 10.1),
         ("NG", datetime.date(2021, 8, 31), 10.3), ("NG", datetime.date(2021, 12, 31), 11.4),
         ("NG", datetime.date(2022, 1, 31), 11.5), ("NG", datetime.date(2022, 2, 28), 11.8)],
        "series_id string, price_date date, price double")
    contracts = spark.createDataFrame(
        [(1, "NG", 500000, 500000, 1500000, 10000, 10000, 50000, 100000)],
        "contract_id bigint, series_id string, injection_rate bigint, withdrawal_rate bigint, "
        "max_inventory bigint, injection_fee int, withdrawal_fee int, transport_fee int, "
        "monthly_storage_fee int").select(
        "contract_id", "series_id", "injection_rate", "withdrawal_rate", "max_inventory",
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in
          ("injection_fee", "withdrawal_fee", "transport_fee", "monthly_storage_fee")])
    legs = spark.createDataFrame(
        [(1, 1, "inject", datetime.date(2021, 6, 30)), (1, 2, "inject", datetime.date(2021, 7, 31)),
         (1, 3, "inject", datetime.date(2021, 8, 31)), (1, 4, "withdraw", datetime.date(2021, 12, 31)),
         (1, 5, "withdraw", datetime.date(2022, 1, 31)), (1, 6, "withdraw", datetime.date(2022, 2, 28)),
         (1, 6, "withdraw", datetime.date(2022, 2, 28))],
        "contract_id bigint, leg_no int, side string, leg_date date")
    row = storage.value_contracts(legs, contracts, prices).first()
    assert row["purchase_cost"] == 15_200_000
    assert row["sale_revenue"] == 17_350_000
    assert row["gross_margin"] == 2_150_000
    assert row["storage_months"] == 9 and row["storage_cost"] == 900_000
    assert row["handling_cost"] == 360_000
    assert row["net_value"] == 890_000
    inventory = [r["inventory_after"] for r in
                 storage.inventory_check(legs, contracts).orderBy("leg_no").collect()]
    assert inventory == [500_000, 1_000_000, 1_500_000, 1_000_000, 500_000, 0]


def test_grown_batches_and_half_written_records(spark, tmp_path):
    """A stop during the first record, then a row that arrives late for an applied batch."""
    from riskdesk.sources import store
    from riskdesk.sources.loans import apply_update_batches
    from riskdesk.sources.tables import read_raw
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    book, updates = read_raw(spark, data_dir, "loan_book"), read_raw(spark, data_dir, "loan_updates")
    state = str(tmp_path / "state")
    os.makedirs(f"{state}/applied/_temporary")
    late = updates.orderBy("as_of", ascending=False).limit(1)
    early = updates.exceptAll(late)
    apply_update_batches(spark, book, early, state)
    assert store.path_exists(spark, f"{state}/applied/_SUCCESS")
    got = apply_update_batches(spark, book, updates, state)
    want = apply_update_batches(spark, book, updates, str(tmp_path / "fresh"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_updates_without_a_batch_are_applied(spark, tmp_path):
    from riskdesk.sources.loans import apply_update_batches, refresh_loan_book
    from riskdesk.sources.tables import read_raw
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    book = read_raw(spark, data_dir, "loan_book")
    updates = read_raw(spark, data_dir, "loan_updates").withColumn("batch_id", F.lit(None).cast("string"))
    want = refresh_loan_book(book, updates)
    for _ in range(2):
        got = apply_update_batches(spark, book, updates, str(tmp_path / "state"))
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_old_price_file_read_again_keeps_the_correction(spark, tmp_path):
    from riskdesk.sources.csv_files import read_quote_csv
    from riskdesk.sources.prices import price_table
    # made-up quotes: the second file corrects the first one
    for name, price, when in (("old", "1.01E+01", 1_600_000_000), ("new", "1.05E+01", 1_600_100_000)):
        path = tmp_path / f"{name}.csv"
        path.write_text(f"Dates,Prices\n6/30/21,{price}\n")
        os.utime(path, (when, when))
    read = [read_quote_csv(spark, str(tmp_path / f"{n}.csv"), "NG") for n in ("old", "new", "old")]
    assert price_table(read[0].unionByName(read[1]).unionByName(read[2])).first()["price"] == 10.5
