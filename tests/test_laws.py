"""Properties the jobs promise, checked on the table folders."""

import math

from pyspark.sql import functions as F

from riskdesk.plans import credit_book as cb
from riskdesk.plans import loan_book as lb
from riskdesk.plans import storage_book as sb
from riskdesk.sources import loans as ls
from riskdesk.sources.tables import read_raw
from tests.oracle import assert_same


def test_leg_cash_sums_to_gross_margin(spark, tables):
    flows = sb.storage_leg_cash_flows(spark, tables).groupBy("contract_id").agg(
        F.sum("gas_cash").alias("cash"), F.count_if(F.col("price").isNull()).alias("unpriced"))
    value = sb.value_storage_book_lazy(spark, tables)
    rows = (value.join(flows, "contract_id").where("unpriced = 0 AND unpriced_legs = 0")
            .select("cash", "gross_margin").collect())
    assert rows
    assert all(math.isclose(r["cash"], r["gross_margin"], rel_tol=1e-9, abs_tol=1e-3) for r in rows)


def test_joint_marginals_equal_cells(spark, tables):
    grid = lb.fico_income_joint_distribution(spark, tables).toPandas()
    cells = grid.dropna(subset=["fico_bin", "income_bin"])
    fico_margin = grid[grid["income_bin"].isna()].set_index("fico_bin")["n"]
    income_margin = grid[grid["fico_bin"].isna()].set_index("income_bin")["n"]
    assert (cells.groupby("fico_bin")["n"].sum() == fico_margin.sort_index()).all()
    assert (cells.groupby("income_bin")["n"].sum() == income_margin.sort_index()).all()
    both = read_raw(spark, tables, "loan_book").where(
        F.col("fico_score").isNotNull() & F.col("income").isNotNull()).count()
    assert fico_margin.sum() == income_margin.sum() == both


def test_book_row_is_sum_of_portfolios(spark, tables):
    frame = cb.portfolio_expected_loss(spark, tables).toPandas()
    book = frame[frame["portfolio"].isna()].iloc[0]
    parts = frame[frame["portfolio"].notna()]
    assert book["loans"] == parts["loans"].sum()
    assert math.isclose(book["total_expected_loss"], parts["total_expected_loss"].sum(), rel_tol=1e-9)
    assert math.isclose(book["total_lgd"], parts["total_lgd"].sum(), rel_tol=1e-9)


def test_expected_loss_between_zero_and_lgd(spark, tables):
    losses = cb.expected_loss_per_loan(spark, tables)
    bad = losses.where((F.col("expected_loss") < 0) | (F.col("expected_loss") > F.col("lgd") + 1e-9))
    assert bad.count() == 0


def test_histogram_counts_every_score(spark, tables):
    total = lb.fico_histogram(spark, tables).agg(F.sum("n")).first()[0]
    assert total == read_raw(spark, tables, "loan_book").where(F.col("fico_score").isNotNull()).count()


def test_correlation_symmetric_with_unit_diagonal(spark, tables):
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in lb.loan_correlation_matrix(spark, tables).collect()}
    assert len(m) == 81
    for (a, b), v in m.items():
        w = m[(b, a)]
        assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-12, abs_tol=1e-12)
        if a == b and v is not None:
            assert math.isclose(v, 1.0, rel_tol=1e-9)


def test_batches_in_any_order_or_twice(spark, sf0001):
    book = read_raw(spark, sf0001, "loan_book")
    updates = read_raw(spark, sf0001, "loan_updates")
    batches = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    current = book
    for batch in reversed(batches[:6]):
        current = ls.merge_updates(current, updates.where(F.col("batch_id") == batch))
        current = spark.createDataFrame(current.collect(), current.schema)
    rest = updates.where(~F.col("batch_id").isin(batches[:6]))
    current = ls.merge_updates(ls.merge_updates(current, rest), updates)
    assert_same(current, lb.REFRESH_LOAN_BOOK_SQL, sf0001, ["customer_id"])
