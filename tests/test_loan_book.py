import pytest
from pyspark.sql import functions as F

from riskdesk.plans import loan_book as lb
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("ingest_loan_book", lb.ingest_loan_book, lb.INGEST_LOAN_BOOK_SQL, ["customer_id"]),
    ("refresh_loan_book", lb.refresh_loan_book, lb.REFRESH_LOAN_BOOK_SQL, ["customer_id"]),
    ("loan_column_profile", lb.loan_column_profile, lb.LOAN_COLUMN_PROFILE_SQL, ["column_name"]),
    ("loan_summary_stats", lb.loan_summary_stats, lb.LOAN_SUMMARY_STATS_SQL, ["column_name"]),
    ("default_label_counts", lb.default_label_counts, lb.DEFAULT_LABEL_COUNTS_SQL, ["default"]),
    ("loans_by_years_employed", lb.loans_by_years_employed, lb.LOANS_BY_YEARS_EMPLOYED_SQL, None),
    ("loans_by_credit_lines", lb.loans_by_credit_lines, lb.LOANS_BY_CREDIT_LINES_SQL, None),
    ("means_by_credit_lines", lb.means_by_credit_lines, lb.MEANS_BY_CREDIT_LINES_SQL,
     ["credit_lines_outstanding"]),
    ("default_crosstab_by_years_employed", lb.default_crosstab_by_years_employed,
     lb.DEFAULT_CROSSTAB_BY_YEARS_EMPLOYED_SQL, None),
    ("default_crosstab_by_credit_lines", lb.default_crosstab_by_credit_lines,
     lb.DEFAULT_CROSSTAB_BY_CREDIT_LINES_SQL, None),
    ("first_loans", lb.first_loans, lb.FIRST_LOANS_SQL, ["position"]),
    ("last_loans", lb.last_loans, lb.LAST_LOANS_SQL, ["position"]),
    ("fico_histogram", lb.fico_histogram, lb.FICO_HISTOGRAM_SQL, ["bin"]),
    ("cohort_histograms", lb.cohort_histograms, lb.COHORT_HISTOGRAMS_SQL,
     ["split", "cohort", "measure", "bin"]),
    ("fico_income_joint_distribution", lb.fico_income_joint_distribution,
     lb.FICO_INCOME_JOINT_DISTRIBUTION_SQL, ["fico_bin", "income_bin"]),
    ("loan_correlation_matrix", lb.loan_correlation_matrix, lb.LOAN_CORRELATION_MATRIX_SQL,
     ["col_a", "col_b"]),
    ("loan_income_ratios", lb.loan_income_ratios, lb.LOAN_INCOME_RATIOS_SQL, ["customer_id"]),
    ("fico_rating", lb.fico_rating_job, lb.FICO_RATING_SQL, ["customer_id"]),
    ("rating_label_counts", lb.rating_label_counts, lb.RATING_LABEL_COUNTS_SQL, None),
    ("rating_default_rates", lb.rating_default_rates, lb.RATING_DEFAULT_RATES_SQL, ["rating"]),
    ("rating_default_rates_by_portfolio", lb.rating_default_rates_by_portfolio,
     lb.RATING_DEFAULT_RATES_BY_PORTFOLIO_SQL, ["portfolio", "rating"]),
    ("holdout_split", lb.holdout_split, lb.HOLDOUT_SPLIT_SQL, ["customer_id"]),
    ("loss_given_default", lb.loss_given_default, lb.LOSS_GIVEN_DEFAULT_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, key):
    assert assert_same(job(spark, tables), sql, tables, key) > 0


def _rank_ok(sorted_values, value, p, n):
    target = p * (n - 1)
    lo = target - 0.01 * n
    hi = target + 0.01 * n
    return any(v == value and lo <= i <= hi for i, v in enumerate(sorted_values))


def test_approx_summary_within_rank_error(spark, sf001):
    got = {r["column_name"]: r for r in lb.loan_summary_stats_approx(spark, sf001).collect()}
    exact = duckdb_frame(lb.LOAN_SUMMARY_STATS_SQL, sf001).set_index("column_name")
    for c in lb.SUMMARY_COLUMNS:
        values = sorted(v for v in duckdb_frame(
            f'SELECT CAST("{c}" AS DOUBLE) AS v FROM loan_book WHERE "{c}" IS NOT NULL',
            sf001)["v"])
        n = len(values)
        row = got[c]
        assert row["n"] == n
        assert row["q25"] <= row["q50"] <= row["q75"]
        for p, q in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, row[q], p, n), (c, q, row[q])
        for stat in ("mean", "stddev", "min", "max"):
            assert row[stat] == pytest.approx(exact.loc[c, stat], rel=1e-9)


def test_fico_deciles_within_rank_error(spark, sf001):
    got = lb.fico_quantiles_by_portfolio(spark, sf001).toPandas()
    scores = duckdb_frame("SELECT portfolio, fico_score FROM loan_book WHERE fico_score IS NOT NULL",
                          sf001)
    assert len(got) == 9 * scores["portfolio"].nunique()
    for portfolio, rows in got.groupby("portfolio"):
        values = sorted(scores.loc[scores["portfolio"] == portfolio, "fico_score"])
        rows = rows.sort_values("p")
        assert list(rows["value"]) == sorted(rows["value"])
        for _, r in rows.iterrows():
            assert r["n"] == len(values)
            assert _rank_ok(values, r["value"], r["p"], len(values))


def test_refresh_resumes_and_is_idempotent(spark, sf0001, tmp_path):
    from riskdesk.sources import loans as ls
    from riskdesk.sources.tables import read_raw
    book = read_raw(spark, sf0001, "loan_book")
    updates = read_raw(spark, sf0001, "loan_updates")
    state = str(tmp_path / "state")
    batches = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    half = batches[: len(batches) // 2]
    ls.apply_update_batches(spark, book, updates.where(F.col("batch_id").isin(half)), state)
    # a second run sees every batch, applies only the pending ones; a third changes nothing
    ls.apply_update_batches(spark, book, updates, state)
    final = ls.apply_update_batches(spark, book, updates, state)
    assert_same(final, lb.REFRESH_LOAN_BOOK_SQL, sf0001, ["customer_id"])
