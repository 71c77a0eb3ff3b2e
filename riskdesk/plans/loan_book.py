"""Jobs over the loan book: ingestion, refresh, profiles, ratings and the
seeded hold-out split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskdesk.functions import fico_rating, holdout_is_test
from riskdesk.operators import bands, credit, profiling, running_stats
from riskdesk.sources import loans as loan_source
from riskdesk.sources import store
from riskdesk.sources.tables import LOAN_BOOK_COLUMNS, read_raw

SUMMARY_COLUMNS = ["credit_lines_outstanding", "loan_amt_outstanding", "total_debt_outstanding",
                   "income", "years_employed", "fico_score", "default"]
CORRELATION_COLUMNS = SUMMARY_COLUMNS + ["ratio_income_totdebt", "ratio_income_loan_amt"]
LABEL_MEASURES = ["fico_score", "income", "loan_amt_outstanding", "ratio_income_totdebt",
                  "ratio_income_loan_amt"]
SCORE_MEASURES = ["income", "loan_amt_outstanding", "ratio_income_totdebt",
                  "ratio_income_loan_amt"]
DECILES = [round(i / 10, 1) for i in range(1, 10)]


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "loan_book")


def ingest_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the loan file to fixed types by name, flag invalid rows, rename the
    label, write the loan table and a quarantine table of the invalid rows."""
    out = store.new_run_dir(spark, "ingest_loan_book")
    return loan_source.ingest_loan_book(spark, _loans(spark, data_dir), out)


def refresh_loan_book(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert every update batch into the current loan table, recording the
    applied batches. Given the state folder of an earlier run, stopped or finished, it
    only applies the batches that are new or have grown since."""
    state = state_dir or store.new_run_dir(spark, "refresh_loan_book")
    return loan_source.apply_update_batches(
        spark, _loans(spark, data_dir), read_raw(spark, data_dir, "loan_updates"), state)


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every loan column, with the row count."""
    return profiling.column_profile(_loans(spark, data_dir))


def loan_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact interpolated quartiles."""
    return profiling.summary_stats(_loans(spark, data_dir), SUMMARY_COLUMNS, exact=True)


def loan_summary_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles for very large books."""
    return profiling.summary_stats(_loans(spark, data_dir), SUMMARY_COLUMNS, exact=False)


def mergeable_loan_stats(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Statistics of all loan updates delivered up to each batch, from one stored summary per batch.

    Given the state folder of an earlier run, only batches that it lacks are read."""
    out = state_dir or store.new_run_dir(spark, "mergeable_loan_stats")
    updates = read_raw(spark, data_dir, "loan_updates")
    return running_stats.running_stats(running_stats.add_batches(spark, updates, SUMMARY_COLUMNS, out))


def default_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per observed label."""
    return profiling.value_counts(_loans(spark, data_dir), "default")


def _labelled_per(key: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        loans = _loans(spark, data_dir)
        return loans.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count("default").alias("n"))
    return job


def loans_by_years_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled borrowers per number of years employed."""
    return _labelled_per("years_employed")(spark, data_dir)


def loans_by_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled borrowers per number of open credit lines."""
    return _labelled_per("credit_lines_outstanding")(spark, data_dir)


def means_by_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total debt, income ratios and credit score per number of credit lines,
    in one aggregation."""
    loans = credit.income_ratios(_loans(spark, data_dir))
    return loans.where(F.col("credit_lines_outstanding").isNotNull()) \
        .groupBy("credit_lines_outstanding").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("total_debt_outstanding").alias("mean_total_debt"),
            F.avg("ratio_income_totdebt").alias("mean_ratio_income_totdebt"),
            F.avg("ratio_income_loan_amt").alias("mean_ratio_income_loan_amt"),
            F.avg("fico_score").alias("mean_fico_score"))


def default_crosstab_by_years_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulters and non-defaulters per number of years employed."""
    return profiling.label_crosstab(_loans(spark, data_dir), "years_employed")


def default_crosstab_by_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulters and non-defaulters per number of open credit lines."""
    return profiling.label_crosstab(_loans(spark, data_dir), "credit_lines_outstanding")


def first_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five loans with the smallest customer ids."""
    return profiling.edge_rows(_loans(spark, data_dir), "customer_id", 5)


def last_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five loans with the largest customer ids."""
    return profiling.edge_rows(_loans(spark, data_dir), "customer_id", 5, last=True)


def fico_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of credit scores."""
    return profiling.histogram(_loans(spark, data_dir), "fico_score", 30)


def cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of borrower measures per cohort (by label, and by score above or
    below 600), each with its own edges."""
    loans = credit.income_ratios(_loans(spark, data_dir))
    label_cohort = F.when(F.col("default").isin(0, 1), F.col("default").cast("string"))
    score_cohort = (F.when(F.col("fico_score") >= 600, "high")
                    .when(F.col("fico_score") < 600, "low"))
    entries = [F.struct(F.lit("label").alias("split"), label_cohort.alias("cohort"),
                        F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
               for m in LABEL_MEASURES]
    entries += [F.struct(F.lit("fico_600").alias("split"), score_cohort.alias("cohort"),
                         F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                for m in SCORE_MEASURES]
    long = (loans.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .where(F.col("cohort").isNotNull() & F.col("value").isNotNull()))
    return profiling.histograms(long, ["split", "cohort", "measure"], 30)


def fico_income_joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid of credit score against income counts with both marginals."""
    joint = profiling.joint_distribution(_loans(spark, data_dir), "fico_score", "income", 30)
    return joint.select("fico_score_bin", "income_bin", "n").withColumnRenamed(
        "fico_score_bin", "fico_bin")


def loan_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of loan measures and ratios."""
    return profiling.correlation_matrix(credit.income_ratios(_loans(spark, data_dir)),
                                        CORRELATION_COLUMNS)


def loan_income_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income to total debt and income to loan amount per loan."""
    return credit.income_ratios(_loans(spark, data_dir)).select(
        "customer_id", "ratio_income_totdebt", "ratio_income_loan_amt")


def fico_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating 1 (best) to 6 of every borrower's credit score, 0 when out of range."""
    return _loans(spark, data_dir).select("customer_id", "fico_score",
                                          fico_rating(F.col("fico_score")).alias("rating"))


def rating_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per observed (rating, label) pair."""
    rated = credit.with_rating(_loans(spark, data_dir))
    return rated.where(F.col("default").isNotNull()).groupBy("rating", "default").agg(
        F.count(F.lit(1)).alias("n"))


def rating_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per rating."""
    return credit.default_rates(credit.with_rating(_loans(spark, data_dir)), ["rating"])


def rating_default_rates_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per portfolio and rating."""
    return credit.default_rates(credit.with_rating(_loans(spark, data_dir)),
                                ["portfolio", "rating"])


def fico_quantiles_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-score deciles per portfolio: the score at the rank nearest to p * (n - 1).

    Loans are first counted per portfolio and score. Scores are whole numbers up to 999,
    so the ordered windows see at most a thousand rows a portfolio."""
    counts = (_loans(spark, data_dir).where(F.col("fico_score").isNotNull())
              .groupBy("portfolio", "fico_score").agg(F.count(F.lit(1)).alias("loans")))
    portfolio = Window.partitionBy("portfolio")
    ranked = counts.select("portfolio", "fico_score", "loans", F.sum("loans").over(portfolio).alias("n"),
                           F.sum("loans").over(portfolio.orderBy("fico_score")).alias("upto"))
    rank = F.round(F.col("p") * (F.col("n") - 1))
    return (ranked.withColumn("p", F.explode(F.array(*[F.lit(p) for p in DECILES])))
            .where((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("loans")))
            .select("portfolio", "p", "n", F.col("fico_score").cast("int").alias("value")))


def optimal_fico_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six score bands that separate borrowers best by default risk."""
    return bands.optimal_score_bands(read_raw(spark, data_dir, "loan_book"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded train/test assignment of every loan (seed 123, 30% test)."""
    return _loans(spark, data_dir).select(
        "customer_id", holdout_is_test(F.col("customer_id"), 123, 0.3).alias("is_test"))


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss given default of every loan as an amount, at a 10% recovery rate."""
    return _loans(spark, data_dir).select(
        "customer_id", credit.loss_given_default(F.col("loan_amt_outstanding")).alias("lgd"))


_COLS = ", ".join(c if c != "default" else '"default"' for c in LOAN_BOOK_COLUMNS)

INGEST_LOAN_BOOK_SQL = """
WITH p AS (
  SELECT *, concat_ws(',',
      CASE WHEN income IS NULL THEN 'null_income' END,
      CASE WHEN years_employed IS NULL THEN 'null_years_employed' END,
      CASE WHEN fico_score IS NULL THEN 'null_fico_score' END,
      CASE WHEN "default" IS NULL THEN 'null_label' END,
      CASE WHEN fico_score IS NOT NULL AND fico_score NOT BETWEEN 300 AND 850
           THEN 'fico_out_of_range' END,
      CASE WHEN income IS NOT NULL AND (isnan(income) OR income <= 0) THEN 'bad_income' END,
      CASE WHEN loan_amt_outstanding IS NULL OR total_debt_outstanding IS NULL
                OR isnan(loan_amt_outstanding) OR isnan(total_debt_outstanding)
                OR loan_amt_outstanding < 0 OR total_debt_outstanding < 0
           THEN 'negative_amount' END) AS pr
  FROM loan_book
)
SELECT customer_id, portfolio, credit_lines_outstanding, loan_amt_outstanding,
       total_debt_outstanding, income, years_employed, fico_score, "default" AS is_default,
       pr = '' AS valid, CASE WHEN pr <> '' THEN pr END AS problems
FROM p
"""

REFRESH_LOAN_BOOK_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY as_of DESC, batch_id DESC, portfolio DESC NULLS LAST,
                 credit_lines_outstanding DESC NULLS LAST, loan_amt_outstanding DESC NULLS LAST,
                 total_debt_outstanding DESC NULLS LAST, income DESC NULLS LAST,
                 years_employed DESC NULLS LAST, fico_score DESC NULLS LAST,
                 "default" DESC NULLS LAST) AS rn
    FROM loan_updates) x WHERE rn = 1
)
SELECT {_COLS}, as_of, batch_id FROM latest
UNION ALL
SELECT {_COLS}, CAST(NULL AS TIMESTAMPTZ) AS as_of, CAST(NULL AS VARCHAR) AS batch_id
FROM loan_book b WHERE NOT EXISTS (SELECT 1 FROM latest u WHERE u.customer_id = b.customer_id)
"""

LOAN_COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('customer_id', 'bigint'), ('portfolio', 'string'), ('credit_lines_outstanding', 'int'),
  ('loan_amt_outstanding', 'double'), ('total_debt_outstanding', 'double'), ('income', 'double'),
  ('years_employed', 'int'), ('fico_score', 'int'), ('default', 'int')) t(column_name, data_type)
JOIN (
  SELECT * FROM (
    SELECT count(customer_id) AS customer_id, count(portfolio) AS portfolio,
           count(credit_lines_outstanding) AS credit_lines_outstanding,
           count(loan_amt_outstanding) AS loan_amt_outstanding,
           count(total_debt_outstanding) AS total_debt_outstanding, count(income) AS income,
           count(years_employed) AS years_employed, count(fico_score) AS fico_score,
           count("default") AS "default", count(*) AS rows
    FROM loan_book) UNPIVOT (non_null FOR column_name IN (customer_id, portfolio,
      credit_lines_outstanding, loan_amt_outstanding, total_debt_outstanding, income,
      years_employed, fico_score, "default"))
) c USING (column_name)
"""

_SUMMARY_UNION = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
        min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, max(v) AS max
      FROM (SELECT CAST("{c}" AS DOUBLE) AS v FROM loan_book)"""
    for c in SUMMARY_COLUMNS)

LOAN_SUMMARY_STATS_SQL = f"SELECT * FROM ({_SUMMARY_UNION}) s"

DEFAULT_LABEL_COUNTS_SQL = """
SELECT "default", count(*) AS n FROM loan_book WHERE "default" IS NOT NULL GROUP BY 1
"""

LOANS_BY_YEARS_EMPLOYED_SQL = """
SELECT years_employed, count("default") AS n FROM loan_book
WHERE years_employed IS NOT NULL GROUP BY 1
"""

LOANS_BY_CREDIT_LINES_SQL = """
SELECT credit_lines_outstanding, count("default") AS n FROM loan_book
WHERE credit_lines_outstanding IS NOT NULL GROUP BY 1
"""

_RATIOS_SQL = """
SELECT *,
  CASE WHEN total_debt_outstanding <> 0 THEN income / total_debt_outstanding END AS ratio_income_totdebt,
  CASE WHEN loan_amt_outstanding <> 0 THEN income / loan_amt_outstanding END AS ratio_income_loan_amt
FROM loan_book
"""

MEANS_BY_CREDIT_LINES_SQL = f"""
SELECT credit_lines_outstanding, count(*) AS n, avg(total_debt_outstanding) AS mean_total_debt,
       avg(ratio_income_totdebt) AS mean_ratio_income_totdebt,
       avg(ratio_income_loan_amt) AS mean_ratio_income_loan_amt,
       avg(fico_score) AS mean_fico_score
FROM ({_RATIOS_SQL}) r WHERE credit_lines_outstanding IS NOT NULL GROUP BY 1
"""

DEFAULT_CROSSTAB_BY_YEARS_EMPLOYED_SQL = """
SELECT years_employed, count_if("default" = 0) AS non_defaults, count_if("default" = 1) AS defaults
FROM loan_book WHERE years_employed IS NOT NULL AND "default" IN (0, 1) GROUP BY 1
"""

DEFAULT_CROSSTAB_BY_CREDIT_LINES_SQL = """
SELECT credit_lines_outstanding, count_if("default" = 0) AS non_defaults,
       count_if("default" = 1) AS defaults
FROM loan_book WHERE credit_lines_outstanding IS NOT NULL AND "default" IN (0, 1) GROUP BY 1
"""

FIRST_LOANS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position, {_COLS}
FROM (SELECT * FROM loan_book ORDER BY customer_id LIMIT 5) x
"""

LAST_LOANS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position, {_COLS}
FROM (SELECT * FROM loan_book ORDER BY customer_id DESC LIMIT 5) x
"""


def _histogram_sql(values_sql: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    kj = " AND ".join(f"v.{c} = e.{c}" for c in keys)
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT {k}, min(value) AS lo, max(value) AS hi FROM v GROUP BY {k}),
e AS (SELECT {k}, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             (CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END
              - CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END) / 30 AS w FROM s),
c AS (SELECT {", ".join("v." + c for c in keys)},
             CAST(least(floor((v.value - e.lo) / e.w), 29) AS INTEGER) AS bin, count(*) AS n
      FROM v JOIN e ON {kj} GROUP BY ALL),
g AS (SELECT e.*, CAST(b.range AS INTEGER) AS bin FROM e CROSS JOIN range(0, 30) b)
SELECT {", ".join("g." + c for c in keys)}, g.bin, g.lo + g.bin * g.w AS bin_lo,
       g.lo + (g.bin + 1) * g.w AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON {" AND ".join(f"g.{c} = c.{c}" for c in keys)} AND g.bin = c.bin
"""


_FICO_HIST = _histogram_sql(
    "SELECT 0 AS g, CAST(fico_score AS DOUBLE) AS value FROM loan_book WHERE fico_score IS NOT NULL",
    ["g"])
FICO_HISTOGRAM_SQL = f"SELECT bin, bin_lo, bin_hi, n FROM ({_FICO_HIST}) h"

_COHORT_VALUES = " UNION ALL ".join(
    [f"""SELECT 'label' AS split, CAST("default" AS VARCHAR) AS cohort, '{m}' AS measure,
                CAST({m} AS DOUBLE) AS value
         FROM ({_RATIOS_SQL}) r WHERE "default" IN (0, 1) AND {m} IS NOT NULL"""
     for m in LABEL_MEASURES]
    + [f"""SELECT 'fico_600' AS split, CASE WHEN fico_score >= 600 THEN 'high' ELSE 'low' END AS cohort,
                '{m}' AS measure, CAST({m} AS DOUBLE) AS value
         FROM ({_RATIOS_SQL}) r WHERE fico_score IS NOT NULL AND {m} IS NOT NULL"""
       for m in SCORE_MEASURES])
COHORT_HISTOGRAMS_SQL = _histogram_sql(_COHORT_VALUES, ["split", "cohort", "measure"])

FICO_INCOME_JOINT_DISTRIBUTION_SQL = """
WITH v AS (SELECT CAST(fico_score AS DOUBLE) AS x, income AS y FROM loan_book
           WHERE fico_score IS NOT NULL AND income IS NOT NULL),
s AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM v),
e AS (SELECT CASE WHEN xlo = xhi THEN xlo - 0.5 ELSE xlo END AS xl,
             (CASE WHEN xlo = xhi THEN xhi + 0.5 ELSE xhi END
              - CASE WHEN xlo = xhi THEN xlo - 0.5 ELSE xlo END) / 30 AS xw,
             CASE WHEN ylo = yhi THEN ylo - 0.5 ELSE ylo END AS yl,
             (CASE WHEN ylo = yhi THEN yhi + 0.5 ELSE yhi END
              - CASE WHEN ylo = yhi THEN ylo - 0.5 ELSE ylo END) / 30 AS yw FROM s),
b AS (SELECT CAST(least(floor((x - xl) / xw), 29) AS INTEGER) AS fico_bin,
             CAST(least(floor((y - yl) / yw), 29) AS INTEGER) AS income_bin FROM v, e)
SELECT fico_bin, income_bin, count(*) AS n FROM b
GROUP BY GROUPING SETS ((fico_bin, income_bin), (fico_bin), (income_bin))
"""

_CORR_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
          CASE WHEN regr_count(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) >= 2
                AND regr_sxx(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) > 0
                AND regr_syy(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) > 0
               THEN regr_sxy(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE))
                    / sqrt(regr_sxx(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE))
                           * regr_syy(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE))) END AS corr
        FROM ({_RATIOS_SQL}) r"""
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)
LOAN_CORRELATION_MATRIX_SQL = f"SELECT * FROM ({_CORR_PAIRS}) m"

LOAN_INCOME_RATIOS_SQL = f"""
SELECT customer_id, ratio_income_totdebt, ratio_income_loan_amt FROM ({_RATIOS_SQL}) r
"""

_RATING_SQL = """CAST(CASE WHEN fico_score BETWEEN 800 AND 850 THEN 1
     WHEN fico_score BETWEEN 750 AND 799 THEN 2 WHEN fico_score BETWEEN 700 AND 749 THEN 3
     WHEN fico_score BETWEEN 650 AND 699 THEN 4 WHEN fico_score BETWEEN 600 AND 649 THEN 5
     WHEN fico_score BETWEEN 300 AND 599 THEN 6 ELSE 0 END AS INTEGER)"""

FICO_RATING_SQL = f"SELECT customer_id, fico_score, {_RATING_SQL} AS rating FROM loan_book"

RATING_LABEL_COUNTS_SQL = f"""
SELECT {_RATING_SQL} AS rating, "default", count(*) AS n FROM loan_book
WHERE "default" IS NOT NULL GROUP BY 1, 2
"""

RATING_DEFAULT_RATES_SQL = f"""
SELECT {_RATING_SQL} AS rating, count(*) AS loans, count_if("default" = 1) AS defaults,
       count_if("default" = 1) / count(*) AS default_rate
FROM loan_book WHERE "default" IN (0, 1) GROUP BY 1
"""

RATING_DEFAULT_RATES_BY_PORTFOLIO_SQL = f"""
SELECT portfolio, {_RATING_SQL} AS rating, count(*) AS loans, count_if("default" = 1) AS defaults,
       count_if("default" = 1) / count(*) AS default_rate
FROM loan_book WHERE "default" IN (0, 1) GROUP BY 1, 2
"""

HOLDOUT_SPLIT_SQL = """
SELECT customer_id,
       CAST(('0x' || substr(md5('123:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT)
         < 0.3 * 4294967296 AS is_test
FROM loan_book
"""

LOSS_GIVEN_DEFAULT_SQL = "SELECT customer_id, 0.9 * loan_amt_outstanding AS lgd FROM loan_book"
