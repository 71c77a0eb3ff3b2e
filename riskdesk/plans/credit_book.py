"""Jobs over external probability-of-default scores: attaching scores to loans,
expected losses, rankings, calibration and score evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions import classify, round_half_even
from riskdesk.operators import credit, history, metrics, score_reviews
from riskdesk.operators import loss_distribution as loss_sums
from riskdesk.sources import store
from riskdesk.sources.tables import read_raw

MODEL = credit.PRIMARY_MODEL


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.attach_scores(read_raw(spark, data_dir, "loan_book"),
                                read_raw(spark, data_dir, "pd_scores"))


def _scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary model's usable scores of loans with a 0/1 label."""
    return _attached(spark, data_dir).where((F.col("model") == MODEL)
                                            & F.col("default").isin(0, 1))


def _losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.scored_book(read_raw(spark, data_dir, "loan_book"),
                              read_raw(spark, data_dir, "pd_scores"), MODEL)


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable score per borrower and model beside the loan and its label.

    The latest score per borrower and model is written once and read back for
    both outputs: a report of latest scores that name unknown borrowers or hold
    unusable values, and the attached scores that are returned.
    """
    loans = read_raw(spark, data_dir, "loan_book")
    scores = read_raw(spark, data_dir, "pd_scores")
    out = store.new_run_dir(spark, "attach_scores")
    store.write_table(credit.latest_scores(scores), f"{out}/latest_scores")
    latest = spark.read.parquet(f"{out}/latest_scores")
    store.write_table(credit.score_exceptions(loans, scores, latest), f"{out}/exceptions")
    return credit.attach_scores(loans, scores, latest)


def expected_loss_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss of every loan scored by the primary model, written as a table."""
    out = store.new_run_dir(spark, "expected_loss_per_loan")
    store.write_table(_losses(spark, data_dir).select(
        "customer_id", "portfolio", "pd", "pd_rounded", "lgd", "expected_loss"), out)
    return spark.read.parquet(out)


def rank_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scored book ranked by expected loss, largest first."""
    return credit.rank_by_loss(_losses(spark, data_dir))


def top_loss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest expected losses with their share of the book total.

    The scored book feeds both the total and the top ten, so it is materialised
    once with ``checkpoint()`` rather than joined and scored twice.
    """
    store.checkpoint_root(spark)
    losses = _losses(spark, data_dir).select("customer_id", "portfolio", "expected_loss")
    return credit.top_loss_drivers(losses.checkpoint(), 10)


def portfolio_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss per portfolio and for the whole book."""
    return credit.portfolio_loss(_losses(spark, data_dir))


def expected_loss_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss, exposure, mean pd and defaults per rating."""
    return credit.loss_by_rating(_losses(spark, data_dir))


def model_auc_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of every model within every portfolio."""
    labelled = _attached(spark, data_dir).where(F.col("default").isin(0, 1))
    return metrics.auc_by(labelled, ["model", "portfolio"])


def rating_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pd against observed default rate per rating (one join of the book
    with the primary model's scores)."""
    return credit.rating_calibration(_losses(spark, data_dir))


def pd_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of each scored borrower at the 0.6 threshold."""
    return _scored_labelled(spark, data_dir).select(
        "customer_id", "pd", "default", classify(F.col("pd"), 0.6).alias("predicted"))


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers predicted to default and not, per model, at the 0.6 threshold."""
    return _attached(spark, data_dir).groupBy(
        "model", classify(F.col("pd"), 0.6).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def pd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each pd rounded half to even at two decimals."""
    scored = _attached(spark, data_dir).where(F.col("model") == MODEL)
    return scored.groupBy(round_half_even(F.col("pd"), 2).alias("pd_rounded")).agg(
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted counts at the 0.6 threshold."""
    return metrics.confusion_matrix(_scored_labelled(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages, at 0.6."""
    return metrics.classification_report(_scored_labelled(spark, data_dir))


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share predicted correctly at the 0.5 threshold."""
    return metrics.accuracy(_scored_labelled(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve at every distinct pd."""
    return metrics.roc_curve(_scored_labelled(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve."""
    return metrics.roc_auc(_scored_labelled(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve from binned scores, for very large books."""
    return metrics.roc_auc_binned(_scored_labelled(spark, data_dir))


def loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large the loss of each portfolio could get: quantiles of its total, not only its mean."""
    return loss_sums.loss_distribution(_losses(spark, data_dir))


def loan_state_at_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score beside the loan values that held when it was made."""
    return history.loan_state_at_score(*[read_raw(spark, data_dir, t) for t in ("loan_book", "loan_updates", "pd_scores")])


def rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely borrowers are to move between ratings within a month and within a year."""
    return history.rating_migration(read_raw(spark, data_dir, "loan_book"), read_raw(spark, data_dir, "loan_updates"))


def monotone_pd_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rates per range of pd that never fall as the pd rises, for each scoring model."""
    return score_reviews.monotone_calibration(_attached(spark, data_dir).where(F.col("default").isin(0, 1)))


def auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one scoring model separates defaulters better than another, or only by chance."""
    return score_reviews.auc_difference(_attached(spark, data_dir).where(F.col("default").isin(0, 1)))



LATEST_SCORES_SQL = """
SELECT customer_id, model, pd, scored_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id, model
      ORDER BY scored_at DESC, (pd IS NOT NULL AND NOT isnan(pd)) DESC,
               CASE WHEN NOT isnan(pd) THEN pd END DESC NULLS LAST) AS rn
  FROM pd_scores) x
WHERE rn = 1
"""

ATTACH_SCORES_SQL = f"""
SELECT s.customer_id, s.model, b.portfolio, b."default", s.pd, s.scored_at
FROM ({LATEST_SCORES_SQL}) s JOIN loan_book b ON b.customer_id = s.customer_id
WHERE s.pd IS NOT NULL AND NOT isnan(s.pd) AND s.pd BETWEEN 0 AND 1
"""

_SCORED_SQL = f"""SELECT * FROM ({ATTACH_SCORES_SQL}) a
WHERE model = 'pd_retail_v3' AND "default" IN (0, 1)"""

_RATING_SQL = """CAST(CASE WHEN fico_score BETWEEN 800 AND 850 THEN 1
     WHEN fico_score BETWEEN 750 AND 799 THEN 2 WHEN fico_score BETWEEN 700 AND 749 THEN 3
     WHEN fico_score BETWEEN 650 AND 699 THEN 4 WHEN fico_score BETWEEN 600 AND 649 THEN 5
     WHEN fico_score BETWEEN 300 AND 599 THEN 6 ELSE 0 END AS INTEGER)"""

_LOSSES_SQL = f"""
SELECT a.customer_id, a.portfolio, a."default", a.pd, b.fico_score, {_RATING_SQL} AS rating,
       round_even(a.pd * 100, 0) / 100 AS pd_rounded, 0.9 * b.loan_amt_outstanding AS lgd,
       round_even(a.pd * 100, 0) / 100 * (0.9 * b.loan_amt_outstanding) AS expected_loss
FROM ({ATTACH_SCORES_SQL}) a JOIN loan_book b ON b.customer_id = a.customer_id
WHERE a.model = 'pd_retail_v3'
"""

EXPECTED_LOSS_PER_LOAN_SQL = f"""
SELECT customer_id, portfolio, pd, pd_rounded, lgd, expected_loss FROM ({_LOSSES_SQL}) l
"""

RANK_EXPECTED_LOSS_SQL = f"""
SELECT customer_id, expected_loss,
       row_number() OVER (ORDER BY expected_loss DESC, customer_id) AS loss_rank
FROM ({_LOSSES_SQL}) l
"""

TOP_LOSS_DRIVERS_SQL = f"""
WITH l AS ({_LOSSES_SQL}), t AS (SELECT sum(expected_loss) AS total FROM l),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY expected_loss DESC, customer_id) AS INTEGER)
                    AS loss_rank FROM l ORDER BY expected_loss DESC, customer_id LIMIT 10)
SELECT loss_rank, customer_id, portfolio, expected_loss,
       CASE WHEN total <> 0 THEN expected_loss / total END AS share,
       sum(CASE WHEN total <> 0 THEN expected_loss / total END)
         OVER (ORDER BY loss_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_share
FROM top, t
"""

PORTFOLIO_EXPECTED_LOSS_SQL = f"""
SELECT portfolio, count(*) AS loans, sum(lgd) AS total_lgd,
       sum(expected_loss) AS total_expected_loss
FROM ({_LOSSES_SQL}) l GROUP BY ROLLUP (portfolio)
"""

EXPECTED_LOSS_BY_RATING_SQL = f"""
SELECT rating, count(*) AS loans, sum(lgd) AS total_lgd, sum(expected_loss) AS total_expected_loss,
       avg(pd) AS mean_pd, count_if("default" = 1) AS defaults
FROM ({_LOSSES_SQL}) l GROUP BY rating
"""

_AUC_PAIRS_SQL = """
WITH per AS (
  SELECT {keys}, pd, count_if("default" = 1) AS pos, count_if("default" = 0) AS neg
  FROM ({source}) s GROUP BY ALL
), ranked AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY {part} ORDER BY pd
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pb
  FROM per
)
SELECT {keys_out} sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN 1 - sum(neg * (pb + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked {group_by}
"""

MODEL_AUC_BY_PORTFOLIO_SQL = _AUC_PAIRS_SQL.format(
    keys="model, portfolio",
    source=f"""SELECT * FROM ({ATTACH_SCORES_SQL}) a WHERE "default" IN (0, 1)""",
    part="model, portfolio", keys_out="model, portfolio,", group_by="GROUP BY model, portfolio")

ROC_AUC_SQL = _AUC_PAIRS_SQL.format(
    keys="0 AS g", source=_SCORED_SQL, part="g", keys_out="", group_by="")

RATING_CALIBRATION_SQL = f"""
SELECT {_RATING_SQL} AS rating, count(*) AS loans, avg(a.pd) AS mean_pd,
       avg(CAST(a."default" AS DOUBLE)) AS default_rate,
       avg(a.pd) - avg(CAST(a."default" AS DOUBLE)) AS gap
FROM ({_SCORED_SQL}) a JOIN loan_book b ON b.customer_id = a.customer_id
GROUP BY 1
"""

PD_CLASSES_SQL = f"""
SELECT customer_id, pd, "default", CASE WHEN pd > 0.6 THEN 1 ELSE 0 END AS predicted
FROM ({_SCORED_SQL}) s
"""

PREDICTED_CLASS_COUNTS_SQL = f"""
SELECT model, CASE WHEN pd > 0.6 THEN 1 ELSE 0 END AS predicted, count(*) AS n
FROM ({ATTACH_SCORES_SQL}) a GROUP BY 1, 2
"""

PD_DISTRIBUTION_SQL = f"""
SELECT round_even(pd * 100, 0) / 100 AS pd_rounded, count(*) AS n
FROM ({ATTACH_SCORES_SQL}) a WHERE model = 'pd_retail_v3' GROUP BY 1
"""

CONFUSION_MATRIX_SQL = f"""
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM ({_SCORED_SQL}) s
        WHERE s."default" = a.actual AND (CASE WHEN s.pd > 0.6 THEN 1 ELSE 0 END) = p.predicted) AS n
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (
  SELECT count_if("default" = 0 AND pd <= 0.6) AS tn, count_if("default" = 0 AND pd > 0.6) AS fp,
         count_if("default" = 1 AND pd <= 0.6) AS fn, count_if("default" = 1 AND pd > 0.6) AS tp
  FROM ({_SCORED_SQL}) s
), k AS (
  SELECT '0' AS label, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r, tn + fp AS support,
         tn + fp + fn + tp AS total FROM c
  UNION ALL
  SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tp + fn, tn + fp + fn + tp FROM c
), f AS (
  SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM k
)
SELECT label, p AS precision, r AS recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN tn + fp + fn + tp > 0
       THEN (tn + tp) / (tn + fp + fn + tp) ELSE 0 END, tn + fp + fn + tp FROM c
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), max(total) FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN max(total) > 0 THEN sum(p * support) / max(total) ELSE 0 END,
       CASE WHEN max(total) > 0 THEN sum(r * support) / max(total) ELSE 0 END,
       CASE WHEN max(total) > 0 THEN sum(f1 * support) / max(total) ELSE 0 END, max(total) FROM f
"""

SCORE_ACCURACY_SQL = f"""
SELECT count(*) AS n, count_if((CASE WHEN pd > 0.5 THEN 1 ELSE 0 END) = "default") AS correct,
       CASE WHEN count(*) > 0
            THEN count_if((CASE WHEN pd > 0.5 THEN 1 ELSE 0 END) = "default") / count(*) END
         AS accuracy
FROM ({_SCORED_SQL}) s
"""

ROC_CURVE_SQL = f"""
WITH per AS (
  SELECT pd, count_if("default" = 1) AS pos, count_if("default" = 0) AS neg
  FROM ({_SCORED_SQL}) s GROUP BY pd
), t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per),
c AS (
  SELECT pd, sum(pos) OVER (ORDER BY pd DESC) AS tp, sum(neg) OVER (ORDER BY pd DESC) AS fp FROM per
)
SELECT pd AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 THEN tp / P END AS tpr FROM c, t
UNION ALL
SELECT NULL, 0.0, 0.0
"""
