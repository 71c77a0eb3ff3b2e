"""Model runs: fit a probability-of-default model on the loan book, evaluate it
on a seeded hold-out, score the book and write every result.

Each run writes under a fresh run folder: the fitted model (``model``), the
hold-out reports (``confusion_matrix``, ``classification_report``,
``accuracy``, ``roc_curve``, ``roc_auc``) and the scored book.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions import classify
from riskdesk.functions import round_half_even
from riskdesk.operators import credit, metrics, models
from riskdesk.sources import loans as loan_source
from riskdesk.sources import store
from riskdesk.sources.tables import read_raw


def write_evaluation(test: DataFrame, out: str, label: str = models.LABEL,
                     thresholded: bool = True) -> None:
    """Hold-out reports: confusion matrix and classification report at 0.6,
    accuracy at 0.5, the exact ROC curve and its area."""
    if thresholded:
        store.write_table(metrics.confusion_matrix(test, label), f"{out}/confusion_matrix")
        store.write_table(metrics.classification_report(test, label),
                          f"{out}/classification_report")
    store.write_table(metrics.accuracy(test, label), f"{out}/accuracy")
    points = metrics.roc_points(test, label).checkpoint()
    store.write_table(metrics.curve_from_points(points), f"{out}/roc_curve")
    store.write_table(metrics.auc_from_points(points), f"{out}/roc_auc")


def _prepared(loans: DataFrame, features, test_fraction: float) -> DataFrame:
    rated = credit.with_rating(credit.income_ratios(loans))
    return models.holdout_split(models.eligible(rated, features), test_fraction)


def fit_and_score(spark: SparkSession, loans: DataFrame, features, test_fraction: float,
                  out: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows, save the model and return it with every eligible row
    scored (training rows included)."""
    data = models.persisted(_prepared(loans, features, test_fraction))
    try:
        model = models.fit_logistic_pd(data.where(~F.col("is_test")), features)
        model.write().overwrite().save(f"{out}/model")
        scored = models.score(model, data)
        store.write_table(scored.select("customer_id", "is_test", "rating", "default",
                                        "loan_amt_outstanding", "pd"), f"{out}/scored")
    finally:
        data.unpersist()
    return model, spark.read.parquet(f"{out}/scored")


def run_logistic(spark: SparkSession, loans: DataFrame, features, test_fraction: float,
                 out: str) -> tuple[PipelineModel, DataFrame]:
    """``fit_and_score``, with the hold-out reports written beside the model."""
    model, scored = fit_and_score(spark, loans, features, test_fraction, out)
    write_evaluation(scored.where("is_test"), out)
    return model, scored


def logistic_pd_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic PD model on borrower measures and ratios (60% hold-out), with the
    whole eligible book scored for expected loss and ranked by it."""
    out = store.new_run_dir(spark, "logistic_pd_run")
    _, scored = run_logistic(spark, read_raw(spark, data_dir, "loan_book"),
                             models.LOGISTIC_FEATURES, 0.6, out)
    book = credit.expected_losses(scored).select(
        "customer_id", "is_test", "pd", "pd_rounded", "lgd", "expected_loss")
    store.write_table(book, f"{out}/book")
    book = spark.read.parquet(f"{out}/book")
    store.write_table(credit.rank_by_loss(book), f"{out}/ranked_book")
    return book


def rated_pd_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic PD model with the credit rating in place of the raw score (70%
    hold-out)."""
    out = store.new_run_dir(spark, "rated_pd_run")
    _, scored = run_logistic(spark, read_raw(spark, data_dir, "loan_book"),
                             models.RATED_FEATURES, 0.7, out)
    return scored.select("customer_id", "rating", "is_test", "pd",
                         round_half_even(F.col("pd"), 2).alias("pd_rounded"))


def fit_rating_prior(spark: SparkSession, loans: DataFrame, out: str,
                     test_fraction: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Fit the rating-only logistic model and write its prior PD per rating.

    Training rows are reduced to counts per (rating, label), at most 14 rows,
    and fitted with those counts as weights, which has the same optimum as the
    row-level fit. Returns the written prior table (rating, train_loans, pd) and
    the eligible rows with their hold-out flag.
    """
    data = _prepared(loans, [], test_fraction)
    counts = (data.where(~F.col("is_test")).groupBy("rating", "default")
              .agg(F.count(F.lit(1)).cast("double").alias("w")))
    model = models.fit_logistic_pd(counts, ["rating"], weight="w")
    model.write().overwrite().save(f"{out}/model")
    ratings = data.groupBy("rating").agg(
        F.count_if(~F.col("is_test")).alias("train_loans"))
    store.write_table(models.score(model, ratings).select("rating", "train_loans", "pd"),
                      f"{out}/prior_pd")
    return spark.read.parquet(f"{out}/prior_pd"), data


def rating_only_pd_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model on the rating alone: one prior PD per rating, with hold-out
    accuracy, ROC curve and area written beside it."""
    out = store.new_run_dir(spark, "rating_only_pd_run")
    prior, data = fit_rating_prior(spark, read_raw(spark, data_dir, "loan_book"), out)
    test = data.where("is_test").select("customer_id", "rating", "default").join(
        F.broadcast(prior.select("rating", "pd")), "rating")
    write_evaluation(test, out, thresholded=False)
    return prior


def rating_prior_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior PD of the rating-only model against the observed default rate of the
    hold-out loans per rating; a negative gap shows where the rating alone
    understates the risk."""
    out = store.new_run_dir(spark, "rating_prior_calibration")
    prior, data = fit_rating_prior(spark, read_raw(spark, data_dir, "loan_book"), out)
    test = data.where("is_test").select("rating", "default").join(
        F.broadcast(prior.select("rating", "pd")), "rating")
    return credit.rating_calibration(test)


def book_losses(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Expected loss of every loan with a 0/1 or missing label and all features present."""
    ready = credit.income_ratios(loans).where(
        F.col("default").isNull() | F.col("default").isin(0, 1))
    cond = F.lit(True)
    for c in models.LOGISTIC_FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return credit.expected_losses(models.score(model, ready.where(cond)))


def score_refreshed_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the refreshed (merged) loan book with the saved logistic model.

    Fits and saves the model as ``logistic_pd_run`` does, loads it back from
    storage, applies it to every refreshed loan with a 0/1 or missing label and
    all features present, and writes the scored current book.
    """
    out = store.new_run_dir(spark, "score_refreshed_book")
    loans = read_raw(spark, data_dir, "loan_book")
    run_logistic(spark, loans, models.LOGISTIC_FEATURES, 0.6, f"{out}/fit")
    model = PipelineModel.load(f"{out}/fit/model")
    current = loan_source.refresh_loan_book(loans, read_raw(spark, data_dir, "loan_updates"))
    scored = book_losses(model, current)
    store.write_table(scored.select("customer_id", "pd", "pd_rounded", "lgd", "expected_loss"),
                      f"{out}/scored_book")
    return spark.read.parquet(f"{out}/scored_book")


def boosted_pd_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted PD model on the raw borrower measures (30% hold-out):
    saves the model, writes the hold-out reports and returns every eligible loan
    with its pd, rounded pd, loss given default and expected loss. Also writes the number
    of loans in each predicted class, the ranked book, its total expected loss and the ten
    borrowers with the largest."""
    out = store.new_run_dir(spark, "boosted_pd_run")
    data = models.persisted(_prepared(read_raw(spark, data_dir, "loan_book"),
                                      models.BOOSTED_FEATURES, 0.3))
    try:
        model = models.fit_boosted_pd(data.where(~F.col("is_test")), models.BOOSTED_FEATURES)
        model.write().overwrite().save(f"{out}/model")
        scored = credit.expected_losses(models.score(model, data))
        store.write_table(scored.select("customer_id", "is_test", "default", "pd", "pd_rounded",
                                        "lgd", "expected_loss"), f"{out}/book")
    finally:
        data.unpersist()
    book = spark.read.parquet(f"{out}/book")
    write_evaluation(book.where("is_test"), out)
    classes = book.groupBy(classify(F.col("pd_rounded"), 0.6).alias("predicted"))
    store.write_table(classes.agg(F.count(F.lit(1)).alias("n")), f"{out}/class_counts")
    store.write_table(credit.rank_by_loss(book), f"{out}/ranked_book")
    store.write_table(book.agg(F.count(F.lit(1)).alias("loans"), F.sum("expected_loss").alias("expected_loss")),
                      f"{out}/total_loss")
    store.write_table(book.orderBy(F.desc("expected_loss"), "customer_id").limit(10), f"{out}/top_borrowers")
    return book.drop("default")
