"""Reviews of fitted models: two models side by side, a refit on the current book, and
what the loan updates did to the book's expected loss.

Each job saves the models it fits and its tables under a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskdesk.operators import metrics, models
from riskdesk.plans.pd_models import book_losses, fit_and_score, fit_rating_prior
from riskdesk.sources import loans as loan_source
from riskdesk.sources import store
from riskdesk.sources.tables import read_raw

#: Stands for all ratings together while loans are grouped; no rating is negative.
_ALL = -1
TOP_BORROWERS = 10


def _per_model(scored: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per loan and model, from one column of probabilities for each model."""
    each = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("pd")) for m, c in columns.items()])
    kept = [c for c in scored.columns if c not in columns.values()]
    return scored.select(*kept, F.explode(each).alias("_m")).select(*kept, "_m.*")


def rating_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full logistic model against the rating-only one, per rating and for all loans
    (rating null), on hold-out loans that neither was fitted on. A negative gap means that
    the model understates the risk."""
    out = store.new_run_dir(spark, "rating_model_comparison")
    loans = read_raw(spark, data_dir, "loan_book")
    _, scored = fit_and_score(spark, loans, models.LOGISTIC_FEATURES, 0.6, f"{out}/full")
    # The rating-only model holds out 70% by the same draw, so the 60% here are among them.
    prior, _ = fit_rating_prior(spark, loans, f"{out}/simple")
    test = scored.where("is_test").join(prior.select("rating", F.col("pd").alias("simple_pd")), "rating")
    rows = _per_model(test, {"full": "pd", "simple": "simple_pd"}).withColumn(
        "rating", F.explode(F.array("rating", F.lit(_ALL))))
    found = metrics.summary_by(rows, ["model", "rating"])

    def of(model: str, value: str):
        return F.max(F.when(F.col("model") == model, F.col(value)))

    wide = found.groupBy("rating").agg(
        F.max("loans").alias("loans"), F.max("default_rate").alias("default_rate"),
        *[of(m, v).alias(f"{m}_{v}") for v in ("accuracy", "auc", "mean_pd") for m in ("full", "simple")])
    table = wide.withColumns({f"{m}_gap": F.col(f"{m}_mean_pd") - F.col("default_rate") for m in ("full", "simple")})
    store.write_table(table.withColumn("rating", F.when(F.col("rating") != _ALL, F.col("rating"))), f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def refit_pd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the logistic model on the refreshed book, save it beside the current one and
    measure both on the refreshed book's hold-out loans."""
    out = store.new_run_dir(spark, "refit_pd_model")
    loans = read_raw(spark, data_dir, "loan_book")
    refreshed = loan_source.refresh_loan_book(loans, read_raw(spark, data_dir, "loan_updates"))
    current, _ = fit_and_score(spark, loans, models.LOGISTIC_FEATURES, 0.6, f"{out}/current")
    _, refit = fit_and_score(spark, refreshed, models.LOGISTIC_FEATURES, 0.6, f"{out}/refit")
    test = refit.where("is_test").select("customer_id", "default", F.col("pd").alias("refit_pd"))
    test = test.join(book_losses(current, refreshed).select("customer_id", "pd"), "customer_id")
    rows = _per_model(test, {"current": "pd", "refit": "refit_pd"})
    store.write_table(metrics.summary_by(rows, ["model"]), f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison").select(
        "model", "loans", "default_rate", "mean_pd", "accuracy", "auc")


def loss_change(opening: DataFrame, closing: DataFrame, top: int = TOP_BORROWERS) -> DataFrame:
    """Expected loss of two states of the book, per portfolio and in all (portfolio null).

    Both have customer_id, portfolio and expected_loss; ``closing`` also is_new, for
    borrowers who weren't in the opening book. ``top10_loss`` is what the ``top`` largest
    closing loans carry. Every portfolio's largest loans are found first, and those of the
    whole book are among them.
    """
    loss = F.col("expected_loss")
    rows = opening.select("portfolio", loss, F.lit(True).alias("is_open"), F.lit(False).alias("is_new")).unionByName(
        closing.select("portfolio", loss, F.lit(False).alias("is_open"), "is_new"))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, loss)), F.lit(0.0))

    is_open = F.col("is_open")
    sums = rows.rollup("portfolio").agg(
        F.grouping_id().alias("level"), F.count_if(is_open).alias("opening_loans"),
        F.count_if(~is_open).alias("closing_loans"), total(is_open).alias("opening_loss"),
        total(~is_open).alias("closing_loss"), total(F.col("is_new")).alias("new_loss"))
    order = [F.desc("expected_loss"), F.col("customer_id")]
    largest = closing.withColumn("nth", F.row_number().over(Window.partitionBy("portfolio").orderBy(*order))).where(
        F.col("nth") <= top)
    tops = largest.groupBy("portfolio").agg(F.sum(loss).alias("top10_loss")).withColumn("level", F.lit(0)).unionByName(
        largest.orderBy(*order).limit(top).agg(F.sum(loss).alias("top10_loss")).select(
            F.lit(None).cast("string").alias("portfolio"), "top10_loss", F.lit(1).alias("level")))
    return sums.alias("s").join(tops.alias("t"), F.expr("s.level = t.level AND s.portfolio <=> t.portfolio"), "left").select(
        "s.portfolio", "opening_loans", "closing_loans", "opening_loss", "closing_loss", "new_loss",
        F.coalesce("top10_loss", F.lit(0.0)).alias("top10_loss"))


def book_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss under the fitted model before and after the loan updates, per
    portfolio. The ten borrowers with the largest loss are written as ``top_borrowers``."""
    out = store.new_run_dir(spark, "book_loss_report")
    loans = read_raw(spark, data_dir, "loan_book")
    model, _ = fit_and_score(spark, loans, models.LOGISTIC_FEATURES, 0.6, f"{out}/fit")
    columns = ["customer_id", "portfolio", "expected_loss"]
    refreshed = loan_source.refresh_loan_book(loans, read_raw(spark, data_dir, "loan_updates"))
    known = loans.select("customer_id", F.lit(True).alias("known"))
    closing = book_losses(model, refreshed).select(*columns).join(known, "customer_id", "left")
    store.write_table(closing.select(*columns, F.col("known").isNull().alias("is_new")), f"{out}/closing")
    closing = spark.read.parquet(f"{out}/closing")
    store.write_table(closing.orderBy(F.desc("expected_loss"), "customer_id").limit(TOP_BORROWERS), f"{out}/top_borrowers")
    store.write_table(loss_change(book_losses(model, loans).select(*columns), closing), f"{out}/report")
    return spark.read.parquet(f"{out}/report")
