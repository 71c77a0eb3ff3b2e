"""Credit losses and ratings over the loan book and external scores.

Ratings bucket credit scores into six bands. External scores come from several
models; for each borrower and model only the latest score counts. Expected
loss is the probability of default, rounded half to even to two places,
times the loss given default, ``(1 - recovery_rate) * loan amount``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.functions import fico_rating, round_half_even, safe_ratio
from riskdesk.operators.ordered import running_totals

RECOVERY_RATE = 0.1
PRIMARY_MODEL = "pd_retail_v3"


def income_ratios(loans: DataFrame) -> DataFrame:
    """Adds income / total debt and income / loan amount (null on a null or zero
    denominator, never infinite)."""
    return loans.withColumns({
        "ratio_income_totdebt": safe_ratio(F.col("income"), F.col("total_debt_outstanding")),
        "ratio_income_loan_amt": safe_ratio(F.col("income"), F.col("loan_amt_outstanding")),
    })


def with_rating(loans: DataFrame, score: str = "fico_score") -> DataFrame:
    return loans.withColumn("rating", fico_rating(F.col(score)))


def loss_given_default(amount, recovery_rate: float = RECOVERY_RATE):
    return F.lit(1.0 - recovery_rate) * amount


def latest_scores(scores: DataFrame) -> DataFrame:
    """The latest score per (customer_id, model) with a ``usable`` flag.

    Ties on ``scored_at`` go to the larger pd, with null and NaN last. The
    winner is a grouped ``max`` of an ordering struct, combined map-side. An
    unusable latest score (null, NaN or outside 0..1) leaves the pair unscored;
    older scores are not used instead.
    """
    number = F.col("pd").isNotNull() & ~F.isnan(F.col("pd"))
    order = F.struct(F.col("scored_at"), number.alias("is_number"),
                     F.when(number, F.col("pd")).alias("pd_value"), F.col("pd"))
    w = scores.groupBy("customer_id", "model").agg(F.max(order).alias("w"))
    pd = F.col("w.pd")
    usable = pd.isNotNull() & ~F.isnan(pd) & pd.between(0.0, 1.0)
    return w.select("customer_id", "model", pd.alias("pd"), F.col("w.scored_at").alias("scored_at"),
                    usable.alias("usable"))


def attach_scores(loans: DataFrame, scores: DataFrame,
                  latest: DataFrame | None = None) -> DataFrame:
    """Each loan beside its usable latest score, per model: customer_id, model,
    portfolio, default (possibly null), pd, scored_at. Scores of unknown
    borrowers are dropped. ``latest`` is ``latest_scores(scores)`` when the
    caller already has it."""
    latest = latest_scores(scores) if latest is None else latest
    usable = latest.where("usable").drop("usable")
    return usable.join(loans.select("customer_id", "portfolio", "default"), "customer_id") \
        .select("customer_id", "model", "portfolio", "default", "pd", "scored_at")


def score_exceptions(loans: DataFrame, scores: DataFrame,
                     latest: DataFrame | None = None) -> DataFrame:
    """Latest scores that cannot be used: unknown borrower or unusable value."""
    latest = latest_scores(scores) if latest is None else latest
    known = loans.select("customer_id", F.lit(True).alias("known"))
    return (latest.join(known, "customer_id", "left")
            .where(F.col("known").isNull() | ~F.col("usable"))
            .select("customer_id", "model", "pd", "scored_at",
                    F.when(F.col("known").isNull(), "unknown_borrower")
                    .otherwise("unusable_score").alias("reason")))


def expected_losses(scored: DataFrame, recovery_rate: float = RECOVERY_RATE,
                    pd_decimals: int = 2) -> DataFrame:
    """Adds pd_rounded (half to even at ``pd_decimals`` places), lgd and
    expected_loss to rows with ``pd`` and ``loan_amt_outstanding``."""
    return scored.withColumns({
        "pd_rounded": round_half_even(F.col("pd"), pd_decimals),
        "lgd": loss_given_default(F.col("loan_amt_outstanding"), recovery_rate),
    }).withColumn("expected_loss", F.col("pd_rounded") * F.col("lgd"))


def scored_book(loans: DataFrame, scores: DataFrame, model: str = PRIMARY_MODEL) -> DataFrame:
    """Loans scored by ``model`` with expected loss and rating (one join of the
    book with that model's usable latest scores)."""
    usable = (latest_scores(scores.where(F.col("model") == model)).where("usable")
              .select("customer_id", "pd"))
    return expected_losses(loans.join(usable, "customer_id")).withColumn(
        "rating", fico_rating(F.col("fico_score")))


def rank_by_loss(losses: DataFrame) -> DataFrame:
    """Rank 1..n by descending expected loss, ties to the smaller customer_id.

    Ranks come from exact running counts over ranges of (loss, customer), so the
    whole book is never sorted in one task, however many loans have equal losses.
    """
    ones = losses.select("customer_id", "expected_loss", F.lit(1).alias("one"))
    ranked = running_totals(ones, [F.col("expected_loss").desc(), F.col("customer_id")], ["one"])
    return ranked.select("customer_id", "expected_loss",
                         (F.col("one_before") + 1).cast("bigint").alias("loss_rank"))


def top_loss_drivers(losses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest expected losses with their share and running share of
    the book total (null shares when the total is 0).

    The top ``k`` rows come from a top-k sort (``TakeOrderedAndProject``); the
    book total is a scalar subquery computed once.
    """
    total = losses.agg(F.sum("expected_loss")).scalar()
    top = losses.orderBy(F.col("expected_loss").desc(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("expected_loss").desc(), F.col("customer_id").asc())
    share = F.when(total != 0, F.col("expected_loss") / total)
    return (top.withColumn("loss_rank", F.row_number().over(order).cast("int"))
            .withColumn("share", share)
            .withColumn("cumulative_share", F.sum("share").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select("loss_rank", "customer_id", "portfolio", "expected_loss", "share",
                    "cumulative_share"))


def portfolio_loss(losses: DataFrame) -> DataFrame:
    """Loans, total lgd and total expected loss per portfolio, plus a whole-book
    row with a null portfolio (a rollup)."""
    rolled = losses.rollup("portfolio").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("lgd").alias("total_lgd"),
        F.sum("expected_loss").alias("total_expected_loss"), F.grouping_id().alias("g"))
    return rolled.select(F.when(F.col("g") == 0, F.col("portfolio")).alias("portfolio"),
                         "loans", "total_lgd", "total_expected_loss")


def loss_by_rating(losses: DataFrame) -> DataFrame:
    return losses.groupBy("rating").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("lgd").alias("total_lgd"),
        F.sum("expected_loss").alias("total_expected_loss"), F.avg("pd").alias("mean_pd"),
        F.count_if(F.col("default") == 1).alias("defaults"))


def default_rates(rated: DataFrame, keys: list[str]) -> DataFrame:
    """Loans, defaults and default rate per group, over labels 0 and 1."""
    return (rated.where(F.col("default").isin(0, 1)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("default") == 1).alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("loans")))


def rating_calibration(scored: DataFrame) -> DataFrame:
    """Mean pd against the observed default rate per rating; a negative gap means
    the scores understate the risk."""
    return (scored.where(F.col("default").isin(0, 1)).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("loans"), F.avg("pd").alias("mean_pd"),
                 F.avg(F.col("default").cast("double")).alias("default_rate"))
            .withColumn("gap", F.col("mean_pd") - F.col("default_rate")))
