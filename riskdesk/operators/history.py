"""What was known of a loan at a given time, from the loan book and its dated updates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.functions import fico_rating
from riskdesk.operators.ordered import ROWS_PER_RANGE, last_known
from riskdesk.sources.tables import LOAN_BOOK_COLUMNS

LOAN_VALUES = [c for c in LOAN_BOOK_COLUMNS if c != "customer_id"]


def loan_state_at_score(loans: DataFrame, updates: DataFrame, scores: DataFrame,
                        rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Each score beside the loan values that held when it was made.

    These are the borrower's latest update at or before ``scored_at``, else the loan book's row, else null.
    Updates of the same time are settled as in a refresh of the book: by the larger batch_id, then the larger
    values. One row for each (customer_id, model, scored_at), with the largest pd; NaN is null.

    Updates and scores of a borrower are laid in one order of time, and each score takes the last update
    before it. A borrower with very many of them is split over several tasks.
    """
    pd = F.max(F.when(~F.isnan("pd"), F.col("pd")))
    scored = scores.groupBy("customer_id", "model", "scored_at").agg(pd.alias("pd")).select(
        "customer_id", F.col("scored_at").alias("time"), F.lit(1).alias("kind"), "model", "pd")
    latest = F.max(F.struct("batch_id", *LOAN_VALUES)).alias("w")
    changes = updates.where(F.col("as_of").isNotNull()).groupBy("customer_id", "as_of").agg(latest).select(
        "customer_id", F.col("as_of").alias("time"), F.lit(0).alias("kind"),
        F.struct("as_of", *[F.col(f"w.{c}").alias(c) for c in LOAN_VALUES]).alias("state"))
    events = scored.unionByName(changes, allowMissingColumns=True)
    order = [F.col("time"), F.col("kind"), F.col("model")]
    known = last_known(events, order, "state", ["customer_id"], rows_per_range).where("kind = 1")
    book = loans.select("customer_id", F.struct(*LOAN_VALUES).alias("book"))
    return known.join(book, "customer_id", "left").select(
        "customer_id", "model", F.col("time").alias("scored_at"), "pd", "state.as_of",
        *[F.when(F.col("state").isNotNull(), F.col(f"state.{c}")).otherwise(F.col(f"book.{c}")).alias(c) for c in LOAN_VALUES])


def rating_transitions(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """How often borrowers went from one rating to another, or kept theirs, from one month's end to the next.

    The months run from the one before the earliest update to that of the latest. Only the last update of a
    borrower's month counts, so a borrower has a row for each month with a change, however many updates came.
    """
    def month(time):
        return F.year(time) * 12 + F.month(time)

    dated = updates.where(F.col("as_of").isNotNull())
    span = dated.agg(F.min(month("as_of")).alias("first"), F.max(month("as_of")).alias("last")).first()
    latest = F.max(F.struct("as_of", "batch_id", *LOAN_VALUES)).alias("w")
    states = dated.groupBy("customer_id", month("as_of").alias("month")).agg(latest).select(
        "customer_id", "month", fico_rating(F.col("w.fico_score")).alias("rating"))
    first, last = (span["first"] or 0) - 1, span["last"] or -1
    states = states.unionByName(loans.select("customer_id", F.lit(first).alias("month"),
                                             fico_rating(F.col("fico_score")).alias("rating")))
    order = Window.partitionBy("customer_id").orderBy("month")
    states = states.withColumns({
        "before": F.lag("rating").over(order), "quiet": F.lead("month", 1, last + 1).over(order) - F.col("month") - 1})
    changed = F.struct(F.col("before").alias("from_rating"), F.col("rating").alias("to_rating"), F.lit(1).alias("n"))
    kept = F.struct(F.col("rating").alias("from_rating"), F.col("rating").alias("to_rating"), F.col("quiet").alias("n"))
    return (states.select(F.explode(F.array(changed, kept)).alias("x")).select("x.*").where("from_rating is not null")
            .groupBy("from_rating", "to_rating").agg(F.sum("n").cast("bigint").alias("transitions")))


def rating_migration(loans: DataFrame, updates: DataFrame, months: int = 12) -> DataFrame:
    """The chance to move from each rating to each other within a month, and within ``months`` months that
    all follow it. Ratings that nobody leaves or keeps are kept.

    The matrix has a row for each of the few ratings, whatever the size of the book.
    """
    counted = {(r["from_rating"], r["to_rating"]): r["transitions"] for r in rating_transitions(loans, updates).collect()}
    ratings = sorted({r for pair in counted for r in pair})
    moves = np.array([[counted.get((a, b), 0) for b in ratings] for a in ratings], float).reshape(len(ratings), -1)
    total = moves.sum(axis=1, keepdims=True)
    chance = np.where(total > 0, moves / np.maximum(total, 1), np.eye(len(ratings)))
    later = np.linalg.matrix_power(chance, months) if ratings else chance
    return loans.sparkSession.createDataFrame(
        [(a, b, int(moves[i, j]), float(chance[i, j]), float(later[i, j]))
         for i, a in enumerate(ratings) for j, b in enumerate(ratings)],
        f"from_rating int, to_rating int, transitions bigint, probability double, probability_{months}m double")
