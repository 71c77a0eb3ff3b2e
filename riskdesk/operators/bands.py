"""Credit-score bands chosen from the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.functions import fico_rating
from riskdesk.functions.columns import RATING_BANDS

LOWEST_SCORE, HIGHEST_SCORE = 300, 850


def _log_likelihood(n, k):
    """Log-likelihood of k defaults among n loans that share one default rate."""
    def term(x):
        return F.when(x > 0, x * F.log(x / n)).otherwise(0.0)
    return term(k) + term(n - k)


def best_splits(loans: np.ndarray, defaults: np.ndarray, bands: int) -> list[tuple[int, int]]:
    """First and last position of each of ``bands`` runs of neighbouring scores, lowest
    first, with the greatest total log-likelihood.

    ``best[j]`` is the greatest total over the first j scores; each further band extends
    the best splits with one band fewer.
    """
    n, k = (np.r_[0, np.cumsum(x)].astype(float) for x in (loans, defaults))
    size, hit = n[None, :] - n[:, None], k[None, :] - k[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = sum(np.where(x > 0, x * np.log(x / size), 0.0) for x in (hit, size - hit))
    gain[np.tril_indices(len(n))] = -np.inf  # no empty band
    best, froms = gain[0], []
    for _ in range(min(bands, len(loans)) - 1):
        total = best[:, None] + gain
        froms.append(total.argmax(axis=0))
        best = total.max(axis=0)
    ends = [len(loans)]
    for begin in reversed(froms):
        ends.append(int(begin[ends[-1]]))
    edges = [0, *reversed(ends)]
    return [(a, b - 1) for a, b in zip(edges, edges[1:])]


def optimal_score_bands(loans: DataFrame, bands: int = 6) -> DataFrame:
    """The score bands that separate borrowers best by default risk.

    One row per band, 1 for the highest scores: rating, low_score, high_score, loans,
    defaults and default_rate, with log_likelihood of all bands together and
    fixed_log_likelihood, that of the usual rating bands. Loans without a 0/1 label or
    with a score outside 300 to 850 take no part; without any others there is no row.

    Spark counts loans per score. There are at most 551 scores, whatever the size of the
    book, and the split is found on these counts.
    """
    counts = (loans.where(F.col("default").isin(0, 1) & F.col("fico_score").between(LOWEST_SCORE, HIGHEST_SCORE))
              .groupBy(F.col("fico_score").cast("int").alias("score"))
              .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("default") == 1).alias("defaults")))
    found = sorted(counts.collect())
    chosen = RATING_BANDS
    if found:
        scores, n, k = (np.array(x) for x in zip(*found))
        splits = best_splits(n, k, bands)
        chosen = [(int(scores[a]), int(scores[b]), len(splits) - i) for i, (a, b) in enumerate(splits)]
    counted = loans.sparkSession.createDataFrame(found, counts.schema)

    def banded(edges) -> DataFrame:
        return counted.groupBy(fico_rating(F.col("score"), edges).alias("rating")).agg(
            F.min("score").alias("low_score"), F.max("score").alias("high_score"),
            F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))

    def total(edges):
        return banded(edges).agg(F.sum(_log_likelihood(F.col("loans"), F.col("defaults")))).scalar()

    return banded(chosen).select(
        "*", (F.col("defaults") / F.col("loans")).alias("default_rate"),
        total(chosen).alias("log_likelihood"), total(RATING_BANDS).alias("fixed_log_likelihood"))
