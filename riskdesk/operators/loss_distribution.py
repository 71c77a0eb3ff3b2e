"""Quantiles of the total loss of a portfolio whose loans default independently.

The characteristic function of a sum is the product of those of its parts, so each loan only adds to a sum
of logarithms. Loans of the same probability and almost the same loss add the same, so they are counted
first; that leaves a table of bounded size for any portfolio. The distribution follows by a Fourier transform.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"loss_p50": 0.5, "loss_p95": 0.95, "loss_p99": 0.99, "loss_p999": 0.999}
#: Losses that differ by less than this factor are counted together, at their mean.
STEP = 1.001
#: In standard deviations: how far from the mean losses are told apart (beyond lies at most one in 10,000
#: on either side, by Cantelli's inequality), and the width of the bell curve that smooths single steps.
REACH, BLUR = 100, 0.005
_FREQUENCIES, _GROUPS, _POINTS = 256, 4096, 1 << 17


def loss_quantiles(chance: np.ndarray, loss: np.ndarray, loans: np.ndarray, levels: list[float]) -> np.ndarray:
    """Quantiles of the sum of losses: ``loans`` loans each lose ``loss`` with probability ``chance``."""
    mean = (loans * chance * loss).sum()
    deviation = np.sqrt((loans * chance * (1 - chance) * loss ** 2).sum())
    if not deviation > 1e-12 * mean:
        return np.full(len(levels), mean)
    first, span = mean - REACH * deviation, 2 * REACH * deviation
    parts = []
    while True:
        t = 2 * np.pi * np.arange(len(parts) * _FREQUENCIES + 1, (len(parts) + 1) * _FREQUENCIES + 1) / span
        size, turn = np.zeros((2, len(t)))
        for at in range(0, len(loss), _GROUPS):
            p, x, n = (v[at:at + _GROUPS] for v in (chance, loss, loans))
            cosine, sine = np.cos(np.outer(t, x)), np.sin(np.outer(t, x))
            size += np.log(np.maximum(1 - 2 * p * (1 - p) * (1 - cosine), 1e-300)) @ n / 2
            turn += np.arctan2(p * sine, 1 - p + p * cosine) @ n
        size -= (BLUR * deviation * t) ** 2 / 2
        parts.append(np.exp(size + 1j * (turn - t * first)) / (-1j * t))
        if size.max() < -16:  # all that follows is too small to count
            break
    terms = np.zeros(_POINTS, complex)
    terms[1:sum(map(len, parts)) + 1] = np.concatenate(parts)
    below = np.arange(_POINTS) / _POINTS + 2 / span * (np.fft.fft(terms) - terms.sum()).real
    at = np.searchsorted(np.maximum.accumulate(below), levels)
    return np.clip(first + at * span / _POINTS, 0, (loans * loss).sum())


def loss_distribution(losses: DataFrame) -> DataFrame:
    """Expected loss, its standard deviation and the quantiles in ``LEVELS``, for each portfolio and, with a
    null portfolio, for the whole book. ``losses`` has portfolio, pd_rounded and lgd.

    A quantile may be off by 0.0005 in probability and 0.02 standard deviations. Loans whose loss is null or not
    above zero count, but lose nothing.
    """
    p, loss = F.col("pd_rounded"), F.greatest(F.coalesce(F.col("lgd"), F.lit(0.0)), F.lit(0.0))
    rows = losses.select(p.alias("chance"), loss.alias("loss"), F.explode(F.array(
        F.struct(F.lit(False).alias("whole"), F.col("portfolio")),
        F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("portfolio")))).alias("book"))
    alike = F.floor(F.log(F.when(F.col("loss") > 0, F.col("loss"))) / np.log(STEP))
    spread = F.col("chance") * (1 - F.col("chance")) * F.col("loss") * F.col("loss")
    groups = rows.groupBy("book.whole", "book.portfolio", "chance", alike.alias("alike")).agg(
        F.count("*").alias("loans"), F.avg("loss").alias("loss"), F.sum(F.col("chance") * F.col("loss")).alias("expected"),
        F.sum(spread).alias("variance"))

    def invert(rows: pd.DataFrame) -> pd.DataFrame:
        found = loss_quantiles(*(rows[c].to_numpy(float) for c in ("chance", "loss", "loans")), list(LEVELS.values()))
        return pd.DataFrame({"portfolio": rows["portfolio"][:1], "loans": rows["loans"].sum(), "expected_loss": rows["expected"].sum(),
                             "loss_stddev": np.sqrt(rows["variance"].sum())} | dict(zip(LEVELS, found)))

    return groups.groupBy("whole", "portfolio").applyInPandas(
        invert, "portfolio string, loans bigint, expected_loss double, loss_stddev double, " + ", ".join(f"{c} double" for c in LEVELS))
