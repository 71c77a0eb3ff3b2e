"""Dates at which the trend of a price series broke."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.functions import months_since
from riskdesk.operators.series import price_seasonality, price_trend

LEAST = 12


def _sums(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Running sums from which the line through any stretch follows."""
    return np.concatenate([np.zeros((6, 1)), np.cumsum([np.ones_like(t), t, y, t * t, t * y, y * y], axis=1)], axis=1)


def _line(sums: np.ndarray, begin, end) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slope, level at t = 0 and squared residuals of the lines through prices ``begin`` to ``end`` - 1."""
    begin, end = np.broadcast_arrays(begin, end)
    n, t, y, tt, ty, yy = sums[:, end] - sums[:, begin]
    spread = tt - t * t / n
    flat = spread <= 1e-9 * np.maximum(tt, 1)
    slope = np.where(flat, 0.0, (ty - t * y / n) / np.where(flat, 1.0, spread))
    return slope, (y - slope * t) / n, np.maximum(yy - y * y / n - slope * (ty - t * y / n), 0)


def best_segments(t: np.ndarray, y: np.ndarray, least: int = LEAST) -> list[int]:
    """Where the segments of the best split begin, and the end of the last.

    Each has ``least`` prices or more. The best split has the smallest sum of squared residuals plus
    3 ln(n) times the mean squared residual of one line through all, per segment; ties go to fewer
    segments. The best split up to a price follows from the best ones up to each earlier price.
    """
    n = len(y)
    if n < 2 * least:
        return [0, n]
    sums = _sums(t - t.mean(), y - y.mean())
    whole = _line(sums, 0, n)[2]
    penalty, tie = 3 * np.log(n) * whole / n, 1e-12 * max(sums[5, n], 1e-300)
    cost, segments, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(least, n + 1):
        begins = np.arange(end - least + 1)
        total = cost[begins] + _line(sums, begins, end)[2] + penalty
        near = np.flatnonzero(total <= total.min() + tie)
        last[end] = near[np.argmin(segments[near])]
        cost[end], segments[end] = total[last[end]], segments[last[end]] + 1
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[::-1]


def price_change_points(prices: DataFrame) -> DataFrame:
    """The segments of every series between breaks of its trend, each with its own line.

    The season (mean residual of the calendar month) is taken off each price first. A series without a trend has
    no rows. A series is searched in one task; it has one price a date at most, whatever the number of quotes.
    """
    trend = price_trend(prices)
    season = price_seasonality(prices, trend).select("series_id", "month", "mean_residual")
    rows = (prices.select("series_id", "price_date", "price", F.month("price_date").alias("month"))
            .join(trend.where(F.col("slope").isNotNull()).select("series_id", "first_date"), "series_id")
            .join(season, ["series_id", "month"])
            .select("series_id", "price_date", months_since(F.col("first_date"), F.col("price_date")).cast("double").alias("t"),
                    (F.col("price") - F.col("mean_residual")).alias("price")))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("price_date")
        t, y, dates = rows["t"].to_numpy(), rows["price"].to_numpy(), rows["price_date"].to_numpy()
        cuts = np.array(best_segments(t, y))
        begin, end = cuts[:-1], cuts[1:]
        slope, level, _ = _line(_sums(t - t.mean(), y - y.mean()), begin, end)
        level = level + y.mean() - slope * t.mean()
        return pd.DataFrame({
            "series_id": rows["series_id"].iloc[0], "segment": np.arange(1, len(cuts)), "from_date": dates[begin],
            "to_date": dates[end - 1], "prices": end - begin, "slope": slope,
            "start_level": level + slope * t[begin], "end_level": level + slope * t[end - 1]})

    return rows.groupBy("series_id").applyInPandas(
        split, "series_id string, segment int, from_date date, to_date date, prices bigint, slope double, "
               "start_level double, end_level double")
