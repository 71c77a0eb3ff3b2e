"""Change points, running statistics and late quotes against plain versions, on small made-up rows."""

import datetime
import math
import random
import statistics

import numpy as np
import pytest

from riskdesk.operators import change_points
from riskdesk.sources.tables import PRICE_MARKS
from riskdesk.streaming.late_quotes import late_quotes, start_quote_watch


def _misfit(t, y):
    slope, level = np.polyfit(t, y, 1)
    return float(((y - slope * t - level) ** 2).sum())


def _all_splits(begin, n, least):
    if n - begin >= least:
        yield [begin, n]
    for cut in range(begin + least, n - least + 1):
        for rest in _all_splits(cut, n, least):
            yield [begin, *rest]


@pytest.mark.parametrize("seed", range(4))
def test_best_split_equals_trying_all(seed):
    rng = np.random.default_rng(seed)
    t = np.arange(20.0)
    y = np.where(t < 9, t, 30 - 2 * t) * (seed % 2) + rng.normal(0, 1, 20)
    penalty = 3 * math.log(20) * _misfit(t, y) / 20

    def cost(cuts):
        return sum(_misfit(t[a:b], y[a:b]) + penalty for a, b in zip(cuts, cuts[1:]))

    assert change_points.best_segments(t, y, 4) == min(_all_splits(0, 20, 4), key=cost)


def test_planted_breaks(spark):
    months = [datetime.date(2016 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - datetime.timedelta(days=1) for m in range(48)]
    rows = [("B", d, 10 + m if m < 24 else 60.0 - m) for m, d in enumerate(months)]
    rows += [("L", d, 5.0 + m) for m, d in enumerate(months)] + [("one", months[0], 1.0)]
    prices = spark.createDataFrame([(s, d, float(p)) for s, d, p in rows], "series_id string, price_date date, price double")
    got = sorted(change_points.price_change_points(prices).collect())
    assert [(r["series_id"], r["segment"], r["prices"]) for r in got][-1] == ("L", 1, 48)
    assert got[-1]["slope"] == pytest.approx(1) and got[-1]["end_level"] == pytest.approx(52)
    broken = [r for r in got if r["series_id"] == "B"]
    assert len(broken) >= 2 and broken[0]["from_date"] == months[0] and broken[-1]["to_date"] == months[-1]
    assert min(abs((r["from_date"] - months[24]).days) for r in broken) <= 62


def test_late_quotes(spark, tmp_path):
    def row(series, date, received, price="10.0"):
        return (series, date, price, "f", 1, datetime.datetime(2021, *received))

    rows = [row("A", "1/31/21", (2, 5)), row("A", "1/31/21", (4, 5)), row(" A", "3/31/21", (4, 11)), row("A", "4/30/21", (5, 10, 23)),
            row("B", "5/31/21", (6, 1)), row("B", "5/30/21", (6, 1)), row("C", "1/31/21", (2, 1), "bad"), row("D", "x", (6, 11))]
    found = []
    for order in (rows, rows[::-1] + rows[:3]):
        folder, state = tmp_path / f"in{len(found)}", str(tmp_path / f"state{len(found)}")
        for i, part in enumerate((order[:4], order[4:])):
            spark.createDataFrame(part, PRICE_MARKS).coalesce(1).write.mode("append").parquet(str(folder))
            start_quote_watch(spark, spark.readStream.schema(PRICE_MARKS).parquet(str(folder)), state).awaitTermination()  # goes on where it was
        found.append({tuple(r) for r in late_quotes(spark, state).collect()})
    day = datetime.date
    want = {("A", day(2021, 2, 28), None), ("A", day(2021, 3, 31), datetime.datetime(2021, 4, 11)), ("A", day(2021, 5, 31), None)}
    assert found == [want, want]
    assert late_quotes(spark, str(tmp_path / "none")).count() == 0
