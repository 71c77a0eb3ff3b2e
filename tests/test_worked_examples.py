"""Small made-up tables with results worked out by hand."""

import datetime
import itertools
import math
import random

import pytest

from riskdesk.operators import bands, credit, series, storage
from riskdesk.plans.model_reviews import loss_change
from riskdesk.sources import prices as price_source
from riskdesk.sources.tables import CONTRACT_LEGS, PD_SCORES, PRICE_MARKS

day = datetime.date


@pytest.fixture(scope="module")
def prices(spark):
    """10 + 2 a month, and a season of +1, -1, -1, +1 that leaves the trend as it is."""
    return spark.createDataFrame(
        [("NG", day(2020, 1, 31), 11.0), ("NG", day(2020, 2, 29), 11.0),
         ("NG", day(2020, 3, 31), 13.0), ("NG", day(2020, 4, 30), 17.0)],
        "series_id string, price_date date, price double")


@pytest.fixture(scope="module")
def contracts(spark):
    return spark.createDataFrame(
        [(1, "NG", 100, 100, 2.0, 3.0, 1.0, 10.0), (2, None, 100, 100, 2.0, 3.0, 1.0, 10.0)],
        "contract_id bigint, series_id string, injection_rate bigint, withdrawal_rate bigint, injection_fee double, "
        "withdrawal_fee double, transport_fee double, monthly_storage_fee double")


def test_trend_season_and_forecast(prices):
    trend = series.price_trend(prices).first()
    assert (trend["slope"], trend["intercept"]) == pytest.approx((2.0, 10.0))
    season = {r["month"]: r["mean_residual"] for r in series.price_seasonality(prices).collect()}
    assert season == pytest.approx({1: 1.0, 2: -1.0, 3: -1.0, 4: 1.0})
    ahead = {r["price_date"]: r["forecast"] for r in series.price_forecast(prices, 9).collect()}
    assert ahead[day(2020, 5, 31)] == pytest.approx(18.0)  # a month never quoted has no season
    assert ahead[day(2021, 1, 31)] == pytest.approx(35.0)


def test_value_beyond_the_last_quote(spark, prices, contracts):
    legs = spark.createDataFrame([(1, 1, "inject", day(2020, 3, 31)), (1, 2, "withdraw", day(2021, 1, 31))], CONTRACT_LEGS)
    assert storage.value_contracts(legs, contracts, prices).first()["net_value"] is None
    value = storage.value_on_forecasts(legs, contracts, prices).first()
    # 100 bought at 13 and sold at a forecast 35, eleven months of storage, fees of 3 and 4
    assert value["net_value"] == pytest.approx(3500 - 1300 - 110 - 7)
    assert (value["forecast_legs"], value["unpriced_legs"]) == (1, 0)


def test_forecasts_fill_no_gap_between_quotes(spark, prices, contracts):
    legs = spark.createDataFrame([(1, 1, "inject", day(2020, 3, 31)), (1, 2, "withdraw", day(2020, 4, 30))], CONTRACT_LEGS)
    gap = prices.where("price_date != '2020-03-31'")
    value = storage.value_on_forecasts(legs, contracts, gap).first()
    assert (value["net_value"], value["forecast_legs"], value["unpriced_legs"]) == (None, 0, 1)


def test_reasons_for_legs_without_a_price(spark, prices, contracts):
    cases = {"no_contract": (9, day(2020, 1, 31)), "no_series": (2, day(2020, 1, 31)), "no_date": (1, None),
             "not_month_end": (1, day(2020, 2, 28)), "outside_series": (1, day(2020, 5, 31)),
             "missing_quote": (1, day(2020, 3, 31))}
    legs = [(c, n, "inject", d) for n, (c, d) in enumerate(cases.values())] + [(1, 99, "inject", day(2020, 4, 30))]
    found = storage.legs_without_price(spark.createDataFrame(legs, CONTRACT_LEGS), contracts,
                                       prices.where("price_date != '2020-03-31'"))
    assert [r["reason"] for r in found.orderBy("leg_no").collect()] == list(cases)


def test_coverage_counts(spark):
    at = datetime.datetime(2021, 1, 1)
    quotes = [("1/31/20", "5"), ("1/31/20", "6"), ("3/31/20", "7"), ("4/15/20", "7"), ("4/30/20", "8"), ("5/31/20", "none")]
    raw = spark.createDataFrame([("NG", d, p, "f", i, at) for i, (d, p) in enumerate(quotes)], PRICE_MARKS)
    row = series.series_coverage(price_source.validate_price_marks(raw)).first()
    counts = {"quoted": 4, "expected": 4, "missing": 1, "off_month_end": 1, "rejected": 1, "corrected": 1}
    assert {c: row[c] for c in counts} == counts


def test_latest_scores(spark):
    old, new = datetime.datetime(2021, 1, 1), datetime.datetime(2021, 2, 1)
    rows = [(1, "m", 0.9, old), (1, "m", 0.1, new),           # the newest counts
            (2, "m", 0.2, new), (2, "m", 0.3, new),           # of a tie, the larger
            (3, "m", float("nan"), new), (3, "m", 0.4, new),  # NaN loses a tie
            (4, "m", 0.5, old), (4, "m", 1.5, new)]           # an unusable one isn't replaced by an older one
    found = credit.latest_scores(spark.createDataFrame(rows, PD_SCORES)).where("usable").collect()
    assert {r["customer_id"]: r["pd"] for r in found} == {1: 0.1, 2: 0.3, 3: 0.4}


def test_backtest_forecasts_from_earlier_prices_alone(spark):
    # 10 + 1 a month over two years, then 5 too much in the last month
    ends = [day(2020 + m // 12, m % 12 + 1, 28) for m in range(24)]
    rows = [("NG", d, 10.0 + m + 5 * (m == 23)) for m, d in enumerate(ends)]
    rows += [("short", day(2020, 1, 31), 1.0), ("short", day(2020, 2, 29), 1.0)]
    found = series.forecast_backtest(spark.createDataFrame(rows, "series_id string, price_date date, price double")).collect()
    assert [r["series_id"] for r in found] == ["NG"]
    assert (found[0]["n"], found[0]["mae"], found[0]["bias"], found[0]["naive_mae"]) == pytest.approx(
        (12, 5 / 12, -5 / 12, 12 + 5 / 12))


def _likelihood(cells):
    n, k = (sum(x) for x in zip(*cells))
    return sum(x * math.log(x / n) for x in (k, n - k) if x)


@pytest.mark.parametrize("scores", [1, 4, 11])
def test_score_bands_are_the_best_split(spark, scores):
    rng = random.Random(scores)
    cells = [(rng.randint(1, 9), 0) for _ in range(scores)]
    cells = [(n, rng.randint(0, n)) for n, _ in cells]
    rows = [(600 + 7 * i, int(j < k)) for i, (n, k) in enumerate(cells) for j in range(n)]
    book = spark.createDataFrame([*rows, (None, 1), (200, 1), (700, None)], "fico_score int, default int")
    found = sorted(bands.optimal_score_bands(book).collect(), reverse=True)
    best = max(sum(_likelihood(cells[a:b]) for a, b in itertools.pairwise((0, *cut, scores)))
               for cut in itertools.combinations(range(1, scores), min(6, scores) - 1))
    assert [r["rating"] for r in found] == list(range(min(6, scores), 0, -1))
    assert all(r["log_likelihood"] == pytest.approx(best) for r in found)
    assert best >= found[0]["fixed_log_likelihood"] - 1e-9
    assert sum(r["loans"] for r in found) == len(rows)
    assert all(a["high_score"] < b["low_score"] for a, b in itertools.pairwise(found))


def test_loss_change(spark):
    opening = spark.createDataFrame([(1, "a", 5.0), (2, "b", 1.0)], "customer_id long, portfolio string, expected_loss double")
    closing = spark.createDataFrame([(1, "b", 4.0, False), (2, "b", 1.0, False), (3, "b", 2.0, True), (4, "c", 3.0, True)],
                                    "customer_id long, portfolio string, expected_loss double, is_new boolean")
    got = {r["portfolio"]: tuple(r)[1:] for r in loss_change(opening, closing, top=2).collect()}
    assert got == {"a": (1, 0, 5.0, 0.0, 0.0, 0.0), "b": (1, 3, 1.0, 7.0, 2.0, 6.0), "c": (0, 1, 0.0, 3.0, 3.0, 3.0),
                   None: (2, 4, 6.0, 10.0, 5.0, 7.0)}
