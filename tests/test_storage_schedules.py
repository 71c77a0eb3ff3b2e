"""Schedules and lots of storage contracts against plain searches, on small made-up books."""

import datetime
import itertools
import random
from collections import deque

import numpy as np
import pytest

from riskdesk.operators import schedules, storage
from riskdesk.plans import storage_book
from riskdesk.sources.tables import CONTRACT_LEGS

MONTHS = [datetime.date(2024, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30), (5, 31), (6, 30))]
TERMS = ("contract_id bigint, series_id string, injection_rate bigint, withdrawal_rate bigint, max_inventory bigint, "
         "injection_fee double, withdrawal_fee double, transport_fee double, monthly_storage_fee double")


def _value(steps, prices, terms):
    """Net value of a schedule; None if the inventory leaves its bounds."""
    into, out, most, into_fee, out_fee, transport, monthly = terms
    stock = value = 0
    for step, price in zip(steps, prices):
        stock += into * (step > 0) - out * (step < 0)
        if not 0 <= stock <= most:
            return None
        value += (step < 0) * (price * out - out_fee - transport) - (step > 0) * (price * into + into_fee + transport)
    injects, withdraws = ([i for i, s in enumerate(steps) if s == side] for side in (1, -1))
    if injects and withdraws:
        value -= monthly * max(0, withdraws[-1] - injects[0] + 1)
    return value


def test_best_schedule_equals_trying_all(spark):
    rng = random.Random(2)
    prices = {f"S{s}": [round(rng.uniform(-2, 12), 2) for _ in MONTHS] for s in range(4)}
    rows = [(i, f"S{i % 4}", rng.choice([1, 2, 3]), rng.choice([1, 2, 3]), rng.choice([0, 2, 4, 9]), rng.choice([0.0, 1.5]),
             rng.choice([0.0, 2.0]), 0.5, rng.choice([0.0, 0.3, 3.0])) for i in range(60)]
    contracts = spark.createDataFrame(rows + [(90, "S1", 1, 1, 5, None, 1.0, 1.0, 1.0), (91, "none", 1, 1, 5, 1.0, 1.0, 1.0, 1.0)], TERMS)
    forecasts = spark.createDataFrame([(s, d, p) for s, ps in prices.items() for d, p in zip(MONTHS, ps)],
                                      "series_id string, price_date date, forecast double")
    got = {r["contract_id"]: r for r in schedules.best_schedules(contracts, forecasts).collect()}
    assert sorted(got) == list(range(60))
    for i, series_id, *terms in rows:
        values = [_value(s, prices[series_id], terms) for s in itertools.product((0, 1, -1), repeat=len(MONTHS))]
        row = got[i]
        assert row["net_value"] == pytest.approx(max(v for v in values if v is not None), abs=1e-9)
        steps = [(d in row["inject_dates"]) - (d in row["withdraw_dates"]) for d in MONTHS]
        assert _value(steps, prices[series_id], terms) == pytest.approx(row["net_value"], abs=1e-9)
    assert min(r["net_value"] for r in got.values()) == 0


def test_no_months():
    value, schedule = schedules.plan(np.zeros((0, 2)), {c: np.ones(2) for c in schedules.TERMS})
    assert value.tolist() == [0, 0] and schedule.shape == (0, 2)


def _lots(legs, rates):
    held, found = deque(), []
    for day, no, side in sorted(legs):
        left = rates[side]
        if side == "inject":
            held.append([no, left])
            continue
        while left and held:
            part = min(left, held[0][1])
            found.append((held[0][0], no, part))
            left, held[0][1] = left - part, held[0][1] - part
            if not held[0][1]:
                held.popleft()
        if left:
            found.append((None, no, left))
    return found + [(no, None, left) for no, left in held]


def test_lots_equal_a_queue(spark):
    rng = random.Random(8)
    rows, legs, want = [], [], []
    for i in range(80):
        rates = {"inject": rng.choice([50, 100, 70]), "withdraw": rng.choice([100, 150, 30])}
        rows.append((i, "S", rates["inject"], rates["withdraw"], 1000, 0.0, 0.0, 0.0, 0.0))
        own = [(rng.choice(MONTHS), no, rng.choice(["inject", "withdraw"])) for no in range(1, rng.randint(2, 9))]
        legs += [(i, no, side, day) for day, no, side in own] + [(i, own[0][1], own[0][2], own[0][0])]
        want += [(i, *lot) for lot in _lots(own, rates)]
    legs += [(5, 99, "inject", None), (999, 1, "inject", MONTHS[0])]
    prices = spark.createDataFrame([("S", d, float(k)) for k, d in enumerate(MONTHS[:5])], "series_id string, price_date date, price double")
    got = storage.match_lots(spark.createDataFrame(legs, CONTRACT_LEGS), spark.createDataFrame(rows, TERMS), prices).collect()
    assert sorted(map(str, [tuple(r)[:4] for r in got])) == sorted(str((i, a, b, v)) for i, a, b, v in want)
    day_of = {(i, no): day for i, no, _, day in legs}
    price = {d: float(k) for k, d in enumerate(MONTHS[:5])}
    for r in got:
        bought, sold = (price.get(day_of.get((r["contract_id"], r[c]))) for c in ("inject_leg_no", "withdraw_leg_no"))
        assert (r["inject_price"], r["withdraw_price"]) == (bought, sold)
        assert r["margin"] == (None if bought is None or sold is None else r["volume"] * (sold - bought))


def test_planned_schedule_marks_each_price(spark, tables):
    value = storage_book.storage_contract_seasonal_value(spark, tables)
    legs = spark.read.parquet(value.inputFiles()[0].rsplit("/", 2)[0] + "/legs")
    marks = {r["price_mark"]: r["count"] for r in legs.where("known").groupBy("price_mark").count().collect()}
    assert set(marks) == {"quoted", "forecast", "unpriced"}
    totals = value.selectExpr("sum(forecast_legs)", "sum(unpriced_legs)", "sum(n_inject + n_withdraw)").first()
    assert tuple(totals) == (marks["forecast"], marks["unpriced"], sum(marks.values()))
    one_sided = value.where("n_withdraw = 0 and unpriced_legs = 0").collect()
    assert all(r["sale_revenue"] == 0 and r["storage_months"] == 0 for r in one_sided)


@pytest.mark.parametrize("job", [storage_book.best_storage_schedule, storage_book.storage_lot_margin])
def test_jobs_run_on_whole_tables(spark, tables, job):
    assert job(spark, tables).count() > 0
