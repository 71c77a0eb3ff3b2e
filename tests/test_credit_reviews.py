"""Loss distributions, loan histories and model reviews against plain versions, on small made-up books."""

import datetime
import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskdesk.functions import fico_rating
from riskdesk.operators import history, profiling, score_reviews
from riskdesk.operators.loss_distribution import LEVELS, loss_distribution, loss_quantiles
from riskdesk.sources.tables import LOAN_BOOK, LOAN_UPDATES, PD_SCORES

SCORED = "customer_id bigint, model string, portfolio string, default int, pd double"


def _quantile(chances, losses, level):
    """The smallest sum that is not exceeded with probability ``level``, from all 2^n outcomes."""
    outcomes = []
    for fails in itertools.product((0, 1), repeat=len(losses)):
        weight = math.prod(p if f else 1 - p for p, f in zip(chances, fails))
        outcomes.append((sum(x for x, f in zip(losses, fails) if f), weight))
    total = 0.0
    for loss, weight in sorted(outcomes):
        total += weight
        if total >= level - 1e-12:
            return loss
    return max(outcomes)[0]


def test_quantiles_equal_all_outcomes():
    rng = random.Random(4)
    for size in (1, 2, 5, 12):
        for _ in range(4):
            chances = [round(rng.choice([0.04, 0.5, rng.random()]), 2) for _ in range(size)]
            losses = [rng.choice([900.0, 900.3, rng.lognormvariate(7, 2)]) for _ in range(size)]
            spread = 0.02 * math.sqrt(sum(p * (1 - p) * x * x for p, x in zip(chances, losses)))
            got = loss_quantiles(np.array(chances), np.array(losses), np.ones(size), list(LEVELS.values()))
            assert list(got) == sorted(got)
            for value, level in zip(got, LEVELS.values()):
                low, high = (_quantile(chances, losses, min(1, level + d)) for d in (-0.0005, 0.0005))
                assert low - spread - 1e-6 <= value <= high + spread + 1e-6, (chances, losses, level)


def test_loss_of_a_book(spark):
    rows = [("one", 0.04, 900.0), ("none", 0.5, 0.0), ("sure", 1.0, 70.0), *[("many", 0.1, 100.0)] * 2000]
    got = {r["portfolio"]: r for r in loss_distribution(spark.createDataFrame(rows, "portfolio string, pd_rounded double, lgd double")).collect()}
    assert {k: r["loans"] for k, r in got.items()} == {"one": 1, "none": 1, "sure": 1, "many": 2000, None: 2003}
    assert (got["one"]["loss_p95"], got["one"]["loss_p99"]) == pytest.approx((0, 900), abs=0.02 * 176.4)
    assert (got["none"]["loss_p999"], got["sure"]["loss_p50"], got["sure"]["loss_stddev"]) == (0, 70, 0)
    assert got["many"]["expected_loss"] == pytest.approx(20000)
    assert got["many"]["loss_p99"] == pytest.approx(20000 + 2.326 * 1341.6, abs=120)
    assert got[None]["expected_loss"] == pytest.approx(20000 + 36 + 70)


def _loan(rng, customer):
    return (customer, "book", rng.randint(0, 9), 1.0, rng.random(), None, 3, rng.choice([None, 310, 560, 620, 690, 760, 810]), rng.choice([0, 1, None]))


@pytest.fixture(scope="module")
def story(spark):
    """Loans, their updates (with ties, repeated rows and one busy borrower) and scores."""
    rng, start = random.Random(6), datetime.datetime(2025, 1, 5)
    loans = [_loan(rng, c) for c in range(30)]
    updates = []
    for _ in range(150):
        loan = _loan(rng, rng.choice([1, 1, 1, rng.randrange(40)]))
        updates.append((*loan, start + datetime.timedelta(days=rng.randrange(120)), f"B{rng.randrange(4)}"))
    updates += updates[:9]
    scores = [(rng.randrange(45) if i % 3 else 1, rng.choice("ab"), rng.choice([0.1, 0.2, None, math.nan]),
               start + datetime.timedelta(days=rng.randrange(-20, 130))) for i in range(200)]
    return loans, updates, scores + scores[:5]


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def _held(loans, updates, customer, time):
    """(as_of, values) of a borrower at a time, or None."""
    past = [u for u in updates if u[0] == customer and u[9] <= time]
    if past:
        best = max(past, key=lambda u: (u[9], u[10], _key(u[1:9])))
        return (best[9], *best[1:9])
    return next(((None, *x[1:]) for x in loans if x[0] == customer), None)


def test_values_at_score_time(spark, story):
    loans, updates, scores = story
    got = history.loan_state_at_score(spark.createDataFrame(loans, LOAN_BOOK), spark.createDataFrame(updates, LOAN_UPDATES),
                                      spark.createDataFrame(scores, PD_SCORES), rows_per_range=40).collect()
    best = {}
    for customer, model, pd, time in scores:
        pd = -1 if pd is None or math.isnan(pd) else pd
        best[customer, model, time] = max(pd, best.get((customer, model, time), -1))
    want = {(*k, None if pd < 0 else pd, *(_held(loans, updates, k[0], k[2]) or [None] * 9)) for k, pd in best.items()}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_migration(spark, story):
    loans, updates, _ = story
    book, changes = spark.createDataFrame(loans, LOAN_BOOK), spark.createDataFrame(updates, LOAN_UPDATES)
    got = {(r["from_rating"], r["to_rating"]): r for r in history.rating_migration(book, changes).collect()}
    grade = dict(spark.createDataFrame([(x,) for x in (310, 560, 620, 690, 760, 810)], "x int").select("x", fico_rating(F.col("x"))).collect())
    last = max(u[9] for u in updates)
    ends = [datetime.datetime(2025, m, 1) - datetime.timedelta(seconds=1) for m in range(1, last.month + 2)]
    counts = {}
    for customer in range(40):
        held = [_held(loans, updates, customer, e) for e in ends]
        ratings = [None if h is None else grade.get(h[7], 0) for h in held]
        for pair in zip(ratings, ratings[1:]):
            if None not in pair:
                counts[pair] = counts.get(pair, 0) + 1
    assert {k: r["transitions"] for k, r in got.items() if r["transitions"]} == counts
    for rating in {a for a, _ in got}:
        own = [r for (a, _), r in got.items() if a == rating]
        assert sum(r["probability"] for r in own) == pytest.approx(1) and sum(r["probability_12m"] for r in own) == pytest.approx(1)


def _monotone(points):
    """Isotonic rates by their definition: the largest of all smallest means."""
    rates = []
    for i in range(len(points)):
        rates.append(max(min(sum(d for _, _, d in points[a:b]) / sum(n for _, n, _ in points[a:b])
                             for b in range(i + 1, len(points) + 1)) for a in range(i + 1)))
    return rates


def test_calibration_never_falls(spark):
    rng = random.Random(9)
    rows = [(i, m, "p", int(rng.random() < pd), pd) for m in ("a", "b") for i in range(300) for pd in [round(rng.random(), 2)]]
    rows += [(1, "c", "p", 0, 0.1), (2, "c", "p", 1, 0.2), (3, "c", "p", 0, 0.3)]
    got = score_reviews.monotone_calibration(spark.createDataFrame(rows, SCORED), rows_per_range=20).collect()
    assert [(r["low_pd"], r["high_pd"], r["calibrated_pd"]) for r in sorted(got) if r["model"] == "c"] == [(0.1, 0.1, 0), (0.2, 0.3, 0.5)]
    for model in ("a", "b"):
        own = [(r[4], r[3]) for r in rows if r[1] == model]
        points = [(pd, sum(p == pd for p, _ in own), sum(d for p, d in own if p == pd)) for pd in sorted({p for p, _ in own})]
        runs = sorted(r for r in got if r["model"] == model)
        assert sum(r["loans"] for r in runs) == 300
        for (pd, *_), rate in zip(points, _monotone(points)):
            assert next(r for r in runs if r["low_pd"] <= pd <= r["high_pd"])["calibrated_pd"] == pytest.approx(rate)


def test_difference_of_areas(spark):
    rng = random.Random(1)
    rows = []
    for i in range(90):
        default, book = int(rng.random() < 0.4), "xyz"[i % 3] if i else "w"
        rows += [(i, m, book, default, round(min(1.0, max(0.0, rng.gauss(0.4 + lift * default, 0.2))), 1)) for m, lift in (("a", 0.3), ("b", 0.1))]
    got = score_reviews.auc_difference(spark.createDataFrame(rows + [(99, "a", "x", 1, 0.5)], SCORED)).collect()
    assert sorted(str(r["portfolio"]) for r in got) == ["None", "w", "x", "y", "z"]
    for r in got:
        own = [(a[3], a[4], b[4]) for a, b in zip(rows[::2], rows[1::2]) if r["portfolio"] in (None, a[2])]
        bad, good = ([x[1:] for x in own if x[0] == k] for k in (1, 0))
        assert (r["defaults"], r["non_defaults"]) == (len(bad), len(good))
        if len(bad) < 2 or len(good) < 2:
            assert r["std_error"] is None and r["z"] is None
            continue

        def higher(x, y):
            return (x > y) + (x == y) / 2

        of_bad = [[statistics.fmean(higher(x[k], y[k]) for y in good) for k in (0, 1)] for x in bad]
        of_good = [[statistics.fmean(higher(x[k], y[k]) for x in bad) for k in (0, 1)] for y in good]
        error = math.sqrt(sum(statistics.variance([a - b for a, b in v]) / len(v) for v in (of_bad, of_good)))
        areas = [statistics.fmean(v[k] for v in of_bad) for k in (0, 1)]
        assert (r["auc_a"], r["auc_b"], r["std_error"]) == pytest.approx((*areas, error))
        assert r["z"] == pytest.approx((areas[0] - areas[1]) / error)


def test_histograms_of_many_groups(spark):
    long = spark.range(9000).select((F.col("id") % 3000).alias("g"), (F.col("id") / 3000).alias("value"))
    got = profiling.histograms(long, ["g"], 3).groupBy("g").agg(F.count("*").alias("bins"), F.sum("n").alias("n"))
    assert got.where("bins = 3 and n = 3").count() == 3000
