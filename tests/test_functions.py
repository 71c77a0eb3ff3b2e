import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskdesk.functions import (
    classify,
    fico_rating,
    holdout_is_test,
    month_ends_between,
    parse_quote_date,
    parse_quote_price,
    round_half_even,
    safe_ratio,
)
from riskdesk.operators import profiling


def _col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_rating_bands(spark):
    scores = [299, 300, 599, 600, 649, 650, 799, 800, 850, 851, None]
    got = [r[0] for r in _col(spark, scores, "int").select(fico_rating(F.col("x"))).collect()]
    assert got == [0, 6, 6, 5, 5, 4, 2, 1, 1, 0, 0]


def test_rating_of_fractional_and_nan_scores(spark):
    got = [r[0] for r in _col(spark, [700.0, 700.5, float("nan"), None], "double")
           .select(fico_rating(F.col("x"))).collect()]
    assert got == [3, 0, 0, 0]


def test_threshold_is_strict_and_nan_is_negative(spark):
    df = _col(spark, [0.6, 0.604, 0.604, float("nan"), None], "double")
    got = [r[0] for r in df.select(classify(F.col("x"), 0.6)).collect()]
    assert got == [0, 1, 1, 0, 0]
    rounded = [r[0] for r in df.select(classify(round_half_even(F.col("x"), 2), 0.6)).collect()]
    assert rounded[2] == 0


def test_half_even_rounding(spark):
    got = [r[0] for r in _col(spark, [0.125, 0.545, 0.575, 0.256], "double")
           .select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.55, 0.57, 0.26]


def test_month_ends_between(spark):
    d = datetime.date
    df = spark.createDataFrame([(d(2021, 6, 30), d(2022, 2, 28)), (d(2021, 6, 30), d(2022, 2, 27)),
                                (d(2022, 2, 28), d(2021, 6, 30)), (d(2021, 6, 15), d(2021, 6, 30))],
                               "a date, b date")
    got = [r[0] for r in df.select(month_ends_between(F.col("a"), F.col("b"))).collect()]
    assert got == [9, 8, 0, 1]


@settings(max_examples=60, deadline=None)
@given(st.dates(datetime.date(2000, 1, 1), datetime.date(2030, 12, 31)),
       st.dates(datetime.date(2000, 1, 1), datetime.date(2030, 12, 31)))
def test_month_ends_between_counts_calendar(spark, a, b):
    import calendar
    expected = 0
    y, m = a.year, a.month
    while (y, m) <= (b.year, b.month):
        end = datetime.date(y, m, calendar.monthrange(y, m)[1])
        if a <= end <= b:
            expected += 1
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    got = spark.createDataFrame([(a, b)], "a date, b date").select(
        month_ends_between(F.col("a"), F.col("b"))).first()[0]
    assert got == expected


def test_quote_parsing(spark):
    df = spark.createDataFrame(
        [("6/30/21", "1.01E+01"), ("06/30/21", "10.123"), ("2021-06-30", "N/A"), ("6/31/21", "-"),
         ("13/31/21", "1,05E+01"), ("", "#VALUE!"), ("n/a", "nan"), (None, "0"), ("2/29/24", "-1.0"),
         ("2/29/23", None), ("6/30/2021", "1e999")], "d string, p string")
    got = df.select(parse_quote_date(F.col("d")), parse_quote_price(F.col("p"))).collect()
    dates = [r[0] for r in got]
    prices = [r[1] for r in got]
    assert dates == [datetime.date(2021, 6, 30), datetime.date(2021, 6, 30), None, None, None, None,
                     None, None, datetime.date(2024, 2, 29), None, None]
    assert prices == [10.1, 10.123] + [None] * 9


def test_safe_ratio(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None), (None, 5.0), (10.0, 4.0)], "a double, b double")
    got = [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [None, None, None, 2.5]


def test_holdout_depends_only_on_key(spark):
    df = spark.range(1000, 3000).withColumnRenamed("id", "k")
    a = df.select("k", holdout_is_test(F.col("k"), 123, 0.3).alias("t"))
    b = df.repartition(7).where(F.col("k") % 2 == 0).select(
        "k", holdout_is_test(F.col("k"), 123, 0.3).alias("t"))
    joined = a.join(b, "k").where(a.t != b.t)
    assert joined.count() == 0
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.25 < share < 0.35


def test_summary_quartiles_interpolate(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 10.0, None], "double")
    row = profiling.summary_stats(df, ["x"]).first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)
    assert row["n"] == 4 and row["min"] == 1.0 and row["max"] == 10.0


def test_histogram_puts_max_in_last_bin(spark):
    got = profiling.histogram(_col(spark, [0.0, 5.0, 10.0], "double"), "x", 2).orderBy("bin").collect()
    assert [r["n"] for r in got] == [1, 2]
    const = profiling.histogram(_col(spark, [3.0, 3.0], "double"), "x", 30).collect()
    assert len(const) == 30 and sum(r["n"] for r in const) == 2
    assert profiling.histogram(_col(spark, [None], "double"), "x", 30).count() == 0


def test_constant_column_correlates_as_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in
           profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None
    assert got[("b", "b")] == pytest.approx(1.0)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60), st.integers(1, 40))
def test_histogram_counts_every_value(spark, values, bins):
    got = profiling.histogram(_col(spark, values, "double"), "x", bins).collect()
    assert len(got) == bins
    assert sum(r["n"] for r in got) == len(values)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=80))
def test_exact_quartiles_match_numpy(spark, values):
    import numpy as np
    row = profiling.summary_stats(_col(spark, values, "int"), ["x"]).first()
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert math.isclose(row[name], float(np.quantile(values, p)), abs_tol=1e-9)


@pytest.mark.parametrize("rows_per_range", [10**6, 30, 1])
def test_running_totals_match_brute_force(spark, rows_per_range):
    from riskdesk.operators.ordered import running_totals
    import random
    rng = random.Random(7)
    # made-up rows: two groups, many repeated values, one value holding a third of the rows
    rows = [(g, float(rng.choice([0.5] * 20 + list(range(40)))), rng.randint(0, 3))
            for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = running_totals(df.groupBy("g", "v").agg(F.sum("w").alias("w")), [F.col("v")], ["w"],
                         partition_cols=["g"], rows_per_range=rows_per_range).collect()
    for r in got:
        want = sum(w for g, v, w in rows if g == r["g"] and v < r["v"])
        assert r["w_before"] == want


@pytest.mark.parametrize("rows_per_range", [2000, 2])
def test_running_totals_place_nan_alike_in_few_and_many_ranges(spark, rows_per_range):
    from riskdesk.operators.ordered import running_totals
    df = spark.range(0, 3000).select(
        F.when(F.col("id") == 0, F.lit(float("nan"))).otherwise(F.col("id") * 7 % 3000).alias("v"),
        F.lit(1).alias("one"))
    got = running_totals(df, [F.col("v").desc()], ["one"], rows_per_range=rows_per_range).collect()
    assert len(got) == 3000
    assert all(r["one_before"] == (0 if r["v"] != r["v"] else 3000 - int(r["v"])) for r in got)


def test_a_value_of_a_third_of_the_rows_is_split(spark):
    from riskdesk.operators.ordered import in_ranges
    df = spark.range(0, 3000).select("id", F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id")).alias("v"))
    ranges = in_ranges(df, [F.col("v"), F.col("id")], rows_per_range=150).where("v = 5").groupBy("_range").count()
    assert ranges.count() >= 6 and ranges.agg(F.max("count")).first()[0] < 400


def test_cohort_filters_split_the_labelled_rows(spark):
    # made-up borrowers, one with a null score and one with a null label
    df = spark.createDataFrame([(1, 650, 0), (2, 590, 1), (3, None, 1), (4, 600, None)],
                               "customer_id long, fico_score int, default int")
    assert profiling.label_cohort(df, 1).count() == 2
    assert profiling.label_cohort(df, 0).count() == 1
    assert profiling.score_cohort(df, 600, above=True).count() == 2
    assert profiling.score_cohort(df, 600, above=False).count() == 1


def test_rating_with_custom_bands(spark):
    bands = ((700, 850, 1), (300, 699, 2))
    got = [r[0] for r in _col(spark, [650, 720, 900], "int")
           .select(fico_rating(F.col("x"), bands, fallback=9)).collect()]
    assert got == [2, 1, 9]


def test_unpriced_leg_can_fail_the_valuation(spark):
    from riskdesk.operators import storage
    prices = spark.createDataFrame([("NG", datetime.date(2021, 6, 30), 10.0)],
                                   "series_id string, price_date date, price double")
    contracts = spark.createDataFrame(
        [(1, "NG", 10, 10, 100, 1.0, 1.0, 1.0, 1.0)],
        "contract_id bigint, series_id string, injection_rate bigint, withdrawal_rate bigint, "
        "max_inventory bigint, injection_fee double, withdrawal_fee double, transport_fee double, "
        "monthly_storage_fee double")
    # made-up schedule: the withdrawal falls mid-month, so it has no quote
    legs = spark.createDataFrame([(1, 1, "inject", datetime.date(2021, 6, 30)),
                                  (1, 2, "withdraw", datetime.date(2021, 7, 15))],
                                 "contract_id bigint, leg_no int, side string, leg_date date")
    row = storage.value_contracts(legs, contracts, prices).first()
    assert row["unpriced_legs"] == 1 and row["net_value"] is None
    with pytest.raises(Exception, match="without a price"):
        storage.value_contracts(legs, contracts, prices, on_missing="raise").collect()


def test_running_totals_keep_null_partitions(spark):
    from riskdesk.operators.ordered import running_totals
    df = spark.createDataFrame([(None, 1.0, 2), (None, 2.0, 3), ("a", 1.0, 5)],
                               "g string, v double, w int")
    got = {(r["g"], r["v"]): r["w_before"] for r in
           running_totals(df, [F.col("v")], ["w"], partition_cols=["g"]).collect()}
    assert got == {(None, 1.0): 0, (None, 2.0): 2, ("a", 1.0): 0}


def test_value_counts_largest_first(spark):
    df = _col(spark, [1, 2, 2, 3, 3, 3, None], "int")
    got = [(r["x"], r["n"]) for r in profiling.value_counts(df, "x", largest_first=True).collect()]
    assert got == [(3, 3), (2, 2), (1, 1)]


@pytest.mark.parametrize("n", [1, 5, 42, 75, 99])
def test_approximate_quartiles_of_few_values(spark, n):
    df = spark.range(0, n).select(F.col("id").cast("double").alias("x"))
    row = profiling.summary_stats(df, ["x"], exact=False).first()
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert abs(row[name] - p * (n - 1)) <= 0.5
