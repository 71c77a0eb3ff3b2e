"""Price-series analytics over the typed month-end price table.

``t`` is the number of whole calendar months since a series' first quote.
The linear trend is an ordinary least-squares fit of price on ``t``; the
seasonal shape is the mean residual from that trend per calendar month, and
the forecast adds the two for the months after the last quote.

Each series is reduced by one grouped aggregation with partial aggregation, so
a series holding a large share of all quotes is summed in every task before
the shuffle and never gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.functions import is_month_end, month_ends_between, months_since


def _month_index(date):
    return F.year(date) * 12 + F.month(date)


def price_trend(prices: DataFrame) -> DataFrame:
    """Per series: n, first and last date, slope per month, intercept at the first
    month and r2 (the squared correlation of t and price).

    The fit runs on an absolute month index; the slope does not depend on the
    origin, and the intercept is moved to the series' first month afterwards,
    so no join back to the first date is needed.
    """
    x = _month_index(F.col("price_date")).cast("double")
    y = F.col("price")
    fit = prices.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.regr_slope(y, x).alias("slope"),
        F.avg(y).alias("mean_y"),
        F.avg(x).alias("mean_x"),
        F.min(x).alias("x0"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    )
    enough = F.col("n") >= 2
    slope = F.when(enough, F.col("slope"))
    intercept = F.col("mean_y") - slope * (F.col("mean_x") - F.col("x0"))
    r2 = F.when(enough & (F.col("sxx") > 0) & (F.col("syy") > 0),
                F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return fit.select("series_id", "n", "first_date", "last_date", slope.alias("slope"),
                      F.when(slope.isNotNull(), intercept).alias("intercept"), r2.alias("r2"))


def _residuals(prices: DataFrame, trend: DataFrame) -> DataFrame:
    fitted = trend.where(F.col("slope").isNotNull()).select("series_id", "first_date", "slope",
                                                            "intercept")
    t = months_since(F.col("first_date"), F.col("price_date"))
    return (prices.join(fitted, "series_id")
            .withColumn("residual", F.col("price") - (F.col("intercept") + F.col("slope") * t)))


def price_seasonality(prices: DataFrame, trend: DataFrame | None = None) -> DataFrame:
    """Mean residual from the trend per series and calendar month, with its count."""
    trend = price_trend(prices) if trend is None else trend
    return (_residuals(prices, trend)
            .groupBy("series_id", F.month("price_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mean_residual")))


def price_forecast(prices: DataFrame, horizon: int = 12) -> DataFrame:
    """Month-end forecasts for the ``horizon`` months after each series' last
    quote: trend at that month plus the mean seasonal residual of its calendar
    month (0 for a month never quoted)."""
    trend = price_trend(prices)
    season = price_seasonality(prices, trend)
    steps = (trend.where(F.col("slope").isNotNull())
             .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("price_date", F.last_day(F.add_months(F.trunc("last_date", "month"),
                                                               F.col("horizon"))))
             .withColumn("month", F.month("price_date")))
    return _forecasts(steps, season).select(
        "series_id", F.col("horizon").cast("int").alias("horizon"), "price_date", "forecast")


def forecast_on(dates: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecasts (series_id, price_date, price) for those of ``dates`` (series_id,
    price_date) that are month-ends after the last quote of their series."""
    trend = price_trend(prices)
    later = (dates.join(trend.where(F.col("slope").isNotNull()), "series_id")
             .where((F.col("price_date") > F.col("last_date")) & is_month_end(F.col("price_date")))
             .withColumn("month", F.month("price_date")))
    return _forecasts(later, price_seasonality(prices, trend)).select(
        "series_id", "price_date", F.col("forecast").alias("price"))


def forecast_backtest(prices: DataFrame, months: int = 12) -> DataFrame:
    """How well forecasts would have met each series' last ``months`` calendar months.

    Trend and season are computed from the earlier prices alone. Each later price is
    compared with its forecast and with the price of the same month a year before (the
    latest dated, if that month has several); prices that lack either are left out. One
    row per series: n, mae, naive_mae and bias (mean of forecast less price).
    """
    last = prices.groupBy("series_id").agg(F.max("price_date").alias("last_quote"))
    dated = prices.join(last, "series_id").withColumn(
        "recent", months_since(F.col("price_date"), F.col("last_quote")) < months)
    earlier = dated.where(~F.col("recent")).select("series_id", "price_date", "price")
    trend = price_trend(earlier)
    year_before = earlier.groupBy("series_id", (_month_index(F.col("price_date")) + 12).alias("month_index")).agg(
        F.max_by("price", "price_date").alias("naive"))
    later = (dated.where("recent").select("series_id", "price_date", "price", F.month("price_date").alias("month"),
                                          _month_index(F.col("price_date")).alias("month_index"))
             .join(trend.where(F.col("slope").isNotNull()), "series_id")
             .join(year_before, ["series_id", "month_index"]))
    error = F.col("forecast") - F.col("price")
    return _forecasts(later, price_seasonality(earlier, trend)).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("price"))).alias("naive_mae"), F.avg(error).alias("bias"))


def _forecasts(dated: DataFrame, season: DataFrame) -> DataFrame:
    """Trend at ``price_date`` plus the seasonal residual of its month."""
    t = months_since(F.col("first_date"), F.col("price_date"))
    return (dated.join(season.select("series_id", "month", "mean_residual"),
                       ["series_id", "month"], "left")
            .withColumn("forecast", F.col("intercept") + F.col("slope") * t
                        + F.coalesce(F.col("mean_residual"), F.lit(0.0))))


def series_coverage(validated: DataFrame) -> DataFrame:
    """Per series: quoted, expected and missing month-ends, off-month-end dates,
    rejected rows and corrected (series, date) pairs.

    ``validated`` is the output of ``validate_price_marks``: every raw row with
    its trimmed series, parsed date and price, and a rejection reason. One scan
    feeds two aggregations, per (series, date) and then per series.
    """
    valid = F.col("reason").isNull()
    per_date = validated.groupBy(
        "series_id", F.when(valid, F.col("price_date")).alias("price_date")).agg(
        F.count_if(~valid).alias("rejected"),
        F.count_if(valid).alias("valid_rows"),
        F.min(F.when(valid, F.col("price"))).alias("low"),
        F.max(F.when(valid, F.col("price"))).alias("high"))
    dated = F.col("price_date").isNotNull() & (F.col("valid_rows") > 0)
    per_series = per_date.groupBy("series_id").agg(
        F.min(F.when(dated, F.col("price_date"))).alias("first_date"),
        F.max(F.when(dated, F.col("price_date"))).alias("last_date"),
        F.count_if(dated).alias("quoted"),
        F.count_if(dated & is_month_end(F.col("price_date"))).alias("quoted_month_ends"),
        F.count_if(dated & ~is_month_end(F.col("price_date"))).alias("off_month_end"),
        F.sum("rejected").alias("rejected"),
        F.count_if(dated & (F.col("low") != F.col("high"))).alias("corrected"))
    expected = month_ends_between(F.col("first_date"), F.col("last_date"))
    return per_series.select(
        "series_id", "first_date", "last_date", "quoted",
        expected.cast("bigint").alias("expected"),
        (expected - F.col("quoted_month_ends")).cast("bigint").alias("missing"),
        "off_month_end", F.col("rejected").cast("bigint").alias("rejected"), "corrected")


def first_rows(prices: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest prices of every series with their position.

    A ``row_number`` filter is planned as a per-task group limit before the
    shuffle, so at most ``n`` rows per series leave each task.
    """
    order = Window.partitionBy("series_id").orderBy("price_date")
    return (prices.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= n)
            .select("series_id", F.col("position").cast("int"), "price_date", "price"))
