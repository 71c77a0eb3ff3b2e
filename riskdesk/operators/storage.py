"""Valuation of a book of gas storage contracts.

Inputs are three DataFrames: ``contracts`` (one row per contract with its
series, rates, capacity and fees), ``legs`` (the injection and withdrawal
schedule) and ``prices`` (the typed month-end price table, one row per series
and date). A leg moves the contract's full injection or withdrawal rate and is
priced at its series' quote on exactly the leg date; there is no fallback to a
nearby date, so an unpriced leg is reported rather than silently valued.

Every operator is one lazy plan. Legs and contracts meet on ``contract_id``;
prices meet the legs on ``(series_id, leg_date)``. The price table is small
next to the legs, and adaptive execution turns that join into a broadcast once
it has measured the table, keeping the legs partitioned by ``contract_id`` for
the per-contract aggregation that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.functions import is_month_end, month_ends_between
from riskdesk.operators import series
from riskdesk.operators.ordered import running_totals

INJECT, WITHDRAW = "inject", "withdraw"

VALUATION_COLUMNS = [
    "contract_id", "n_inject", "n_withdraw", "unpriced_legs", "purchase_cost",
    "sale_revenue", "gross_margin", "storage_months", "storage_cost", "handling_cost",
    "net_value",
]
FORECAST_VALUATION_COLUMNS = [*VALUATION_COLUMNS[:3], "forecast_legs", *VALUATION_COLUMNS[3:]]


def distinct_legs(legs: DataFrame) -> DataFrame:
    """Legs with exactly repeated rows removed.

    Rows that share (contract_id, leg_no) are copies of one leg, so removing
    whole-row duplicates leaves one row per leg; it plans as a hash aggregate
    on the four leg columns, combined in each task before the shuffle.
    """
    return legs.select("contract_id", "leg_no", "side", "leg_date").distinct()


def _price_lookup(prices: DataFrame) -> DataFrame:
    return prices.select("series_id", F.col("price_date").alias("leg_date"), "price")


def priced_legs(legs: DataFrame, contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Every distinct leg of a known contract with its series and the price on
    exactly ``leg_date`` (null when there is none, or when the date is null)."""
    known = distinct_legs(legs).join(contracts.select("contract_id", "series_id"), "contract_id")
    return (known.join(_price_lookup(prices), ["series_id", "leg_date"], "left")
            .select("contract_id", "leg_no", "side", "leg_date", "series_id", "price"))


def _money(col):
    return col.cast("double")


def leg_table(legs: DataFrame, contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Every distinct leg with the terms of its contract and its price, for use by several reports.

    ``known`` is null for a leg without a contract. ``price_mark`` says where the price comes from:
    ``quoted``, or ``unpriced`` without one.
    """
    terms = contracts.select(
        "contract_id", "series_id", "injection_rate", "withdrawal_rate", "injection_fee",
        "withdrawal_fee", "transport_fee", "monthly_storage_fee", F.lit(True).alias("known"))
    return (distinct_legs(legs).join(terms, "contract_id", "left")
            .join(_price_lookup(prices), ["series_id", "leg_date"], "left")
            .withColumn("price_mark", F.when(F.col("price").isNull(), "unpriced").otherwise("quoted")))


def value_contracts_detail(legs: DataFrame, contracts: DataFrame, prices: DataFrame,
                           on_missing: str = "null") -> DataFrame:
    """``value_legs`` for legs that are not priced yet."""
    return value_legs(leg_table(legs, contracts, prices), on_missing)


def value_legs(priced: DataFrame, on_missing: str = "null") -> DataFrame:
    """Valuation of every contract that has a leg in a ``leg_table``, with its ``series_id``
    and ``forecast_legs``, the number of legs at forecast prices.

    ``on_missing='null'`` nulls the money amounts of a contract with an unpriced
    leg; ``on_missing='raise'`` fails the job instead, for books that must be
    fully priced.
    """
    if on_missing not in ("null", "raise"):
        raise ValueError("on_missing must be 'null' or 'raise'")
    rows = priced.where(F.col("known"))
    inject = F.col("side") == INJECT
    withdraw = F.col("side") == WITHDRAW
    per_contract = rows.groupBy("contract_id").agg(
        F.any_value("series_id").alias("series_id"),
        F.any_value("injection_fee").alias("injection_fee"),
        F.any_value("withdrawal_fee").alias("withdrawal_fee"),
        F.any_value("transport_fee").alias("transport_fee"),
        F.any_value("monthly_storage_fee").alias("monthly_storage_fee"),
        F.count(F.lit(1)).alias("n_legs"),
        F.count_if(inject).alias("n_inject"),
        F.count_if(withdraw).alias("n_withdraw"),
        F.count_if(F.col("price").isNull()).alias("unpriced_legs"),
        F.count_if(F.col("price_mark") == "forecast").cast("int").alias("forecast_legs"),
        F.sum(F.when(inject, F.col("price") * F.col("injection_rate"))).alias("purchase"),
        F.sum(F.when(withdraw, F.col("price") * F.col("withdrawal_rate"))).alias("sale"),
        F.min(F.when(inject, F.col("leg_date"))).alias("first_inject"),
        F.max(F.when(withdraw, F.col("leg_date"))).alias("last_withdraw"),
    )
    priced = F.col("unpriced_legs") == 0
    if on_missing == "raise":
        priced = F.when(priced, F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("contract "), F.col("contract_id").cast("string"),
            F.lit(" has a leg without a price"))))
    purchase = F.when(priced, F.coalesce("purchase", F.lit(0.0)))
    sale = F.when(priced, F.coalesce("sale", F.lit(0.0)))
    months = F.coalesce(month_ends_between(F.col("first_inject"), F.col("last_withdraw")), F.lit(0))
    storage_cost = _money(months * F.col("monthly_storage_fee"))
    handling = _money(F.col("transport_fee") * F.col("n_legs")
                      + F.col("injection_fee") * F.col("n_inject")
                      + F.col("withdrawal_fee") * F.col("n_withdraw"))
    return (per_contract
            .withColumns({"purchase_cost": purchase, "sale_revenue": sale,
                          "storage_months": months.cast("int")})
            .withColumn("gross_margin", F.col("sale_revenue") - F.col("purchase_cost"))
            .withColumns({"storage_cost": storage_cost, "handling_cost": handling})
            .withColumn("net_value", F.col("gross_margin") - F.col("storage_cost")
                        - F.col("handling_cost"))
            .select("series_id", "forecast_legs", *[F.col(c).cast("int") if c in ("n_inject", "n_withdraw",
                                                                  "unpriced_legs") else F.col(c)
                                   for c in VALUATION_COLUMNS]))


def value_contracts(legs: DataFrame, contracts: DataFrame, prices: DataFrame,
                    on_missing: str = "null") -> DataFrame:
    """Net value of each contract: sale revenue less purchase cost, storage
    (month-ends from the first injection to the last withdrawal, inclusive,
    times the monthly fee) and per-leg handling fees, undiscounted.

    Money amounts are null when a leg has no price; a null fee nulls the costs
    that use it and the net value. ``on_missing='raise'`` fails on an unpriced
    leg instead.
    """
    return value_contracts_detail(legs, contracts, prices, on_missing).select(*VALUATION_COLUMNS)


def with_forecasts(priced: DataFrame, prices: DataFrame) -> DataFrame:
    """A ``leg_table`` in which legs at month-ends after the last quote of their series have the forecast
    price, marked ``forecast``, so that values resting on forecasts can be told apart."""
    dates = priced.where(F.col("price").isNull()).select("series_id", F.col("leg_date").alias("price_date")).distinct()
    forecasts = series.forecast_on(dates, prices).select(
        "series_id", F.col("price_date").alias("leg_date"), F.col("price").alias("forecast"))
    found = priced.join(forecasts, ["series_id", "leg_date"], "left")
    mark = F.when(F.col("price").isNull() & F.col("forecast").isNotNull(), "forecast").otherwise(F.col("price_mark"))
    return found.withColumns({"price_mark": mark, "price": F.coalesce("price", "forecast")}).drop("forecast")


def value_on_forecasts(legs: DataFrame, contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """``value_contracts`` with forecast prices beyond the last quote; see ``with_forecasts``."""
    priced = with_forecasts(leg_table(legs, contracts, prices), prices)
    return value_legs(priced).select(*FORECAST_VALUATION_COLUMNS)


def value_by_series(valuation_detail: DataFrame) -> DataFrame:
    """Totals of contract values per price series (a null series is a group)."""
    return valuation_detail.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("net_value").alias("valued"),
        F.count_if(F.col("unpriced_legs") > 0).alias("unpriced_contracts"),
        F.sum("gross_margin").alias("total_gross_margin"),
        F.sum("storage_cost").alias("total_storage_cost"),
        F.sum("handling_cost").alias("total_handling_cost"),
        F.sum("net_value").alias("total_net_value"),
    )


def leg_cash_flows(legs: DataFrame, contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Cash of each leg: gas bought (negative) or sold (positive) at the leg's
    price, and the transport plus injection or withdrawal fee of that leg."""
    terms = contracts.select("contract_id", "injection_rate", "withdrawal_rate",
                             "injection_fee", "withdrawal_fee", "transport_fee")
    inject = F.col("side") == INJECT
    withdraw = F.col("side") == WITHDRAW
    volume = F.when(inject, F.col("injection_rate")).when(withdraw, F.col("withdrawal_rate"))
    sign = F.when(inject, -1.0).when(withdraw, 1.0)
    side_fee = F.when(inject, F.col("injection_fee")).when(withdraw, F.col("withdrawal_fee"))
    return (priced_legs(legs, contracts, prices).join(terms, "contract_id")
            .withColumn("volume", volume.cast("bigint"))
            .withColumn("gas_cash", sign * F.col("price") * F.col("volume"))
            .withColumn("leg_fee", _money(F.col("transport_fee") + side_fee))
            .withColumn("net_cash", F.col("gas_cash") - F.col("leg_fee"))
            .select("contract_id", "leg_no", "side", "leg_date", "price", "volume",
                    "gas_cash", "leg_fee", "net_cash"))


def inventory_check(legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Running inventory after each dated leg of a known contract, in
    (leg_date, leg_no) order, flagged when above capacity or below zero.

    The running sum uses exact running totals partitioned by contract,
    so even a contract holding a large share of all legs is split across date
    ranges instead of landing in one window task.
    """
    terms = contracts.select("contract_id", "injection_rate", "withdrawal_rate", "max_inventory")
    moved = (F.when(F.col("side") == INJECT, F.col("injection_rate"))
             .when(F.col("side") == WITHDRAW, -F.col("withdrawal_rate")).otherwise(0))
    dated = (distinct_legs(legs).where(F.col("leg_date").isNotNull()).join(terms, "contract_id")
             .withColumn("moved", moved.cast("bigint")))
    running = running_totals(dated, [F.col("leg_date"), F.col("leg_no")], ["moved"],
                             partition_cols=["contract_id"])
    return (running.withColumn("inventory_after",
                               (F.col("moved_before") + F.col("moved")).cast("bigint"))
            .select("contract_id", "leg_no", "side", "leg_date", "inventory_after",
                    (F.col("inventory_after") > F.col("max_inventory")).alias("over_capacity"),
                    (F.col("inventory_after") < 0).alias("below_zero")))


def legs_without_price(legs: DataFrame, contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """``unpriced_legs`` for legs that are not priced yet."""
    return unpriced_legs(leg_table(legs, contracts, prices), prices)


def unpriced_legs(priced: DataFrame, prices: DataFrame) -> DataFrame:
    """Every leg of a ``leg_table`` that cannot be priced, with the first reason that applies:
    no_contract, no_series, no_date, not_month_end, outside_series, missing_quote."""
    span = prices.groupBy("series_id").agg(F.min("price_date").alias("first_date"),
                                           F.max("price_date").alias("last_date"))
    rows = priced.where(F.col("price").isNull()).join(span, "series_id", "left")
    d = F.col("leg_date")
    reason = (F.when(F.col("known").isNull(), "no_contract")
              .when(F.col("series_id").isNull() | F.col("first_date").isNull(), "no_series")
              .when(d.isNull(), "no_date")
              .when(~is_month_end(d), "not_month_end")
              .when((d < F.col("first_date")) | (d > F.col("last_date")), "outside_series")
              .otherwise("missing_quote"))
    return rows.select("contract_id", "leg_no", "side", "leg_date", "series_id",
                       reason.alias("reason"))


def match_lots(legs: DataFrame, contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """The gas of every withdrawal and the injections it came from, oldest first, with the margin.

    Laid end to end, a contract's injections and what its withdrawals took of them cover the same
    stretch. Each piece between two neighbouring ends lies in one injection and one withdrawal, so the
    matches follow from the order of the ends, without comparing pairs of legs. Gas never taken has no
    withdrawal. What a withdrawal finds missing has no injection, and later ones don't make up for it.

    A contract's legs are put in order in one task; a schedule has a handful of them.
    """
    dated = leg_table(legs, contracts, prices).where(
        F.col("known") & F.col("leg_date").isNotNull())
    order = Window.partitionBy("contract_id").orderBy("leg_date", "leg_no")
    inject, withdraw = F.col("side") == INJECT, F.col("side") == WITHDRAW
    into = F.when(inject, F.col("injection_rate")).otherwise(0)
    out = F.when(withdraw, F.col("withdrawal_rate")).otherwise(0)
    rows = dated.select("contract_id", "leg_no", "leg_date", "price", inject.alias("inject"),
                        F.sum(into).over(order).alias("injected"), F.sum(out).over(order).alias("asked"))
    # all gas missing so far: how far the running inventory ever fell below zero
    missing = F.greatest(F.lit(0), F.max(F.col("asked") - F.col("injected")).over(order))
    rows = rows.withColumn("missing", missing).withColumns({
        "short": F.col("missing") - F.lag("missing", 1, 0).over(order),
        "end": F.when(F.col("inject"), F.col("injected")).otherwise(F.col("asked") - F.col("missing"))})
    leg = F.struct("leg_no", "price")
    ends = rows.groupBy("contract_id", "end").agg(
        F.min(F.when(F.col("inject"), F.struct("leg_date", leg.alias("leg")))).alias("i"),
        F.min(F.when(~F.col("inject"), F.struct("leg_date", leg.alias("leg")))).alias("w"))
    by_end = Window.partitionBy("contract_id").orderBy("end")
    later = by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    matched = ends.select(
        "contract_id", (F.col("end") - F.lag("end", 1, 0).over(by_end)).alias("volume"),
        F.first("i.leg", ignorenulls=True).over(later).alias("i"), F.first("w.leg", ignorenulls=True).over(later).alias("w"))
    none = F.lit(None).cast(matched.schema["i"].dataType)
    lots = matched.unionByName(rows.select("contract_id", F.col("short").alias("volume"), none.alias("i"), leg.alias("w")))
    return lots.where("volume > 0").select(
        "contract_id", F.col("i.leg_no").alias("inject_leg_no"), F.col("w.leg_no").alias("withdraw_leg_no"),
        F.col("volume").cast("bigint").alias("volume"), F.col("i.price").alias("inject_price"),
        F.col("w.price").alias("withdraw_price"), (F.col("volume") * (F.col("w.price") - F.col("i.price"))).alias("margin"))
