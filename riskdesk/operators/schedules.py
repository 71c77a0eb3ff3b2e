"""The best schedule of a gas storage contract on given prices.

A schedule is a choice for each month: inject, withdraw or nothing. What counts for later months is
only how often gas was injected and withdrawn so far, and whether storage is being paid for. So the best
way to each such state follows from those of the month before (dynamic programming). All contracts of a
block take each step together, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contracts that are planned together; bounds the memory of a task.
BLOCK = 1024
TERMS = ["injection_rate", "withdrawal_rate", "max_inventory", "injection_fee", "withdrawal_fee",
         "transport_fee", "monthly_storage_fee"]
#: Storage is paid from the first injection to the last withdrawal.
BEFORE, PAYING, AFTER = range(3)
#: For each phase, the ways into it: (phase before, injections, withdrawals). Gas that is injected after
#: the last withdrawal, or never withdrawn, is not charged for storage.
WAYS = {BEFORE: [(BEFORE, 0, 0)],
        PAYING: [(PAYING, 0, 0), (BEFORE, 1, 0), (PAYING, 1, 0), (PAYING, 0, 1)],
        AFTER: [(AFTER, 0, 0), (BEFORE, 1, 0), (AFTER, 1, 0), (PAYING, 0, 1)]}


def plan(prices: np.ndarray, terms: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The greatest value and a schedule that reaches it, for contracts in columns of ``prices``
    (months x contracts). The schedule has 1 for an injection, -1 for a withdrawal, else 0."""
    months, n = prices.shape
    count = np.arange(months + 1)[:, None]
    stock = count[:, None] * terms["injection_rate"] - count * terms["withdrawal_rate"]
    allowed = (stock >= 0) & (stock <= terms["max_inventory"])
    value = np.full((3, months + 1, months + 1, n), -np.inf)
    value[BEFORE, 0, 0] = 0.0
    taken = np.zeros((months, *value.shape), np.int8)
    for month, price in enumerate(prices):
        buy = -price * terms["injection_rate"] - terms["injection_fee"] - terms["transport_fee"]
        sell = price * terms["withdrawal_rate"] - terms["withdrawal_fee"] - terms["transport_fee"]
        before, value = value, np.full_like(value, -np.inf)
        for phase, ways in WAYS.items():
            for way, (source, injects, withdraws) in enumerate(ways):
                paid = terms["monthly_storage_fee"] if PAYING in (phase, source) else 0.0
                new = np.full(value.shape[1:], -np.inf)
                new[injects:, withdraws:] = before[source, :months + 1 - injects, :months + 1 - withdraws]
                new += injects * buy + withdraws * sell - paid
                better = allowed & (new > value[phase])
                value[phase][better] = new[better]
                taken[month, phase][better] = way
    ends = np.maximum(value[BEFORE], value[AFTER]).reshape(-1, n)
    best = ends.argmax(axis=0)
    injected, withdrawn = np.divmod(best, months + 1)
    every = np.arange(n)
    phase = np.where(value[AFTER, injected, withdrawn, every] > value[BEFORE, injected, withdrawn, every], AFTER, BEFORE)
    steps = np.array([(ways + [(0, 0, 0)] * 4)[:4] for ways in WAYS.values()])
    schedule = np.zeros((months, n), np.int8)
    for month in reversed(range(months)):
        phase, injects, withdraws = steps[phase, taken[month, phase, injected, withdrawn, every]].T
        schedule[month] = injects - withdraws
        injected, withdrawn = injected - injects, withdrawn - withdraws
    return ends[best, every], schedule


def best_schedules(contracts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """For each contract the greatest net value that any schedule reaches on ``forecasts`` (series_id,
    price_date, forecast), and the dates of one that does.

    Each date has an injection or a withdrawal at the full rate, or none. The inventory starts at 0 and stays
    within 0 and ``max_inventory``; gas left at the end is worth nothing. Costs are those of
    ``storage.value_contracts``. No legs are worth 0. Contracts without a forecast or with a null among their
    terms are left out.
    """
    ahead = forecasts.groupBy("series_id").agg(F.sort_array(F.collect_list(F.struct("price_date", "forecast"))).alias("ahead"))
    rows = (contracts.select("contract_id", "series_id", *[F.col(c).cast("double").alias(c) for c in TERMS]).dropna()
            .join(ahead, "series_id")
            .select("contract_id", *TERMS, F.col("ahead.price_date").alias("dates"), F.col("ahead.forecast").alias("prices")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                for _, block in batch[at:at + BLOCK].groupby(batch["prices"].str.len()):
                    value, schedule = plan(np.stack(block["prices"]).T, {c: block[c].to_numpy() for c in TERMS})
                    dates = np.stack(block["dates"])
                    yield pd.DataFrame({
                        "contract_id": block["contract_id"].to_numpy(),
                        "inject_dates": [list(d[s > 0]) for d, s in zip(dates, schedule.T)],
                        "withdraw_dates": [list(d[s < 0]) for d, s in zip(dates, schedule.T)], "net_value": value})

    return rows.mapInPandas(run, "contract_id bigint, inject_dates array<date>, withdraw_dates array<date>, net_value double")
