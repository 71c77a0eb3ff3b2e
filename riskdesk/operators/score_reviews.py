"""Reviews of scoring models: calibration that never falls, and whether two models really differ."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.operators.metrics import roc_points
from riskdesk.operators.ordered import ROWS_PER_RANGE, in_ranges

_RUNS = "model string, low_pd double, high_pd double, loans bigint, defaults bigint, sum_pd double"


def _pool(rows: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring runs of one model until the default rate rises from each to the next."""
    runs: list[list] = []
    for run in rows.sort_values("low_pd")[["low_pd", "high_pd", "loans", "defaults", "sum_pd"]].itertuples(index=False):
        run = list(run)
        # whole numbers, so that equal rates are told exactly
        while runs and runs[-1][3] * run[2] >= run[3] * runs[-1][2]:
            low, _, loans, defaults, total = runs.pop()
            run = [low, run[1], loans + run[2], defaults + run[3], total + run[4]]
        runs.append(run)
    found = pd.DataFrame(runs, columns=["low_pd", "high_pd", "loans", "defaults", "sum_pd"])
    found.insert(0, "model", rows["model"].iloc[0])
    return found


def monotone_calibration(scored: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """For each model the default rates that never fall as the pd rises and fit the defaults best.

    ``scored`` has model, pd and default (0 or 1). One row for each run of pds with the same rate.

    Neighbours that fall are pooled, first in each range of the pds, then over all that is left. Pooling in any
    order gives the same result. What a range leaves has rising rates, all different fractions, so of N loans
    at most about N to the power of 2/3 runs are left for the last task.
    """
    per_pd = scored.groupBy("model", "pd").agg(F.count("*").alias("loans"), F.sum("default").cast("bigint").alias("defaults"))
    runs = in_ranges(per_pd, [F.col("model"), F.col("pd")], rows_per_range).select(
        "model", F.col("pd").alias("low_pd"), F.col("pd").alias("high_pd"), "loans", "defaults",
        (F.col("pd") * F.col("loans")).alias("sum_pd"), "_range")
    in_range = runs.groupBy("model", "_range").applyInPandas(_pool, _RUNS)
    return in_range.groupBy("model").applyInPandas(_pool, _RUNS).select(
        "model", "low_pd", "high_pd", "loans", "defaults", (F.col("sum_pd") / F.col("loans")).alias("mean_pd"),
        (F.col("defaults") / F.col("loans")).alias("calibrated_pd"))


def auc_difference(scored: DataFrame) -> DataFrame:
    """For every two models: the areas under their ROC curves on the borrowers that both scored, and how sure
    the difference is (DeLong's test), per portfolio and, with a null portfolio, for all.

    ``scored`` has customer_id, model, portfolio, pd and default (0 or 1). A defaulter's placement is the share of
    non-defaulters with a lower pd, a non-defaulter's that of defaulters with a higher one, ties counting half.
    ``std_error`` comes from how much the difference of a borrower's placements varies in each class. It is null
    with fewer than two borrowers in a class, and ``z`` also if it is next to nothing.
    """
    a, b = scored.alias("a"), scored.alias("b")
    both = a.join(b, F.expr("a.customer_id = b.customer_id and a.model < b.model")).select(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), "a.customer_id", "a.default",
        F.explode(F.array(F.struct(F.lit(False).alias("whole"), F.col("a.portfolio")),
                          F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("portfolio")))).alias("book"),
        F.array(F.struct(F.lit(1).alias("sign"), F.col("a.pd")), F.struct(F.lit(-1).alias("sign"), F.col("b.pd"))).alias("sides"))
    both = both.select("model_a", "model_b", "book.*", "customer_id", "default", F.explode("sides").alias("side")).select(
        "*", "side.*").drop("side").withColumn("book", F.coalesce("portfolio", F.lit("")))
    groups = ["model_a", "model_b", "whole", "book", "sign"]
    points = roc_points(both, groups=groups).checkpoint()
    totals = points.groupBy(*groups).agg(F.sum("pos").alias("defaults"), F.sum("neg").alias("non_defaults"))
    lower, higher = F.col("neg_before") + F.col("neg") / 2, F.col("defaults") - F.col("pos_before") - F.col("pos") / 2
    placed = points.join(totals, groups).select(
        *groups, "pd", F.try_divide(lower, "non_defaults").alias("as_default"), F.try_divide(higher, "defaults").alias("as_other"))
    placement = F.when(F.col("default") == 1, F.col("as_default")).otherwise(F.col("as_other"))
    own = both.join(placed, [*groups, "pd"]).groupBy("model_a", "model_b", "whole", "portfolio", "customer_id", "default").agg(
        F.sum(F.when(F.col("sign") == 1, placement)).alias("a"), F.sum(F.when(F.col("sign") == -1, placement)).alias("b"))
    defaulted, d = F.col("default") == 1, F.col("a") - F.col("b")
    found = own.groupBy("model_a", "model_b", "whole", "portfolio").agg(
        F.count_if(defaulted).alias("defaults"), F.count_if(~defaulted).alias("non_defaults"),
        F.avg(F.when(defaulted, F.col("a"))).alias("auc_a"), F.avg(F.when(defaulted, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(defaulted, d)).alias("v1"), F.var_samp(F.when(~defaulted, d)).alias("v0"))
    enough = (F.col("defaults") > 1) & (F.col("non_defaults") > 1)
    error = F.when(enough, F.sqrt(F.col("v1") / F.col("defaults") + F.col("v0") / F.col("non_defaults")))
    difference = F.col("auc_a") - F.col("auc_b")
    return found.select("model_a", "model_b", "portfolio", "defaults", "non_defaults", "auc_a", "auc_b",
                        difference.alias("difference"), error.alias("std_error"),
                        F.when(error >= 1e-9, difference / error).alias("z"))
