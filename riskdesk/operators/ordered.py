"""Exact running totals over a global order without a single-task window.

A window ordered over a whole table (``Window.orderBy(x)`` with no partition)
moves every row to one task. Ranks, cumulative counts, exact quantiles and
exact ROC curves all need such totals, so they use this two-level scheme:

1. The rows are dealt into ranges of the full order, tie-breakers included, so
   equal values can lie in several ranges. The number of ranges grows with the
   rows. Each row's range is recorded and the result is written with
   ``checkpoint()``, since Spark may choose other bounds when it deals them again.
2. A group that spans several ranges gets the totals of its earlier ranges. There
   are at most as many such (group, range) rows as twice the number of ranges.
3. Inside each range an ordinary window adds the earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.sources.store import checkpoint_root

ROWS_PER_RANGE = 500_000


def in_ranges(df: DataFrame, order: Sequence[Column], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` dealt into ranges of ``order``, with the number of each row's range in ``_range``."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    ranges = max(1, -(-df.count() // rows_per_range))
    return (df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
            .checkpoint(eager=True))


def running_totals(df: DataFrame, order: Sequence[Column], sum_cols: Sequence[str],
                   partition_cols: Sequence[str] = (),
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``<c>_before`` for each ``c`` of ``sum_cols``: the sum of ``c`` over the
    rows of the same partition that come earlier in ``order``.

    Rows that are equal in ``order`` are not ordered among themselves, so callers
    give tie-breakers or one row per value. Nulls and NaN sort as in ``orderBy``.
    """
    parts = list(partition_cols)
    ranged = in_ranges(df, [*[F.col(c) for c in parts], *order], rows_per_range)
    totals = ranged.groupBy(*parts, "_range").agg(*[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    group = Window.partitionBy(*parts)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_part_{i}") for i, c in enumerate(parts)], F.col("_range").alias("_part_range"),
        F.min("_range").over(group).alias("_first_range"),
        *[F.sum(f"_total_{c}").over(earlier).alias(f"_offset_{c}") for c in sum_cols],
    ).where("_part_range > _first_range")
    cond = ranged["_range"] == offsets["_part_range"]
    for i, c in enumerate(parts):
        cond = cond & ranged[c].eqNullSafe(offsets[f"_part_{i}"])
    inside = (Window.partitionBy(*parts, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0)
    return ranged.join(offsets, cond, "left").select(
        *df.columns,
        *[(F.coalesce(f"_offset_{c}", zero) + F.coalesce(F.sum(c).over(inside), zero)).alias(f"{c}_before")
          for c in sum_cols])


def last_known(df: DataFrame, order: Sequence[Column], value_col: str, partition_cols: Sequence[str],
               rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` with each null of ``value_col`` filled by the latest value before it in ``order``,
    within its partition. A partition of any size is split over several ranges, as above."""
    parts = list(partition_cols)
    ranged = in_ranges(df, [*[F.col(c) for c in parts], *order], rows_per_range)
    place = F.struct(*order)
    latest = ranged.groupBy(*parts, "_range").agg(
        F.max_by(value_col, F.when(F.col(value_col).isNotNull(), place)).alias("_latest"))
    group = Window.partitionBy(*parts)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(
        *[F.col(c).alias(f"_part_{i}") for i, c in enumerate(parts)], F.col("_range").alias("_part_range"),
        F.min("_range").over(group).alias("_first_range"),
        F.last("_latest", ignorenulls=True).over(earlier).alias("_carried")).where("_part_range > _first_range")
    cond = ranged["_range"] == carried["_part_range"]
    for i, c in enumerate(parts):
        cond = cond & ranged[c].eqNullSafe(carried[f"_part_{i}"])
    inside = Window.partitionBy(*parts, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.coalesce(F.last(value_col, ignorenulls=True).over(inside), F.col("_carried"))
    return ranged.join(carried, cond, "left").select(
        *[c for c in df.columns if c != value_col], filled.alias(value_col))
