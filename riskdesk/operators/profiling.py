"""Profiles of a table: column profile, summary statistics, counts, histograms,
joint distributions and correlations.

Every operator is a grouped or global aggregation that Spark runs as partial
aggregates in each task followed by a small final merge. Histograms first
compute their edges in an aggregate with one row per histogram and attach them
by a broadcast join on the histogram's keys (or as scalar subqueries when
there is a single histogram), so no bin boundary passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.operators.ordered import running_totals


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type, non-null count (NaN counts as a
    value) and the table's row count. A single aggregation pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}")
                      for i, f in enumerate(df.schema.fields)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)])
    return (counts.select(F.explode(entries).alias("e"), F.col("_rows").alias("rows"))
            .select("e.column_name", "e.data_type", "e.non_null", "rows"))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the non-null values of ``columns``."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"`{c}`").cast("double").alias("value"))
                        for c in columns])
    return (df.select(F.explode(entries).alias("e")).select("e.*")
            .where(F.col("value").isNotNull()))


_QUARTILES = (0.25, 0.5, 0.75)


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`").cast("double")
        aggs += [F.count(col).alias(f"n{i}"), F.avg(col).alias(f"mean{i}"),
                 F.stddev_samp(col).alias(f"sd{i}"), F.min(col).alias(f"min{i}"),
                 F.max(col).alias(f"max{i}")]
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                                 F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                                 F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                        for i, c in enumerate(columns)])
    return one.select(F.explode(entries).alias("e")).select("e.*")


def exact_quartiles(df: DataFrame, columns: Sequence[str],
                    probabilities: Sequence[float] = _QUARTILES) -> DataFrame:
    """Exact, linearly interpolated quantiles per column: with sorted values
    v0..v(n-1), the p-quantile lies at position p*(n-1) between neighbours.

    Values are counted per distinct value, ranked with exact running counts
    (no single-task window) and only the rows holding the needed positions are
    kept, so memory never depends on the number of distinct values.
    """
    values = (_long_values(df, columns).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = running_totals(values, [F.col("value")], ["cnt"], partition_cols=["column_name"])
    sizes = values.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    with_n = ranked.join(sizes, "column_name")
    aggs, holds = [], []
    for j, p in enumerate(probabilities):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            inside = (F.col("cnt_before") <= k) & (k < F.col("cnt_before") + F.col("cnt"))
            holds.append(inside)
            aggs.append(F.max(F.when(inside, F.col("value"))).alias(f"{side}{j}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"frac{j}"))
    any_hold = holds[0]
    for h in holds[1:]:
        any_hold = any_hold | h
    picked = with_n.where(any_hold).groupBy("column_name").agg(*aggs)
    return picked.select("column_name", *[
        (F.col(f"lo{j}") + F.col(f"frac{j}") * (F.col(f"hi{j}") - F.col(f"lo{j}"))).alias(f"q{j}")
        for j in range(len(probabilities))])


def summary_stats(df: DataFrame, columns: Sequence[str], exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per column,
    nulls ignored. ``exact=False`` uses ``percentile_approx`` (rank error at most
    ``1/accuracy`` of the count) for books too large for exact ranks."""
    moments = _moments(df, columns)
    names = ["q25", "q50", "q75"]
    if exact:
        quarts = exact_quartiles(df, columns).toDF("column_name", *names)
    else:
        # percentile_approx(q) gives rank ceil(q * n), so ask for the middle of the wanted rank.
        sizes = {r["column_name"]: r["n"] for r in moments.select("column_name", "n").collect() if r["n"]}
        shares = {c: [(round(p * (n - 1)) + 0.5) / n for p in _QUARTILES] for c, n in sizes.items()}
        own = [F.when(F.col("column_name") == c, F.percentile_approx("value", s, accuracy)) for c, s in shares.items()]
        quarts = (_long_values(df, columns).groupBy("column_name")
                  .agg(F.coalesce(*own, F.lit(None).cast("array<double>")).alias("q"))
                  .select("column_name", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]))
    return (moments.join(quarts, "column_name", "left")
            .select("column_name", "n", "mean", "stddev", "min", "q25", "q50", "q75", "max"))


def value_counts(df: DataFrame, col: str, name: str = "n",
                 largest_first: bool = False) -> DataFrame:
    """Rows per non-null value of ``col``; ``largest_first`` sorts by count,
    descending, ties by value (a range-partitioned sort of the counts)."""
    counts = df.where(F.col(f"`{col}`").isNotNull()).groupBy(f"`{col}`").agg(
        F.count(F.lit(1)).alias(name))
    if largest_first:
        counts = counts.orderBy(F.col(name).desc(), F.col(f"`{col}`").asc())
    return counts


def label_cohort(df: DataFrame, value: int, label: str = "default") -> DataFrame:
    """Borrowers with the given label: 1 for defaulters, 0 for the others."""
    return df.where(F.col(f"`{label}`") == value)


def score_cohort(df: DataFrame, cutoff: int = 600, above: bool = True,
                 score: str = "fico_score") -> DataFrame:
    """Borrowers with a score at or above ``cutoff`` (or below it); null scores are
    in neither cohort."""
    s = F.col(score)
    return df.where(s >= cutoff if above else s < cutoff)


def label_crosstab(df: DataFrame, key: str, label: str = "default") -> DataFrame:
    """Non-defaulters and defaulters per value of ``key`` (labels 0 and 1 only)."""
    lab = F.col(f"`{label}`")
    return (df.where(F.col(key).isNotNull() & lab.isin(0, 1)).groupBy(key)
            .agg(F.count_if(lab == 0).alias("non_defaults"), F.count_if(lab == 1).alias("defaults")))


def _edges(lo: Column, hi: Column, bins: int):
    same = lo == hi
    lo2 = F.when(same, lo - 0.5).otherwise(lo)
    hi2 = F.when(same, hi + 0.5).otherwise(hi)
    return lo2, (hi2 - lo2) / bins


def bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin of ``x``; the maximum falls in the last bin."""
    return F.least(F.floor((x - lo) / width).cast("int"), F.lit(bins - 1))


def histograms(long: DataFrame, keys: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms of ``value`` per group of ``keys``, each group with
    its own edges (min to max, widened by 0.5 when constant), empty bins kept.

    ``long`` has the ``keys`` columns and a non-null ``value`` column. The edge
    table has one row per group. Whether it is sent to every task is left to adaptive
    execution, which knows its size.
    """
    keys = list(keys)
    stats = long.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    lo, width = _edges(F.col("lo"), F.col("hi"), bins)
    edges = stats.select(*keys, lo.alias("lo"), width.alias("w"))
    counted = (long.join(edges, keys)
               .withColumn("bin", bin_index(F.col("value"), F.col("lo"), F.col("w"), bins))
               .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = edges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (grid.join(counted, [*keys, "bin"], "left")
            .select(*keys, F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the non-null values of ``col``."""
    long = df.select(F.lit(0).alias("_g"), F.col(col).cast("double").alias("value")) \
        .where(F.col("value").isNotNull())
    return histograms(long, ["_g"], bins).drop("_g")


def joint_distribution(df: DataFrame, x: str, y: str, bins: int = 30) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid of ``x`` against ``y`` plus both
    marginals (a null bin marks the margin), over rows where both are non-null.

    The axis edges are scalar subqueries over one aggregation, computed once;
    the grid and both margins come from one ``cube`` aggregation.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    stats = both.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                     F.min("y").alias("ylo"), F.max("y").alias("yhi"))
    xlo, xw = _edges(F.col("xlo"), F.col("xhi"), bins)
    ylo, yw = _edges(F.col("ylo"), F.col("yhi"), bins)
    edges = stats.select(xlo.alias("xl"), xw.alias("xw"), ylo.alias("yl"), yw.alias("yw"))
    binned = both.select(
        bin_index(F.col("x"), edges.select("xl").scalar(), edges.select("xw").scalar(),
                  bins).alias("xb"),
        bin_index(F.col("y"), edges.select("yl").scalar(), edges.select("yw").scalar(),
                  bins).alias("yb"))
    cube = binned.cube("xb", "yb").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
    return cube.where(F.col("g") != 3).select(F.col("xb").alias(f"{x}_bin"),
                                              F.col("yb").alias(f"{y}_bin"), "n")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over the rows where
    both are non-null; null with fewer than two such rows or a constant column.

    Each row emits one (pair, a, b) entry per unordered pair, and one grouped
    aggregation of co-moments (``regr_sxy`` and friends skip entries where
    either value is null) reduces them map-side to one row per pair per task.
    The symmetric matrix is then spread into one row per ordered pair.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 F.col(f"`{cols[i]}`").cast("double").alias("a"),
                 F.col(f"`{cols[j]}`").cast("double").alias("b"))
        for i, j in pairs])
    long = df.select(F.explode(entries).alias("e")).select("e.*")
    moments = long.groupBy("i", "j").agg(
        F.regr_count("a", "b").alias("c"), F.regr_sxy("a", "b").alias("sxy"),
        F.regr_sxx("a", "b").alias("sxx"), F.regr_syy("a", "b").alias("syy"))
    ok = (F.col("c") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    names = F.array(*[F.lit(c) for c in cols])
    both = F.array(F.struct(F.col("i").alias("x"), F.col("j").alias("y")),
                   F.struct(F.col("j").alias("x"), F.col("i").alias("y")))
    spread = moments.select(corr.alias("corr"), F.explode(
        F.when(F.col("i") == F.col("j"), F.slice(both, 1, 1)).otherwise(both)).alias("p"))
    return spread.select(names[F.col("p.x")].alias("col_a"), names[F.col("p.y")].alias("col_b"),
                         "corr")


def edge_rows(df: DataFrame, key: str, n: int = 5, last: bool = False) -> DataFrame:
    """The ``n`` rows with the smallest (or largest) ``key`` with their position in
    ascending key order. A top-k (``TakeOrderedAndProject``) followed by a
    window over at most ``n`` rows."""
    picked = df.orderBy(F.col(key).desc() if last else F.col(key).asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col(key).asc()))
    return picked.select(pos.cast("int").alias("position"), *df.columns)
