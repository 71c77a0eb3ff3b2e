"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into groups, and each pair of groups is a tile. A
tile multiplies the vectors as 8-bit integers. The rounding error of each vector is
known, so every product gives a range in which the true distance lies. Only pairs
that can be among the nearest are computed again from the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise

TILE_CANDIDATES = 8192
TILE_QUERIES = 4096


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(
        table.num_rows, -1).astype(np.float64)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit integers, the scale of each and the length of what rounding took."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    small = np.rint(x / scale).astype(np.int8)
    return small, scale, np.linalg.norm(x - small * scale, axis=1)


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """The ``k`` nearest of ``vectors`` to each query, its own id left out, as (distance, id)."""
    a, scale_a, error_a = _rounded(queries)
    b, scale_b, error_b = _rounded(vectors)
    # Products of 8-bit integers are whole numbers, which 32-bit floats add up exactly for up to 1,040 dimensions.
    b_float, b_square = b.astype(np.float32).T, ((b * scale_b) ** 2).sum(axis=1)
    for lo in range(0, len(a), 256):
        part = slice(lo, lo + 256)
        product = (a[part].astype(np.float32) @ b_float) * scale_a[part] * scale_b.T
        square = ((a[part] * scale_a[part]) ** 2).sum(axis=1)[:, None] + b_square - 2 * product
        rough = np.sqrt(np.maximum(square, 0))
        error = error_a[part][:, None] + error_b + 1e-6 * (1 + rough)
        error[query_ids[part][:, None] == ids] = np.inf
        most = rough + error
        limit = np.partition(most, k - 1, axis=1)[:, k - 1] if k < len(ids) else np.full(len(most), np.inf)
        for i, row in enumerate(rough - error):
            left = np.flatnonzero((row <= limit[i]) & np.isfinite(row))
            exact = np.sqrt(((vectors[left] - queries[lo + i]) ** 2).sum(axis=1))
            yield int(query_ids[lo + i]), heapq.nsmallest(k, zip(exact.tolist(), ids[left].tolist()))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", tile_candidates: int = TILE_CANDIDATES,
                       tile_queries: int = TILE_QUERIES) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``is_query`` holds, by Euclidean distance.

    Returns query_id, rank (from 1), the neighbour's id and score (the distance in double
    precision). Ties go to the smaller id. The result is exact. Vectors that are null,
    zero or hold a null or a non-finite number take no part, nor are vectors of different
    lengths compared. Rows that repeat an id are no neighbours of each other, and a row that
    repeats both id and vector counts once. A query with
    fewer than ``k`` candidates returns all of them; an empty table gives an empty one.

    Each tile holds a bounded number of vectors whatever the size of the table, and each
    row lies in a group by the hash of its id, so equal vectors spread over all tiles.
    """
    v = F.col(vector_col)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = vectors.select(v).schema[0].dataType.simpleString()
    rows = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), v.cast(kind if kind == "array<float>" else "array<double>").alias("vector"),
        F.size(v).alias("dims"), "_query").where(
        F.col("id").isNotNull() & v.isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    rows = materialise(rows.groupBy("id", "vector", "dims").agg(F.max("_query").alias("_query")), "nearest/vectors")
    sizes = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("_query").cast("int")), F.lit(0))).first()
    across, down = (-(-n // size) or 1 for n, size in zip(sizes, (tile_candidates, tile_queries)))

    def dealt(n):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select(
        F.col("id").alias("candidate"), F.col("vector").alias("point"), F.col("dims").alias("length"),
        dealt(across).alias("tile_column"), every(down).alias("tile_row"))
    queries = rows.where("_query").select(
        "id", "vector", "dims", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(down)).cast("int").alias("row"),
        every(across).alias("column"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = [(q, i, d) for q, near in nearest_in_tile(
                left.column("id").to_numpy(), _matrix(left, "vector"), right.column("candidate").to_numpy(),
                _matrix(right, "point"), k)
                for d, i in near]
        q, i, d = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "id": pa.array(i, pa.int64()),
                         "score": pa.array(d, pa.float64())})

    def merge(near: pa.Table) -> pa.Table:
        best = heapq.nsmallest(k, set(zip(near.column("score").to_pylist(), near.column("id").to_pylist())))
        return pa.table({"query_id": near.column("query_id").slice(0, len(best)),
                         "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         id_col: pa.array([i for _, i in best], pa.int64()),
                         "score": pa.array([d for d, _ in best], pa.float64())})

    tiles = queries.groupBy("dims", "row", "column").cogroup(
        candidates.groupBy("length", "tile_row", "tile_column")).applyInArrow(
        tile, "query_id long, id long, score double")
    return tiles.groupBy("query_id").applyInArrow(merge, f"query_id long, rank int, `{id_col}` long, score double")
