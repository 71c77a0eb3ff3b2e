"""Pack tokenized documents into sequences of a fixed length.

Documents of equal length are interchangeable, so the packing is planned on the
number of pieces of each length, a table of at most ``capacity`` rows whatever the
size of the corpus. First the Martello-Toth reduction fixes sets of pieces that
dominate all other ways to fill a sequence, then best fit packs the rest. The plan
is a list of patterns with their numbers of sequences; Spark then gives every
piece its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise
from riskdesk.llm.tokens import loaded_encoder

CAPACITY = 1024
END_OF_TEXT = 2
#: Pieces of one length that are numbered together.
_ROWS_PER_GROUP = 100_000


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                     with_ids: bool = False) -> DataFrame:
    """Token ids of every document, an end token after each, cut into pieces.

    Only documents of more than ``capacity`` tokens are cut; their first piece takes
    what is left over, so all others are full. Null texts are empty: one end token.
    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = loaded_encoder(tokenizer_file)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = (tokens.encode(text.as_py()) if text.is_valid else b"") + end
                n = len(ids) // 4
                cuts = [0, *range(n - (n - 1) // capacity * capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            out = {"doc_id": pa.array(columns[0], pa.int64()), "piece": pa.array(columns[1], pa.int32()),
                   "start": pa.array(columns[2], pa.int64()), "length": pa.array(columns[3], pa.int64()),
                   "ids_crc32": pa.array(columns[4], pa.int64())}
            if with_ids:
                flat = np.frombuffer(b"".join(columns[5]), "<u4").astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(columns[3])].astype(np.int32)), pa.array(flat))
            yield pa.record_batch(out)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths of the pieces in a sequence, largest first) and how many
    sequences use each, for ``counts`` pieces of each length."""
    left = {x: n for x, n in counts.items() if n}
    plan = _fix_dominating_sets(left, capacity)
    return plan + _best_fit(left, capacity)


def _fix_dominating_sets(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Martello-Toth reduction. Takes pieces out of ``left`` for which some sequence
    is at least as good as any other that holds the piece:

    * alone, if the smallest other piece doesn't fit beside it;
    * with the largest piece that fits, if the two fill the sequence, or if no two
      smaller pieces that fit instead are longer together, and no three fit.
    """
    fixed = []
    for big in sorted(left, reverse=True):
        while left.get(big):
            own = left[big]
            others = sorted(x for x, n in left.items() if x != big or own > 1)
            room = capacity - big
            mate = max((x for x in others if x <= room), default=None)
            if mate is None:
                fixed.append(((big,), own))
                del left[big]
                break
            smallest = [x for x in others for _ in range(min(3, left[x] - (x == big)))][:3]
            if mate < room and not (len(smallest) < 3 or sum(smallest) > room):
                break
            if mate < room and _longest_pair(others, left, big, room) > mate:
                break
            times = own // 2 if mate == big else min(own, left[mate])
            fixed.append(((big, mate), times))
            for x in (big, mate):
                left[x] -= times
                if not left[x]:
                    del left[x]
    return fixed


def _longest_pair(lengths: list[int], left: dict[int, int], big: int, room: int) -> int:
    """The most that two pieces take together within ``room``; 0 if no two fit."""
    best, lo, hi = 0, 0, len(lengths) - 1
    while lo <= hi:
        pair = lengths[lo] + lengths[hi]
        if lo == hi and left[lengths[lo]] - (lengths[lo] == big) < 2:
            break
        if pair <= room:
            best, lo = max(best, pair), lo + 1
        else:
            hi -= 1
    return best


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest pieces first: each goes where it leaves the least room.
    Sequences with the same content are handled as one pattern and a number."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            room = min((r for r in open_ if r >= length), default=capacity)
            pattern, sequences = open_[room].pop() if open_.get(room) else ((), todo)
            if not open_.get(room):
                open_.pop(room, None)
            fit = room // length
            full = min(sequences, todo // fit)
            if full:
                open_[room - fit * length].append((pattern + (length,) * fit, full))
                todo -= full * fit
            rest = sequences - full
            if rest and todo and todo < fit:
                open_[room - todo * length].append((pattern + (length,) * todo, 1))
                todo, rest = 0, rest - 1
            if rest and pattern:
                open_[room].append((pattern, rest))
    return [x for several in open_.values() for x in several]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Where the pieces of each length go. For each run of pieces in their numbering:
    its first number, the first sequence, pieces of this length a sequence, and the offset."""
    runs, used, sequence = defaultdict(list), defaultdict(int), 0
    for pattern, times in plan:
        offset = 0
        for length in dict.fromkeys(pattern):
            each = pattern.count(length)
            runs[length].append((used[length], sequence, each, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return {k: tuple(np.array(x, np.int64) for x in zip(*v)) for k, v in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, more).

    Every piece gets a place of its own; repeated rows count as separate pieces. An
    empty table gives an empty one. ``pieces`` is read twice, so pass a stored table.

    Pieces are numbered within their length to find their place in the plan. A length
    that many pieces share is split by a hash of the document into groups, whose
    number grows with the rows, and each group starts where the one before it ends.
    """
    total = pieces.count()
    groups = max(1, -(-total // _ROWS_PER_GROUP) * 4)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = materialise(pieces.groupBy("length", "_group").agg(F.count("*").alias("_n")), "packing/sizes")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_packing(counts, capacity)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("_number", F.row_number().over(inside).cast("long") - 1)
                .join(starts, ["length", "_group"]).withColumn("_number", F.col("_number") + F.col("_before")))
    columns = [c for c in pieces.columns if c != "_group"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, length = (batch.column(c).to_numpy() for c in ("_number", "length"))
            sequence, offset = np.zeros_like(number), np.zeros_like(number)
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                first, first_sequence, each, begin = places.value[size]
                at = np.searchsorted(first, number[own], "right") - 1
                nth = number[own] - first[at]
                sequence[own] = first_sequence[at] + nth // each[at]
                offset[own] = begin[at] + nth % each[at] * size
            kept = {c: batch.column(c) for c in columns}
            yield pa.record_batch(kept | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*columns, "_number").mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and ids, from placed pieces with ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents (doc_id, text) into as few sequences as best fit finds.

    One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Null and empty texts are documents of one end token.
    """
    return pack_pieces(materialise(tokenized_pieces(docs, tokenizer_file, capacity), "packing/pieces"), capacity)
