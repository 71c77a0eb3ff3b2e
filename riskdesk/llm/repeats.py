"""Remove long passages that occur more than once, byte for byte.

A passage counts if ``length`` of its bytes also start anywhere else. Of all suffixes of the texts only
anchors are indexed: in every window of ``length`` bytes, the place whose next few bytes have the smallest
hash. Equal windows have their anchor at the same place, so about one suffix in 190 is enough to find all.

The index is a family of sorted tables. Each batch of documents gets its own, ordered by the fingerprint of
all bytes that an anchor's windows hold; two tables of as many batches are merged, so that many batches make
only a few tables. One scan over them finds the anchors whose windows all repeat. Other anchors matter only
where a repeat begins or ends: there the windows are compared in short runs, and what is left one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import Scratch, materialise, mix, rolling_hashes, text_blocks

LENGTH = 400
#: Documents are dealt into so many batches.
BATCHES = 4
#: Bytes whose hash decides which place of a window is its anchor.
_SEED = 16
#: Windows are first compared in runs of so many that start side by side.
_RUN = 16


def _anchors(data: np.ndarray, offsets: np.ndarray, total, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor of a block of texts: its place, and the first and last window that it belongs to."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    width = length - _SEED + 1
    at = np.arange(len(data) - _SEED + 1, dtype=np.uint64)
    order = (mix(total(at.astype(np.int64), at.astype(np.int64) + _SEED)) & np.uint64(0xFFFFFFFF00000000)) | at
    # smallest value of every window, from running minima forwards and backwards in stretches of its width
    padded = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(order)] = order
    stretches = padded.reshape(-1, width)
    forwards = np.minimum.accumulate(stretches, axis=1).ravel()
    backwards = np.minimum.accumulate(stretches[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backwards[:n], forwards[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(n), "right")
    whole = np.arange(n) + length <= offsets[text]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    last = np.r_[new[1:], True] | np.r_[~whole[1:], True]
    return anchor[new & whole], np.flatnonzero(new & whole), np.flatnonzero(last & whole)


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The anchors of all texts (_doc, text): ``key`` of all bytes in its windows ``lo`` to ``hi``; and
    ``later`` and ``earlier``, keys of bytes held by all its windows that start less than half a length before the
    ``anchor``, or more."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            total = rolling_hashes(data)
            anchor, lo, hi = _anchors(data, offsets, total, length)
            doc = np.searchsorted(offsets, lo, "right") - 1
            split = np.clip(anchor - half + 1, lo, hi + 1)
            later, earlier = split <= hi, split > lo
            near = np.zeros((2, len(anchor)), np.int64)
            near[0, later] = total(anchor[later], anchor[later] + length - half + 1).view(np.int64)
            near[1, earlier] = total(anchor[earlier] - half, anchor[earlier] + _SEED).view(np.int64)
            begin = offsets[doc]
            yield pa.record_batch({
                "_doc": rows.column("_doc").take(pa.array(doc)), "key": total(lo, hi + length).view(np.int64),
                "lo": pa.array(lo - begin, pa.int32()), "hi": pa.array(hi - begin, pa.int32()),
                "anchor": pa.array(anchor - begin, pa.int32()), "later": pa.array(near[0], mask=~later),
                "earlier": pa.array(near[1], mask=~earlier)})

    return docs.select("_doc", "text").mapInArrow(
        run, "_doc long, key long, lo int, hi int, anchor int, later long, earlier long")


class SuffixIndex:
    """Sorted tables of keys with how often each occurs; ``levels`` holds (batches, table), largest first."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []
        self._files: list[Scratch] = []  # of each level

    def add(self, keys: DataFrame) -> None:
        """Index the keys of one more batch. Tables of as many batches become one."""
        size, table, files, merged = 1, _counted(keys.withColumn("n", F.lit(1).cast("long"))), Scratch(), []
        while self.levels and self.levels[-1][0] == size:
            size, table = 2 * size, _counted(self.levels.pop()[1].unionByName(table))
            merged.append(self._files.pop())
        self.levels.append((size, files.write(table.sortWithinPartitions("key"), "repeats/level")))
        self._files.append(files)
        for old in merged:
            old.clear()

    def repeated(self) -> DataFrame:
        """The keys that occur more than once in all batches."""
        every = self.levels[0][1]
        for _, table in self.levels[1:]:
            every = every.unionByName(table)
        return _counted(every).where("n > 1").select("key")

    def clear(self) -> None:
        """Remove all tables."""
        self.levels.clear()
        while self._files:
            self._files.pop().clear()


def _counted(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").agg(F.sum("n").alias("n"))


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The windows in ``spans`` (anchor, lo, hi, open) of texts (_doc, text, spans), in runs of ``_RUN`` side by side.

    Runs are counted from the anchor, so equal windows fall into the same one. ``key`` is the fingerprint
    of the bytes that all windows of a full run hold, ``windows`` has those of its windows from ``lo`` on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            total = rolling_hashes(data)
            spans = rows.column("spans")
            doc = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            anchor, lo, hi, open_ = (spans.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
            first, last = (anchor - hi) // _RUN, (anchor - lo) // _RUN
            sizes = last - first + 1
            of = np.repeat(np.arange(len(doc)), sizes)
            number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
            to = anchor[of] - number * _RUN  # the last window of a full run
            lo, hi, begin = np.maximum(to - _RUN + 1, lo[of]), np.minimum(to, hi[of]), offsets[doc[of]]
            ends = np.cumsum(hi - lo + 1)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin + hi + 1 - ends, hi - lo + 1)
            yield pa.record_batch({
                "key": total(begin + to, begin + to + length - _RUN + 1).view(np.int64),
                "_doc": rows.column("_doc").take(pa.array(doc[of])), "lo": pa.array(lo, pa.int32()), "open": pa.array(open_[of] > 0),
                "windows": pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), total(at, at + length).view(np.int64))})

    return docs.select("_doc", "text", "spans").mapInArrow(
        run, "key long, _doc long, lo int, open boolean, windows array<long>")


def _shared(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Those of ``rows`` whose ``key`` several have, if one of them is open."""
    keys = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("open").alias("any")).where("n > 1 and any")
    return rows.join(scratch.write(keys.select("key"), "repeats/shared"), "key", "left_semi")


def repeated_windows(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """Which windows of texts (_doc, text) also start elsewhere: rows of _doc, lo and hi."""
    indexed, compared = Scratch(), Scratch()
    suffixes = indexed.write(_suffixes(docs, length), "repeats/suffixes")
    index = SuffixIndex()
    for batch in range(batches):
        index.add(suffixes.where(F.pmod("_doc", F.lit(batches)) == batch).select("key"))
    # keys to join with are written first, so that joins are free to split a key that very many rows have
    repeated = indexed.write(index.repeated().withColumn("closed", F.lit(True)), "repeats/keys")
    index.clear()
    marked = compared.write(suffixes.join(repeated, "key", "left"), "repeats/marked")
    indexed.clear()
    closed = marked.where("closed")
    # one anchor stands for all with the same key
    columns = ["_doc", "lo", "hi", "anchor", "later", "earlier"]
    single = closed.groupBy("key").agg(*[F.first(c).alias(c) for c in columns]).select(*columns, F.lit(False).alias("open"))
    single = single.unionByName(marked.where("closed is null").select(*columns, F.lit(True).alias("open")))
    half = F.col("anchor") - length // 2
    spans = _shared(single.select("_doc", "anchor", "open", F.explode(F.array(
        F.struct(F.col("later").alias("key"), F.greatest("lo", half + 1).alias("lo"), F.col("hi")),
        F.struct(F.col("earlier").alias("key"), F.col("lo"), F.least("hi", half).alias("hi")))).alias("half")).select(
        "_doc", "anchor", "open", "half.*").where("key is not null"), compared)
    listed = spans.groupBy("_doc").agg(F.collect_set(F.struct("anchor", "lo", "hi", "open")).alias("spans"))
    runs = _shared(compared.write(_runs(docs.join(listed, "_doc"), length), "repeats/runs"), compared)
    windows = _shared(runs.select("_doc", "open", "lo", F.posexplode("windows").alias("place", "key")), compared)
    at = F.col("lo") + F.col("place")
    found = materialise(closed.select("_doc", "lo", "hi").unionByName(
        windows.where("open").select("_doc", at.alias("lo"), at.alias("hi"))), "repeats/windows")
    compared.clear()
    return found


def drop_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, with_text: bool = False) -> DataFrame:
    """Cut out every byte of a text that lies in ``length`` bytes which also start anywhere else.

    Texts are UTF-8 bytes, null is empty, and no passage spans two texts. Overlaps count, and all copies go,
    the first one too. Returns a row for each of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans
    (runs cut out), kept_sha256 and, if asked for, the ``kept`` bytes. Other columns are left out.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    keyed = rows.withColumn("_doc", F.xxhash64("doc_id", "text"))
    windows = repeated_windows(keyed.where(F.octet_length("text") >= length), length, batches)
    spans = windows.groupBy("_doc").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            spans = rows.column("spans")
            begin = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
            lo, hi = (spans.flatten().field(i).to_numpy() for i in range(2))
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, begin + lo, 1)
            np.add.at(edges, begin + hi + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            first = gone & ~np.r_[False, gone[:-1]]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            first[inner] = gone[inner]
            removed, runs = (np.r_[0, np.cumsum(x)] for x in (gone, first))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            out = {"doc_id": rows.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
                   "n_removed": pa.array(np.diff(removed[offsets])), "n_spans": pa.array(np.diff(runs[offsets])),
                   "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
            yield pa.record_batch(out | ({"kept": pa.array(kept, pa.binary())} if with_text else {}))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return keyed.join(spans, "_doc", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
