"""Helpers shared by the text operators: tables written once, Arrow text blocks,
and word and shingle hashes computed on whole blocks of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskdesk.sources.store import new_run_dir

#: Setting that removes the shuffle files of a query when it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of text hashed at a time; small enough for the arrays to stay in cache.
_SLICE = 1 << 18
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACES = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Scratch:
    """Tables between the steps of one run, removed once nothing reads them any more."""

    def __init__(self):
        self._written: list[tuple[SparkSession, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

        What follows then reads one fixed result: it is not computed twice, and a lost
        executor costs no more than the tasks it was running. The shuffle files behind the
        result are given up as soon as it is written, so that they do not add up over many steps.
        """
        spark = df.sparkSession
        path = new_run_dir(spark, name)
        self._written.append((spark, path))
        before = spark.conf.get(_FREE_SHUFFLES, None)
        spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        finally:
            if before is None:
                spark.conf.unset(_FREE_SHUFFLES)
            else:
                spark.conf.set(_FREE_SHUFFLES, before)
        return spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the tables written so far."""
        while self._written:
            spark, folder = self._written.pop()
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as ``Scratch.write`` does, to a table that stays."""
    return Scratch().write(df, name)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], text_col: str, block_bytes: int = 1 << 20,
                block_rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into blocks of about ``block_bytes`` of text (a longer text
    is a block of its own). Yields the rows, their bytes and their offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text_col))
        lo = 0
        while lo < batch.num_rows:
            hi = int(np.searchsorted(offsets, offsets[lo] + block_bytes, "right")) - 1
            hi = min(max(hi, lo + 1), lo + block_rows, batch.num_rows)
            yield (batch.slice(lo, hi - lo), data[offsets[lo]:offsets[hi]],
                   offsets[lo:hi + 1] - offsets[lo])
            lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, x, np.uint64)])
                        for x in (_BASE, inverse))
    return _powers


def rolling_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of ``data[begin:end]`` for arrays of begins and ends."""
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return lambda begin, end: mix((total[end] - total[begin]) * inverse[begin])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block and the number of words before each text.

    A hash depends on the word's bytes alone, not on where the word stands.
    """
    gap = _IS_SPACE[data]
    first, last = np.empty(len(data), bool), np.empty(len(data), bool)
    if len(data):
        first[0] = last[-1] = True
        first[1:], last[:-1] = gap[:-1], gap[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        first[inner] = True
        last[inner - 1] = True
    starts, ends = np.flatnonzero(first & ~gap), np.flatnonzero(last & ~gap) + 1
    hashes = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        begin = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, begin + _SLICE, "right")))
        part = data[begin:ends[hi - 1]]
        power, inverse = _power_tables(max(len(part), _SLICE))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
        a, b = starts[lo:hi] - begin, ends[lo:hi] - begin
        hashes[lo:hi] = (total[b] - total[a]) * inverse[a]
        lo = hi
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray,
                   size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, with each one's text
    number in the block. A text of fewer words has one shingle: all its words."""
    words, begins = word_hashes(data, offsets)
    counts = np.diff(begins)
    text_of = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - size + 1
    runs, run_text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        whole = text_of[:n] == text_of[size - 1:]
        runs = sum(words[j:n + j] * _PLACES[j] for j in range(size))[whole]
        run_text = text_of[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        short_runs = np.array([
            (words[begins[i]:begins[i + 1]] * _PLACES[:counts[i]]).sum(dtype=np.uint64) + np.uint64(counts[i])
            for i in short], np.uint64)
        runs, run_text = np.r_[runs, short_runs], np.r_[run_text, short]
    return mix(runs), run_text


def counted_shingles(data: np.ndarray, offsets: np.ndarray,
                     size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block of at most 4,096 texts: text
    number, 52-bit hash and count, ordered by text, then hash."""
    runs, run_text = shingle_hashes(data, offsets, size)
    keys = np.sort((run_text.astype(np.uint64) << np.uint64(52)) | (runs >> np.uint64(12)))
    if not len(keys):
        return np.zeros(0, np.int64), keys, np.zeros(0, np.int64)
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    keys_at = keys[at]
    return ((keys_at >> np.uint64(52)).astype(np.int64), keys_at & np.uint64((1 << 52) - 1),
            np.diff(np.r_[at, len(keys)]))
