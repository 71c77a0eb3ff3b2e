"""Quality rules for documents, and for the hosts that publish them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise, mix, text_blocks, word_hashes

MIN_WORDS = 50
#: Most symbols a word, share of repeated lines, and share of words in repeated runs of three.
MAX_SYMBOLS = 0.1
MAX_DUPLICATE_LINES = 0.5
MAX_REPEATED_WORDS = 0.5
#: Failure rate above which all documents of a host go.
MAX_HOST_RATE = 0.8

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LATER_BYTE = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run of three words found twice or more in it."""
    counts = np.diff(begins)
    text_of = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - 2)
    at = np.flatnonzero(text_of[:n] == text_of[2:])
    runs = mix(words[at] * np.uint64(3) + mix(words[at + 1] * np.uint64(5) + mix(words[at + 2])))
    keys = (text_of[at].astype(np.uint64) << np.uint64(52)) | (runs >> np.uint64(12))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
    marked = np.zeros(len(words), bool)
    for j in range(3):
        marked[twice + j] = True
    return np.bincount(text_of[marked], minlength=len(counts))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts the rules need, for each document (doc_id, source, text); null is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            words, begins = word_hashes(data, offsets)
            lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
                     for a, b in zip(offsets, offsets[1:])]
            n_lines = np.array([len(x) for x in lines], np.int64)
            counts = (np.diff(begins), _per_text(~_SPACE[data] & ~_LATER_BYTE[data], offsets),
                      _per_text(_SYMBOL[data], offsets), n_lines - np.array([len(set(x)) for x in lines], np.int64),
                      _repeated_words(words, begins), n_lines)
            kept = {c: rows.column(c) for c in ("doc_id", "source")}
            yield pa.record_batch(kept | {c: pa.array(x.astype(np.int64)) for c, x in zip(_COUNTS, counts)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def host_rates(checked: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk towards the rate of all hosts.

    ``checked`` has source and failed. The hosts' true rates are taken to follow a beta
    distribution, whose mean and spread are estimated from the hosts themselves (the
    spread of the observed rates less what chance alone adds). A host with few documents
    therefore keeps close to the mean, one with many to its own rate.
    """
    hosts = checked.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("k"))
    rate = F.col("k") / F.col("n")
    mean = checked.agg(F.avg(F.col("failed").cast("int"))).first()[0] or 0.0
    noise = mean * (1 - mean)
    spread = hosts.agg(F.avg((rate - mean) ** 2 - noise / F.col("n"))).first()[0] or 0.0
    strength = min(max(noise / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.select("source", "n", ((F.col("k") + mean * strength) / (F.col("n") + strength)).alias("rate"))


def judge_quality(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Which documents (doc_id, source, text) to keep, with the counts behind it.

    A document fails if it has fewer than ``MIN_WORDS`` words, or too many symbols,
    repeated lines or repeated words. A host fails if its shrunk rate of failed documents
    exceeds ``max_host_rate``; all its documents then go. ``base_failed`` is true for too
    few words or too many repeated ones. Null texts are empty and fail; null is a host
    like any other. Repeated rows are judged alike.
    """
    counts = materialise(text_counts(docs), "quality/counts")
    words = F.col("n_words")
    base = (words < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_WORDS * words)
    failed = base | (F.col("n_symbols") > MAX_SYMBOLS * words) | (
        F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    checked = counts.withColumns({"base_failed": base, "failed": failed})
    hosts = materialise(host_rates(checked), "quality/hosts")
    return checked.alias("d").join(hosts.alias("h"), F.expr("d.source <=> h.source"), "left").select(
        "doc_id", *_COUNTS[:5], "base_failed", (~F.col("failed") & (F.col("rate") <= max_host_rate)).alias("kept"),
        F.col("rate").alias("host_rate"))
