"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cut a text into neighbouring byte ranges. Where both end a token, a group of tokens
ends; tokens whose ranges overlap are linked. How often two ids are linked in all texts tells which
id of one vocabulary stands for which of the other.

A task takes a block of texts and looks at each different word once, as neither tokenizer ever joins
two words. What the counts of all blocks say about a word is then looked up a block at a time.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, processors

from riskdesk.llm.common import materialise, text_blocks
from riskdesk.llm.tokens import split_words, token_bytes

#: Bytes of text whose words are looked at together, and characters tokenized in one call.
BLOCK_BYTES, CALL_CHARS = 1 << 24, 1 << 10
#: Different words whose tokens are held as objects at the same time.
WORDS_AT_ONCE = 1 << 13
_STATS = ["n_a", "n_b", "n_groups", "n_links"]


def default_piece_model() -> str:
    """The piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TokenPair:
    """A byte-level BPE file (A) and a piece model with byte fallback (B), and the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.a.post_processor = processors.ByteLevel(trim_offsets=False)
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = token_bytes([self.a.id_to_token(i) for i in range(self.a.get_vocab_size(False))])
        self.a_bytes += [b""] * (self.a.get_vocab_size() - len(self.a_bytes))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece model joins words, so they can't be aligned one by one")
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in y]) for y in (self.a_bytes, self.b_bytes))
        ids = [str(i) for i in range(max(len(self.a_bytes), len(pieces)))]
        #: Each id as text after a comma, a bar and a semicolon.
        self.written = np.array([mark + i for mark in ",|;" for i in ids], object)

    def align(self, texts: list[str]) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Align a space and each of ``texts``, laid end to end.

        Returns the ids and byte ends of the tokens of A and of B; the number of bytes before each
        character; and which texts have no tokens, as those of A or B don't add up to them.
        """
        encoded = [self.a.encode(" " + t, add_special_tokens=False) for t in texts]
        a = [x.ids for x in encoded]
        b = self.b.encode(texts, num_threads=1)
        full = "".join([" " + t for t in texts])
        data = full.encode()
        if self._joined(a, self.a_bytes) != data or self._joined(b, self.b_bytes) != data:
            bad = np.array([self._joined([x], self.a_bytes) != (want := (" " + t).encode())
                            or self._joined([y], self.b_bytes) != want for x, y, t in zip(a, b, texts)])
            found, before, _ = self.align([t for t, no in zip(texts, bad) if not no])
            return found, before, bad
        bytes_before = np.arange(len(full) + 1)
        if len(data) > len(full):
            points = np.frombuffer(full.encode("utf-32-le"), "<u4")
            bytes_before[1:] = np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        spans = np.fromiter(chain.from_iterable(chain.from_iterable([x.offsets for x in encoded])), np.int64).reshape(-1, 2)
        begin = np.cumsum([0, *[len(t) + 1 for t in texts]])[:-1]
        spans = spans + np.repeat(begin, [len(x) for x in a])[:, None]
        return ((a_ids, _byte_ends(spans, bytes_before, self.a_sizes[a_ids]), b_ids, np.cumsum(self.b_sizes[b_ids])),
                bytes_before, np.zeros(len(texts), bool))

    @staticmethod
    def _joined(ids: list[list[int]], token_bytes: list[bytes]) -> bytes:
        return b"".join(map(token_bytes.__getitem__, chain.from_iterable(ids)))


def _byte_ends(spans: np.ndarray, bytes_before: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end. ``spans`` count characters; a token that ends inside a character ends where
    the decoded bytes up to it do."""
    begin, end = spans.T
    inside = np.zeros(len(end), bool)
    inside[:-1] = begin[1:] < end[:-1]
    return np.where(inside, np.cumsum(sizes), bytes_before[end])


@lru_cache(maxsize=1)
def _loaded(byte_file: str, piece_file: str) -> TokenPair:
    return TokenPair(byte_file, piece_file)


def _aligned_words(words: list[str], pair: TokenPair) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For each word: the numbers of _STATS (-1 if it can't be aligned); its links, as
    A id * size of B + B id; and its groups as text, a semicolon before each."""
    stats, texts = np.full((len(words), 4), -1), [""] * len(words)
    together, alone, size = [[]], [], CALL_CHARS
    for i, w in enumerate(words):
        if not w or w[0].isspace() or w[-1].isspace() or "▁" in w:
            alone.append([i])
            continue
        size += len(w) + 1
        if size > CALL_CHARS:
            together.append([])
            size = len(w)
        together[-1].append(i)
    links = []
    for calls in (together[1:], alone):
        found, bytes_before, bad = pair.align([" ".join([words[i] for i in call]) for call in calls])
        if calls is not alone:
            alone += [[i] for call, no in zip(calls, bad) if no for i in call]
        done = [i for call, no in zip(calls, bad) if not no for i in call]
        a_ids, a_ends, b_ids, b_ends = found
        word_ends = bytes_before[np.cumsum([len(words[i]) + 1 for i in done], dtype=np.int64)]
        ends_a, ends_b = np.zeros((2, bytes_before[-1] + 1), bool)
        ends_a[a_ends] = ends_b[b_ends] = True
        common, both = np.flatnonzero(ends_a & ends_b), np.flatnonzero(ends_a | ends_b)
        ends = np.array([np.searchsorted(x, word_ends, "right") for x in (a_ends, b_ends, common, both)])
        stats[done] = np.diff(ends, axis=1, prepend=0).T
        # overlapping ranges share exactly one stretch between neighbouring ends
        linked = a_ids[np.searchsorted(a_ends, both)] * len(pair.b_bytes) + b_ids[np.searchsorted(b_ends, both)]
        links.append((np.repeat(np.array(done, np.int64), stats[done, 3]), linked))
        place = np.r_[np.searchsorted(common, a_ends) * 2, np.searchsorted(common, b_ends) * 2 + 1]
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.r_[a_ids, b_ids][order]
        mark = np.full(len(place), 2)
        mark[1:] = np.where(place[1:] == place[:-1], 0, 2 - place[1:] % 2)
        written = pair.written[mark * (len(pair.written) // 3) + ids].tolist()
        lo = 0
        for i, hi in zip(done, (ends[0] + ends[1]).tolist()):
            texts[i] = "".join(written[lo:hi])
            lo = hi
    of_word, linked = (np.concatenate(x) for x in zip(*links))
    return stats, linked[np.argsort(of_word, kind="stable")], texts


def _aligned_in_parts(words: list[str], pair: TokenPair) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``_aligned_words`` of any number of words, in memory for a few thousand."""
    parts = [_aligned_words(words[i:i + WORDS_AT_ONCE], pair) for i in range(0, max(len(words), 1), WORDS_AT_ONCE)]
    stats, links, texts = zip(*parts)
    return np.concatenate(stats), np.concatenate(links), list(chain.from_iterable(texts))


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values, kind))


def _blocks(docs: DataFrame, byte_file: str, piece_file: str, with_groups: bool) -> DataFrame:
    """Every document with its numbers and the words it holds, and one row for the words of each block
    (``pairs`` not null): the links of each word, and how often the block holds each pair of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, task = _loaded(byte_file, piece_file), TaskContext.get().partitionId()
        for block, (rows, _, _) in enumerate(text_blocks(batches, "text", BLOCK_BYTES, 1 << 20)):
            # words are numbered text by text, so that only the different ones are held
            number = defaultdict(count().__next__)
            numbered = [np.fromiter(map(number.__getitem__, split_words(t) if t else ()), np.int32)
                        for t in map(pa.StringScalar.as_py, rows.column("text"))]
            sizes = np.array([len(ws) for ws in numbered], np.int64)
            flat = np.concatenate([np.zeros(0, np.int32), *numbered])
            different = list(number)
            del numbered, number
            of_word, links, texts = _aligned_in_parts(different, pair)
            doc_of = np.repeat(np.arange(len(sizes)), sizes)
            bad = np.bincount(doc_of, of_word[flat, 0] < 0, len(sizes)) > 0
            flat, doc_of, sizes = flat[~bad[doc_of]], doc_of[~bad[doc_of]], np.where(bad, 0, sizes)
            stats = [np.bincount(doc_of, of_word[flat, k], len(sizes)).astype(np.int64) for k in range(4)]
            begin, groups, digests = np.r_[0, np.cumsum(sizes)].tolist(), [], []
            for lo, hi in zip(begin, begin[1:]):
                written = "".join([texts[i] for i in flat[lo:hi].tolist()])[1:]
                digests.append(hashlib.sha256(written.encode()).hexdigest() if written else "")
                groups.append(written if with_groups else None)
            of_word = np.maximum(of_word[:, 3], 0)
            pairs, link_pair = np.unique(links, return_inverse=True)
            times = np.bincount(link_pair, np.repeat(np.bincount(flat, minlength=len(different)), of_word), len(pairs))
            n = len(sizes)
            one = np.r_[np.zeros(n, np.int64), 1]
            yield pa.record_batch({
                "block": pa.array(np.full(n + 1, task << 32 | block)),
                "doc_id": pa.concat_arrays([rows.column("doc_id"), pa.nulls(1, pa.int64())]),
                **{c: pa.array(np.r_[x, 0]) for c, x in zip(_STATS, stats)},
                "groups_sha256": pa.array([*digests, ""]),
                "groups": pa.array([*groups, None], pa.string()),
                "words": _lists(np.r_[flat, of_word], np.r_[sizes, len(of_word)], pa.int32()),
                "links": _lists(link_pair, one * len(links), pa.int32()),
                "pairs": pa.array([None] * n + [pairs], pa.list_(pa.int64())),
                "times": pa.array([None] * n + [times.astype(np.int64)], pa.list_(pa.int64()))})

    schema = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "groups string, words array<int>, links array<int>, pairs array<long>, times array<long>")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, schema)


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str,
                     with_groups: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a space and each text by a byte-level BPE file (A) and a piece model (B).

    Returns two tables:

    * one row for each of ``docs`` (doc_id, text): its numbers of A and B tokens, groups and links;
      ``n_best`` links whose ids are linked as often as the B id is with any; ``count_sum``, how often
      the ids of its links are linked in all texts; a digest of ``groups`` and, if asked for, the groups
      themselves: ids of A and B, such as ``12,7|3;5|9,1``.
    * the pairs of linked ids (a_id, b_id), how often they are linked, and if that is ``best`` for the B id.

    Null and empty texts, and those that B can't give back byte for byte, have no tokens. Repeated
    rows count each time; other columns are left out.
    """
    blocks = materialise(_blocks(docs, byte_file, piece_file, with_groups), "alignment/blocks")
    pieces = SentencePieceProcessor(model_file=piece_file).get_piece_size()
    held = blocks.where("pairs is not null")
    links = held.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(
        F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n")).where("n > 0")
    links = links.withColumns({"a_id": F.floor(F.col("pair") / pieces).cast("int"), "b_id": (F.col("pair") % pieces).cast("int")})
    # at most one row for each id of A stands under an id of B
    most = F.max("n").over(Window.partitionBy("b_id"))
    links = materialise(links.withColumn("best", F.col("n") == most), "alignment/links")
    known = held.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair")).join(
        links, "pair").select("of_block", "place", "n", "best")

    def add(key: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        own = rows.filter(pc.is_valid(rows["pairs"]))
        place = known["place"].to_numpy()
        totals = []
        for column in ("best", "n"):
            by_pair = np.zeros(len(own["pairs"][0]), np.int64)
            by_pair[place] = known[column].cast(pa.int64()).to_numpy()
            by_link = np.r_[0, np.cumsum(by_pair[np.asarray(own["links"][0].values)])]
            ends = np.r_[0, np.cumsum(np.asarray(own["words"][0].values))]
            totals.append(np.diff(by_link[ends]))
        rows = rows.filter(pc.is_null(rows["pairs"]))
        sizes = pc.list_value_length(rows["words"]).to_numpy()
        words = pc.list_flatten(rows["words"]).to_numpy()
        ends = np.r_[0, np.cumsum(sizes)]
        added = [np.diff(np.r_[0, np.cumsum(t[words])][ends]) for t in totals]
        return pa.table({c: rows[c] for c in ["doc_id", *_STATS]} | {
            "n_best": added[0], "count_sum": added[1], "groups_sha256": rows["groups_sha256"], "groups": rows["groups"]})

    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups_sha256 string, groups string")
    found = blocks.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(add, schema)
    return found if with_groups else found.drop("groups"), links.select("a_id", "b_id", "n", "best")
