"""Score texts by how well each word can be told from the words on both sides of it.

A small network predicts every word from the three before it and the three after it. The sum of the
log-probabilities of all words, each given its surroundings, is the text's pseudo log-likelihood. Text unlike
the rest of the corpus scores low.

The network knows the most frequent words by name and all others as one rare word. Which rare word it
is then follows from how often each occurs in the whole corpus, so that every word of every script has a
probability of its own. That table grows with the corpus; it is joined, never sent around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise, text_blocks, word_hashes

#: Words seen on each side.
REACH = 3
#: The network first predicts one of so many groups of words, then one of as many words in it.
GROUPS = 32
_RARE = GROUPS * GROUPS - 1
_OUTSIDE = _RARE + 1
_WIDTH = 32
#: Words in one step of the training.
_STEP = 4096
#: Parameters are summed over all tasks in rows of so many.
_ROW = 64
_SHAPES = {"words": (_OUTSIDE + 1, _WIDTH), "places": (2 * REACH, _WIDTH), "bias": (_WIDTH,),
           "group": (_WIDTH, GROUPS), "group_bias": (GROUPS,),
           "member": (GROUPS, _WIDTH, GROUPS), "member_bias": (GROUPS, GROUPS)}
_OFFSETS = [*range(-REACH, 0), *range(1, REACH + 1)]


@dataclass(frozen=True)
class Vocabulary:
    """``counts`` (word, n) of all words of the corpus, by hash. ``frequent`` has the hashes of those known by
    name, most frequent first, and ``frequent_n`` how often each occurs."""

    counts: DataFrame
    frequent: np.ndarray
    frequent_n: np.ndarray
    rare_n: int
    rare_words: int


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pc.utf8_lower(batch.column(at)))


def count_words(docs: DataFrame) -> Vocabulary:
    """Count every word of every text (``text``; null is empty). Case makes no difference."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(_lower(batches), "text"):
            words, n = np.unique(word_hashes(data, offsets)[0], return_counts=True)
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})

    counts = materialise(docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "likelihood/words")
    top = counts.orderBy(F.desc("n"), "word").limit(_RARE).toArrow()
    n, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent_n = top.column("n").to_numpy()
    return Vocabulary(counts, top.column("word").to_numpy(), frequent_n, n - int(frequent_n.sum()), words - len(frequent_n))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as the network reads them: _row, doc_id, ``ids`` (two bytes a word) and ``rare``, the rare words of
    each text with how often it has them. Written once, as training and scoring both read it."""
    order = np.argsort(vocabulary.frequent)
    known = np.r_[vocabulary.frequent[order], np.iinfo(np.int64).max]
    symbol = np.r_[order, _RARE].astype("<u2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(_lower(batches), "text"):
            hashes, begins = word_hashes(data, offsets)
            words = hashes.view(np.int64)
            at = np.searchsorted(known[:-1], words)
            ids = np.where(known[at] == words, symbol[at], np.uint16(_RARE))
            rare = np.flatnonzero(ids == _RARE)
            text = np.searchsorted(begins, rare, "right") - 1
            by = np.lexsort((words[rare], text))
            text, word = text[by], words[rare][by]
            first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (word[1:] != word[:-1])][:len(text)])
            pairs = pa.StructArray.from_arrays(
                [pa.array(word[first]), pa.array(np.diff(np.r_[first, len(text)]))], ["word", "n"])
            ends = np.searchsorted(text[first], np.arange(rows.num_rows + 1))
            yield pa.record_batch({
                "_row": rows.column("_row"), "doc_id": rows.column("doc_id"),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)})

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    return materialise(rows.mapInArrow(
        run, "_row long, doc_id long, ids binary, rare array<struct<word: long, n: long>>"), "likelihood/texts")


def _choice(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the ``chosen`` column in each row of ``scores``, and the slopes of its negative."""
    rows = np.arange(len(chosen))
    chances = np.exp(scores - scores.max())
    total = chances @ np.ones(chances.shape[1], chances.dtype)
    if not total.all():  # scores too far apart for one scale
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        total = chances.sum(axis=1)
    found = np.log(np.maximum(chances[rows, chosen], 1e-37) / total)
    chances /= total[:, None]
    chances[rows, chosen] -= 1
    return found, chances


def predict(net: dict[str, np.ndarray], ids: np.ndarray, slopes: bool = False) -> tuple[np.ndarray, dict | None]:
    """Log-probability of each word in ``ids``, which has ``REACH`` places outside any text at both ends and between
    texts (they get 0); and how the sum of all would fall with each parameter, if asked for."""
    seen, n = net["words"][ids], len(ids) - 2 * REACH
    near = [seen[REACH + o:REACH + o + n] for o in _OFFSETS]
    inner = np.tanh(sum(x * w for x, w in zip(near, net["places"])) + net["bias"])
    wanted = ids[REACH:REACH + n]
    at = np.argsort(wanted, kind="stable")
    at = at[:np.searchsorted(wanted[at], _OUTSIDE)]  # words by group, places outside texts dropped
    if not len(at):
        return np.zeros(n, np.float32), None
    group, member = np.divmod(wanted[at].astype(np.int64), GROUPS)
    inner = inner[at]
    found, off = _choice(inner @ net["group"] + net["group_bias"], group)
    if slopes:
        out = {k: np.zeros(s, np.float32) for k, s in _SHAPES.items()}
        out["group"], out["group_bias"] = inner.T @ off, off.sum(axis=0)
        back = off @ net["group"].T
    edges = np.searchsorted(group, np.arange(GROUPS + 1))
    for g in np.flatnonzero(np.diff(edges)):
        part = slice(edges[g], edges[g + 1])
        more, off = _choice(inner[part] @ net["member"][g] + net["member_bias"][g], member[part])
        found[part] += more
        if slopes:
            out["member"][g], out["member_bias"][g] = inner[part].T @ off, off.sum(axis=0)
            back[part] += off @ net["member"][g].T
    chances = np.zeros(n, np.float32)
    chances[at] = found
    if not slopes:
        return chances, None
    pull = np.zeros((n, _WIDTH), np.float32)
    pull[at] = back * (1 - inner**2)
    out["bias"] = pull.sum(axis=0)
    spread = np.zeros_like(seen)
    for j, o in enumerate(_OFFSETS):
        out["places"][j] = (pull * near[j]).sum(axis=0)
        spread[REACH + o:REACH + o + n] += pull * net["places"][j]
    by = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(ids[by].astype(np.int64)) != 0])
    out["words"][ids[by][first]] = np.add.reduceat(spread[by], first)
    return chances, out


def _with_gaps(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts in one array with gaps around each text, and where each text begins."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // 2
    begins = np.r_[0, np.cumsum(sizes + REACH)] + REACH
    ids = np.full(begins[-1], _OUTSIDE, np.uint16)
    words = np.frombuffer(b"".join(column.to_pylist()), "<u2")
    ids[np.arange(len(words)) + np.repeat(begins[:-1] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)] = words
    return ids, begins


def _pieces(ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of ``size`` places with their surroundings, so that memory doesn't grow with a text."""
    for lo in range(REACH, len(ids) - REACH, size):
        yield lo, ids[lo - REACH:lo + size + REACH]


def _new_network(vocabulary: Vocabulary, seed: int) -> dict[str, np.ndarray]:
    """A network that predicts each word by its frequency alone."""
    rng = np.random.default_rng(seed)
    net = {k: np.zeros(s, np.float32) for k, s in _SHAPES.items()}
    net["words"] += rng.normal(0, 0.3, _SHAPES["words"])
    net["places"] += 0.5
    n = np.full(_RARE + 1, 0.5)
    n[:len(vocabulary.frequent_n)] += vocabulary.frequent_n
    n[_RARE] += vocabulary.rare_n
    n = n.reshape(GROUPS, GROUPS)
    net["group_bias"] += np.log(n.sum(axis=1) / n.sum())
    net["member_bias"] += np.log(n / n.sum(axis=1, keepdims=True))
    return net


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 4, passes: int = 1, rate: float = 0.05,
          seed: int = 3) -> dict[str, np.ndarray]:
    """Fit the network to all ``texts`` from ``encode``.

    Each round takes its share of the texts. Every task trains a copy of the network on those it holds, and
    Spark sums how far the copies moved, weighted by their words. So the driver gets one network a round,
    whatever the number of texts. ``passes`` is how often all texts are gone through.
    """
    net = _new_network(vocabulary, seed)
    size = sum(w.size for w in net.values())
    for turn in range(rounds * passes):
        sent = texts.sparkSession.sparkContext.broadcast(net)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = sent.value
            mine = {k: w.copy() for k, w in start.items()}
            squares = {k: np.full_like(w, 1e-6) for k, w in start.items()}
            words = 0
            for batch in batches:
                for _, piece in _pieces(_with_gaps(batch.column("ids"))[0], _STEP):
                    n = int((piece[REACH:-REACH] != _OUTSIDE).sum())
                    if n:
                        words += n
                        for k, slope in predict(mine, piece, slopes=True)[1].items():
                            slope /= n
                            squares[k] += slope * slope
                            mine[k] -= rate * slope / np.sqrt(squares[k])
            if words:
                moved = np.concatenate([(mine[k] - start[k]).ravel() for k in _SHAPES] + [np.ones(1, np.float32)])
                moved = np.pad(moved * np.float32(words), (0, -len(moved) % _ROW))
                yield pa.record_batch({
                    "part": pa.array(np.arange(len(moved) // _ROW)),
                    "moved": pa.ListArray.from_arrays(pa.array(np.arange(0, len(moved) + 1, _ROW), pa.int32()), pa.array(moved))})

        share = texts.where(F.pmod(F.xxhash64("_row"), F.lit(rounds)) == turn % rounds)
        sums = share.select("ids").mapInArrow(run, "part long, moved array<float>").groupBy("part").agg(
            *[F.sum(F.col("moved")[i]).alias(f"m{i}") for i in range(_ROW)]).toArrow().sort_by("part")
        if sums.num_rows:
            moved = np.stack([sums.column(f"m{i}").to_numpy() for i in range(_ROW)], axis=1).ravel()
            moved = moved[:size] / moved[size]
            ends = np.cumsum([net[k].size for k in _SHAPES])
            net = {k: (net[k] + part.reshape(s)).astype(np.float32)
                   for (k, s), part in zip(_SHAPES.items(), np.split(moved, ends[:-1]))}
        sent.unpersist()
    return net


def score(texts: DataFrame, vocabulary: Vocabulary, net: dict[str, np.ndarray], in_corpus: bool = True) -> DataFrame:
    """doc_id, n_tokens (words), log_prob (sum) and mean_log_prob of every text from ``encode``.

    A rare word is as likely as it is frequent in all other texts; one that no other text has counts half. Set
    ``in_corpus`` to false for texts that the vocabulary was not counted on. Texts without words
    have no tokens, log_prob 0 and a null mean.
    """
    sent = texts.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, begins = _with_gaps(batch.column("ids"))
            total = np.zeros(len(ids) + 1)
            for lo, piece in _pieces(ids, 8 * _STEP):
                total[lo + 1:lo + 1 + len(piece) - 2 * REACH] = predict(sent.value, piece)[0]
            np.cumsum(total, out=total)
            yield pa.record_batch({
                "_row": batch.column("_row"), "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(begins) - REACH), "known": pa.array(np.diff(total[begins]))})

    known = texts.select("_row", "doc_id", "ids").mapInArrow(run, "_row long, doc_id long, n_tokens long, known double")
    others = F.coalesce("total", F.lit(0)) - (F.col("n") if in_corpus else F.lit(0))
    chance = (others + 0.5) / (vocabulary.rare_n + 0.5 * vocabulary.rare_words + 0.5)
    rare = texts.select("_row", F.inline("rare")).join(
        vocabulary.counts.withColumnRenamed("n", "total"), "word", "left").groupBy("_row").agg(
        F.sum(F.col("n") * F.log(chance)).alias("rare"))
    log_prob = F.col("known") + F.coalesce("rare", F.lit(0.0))
    return known.join(rare, "_row", "left").select(
        "doc_id", "n_tokens", log_prob.alias("log_prob"),
        F.when(F.col("n_tokens") > 0, log_prob / F.col("n_tokens")).alias("mean_log_prob"))


def score_corpus(docs: DataFrame, rounds: int = 4, passes: int = 1) -> DataFrame:
    """Train on all ``docs`` (doc_id, text) and score each of them; see ``score``. Other columns are left out."""
    vocabulary = count_words(docs)
    texts = encode(docs, vocabulary)
    return score(texts, vocabulary, train(texts, vocabulary, rounds, passes))
