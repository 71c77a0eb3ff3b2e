"""Aligned tokens against a plain version, on made-up texts with odd characters and spaces."""

import collections
import hashlib
import random
import tracemalloc

import numpy as np
import pytest

from riskdesk.llm import alignment
from riskdesk.llm.alignment import TokenPair, align_tokenizers, default_piece_model
from riskdesk.llm.tokens import default_tokenizer

BITS = ["the", "é", "🙂", "🙂🙂", "漢字", " ", "  ", "\n", "\t", "a", "I'm", "<|endoftext|>", "<s>", "naïve", "123", "...",
        " ", "\r\n", "x", "ﬁ", "\x00", "\x85", "é", " \n "]


def _plain(pair, text):
    """Numbers of tokens, the groups and all links; None if the text has no tokens."""
    if not text:
        return None
    sides, full = [], (" " + text).encode()
    ids_of = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    for ids, token_bytes in zip(ids_of, (pair.a_bytes, pair.b_bytes)):
        if b"".join(token_bytes[i] for i in ids) != full:
            return None
        ends = [sum(len(token_bytes[i]) for i in ids[:k + 1]) for k in range(len(ids))]
        sides.append(list(zip(ids, [0, *ends], ends)))
    groups, lo = [], 0
    for hi in sorted({e for *_, e in sides[0]} & {e for *_, e in sides[1]}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in sides))
        lo = hi
    links = [(i, j) for i, s, e in sides[0] for j, t, f in sides[1] if max(s, t) < min(e, f)]
    return len(sides[0]), len(sides[1]), ";".join(groups), links


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", " a", "a ", "a▁b", "\n"] + [
        "".join(rng.choice(BITS) + rng.choice(["", " "]) for _ in range(rng.randint(1, 30))) for _ in range(200)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(3, "a", "own"), (None, "the a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    aligned, links = align_tokenizers(docs, default_tokenizer(), default_piece_model(), with_groups=True)
    pair = TokenPair(default_tokenizer(), default_piece_model())
    plain = [_plain(pair, t) for _, t, _ in rows]
    times = collections.Counter(x for p in plain if p for x in p[3])
    most = {j: max(n for (_, k), n in times.items() if k == j) for _, j in times}
    want = collections.Counter()
    for (doc_id, *_), p in zip(rows, plain):
        if p is None:
            want[doc_id, 0, 0, 0, 0, 0, 0, "", ""] += 1
        else:
            n_a, n_b, groups, linked = p
            want[doc_id, n_a, n_b, groups.count(";") + 1, len(linked), sum(times[x] == most[x[1]] for x in linked),
                 sum(times[x] for x in linked), hashlib.sha256(groups.encode()).hexdigest(), groups] += 1
    assert collections.Counter(tuple(r) for r in aligned.collect()) == want
    assert {(r["a_id"], r["b_id"]): (r["n"], r["best"]) for r in links.collect()} == {
        x: (n, n == most[x[1]]) for x, n in times.items()}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_tokens(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    aligned, links = align_tokenizers(docs, default_tokenizer(), default_piece_model())
    assert [r["n_links"] for r in aligned.collect()] == [0] * len(rows) and links.count() == 0


def test_memory_for_tokens_is_bounded():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(12)) for _ in range(40_000)]
    pair = TokenPair(default_tokenizer(), default_piece_model())
    whole = alignment._aligned_words(words[:9_000], pair)
    tracemalloc.start()
    stats, links, texts = alignment._aligned_in_parts(words, pair)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000 * len(words)
    assert np.array_equal(stats[:9_000], whole[0]) and texts[:9_000] == whole[2]
    assert np.array_equal(links[:len(whole[1])], whole[1])
