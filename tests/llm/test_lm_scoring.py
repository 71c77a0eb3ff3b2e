"""Scores against a plain version, and of texts unlike the rest, on small made-up rows."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskdesk.llm import lm_scoring as lm


def _sentences(rng, n):
    # made-up grammar: each noun has a verb and an object of its own
    nouns = [("cat", "drinks", "milk"), ("dog", "chews", "bones"), ("cow", "eats", "grass"), ("bee", "finds", "nectar")]
    return " ".join("the {} often {} fresh {} here .".format(*rng.choice(nouns)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [_sentences(rng, 20) for _ in range(300)]
    words = texts[0].split()
    rng.shuffle(words)
    return [*enumerate(texts), (1000, " ".join(words)), (1001, " ".join(chr(0x1200 + i) * 3 for i in range(160))),
            (1002, None), (1003, ""), (1004, " \n "), (1005, "The"), (None, "the cat"), (0, texts[0])]


def _plain(net, before_and_after, word):
    """Log-probability of one word, written out."""
    inner = np.tanh(sum(net["words"][w] * net["places"][j] for j, w in enumerate(before_and_after)) + net["bias"])
    group, member = divmod(word, lm.GROUPS)
    out = 0.0
    for scores, at in ((inner @ net["group"] + net["group_bias"], group),
                       (inner @ net["member"][group] + net["member_bias"][group], member)):
        out += scores[at] - math.log(np.exp(scores).sum())
    return out


def test_scores_equal_plain_version(spark, rows):
    # more words than the network knows by name; some rare ones occur twice
    many = [f"w{i}" for i in range(5000)]
    rows = rows[:40] + rows[300:] + [(2000, " ".join(many)), (2001, " ".join(many[::25] * 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("own")).repartition(3)
    vocabulary = lm.count_words(docs)
    texts = lm.encode(docs, vocabulary)
    net = lm.train(texts, vocabulary)
    got = collections.defaultdict(list)
    for r in lm.score(texts, vocabulary, net).collect():
        got[r["doc_id"]].append((r["n_tokens"], r["log_prob"], r["mean_log_prob"]))
    assert sum(map(len, got.values())) == len(rows)

    split = [(i, (t or "").lower().split()) for i, t in rows]
    counts = collections.Counter(w for _, words in split for w in words)
    by_hash = [r["n"] for r in vocabulary.counts.orderBy(F.desc("n"), "word").collect()]
    assert by_hash == sorted(counts.values(), reverse=True)
    symbol = {}  # which word has which number, from the encoded texts
    encoded = {r["doc_id"]: np.frombuffer(r["ids"], "<u2").tolist() for r in texts.collect()}
    for i, words in split:
        symbol |= zip(words, encoded[i], strict=True)
    rare = {w: n for w, n in counts.items() if symbol[w] == lm._RARE}
    assert len(symbol) - len(rare) == lm._RARE and max(rare.values()) <= min(n for w, n in counts.items() if w not in rare)
    for i, words in split:
        ids = [lm._OUTSIDE] * 3 + [symbol[w] for w in words] + [lm._OUTSIDE] * 3
        want = sum(_plain(net, ids[j:j + 3] + ids[j + 4:j + 7], ids[j + 3]) for j in range(len(words)))
        want += sum(math.log((rare[w] - words.count(w) + 0.5) / (sum(rare.values()) + 0.5 * len(rare) + 0.5))
                    for w in words if w in rare)
        for n, log_prob, mean in got[i]:
            assert n == len(words) and log_prob == pytest.approx(want, rel=1e-4, abs=1e-4)
            assert mean is None if not words else mean == pytest.approx(want / n, rel=1e-4)


def test_slopes_equal_small_steps():
    rng = np.random.default_rng(2)
    net = {k: rng.normal(0, 0.5, s) for k, s in lm._SHAPES.items()}
    ids = np.r_[[lm._OUTSIDE] * 3, rng.integers(0, lm._OUTSIDE, 40), [lm._OUTSIDE] * 3, rng.integers(0, 9, 20), [lm._OUTSIDE] * 3]
    slopes = lm.predict(net, ids, slopes=True)[1]
    places = {"words": (ids[5], 3), "places": (2, 7), "bias": (4,), "group": (3, 5), "group_bias": (int(ids[9]) // lm.GROUPS,),
              "member": (0, 3, 4), "member_bias": (0, int(ids[50]))}
    for name, at in places.items():
        sums = []
        for step in (1e-4, -1e-4):
            moved = {k: w.copy() for k, w in net.items()}
            moved[name][at] += step
            sums.append(lm.predict(moved, ids)[0].astype(float).sum())
        assert slopes[name][at] == pytest.approx((sums[1] - sums[0]) / 2e-4, rel=0.05, abs=0.05), name


def test_odd_texts_score_low(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r["mean_log_prob"] for r in lm.score_corpus(docs, passes=4).collect()}
    usual = [got[i] for i in range(300)]
    assert got[1000] < min(usual) - 1  # the same words in another order
    assert got[1001] < got[1000] - 1  # a script that no other text has
    assert np.mean(usual) > -1.5
