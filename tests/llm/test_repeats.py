"""Repeated passages against a plain search, on made-up texts with shared, altered and repeated parts."""

import collections
import hashlib
import pathlib
import random

import pytest

from riskdesk.llm.repeats import SuffixIndex, drop_repeats


def _plain(texts, length):
    """For each text: its bytes, those removed, the runs removed and what is left."""
    data = [(t or "").encode() for t in texts]
    times = collections.Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if times[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        yield len(b), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest(), kept


@pytest.mark.parametrize("length", [40, 400])
def test_equals_a_plain_search(spark, length):
    rng, size = random.Random(5), length // 40

    def text(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8))) for _ in range(n))

    base = text(60 * size)
    texts = [None, "", "x", "a" * (3 * length), "a" * (length - 1), "ab" * length]
    texts += [text(rng.randint(1, 80 * size)) for _ in range(60)]
    for _ in range(40):  # parts of one text among others
        i = rng.randrange(len(base) - 2 * length)
        texts.append(text(rng.randint(0, 20 * size)) + base[i:i + rng.randint(length // 2, 2 * length)] + text(rng.randint(0, 20 * size)))
    for _ in range(30):  # copies with one word changed
        words = base.split(" ")
        words[rng.randrange(len(words))] = "Z"
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, texts[10], texts[10], base])) + [(12, texts[12]), (None, texts[13])]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, spans string").repartition(5)
    got = collections.Counter((r[0], *r[1:5], bytes(r[5])) for r in drop_repeats(docs, length, with_text=True).collect())
    assert got == collections.Counter((i, *p) for (i, _), p in zip(rows, _plain([t for _, t in rows], length)))


def test_tables_between_steps_are_removed(spark):
    root = pathlib.Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    docs = spark.createDataFrame([(i, f"{i} " + "made up " * 60) for i in range(9)], "doc_id long, text string")
    result = drop_repeats(docs)
    left = {path.parent.parent.name for path in set(root.rglob("*.parquet")) - before}
    assert left == {"windows"}
    assert [r["n_spans"] for r in result.collect()] == [r["n_spans"] for r in result.collect()] == [1] * 9


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "short")], "doc_id long, text string")
    assert [r["n_removed"] for r in drop_repeats(docs).collect()] == [0, 0]
    assert drop_repeats(docs.where("false")).count() == 0


def test_index_keeps_few_tables(spark):
    index = SuffixIndex()
    for batch in range(7):
        index.add(spark.createDataFrame([(batch,), (batch + 1,)], "key long"))
    assert [size for size, _ in index.levels] == [4, 2, 1]
    assert sorted(r["key"] for r in index.repeated().collect()) == [1, 2, 3, 4, 5, 6]
