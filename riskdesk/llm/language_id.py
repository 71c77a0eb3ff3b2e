"""The languages of a text, as a mixture.

Each language is a distribution of letter sequences, counted from labelled texts.
A text is taken to draw each of its sequences from one of several languages;
expectation-maximisation estimates in which proportions. A language only stays in
the mixture if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import text_blocks

UNKNOWN = "und"
#: Letter sequences are hashed to this many features. The model has one number for each and language.
FEATURES = 1 << 15
STEPS = 12

#: What isn't a letter in ASCII becomes a space; bytes of other characters stay.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """``chances[f, i]``: chance of feature f in language i."""

    languages: tuple[str, ...]
    chances: np.ndarray


def _features(data: np.ndarray) -> np.ndarray:
    """Hashed runs of four bytes, for each position of a text; runs of spaces count once.

    Two spaces stand before the text and one after it, so that a single letter is a run."""
    codes = _LETTER[data]
    codes = codes[~((codes == 32) & (np.r_[np.uint32(32), codes[:-1]] == 32))]
    codes = np.r_[np.uint32(32), np.uint32(32), codes, np.uint32(32)]
    if len(codes) < 4:
        return np.zeros(0, np.int64)
    runs = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return ((runs * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pc.utf8_lower(batch.column(at)))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count letter sequences in all labelled texts (text, lang); null in either takes no part.

    The driver gets ``FEATURES`` numbers for each language, so labels should be
    languages: a few hundred at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_blocks(_lower(batches), "text"):
            for lang, a, b in zip(rows.column("lang").to_pylist(), offsets, offsets[1:]):
                own = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                own += np.bincount(_features(data[a:b]), minlength=FEATURES)
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "feature": pa.array(some),
                                   "n": pa.array(own[some])})

    labelled = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    sums = labelled.dropna().mapInArrow(run, "lang string, feature long, n long").groupBy("lang", "feature").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(sums.column("lang")).to_pylist())
    counts = np.full((FEATURES, len(languages)), 0.1)
    column = pc.index_in(sums.column("lang").combine_chunks(), pa.array(languages, pa.string()))
    counts[sums.column("feature").to_numpy(), np.asarray(column)] += sums.column("n").to_numpy()
    return LanguageModel(tuple(languages), counts / counts.sum(axis=0))


def _proportions(chances: np.ndarray, n: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: the share of each language and the log likelihood."""
    share = np.full(chances.shape[1], 1.0 / chances.shape[1])
    total = n.sum()
    for _ in range(steps):
        share = share * ((n / (chances @ share)) @ chances) / total
    return share, float(n @ np.log(chances @ share))


def mixture(model: LanguageModel, features: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The set of languages with the best penalised likelihood, largest share first.

    Starts from the likeliest single language and adds the one with the next largest
    share in the mixture of all, as long as that gains more than the penalty: the
    logarithm of the text's length for each language, as in the Bayesian criterion,
    and one hundredth a sequence, so that a few foreign words don't count.
    """
    counts = np.bincount(features, minlength=FEATURES)
    found = np.flatnonzero(counts)
    n, chances = counts[found].astype(float), model.chances[found]
    alone = n @ np.log(chances)
    chosen, share, best = [int(alone.argmax())], np.ones(1), float(alone.max())
    if len(alone) > 1:
        penalty = np.log(len(features)) + 0.01 * len(features)
        order = [int(i) for i in _proportions(chances, n, 4)[0].argsort()[::-1] if i != chosen[0]]
        for extra in order:
            more, likelihood = _proportions(chances[:, [*chosen, extra]], n)
            if likelihood - best <= penalty:
                break
            chosen, share, best = [*chosen, extra], more, likelihood
    ranked = share.argsort()[::-1]
    return [chosen[i] for i in ranked], share[ranked]


def language_of(text: Column, model: LanguageModel) -> Column:
    """A column with lang_pred (largest share), score (that share) and langs (the whole set).

    Texts that are null or have no letter are ``und`` with score 0 and no languages, as
    are all texts if the model has no language.
    """
    @F.arrow_udf("lang_pred string, score double, langs array<string>")
    def judge(texts: pa.Array) -> pa.Array:
        names, out = model.languages, []
        for rows, data, offsets in text_blocks(_lower([pa.record_batch({"text": texts})]), "text"):
            letters = pc.match_substring_regex(rows.column("text"), r"\pL").fill_null(False).to_pylist()
            for has, a, b in zip(letters, offsets, offsets[1:]):
                features = _features(data[a:b]) if has and names else ()
                if not len(features):
                    out.append((UNKNOWN, 0.0, []))
                    continue
                chosen, share = mixture(model, features)
                out.append((names[chosen[0]], min(1.0, float(share[0])), [names[i] for i in chosen]))
        lang, score, langs = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(langs, pa.list_(pa.string()))],
            ["lang_pred", "score", "langs"])

    return judge(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and langs of every text; see ``language_of``."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column, folds: int = 3) -> Column:
    """One in ``folds`` documents, by a checksum of the id, to measure accuracy on."""
    return F.crc32(doc_id.cast("string")) % folds == 1
