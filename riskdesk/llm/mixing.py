"""Mix documents from several sources so that each source supplies its share of words.

A source gives every document a fixed number of whole copies, and one more copy of
the documents whose hash lies below the source's threshold. The threshold is found
from sums of words by source and hash bucket. Only the bucket in which the budget
runs out is looked at again, in finer buckets, until a single hash value is left.
Documents are never sorted, and the choice depends on their ids alone, so it is the
same in every run and a larger target keeps what a smaller one took.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise, text_blocks, word_hashes
from riskdesk.operators.ordered import running_totals

#: Each level of buckets tells this many bits of the hash apart.
LEVEL_BITS = 12
HASH_BITS = 60
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        blocks = text_blocks([pa.record_batch({"text": texts})], "text")
        counts = [np.diff(word_hashes(data, offsets)[1]) for _, data, offsets in blocks]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())

    return count(text.cast("string"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target of each source, from one row for each: source and source_size.

    The weights go to the sources in the order of their names' code points, null last,
    and repeat. The targets share out the words of all sources by weight. None exceeds
    ``max_copies`` times its source's size; what such a source can't take is shared by
    weight among the others. So a target is the smaller of its limit and weight times
    one common level, and the level follows from running totals in the order in which
    sources reach their limits.
    """
    one = F.lit(1).cast("long")
    named = sizes.select("source", "source_size", one.alias("one"))
    named = running_totals(named, order=[F.col("source").isNull(), F.col("source")], sum_cols=["one"])
    nth = F.pmod("one_before", F.lit(len(weights))).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth + 1)
    limited = named.select("source", "source_size", weight.alias("weight")).withColumn(
        "limit", F.col("source_size").cast("double") * max_copies)
    limited = limited.withColumn("reached", F.col("limit") / F.col("weight"))
    limited = running_totals(limited, order=[F.col("reached"), F.col("source").isNull(), F.col("source")],
                             sum_cols=["limit", "weight"])
    totals = sizes.agg(F.sum("source_size").cast("double")).first()[0]
    all_weight = limited.agg(F.sum("weight")).first()[0]
    # The level if exactly the sources before this one are at their limits; right for the first it doesn't fill.
    level = (F.lit(totals) - F.col("limit_before")) / (F.lit(all_weight) - F.col("weight_before"))
    found = limited.where(level <= F.col("reached")).agg(F.min_by(level, "reached")).first()[0]
    share = F.col("limit") if found is None else F.least("limit", F.col("weight") * F.lit(found))
    return limited.select("source", "source_size", share.alias("target"))


def _hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("long")), 64 - HASH_BITS)


def source_thresholds(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                      max_copies: int = MAX_COPIES) -> DataFrame:
    """What the mix takes of each source, from its documents' source, size and hash.

    Returns source, source_size, target, whole (copies of every document) and low (the
    documents with a smaller hash get one more). ``sized`` is read several times, so pass
    a stored table.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = materialise(targets.withColumn("whole", copies.cast("int")).select(
        "source", "source_size", "target", "whole",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("low")), "mixing/targets")

    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        # ``low`` is the first hash of the bucket in which the budget runs out, ``budget`` what is left there.
        rows, at = sized.alias("d"), state.alias("s")
        inside = rows.join(at, F.expr("d.source <=> s.source")).where(
            F.expr(f"shiftright(d.hash, {shift + LEVEL_BITS}) = shiftright(s.low, {shift + LEVEL_BITS})"))
        sums = inside.groupBy("s.source", F.shiftright("d.hash", shift).alias("bucket")).agg(
            F.sum("d.size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(upto)).alias("b")
        edge = sums.join(at, F.expr("b.source <=> s.source")).where("upto > budget").groupBy("b.source").agg(
            F.min(F.struct("bucket", F.expr("upto - words").alias("passed"), "words")).alias("edge")).alias("e")
        beyond = F.lit(1 << HASH_BITS)
        left = F.expr("budget - edge.passed")
        low = F.shiftleft("edge.bucket", shift)
        if shift == 0:  # one hash value: in, if that comes nearer to the target
            low = low + (F.col("edge.words") <= 2 * left).cast("long")
        state = materialise(at.join(edge, F.expr("e.source <=> s.source"), "left").select(
            "s.source", "source_size", "target", "whole", F.coalesce(left, F.lit(0.0)).alias("budget"),
            F.coalesce(low, F.when(F.col("low") > 0, F.col("low")).otherwise(beyond)).alias("low")), "mixing/targets")

    return state.drop("budget")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` (doc_id, source, text, more) with how often the mix takes each document.

    Added are size (words), source_size, target (of the source), taken (size times
    copies) and copies; columns of these names are replaced. A source's taken words miss
    its target by at most half of its largest document. Null texts have size 0 and null is
    a source like any other. Equal ids share a hash, so repeated rows are taken together. A
    source without words has target 0; an empty table gives an empty one.
    """
    added = ("size", "source_size", "target", "taken", "copies")
    sized = materialise(docs.select(F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                                    _hash(F.col("doc_id")).alias("hash")), "mixing/sizes")
    found = source_thresholds(sized, weights, max_copies)
    joined = docs.alias("d").join(found.alias("s"), F.expr("d.source <=> s.source"))
    copies = F.least(F.col("s.whole") + (_hash(F.col("d.doc_id")) < F.col("s.low")).cast("int"), F.lit(max_copies))
    size = word_count(F.col("d.text"))
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns if c not in added], size.alias("size"),
                         F.col("s.source_size"), F.col("s.target"), (size * copies).alias("taken"), copies.alias("copies"))
