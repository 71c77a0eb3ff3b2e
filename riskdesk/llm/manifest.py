"""Merkle manifest of a dataset: one hash for the whole, and a proof for every row.

Rows are the leaves of a tree for each value of a column (such as the language), and the roots of
these trees are the leaves of one more. A row's proof is the list of its siblings on the way up:
whoever holds the row and the proof can recompute the root, so a changed row shows at once.

All leaves of a block of ``fanout ** height`` neighbours stay together. At each level, the first row
of a node carries its hash, its siblings stand a fixed number of rows before and after it, and the
first of them hashes all into their parent. One row a block then goes on to the next, much smaller
round, so that a tree of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise
from riskdesk.operators.ordered import running_totals

PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of ``parts``, concatenated."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of a row. Each value counts as its UTF-8 length, a colon and the value; null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """One hash for all siblings in ``proof``, level by level."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _block_levels(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """``height`` levels above ``nodes`` (_tree, _place from 0, _size of the tree, _hash), block by block.

    Adds ``_block``, its top ``_node`` in the block's first row, and in ``_proof`` every row's siblings so far.
    """
    inside = Window.partitionBy("_tree", "_block").orderBy("_place")
    nodes = nodes.withColumns({"_block": F.floor(F.col("_place") / fanout ** height), "_node": F.col("_hash")})
    for level in range(height):
        apart = fanout ** level
        slot = F.floor(F.col("_place") / apart) % fanout
        is_node, grows = F.col("_place") % apart == 0, F.col("_size") > apart
        before = [F.when(slot >= j, F.lag("_node", j * apart).over(inside)) for j in range(fanout - 1, 0, -1)]
        after = [F.when(slot + j < fanout, F.lead("_node", j * apart).over(inside)) for j in range(1, fanout)]
        nodes = nodes.withColumn(f"_step{level}", F.when(is_node & grows, F.struct(
            F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))))
        parent = F.when(grows, digest(F.col("_node"), F.col(f"_step{level}.right"))).otherwise(F.col("_node"))
        nodes = nodes.withColumn("_node", F.when(F.col("_place") % (apart * fanout) == 0, parent))
    steps = [F.last(f"_step{level}", ignorenulls=True).over(inside) for level in range(height)]
    return (nodes.withColumn("_proof", F.array_compact(F.array(*steps)))
            .drop(*[f"_step{level}" for level in range(height)]))


def _climb(nodes: DataFrame, largest: int, fanout: int, height: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (as above; the largest tree has ``largest``) with ``_proof`` and ``_root``, and a table of
    the roots: one row a tree, with its hash in ``_root``."""
    block, rounds = fanout ** height, [nodes]
    while largest > 1:
        tops = _block_levels(rounds[-1], fanout, height).where(F.col("_place") % block == 0).select(
            "_tree", F.col("_block").alias("_place"), F.ceil(F.col("_size") / block).alias("_size"),
            F.col("_node").alias("_hash"))
        rounds.append(materialise(tops, "manifest/blocks"))
        largest = -(-largest // block)
    top = rounds.pop().withColumns({"_root": F.col("_hash"), "_proof": F.array().cast(PROOF)})
    roots, above = top.select("_tree", "_root"), top
    for below in reversed(rounds):
        above = above.select("_tree", F.col("_place").alias("_block"), F.col("_proof").alias("_above"), "_root")
        above = _block_levels(below, fanout, height).join(above, ["_tree", "_block"]).withColumn(
            "_proof", F.concat("_proof", "_above")).drop("_block", "_node", "_above")
    return above, roots


def _numbered(rows: DataFrame, order: list[str], trees: list[str]) -> DataFrame:
    """Add ``_place``, each row's number in its tree."""
    placed = running_totals(rows.withColumn("_one", F.lit(1).cast("long")), [F.col(c) for c in order], ["_one"], trees)
    return placed.withColumn("_place", F.col("_one_before").cast("long")).drop("_one", "_one_before")


def build_manifest(leaves: DataFrame, tree_col: str, key_col: str, fanout: int = 2, height: int = 10) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``, which have a column ``leaf``.

    A tree's leaves ascend by ``key_col``, null first; equal keys go by their leaf. While a level has
    several nodes, every ``fanout`` neighbours become one by their hash, also if the last run is
    shorter. Trees are ordered by ``tree_col``, null first. All other columns stay, those named
    ``subroot``, ``root`` or ``proof`` are replaced, and an empty table gives an empty one. ``proof`` is
    a list of (left, right), the hashes beside the row's own node at each level, concatenated.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.col(f"`{tree_col}`").cast("string")
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("1"), tree), F.lit("0")).alias("_tree"), F.col(f"`{key_col}`").alias("_key"),
        F.col("leaf").alias("_hash"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"))
    rows = _numbered(rows, ["_key", "_hash"], ["_tree"]).drop("_key")
    sizes = materialise(rows.groupBy("_tree").agg(F.count("*").alias("_size")), "manifest/sizes")
    trees, largest = sizes.agg(F.count("*"), F.coalesce(F.max("_size"), F.lit(0))).first()
    rows, roots = _climb(rows.join(sizes, "_tree"), largest, fanout, height)
    forest = _numbered(roots.withColumnRenamed("_tree", "_name"), ["_name"], []).select(
        "_name", F.lit("").alias("_tree"), "_place", F.lit(trees).alias("_size"), F.col("_root").alias("_hash"))
    above = _climb(forest, trees, fanout, height)[0].select(
        F.col("_name").alias("_tree"), F.col("_proof").alias("_above"), F.col("_root").alias("root"))
    return rows.join(above, "_tree").select(
        "_row.*", F.col("_root").alias("subroot"), "root", F.concat("_proof", "_above").alias("proof"))
