"""Named jobs on the text tables of a folder: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.llm import language_id, lm_scoring
from riskdesk.llm.alignment import align_tokenizers, default_piece_model
from riskdesk.llm.line_dedup import drop_boilerplate
from riskdesk.llm.manifest import build_manifest, folded, leaf_hash, proof_digest
from riskdesk.llm.mixing import mix_sources
from riskdesk.llm.near_duplicates import near_duplicate_classes
from riskdesk.llm.nearest import nearest_neighbours
from riskdesk.llm.packing import pack_documents
from riskdesk.llm.personal_data import CHECKED, find_personal_data
from riskdesk.llm.quality_rules import judge_quality
from riskdesk.llm.repeats import drop_repeats
from riskdesk.llm.tokens import default_tokenizer


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, on their own and as part of their source."""
    return judge_quality(_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those
    whose format could be checked."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    checked = F.filter("spans", lambda s: s["kind"].isin(*CHECKED))
    return find_personal_data(_documents(spark, data_dir)).select(
        "doc_id", *[number(kind) for kind in CHECKED], F.sha2(listed(checked), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(_documents(spark, data_dir))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates each document belongs to."""
    return near_duplicate_classes(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources weighted 5, 2, 1."""
    return mix_sources(_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir)
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document fits the corpus: its pseudo log-likelihood."""
    return lm_scoring.score_corpus(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 1,024."""
    return pack_documents(_documents(spark, data_dir), default_tokenizer())


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, one tree a language, with a drill of its checks.

    About every seventh document is presented with a wrong ``n_chars``; its recomputed root must then
    differ from the manifest's (a null stays null and passes).
    """
    docs = _documents(spark, data_dir)

    def leaf(n_chars: Column) -> Column:
        return leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    drilled = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(drilled, leaf(F.col("n_chars") + 1)).alias("presented"))
    found = build_manifest(leaves, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that also stand elsewhere."""
    return drop_repeats(_documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie beside each other in every document."""
    return align_tokenizers(_documents(spark, data_dir), default_tokenizer(), default_piece_model())[0]
