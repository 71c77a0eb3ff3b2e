"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data folder) and returns a DataFrame that is written
and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.llm import language_id
from riskdesk.llm.common import materialise
from riskdesk.llm.line_dedup import drop_boilerplate
from riskdesk.llm.mixing import mix_sources
from riskdesk.llm.near_duplicates import near_duplicate_classes
from riskdesk.llm.packing import pack_documents
from riskdesk.llm.tokens import default_tokenizer


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in languages that the labels name; without any label, all documents."""
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs
    found = language_id.language_of(F.col("text"), model)
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where(
        F.col("found.lang_pred") != language_id.UNKNOWN).select("doc.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    cut = drop_boilerplate(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.

    Rows without an id have no class to stand for; one of each text stays.
    """
    first = near_duplicate_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id").distinct()
    kept = docs.alias("d").join(first.alias("f"), F.expr("d.doc_id <=> f.doc_id"), "left_semi")
    return kept.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their target weights: documents are left out or repeated."""
    taken = mix_sources(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", "text"))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
