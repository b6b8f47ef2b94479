"""From raw documents to packed training sequences.

Each stage gets the documents that the one before kept and returns documents
with the same columns; the last returns the packed pieces.  Every result is
written under the shared checkpoint folder and read again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules
from aulytics.llm.joins import broadcast_if_small
from aulytics.session import checkpoint_root, cut_lineage


def _without_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(cut_lineage(rejected.select("doc_id").distinct())), "doc_id", "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without_ids(docs, quality_rules.judge_documents(docs).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that stand earlier in the corpus; documents with nothing left go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.where("text is not null or n_removed = 0").select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near duplicates."""
    return _without_ids(docs, near_duplicates.near_duplicate_groups(docs).where("doc_id != component_id"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without_ids(docs, decontamination.contaminated_pairs(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
