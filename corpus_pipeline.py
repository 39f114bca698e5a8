"""Prepare a text collection for training: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the one before it kept, as (spark, docs, data_dir), and
returns a DataFrame; all but the last return documents.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm import decontaminate, ngram_join, quality_rules, source_mix, token_files
from motorlake.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    return quality_rules.filter_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark table, unless it is a common phrase."""
    found = decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    if common := [tuple(r) for r in found.items.filter("common").select("item_id", "documents").orderBy(F.desc("documents")).limit(20).collect()]:
        logging.getLogger(__name__).warning("benchmark items that are common phrases drop no documents: (item, documents) %s", common)
    return found.docs


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take or repeat parts of documents so that the sources have their target shares."""
    return source_mix.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token files."""
    return token_files.encode_documents(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
