"""Turn a document collection into shuffled, sharded training data.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last adds ``shard`` and ``slot``. Documents without an id are never
removed by the stages that decide by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontaminate import contained_items
from rollcall.llm.language import UNKNOWN, identify_language, train_language_model
from rollcall.llm.mixing import balanced_mix
from rollcall.llm.near_texts import near_text_groups
from rollcall.llm.sharding import shard_rows
from rollcall.llm.storage import stored

SHARDS = 40
# Texts in a language that the model knows lie within 3 nats an n-gram of its other texts.
LEAST_FIT = -3.5


def _without(documents: DataFrame, removed: DataFrame) -> DataFrame:
    return documents.join(removed.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents without a letter, and those in none of the languages that documents name.

    If no document names its language, there is nothing to judge by and all stay.
    """
    model = train_language_model(documents)
    if not model.languages:
        return documents
    named = identify_language(documents, model)
    return named.where((named.lang_pred != UNKNOWN) & (named.fit >= LEAST_FIT)).select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates."""
    return _without(documents, near_text_groups(documents).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return _without(documents, contained_items(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Sample half of the tokens with sources, languages and topics evened out."""
    return _without(documents, balanced_mix(documents).where("not sampled"))


def shuffle_into_shards(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to shards in random order."""
    return shard_rows(documents, ["doc_id"], SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next reads it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name)
    return documents
