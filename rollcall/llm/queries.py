"""Jobs over a tables folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.decontaminate import contained_items
from rollcall.llm.html_text import extract_main_text
from rollcall.llm.language import identify_language, train_language_model
from rollcall.llm.mixing import balanced_mix
from rollcall.llm.near_texts import NearTexts, near_text_groups
from rollcall.llm.near_vectors import near_vector_groups
from rollcall.llm.repeats import without_repeats
from rollcall.llm.sharding import shard_rows
from rollcall.llm.toxicity import score_toxicity, train_toxicity_model
from rollcall.llm.warc import read_archives, write_archives

SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(column: str, folds: int):
    """A fixed fold for each id, from the checksum of its decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least 80 % of a benchmark item: doc_id, item_id, containment."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a three-word-shingle similarity of 85 % or more, one row a document."""
    return near_text_groups(_table(spark, tables_dir, "documents"), NearTexts(shingle_words=3, percent=85))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones, as a digest."""
    left = without_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = train_language_model(documents.where("not held_out"))
    return identify_language(documents.select("doc_id", "held_out", "text"), model).drop("text", "fit")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in one global shuffle; shards differ by one row at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and choice of every document for balanced sources, languages and topics."""
    return balanced_mix(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from training."""
    documents = _table(spark, tables_dir, "documents")
    model = train_toxicity_model(documents, _table(spark, tables_dir, "labels").where(_fold("doc_id", 5) != 0))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the records by page."""
    records = read_archives(write_archives(_table(spark, tables_dir, "pages")))
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.98 or more, one row a vector."""
    return near_vector_groups(_table(spark, tables_dir, "embeddings"), threshold=0.98)
