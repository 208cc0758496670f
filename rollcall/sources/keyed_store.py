"""A keyed table stored in hash buckets, merged by rewriting only touched buckets.

Rows carry ``store_bucket = pmod(xxhash64(key), buckets)`` and the table is
partitioned by it. A merge writes its change set first (write-ahead), then the new
content of every bucket that holds a changed key, then swaps those buckets in with
Spark's dynamic partition overwrite; untouched buckets are not rewritten. Each step
leaves a committed folder, so a merge restarted with the same ``merge_id`` resumes
where it stopped, and applying the change set again yields the same table: every
change is applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rollcall.sources.snapshots import committed

BUCKET = "store_bucket"
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_keyed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Store ``df`` at ``path`` bucketed by ``key`` (replacing what is there)."""
    (
        df.withColumn(BUCKET, bucket_of(key, buckets))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The stored rows. An empty table holds no file to take a schema from, so name it."""
    reader = spark.read.schema(_with_bucket(schema)) if schema else spark.read
    return reader.parquet(path).drop(BUCKET)


def _with_bucket(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BUCKET, IntegerType())])


def merge_keyed(spark: SparkSession, path: str, changes: DataFrame, key: str, buckets: int,
                work: str, merge_id: str, keep=None) -> None:
    """Upsert ``changes`` (rows keyed by ``key``) into the bucketed table at ``path``.

    A change replaces the stored row with its key, or is added when the key is new.
    ``keep(old, new)``, if given, is a Column over the two sides' ``_old_``/plain
    columns choosing whether the new row wins (for example a larger sequence).
    An empty change set leaves the table as it is.
    """
    base = f"{work.rstrip('/')}/merge={merge_id}"
    staged, parts, applied = f"{base}/changes", f"{base}/buckets", f"{base}/applied"
    if not committed(spark, staged):
        changes.withColumn(BUCKET, bucket_of(key, buckets)).write.mode("overwrite").parquet(staged)
    ch = spark.read.schema(_with_bucket(changes.schema)).parquet(staged)
    if ch.isEmpty():
        _mark_applied(spark, applied, merge_id)
        return
    if not committed(spark, parts):
        touched = ch.select(BUCKET).distinct()
        # At most ``buckets`` rows: a broadcast with a fixed bound, letting the scan
        # prune to the touched bucket folders.
        stored = spark.read.schema(ch.schema).parquet(path).join(F.broadcast(touched), BUCKET, "left_semi")
        if keep is None:
            kept = stored.join(ch.select(key), key, "left_anti")
            new = kept.unionByName(ch.select(*stored.columns))
        else:
            old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in stored.columns])
            both = ch.select(*stored.columns).join(old, F.col(key) == F.col(f"_old_{key}"), "full")
            take_new = F.col(key).isNotNull() & (F.col(f"_old_{key}").isNull() | keep)
            new = both.select(
                *[F.when(take_new, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in stored.columns]
            )
        new.write.mode("overwrite").partitionBy(BUCKET).parquet(parts)
    if not committed(spark, applied):
        (
            spark.read.schema(ch.schema).parquet(parts)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(path)
        )
        _mark_applied(spark, applied, merge_id)


def _mark_applied(spark: SparkSession, applied: str, merge_id: str) -> None:
    spark.createDataFrame([(merge_id,)], "merge_id string").coalesce(1).write.mode("overwrite").json(applied)


def ensure_keyed(spark: SparkSession, path: str, df: DataFrame, key: str, buckets: int | None = None) -> int:
    """Create the bucketed table from ``df`` unless a finished one exists; return its bucket count.

    Without ``buckets`` the count follows the number of rows. It is recorded beside the
    table before any row is written, so later merges find the same buckets.
    """
    if buckets is None:
        layout = f"{path.rstrip('/')}_layout"
        if not committed(spark, layout):
            count = max(MIN_BUCKETS, df.count() // ROWS_PER_BUCKET)
            spark.createDataFrame([(count,)], "buckets int").coalesce(1).write.mode("overwrite").json(layout)
        buckets = spark.read.schema("buckets int").json(layout).first()["buckets"]
    if not committed(spark, path):
        write_keyed(df, path, key, buckets)
    return buckets
