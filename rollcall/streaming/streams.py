"""Streaming pipelines over arriving files of the job's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.operators import frames
from rollcall.operators import pipelines
from rollcall.operators.contacts import stage_contacts
from rollcall.sources import keyed_store, snapshots

STORE_SCHEMA = (
    StructType().add("key", "string").add("value", "string").add("secret", "boolean").add("last_seq", "long")
    .add("op", "string")
)
STORE_COLUMNS = STORE_SCHEMA.names


def parquet_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` that land in ``folder``.

    ``folder`` may itself be a glob, such as one matching a table stored as either a single
    file or a folder of part files.

    The schema is declared, never inferred; files already processed are tracked in
    the query's checkpoint.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(availableNow=True) if available_now else w


def start_staging(entries: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stage arriving directory entries and append the contacts to ``sink``.

    Staging is row-local (filter, explode, clean), so the stream keeps no state; the
    file sink commits each batch exactly once.
    """
    return _writer(stage_contacts(entries), checkpoint, available_now).format("parquet").option(
        "path", sink
    ).start()


def start_error_buckets(errors: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving error batches to the long-form bucket table at ``sink``.

    Rows carry the effective key; batches with no items are dropped. The nested
    per-key view is ``frames.collect_errors`` over the sink, so no bucket is held
    in stream state.
    """
    return _writer(frames.error_batches(errors), checkpoint, available_now).format("parquet").option(
        "path", sink
    ).start()


def init_store(spark: SparkSession, store: str, base: DataFrame, buckets: int | None = None) -> int:
    """Create the keyed settings store from its stored state, unless it exists.

    Returns its number of buckets, by default one that follows the number of settings.
    """
    rows = base.select(
        "key", "value", "secret", F.lit(None).cast("bigint").alias("last_seq"), F.lit("add").alias("op")
    )
    return keyed_store.ensure_keyed(spark, store, rows, "key", buckets)


def merge_changes(spark: SparkSession, store: str, last: DataFrame, buckets: int, merge_id: str) -> None:
    """Merge the last change per key into the store where its seq is larger than the stored one."""
    newer = F.col("_old_last_seq").isNull() | (F.col("last_seq") > F.col("_old_last_seq"))
    keyed_store.merge_keyed(
        spark, store, last.select(*STORE_COLUMNS), "key", buckets, f"{store.rstrip('/')}_merges", merge_id, keep=newer
    )


def start_setting_changes(spark: SparkSession, changes: DataFrame, store: str, checkpoint: str,
                          buckets: int = 16, available_now: bool = True) -> StreamingQuery:
    """Apply arriving setting changes to the keyed store at ``store``.

    A streaming aggregation keeps, per key, the valid change with the largest seq
    seen so far (one state row per key) and emits the keys it changed; each batch
    is merged into the store only where its seq is larger than the stored one, so an
    earlier seq never overwrites a later one, whatever the arrival order. Deletes
    stay in the store as tombstones so a late, older add cannot bring a key back.
    The merge is idempotent per batch id.
    """
    last = (
        frames.valid_changes(changes)
        .groupBy("key")
        .agg(F.max_by(F.struct("op", "value", "secret", F.col("seq")), F.col("seq")).alias("_c"))
        .select("key", "_c.value", "_c.secret", F.col("_c.seq").alias("last_seq"), "_c.op")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_changes(spark, store, batch, buckets, f"{batch_id:012d}")

    return _writer(last, checkpoint, available_now, "update").foreachBatch(upsert).start()


def store_state(spark: SparkSession, store: str) -> DataFrame:
    """The settings as of the store: present keys with value, secret and last_seq."""
    rows = keyed_store.read_keyed(spark, store, STORE_SCHEMA)
    return rows.where(F.col("op") == "add").select("key", "value", "secret", "last_seq")


def start_xml_loading(spark: SparkSession, docs: DataFrame, target: str, error_log: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Load arriving XML documents into ``target``, logging malformed ones.

    Each batch is one idempotent load keyed by its batch id: new distinct records
    are appended and malformed documents logged under 'xml', once.
    """
    from rollcall.plans.xml_jobs import load_contacts

    def load(batch: DataFrame, batch_id: int) -> None:
        load_contacts(spark, batch, target, error_log, f"{batch_id:012d}")

    return _writer(docs, checkpoint, available_now).foreachBatch(load).start()


def start_roster_sync(spark: SparkSession, exports: DataFrame, distro: DataFrame, team: DataFrame,
                      employees: DataFrame, root: str, checkpoint: str, strict: bool = False,
                      available_now: bool = True) -> StreamingQuery:
    """Reconcile both rosters each time a directory export arrives.

    Each micro-batch is treated as one whole export: do not cap the files per trigger, and
    let an export's files appear together, or people listed in a file that comes later
    count as absent. The batch is staged, both rosters are reconciled from the last
    published version (the given tables at first) and published together as the
    batch's version; republishing a version that is committed does nothing.
    """

    def sync(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        contacts_folder = snapshots.table_folder(root, "staged_contacts", version)
        if not snapshots.committed(spark, contacts_folder):
            stage_contacts(batch).write.mode("overwrite").parquet(contacts_folder)
        contacts = spark.read.parquet(contacts_folder)
        current = snapshots.current_version(spark, root)
        if current is None:
            d, t = distro, team
        else:
            d = snapshots.read_version(spark, root, "distro_roster", current)
            t = snapshots.read_counted(spark, root, "team_roster", current, "copies")
        new_d = pipelines.sync_distro(d, contacts, employees, strict).select(*distro.columns)
        new_t = pipelines.sync_team(t, contacts, strict, copies="copies").select(*team.columns, "copies")
        snapshots.publish(spark, root, {"distro_roster": new_d, "team_roster": new_t}, version, "copies")

    return _writer(exports, checkpoint, available_now).foreachBatch(sync).start()
