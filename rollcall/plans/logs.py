"""Jobs over the error log and the keyed settings store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import frames
from rollcall.plans import inputs
from rollcall.session import cut_lineage, work_dir
from rollcall.sources.snapshots import exists
from rollcall.sources.tables import write_replace
from rollcall.streaming.streams import init_store, merge_changes, store_state

COLLECT_ERRORS_SQL = """
WITH b AS (
  SELECT CASE WHEN error_key IS NULL OR error_key = '' THEN 'default' ELSE error_key END AS error_key,
         batch_seq, items
  FROM error_batches WHERE items IS NOT NULL AND len(items) > 0
)
SELECT error_key, list(items ORDER BY batch_seq) AS batches, count(*) AS batch_count
FROM b GROUP BY error_key
"""

DRAIN_ERRORS_SQL = """
SELECT batch_seq,
       CASE WHEN error_key IS NULL OR error_key = '' THEN 'default' ELSE error_key END AS error_key,
       items,
       (CASE WHEN error_key IS NULL OR error_key = '' THEN 'default' ELSE error_key END) = 'team' AS drained
FROM error_batches WHERE items IS NOT NULL AND len(items) > 0
"""

PUBLISH_DAILY_ERROR_LOG_SQL = """
WITH b AS (
  SELECT * FROM error_batches QUALIFY row_number() OVER (PARTITION BY batch_seq) = 1
), m AS (
  SELECT CAST(logged_at AS DATE) AS log_date,
         CASE WHEN error_key IS NULL OR error_key = '' THEN 'default' ELSE error_key END AS error_key,
         batch_seq, unnest(items) AS message, generate_subscripts(items, 1) AS position
  FROM b
)
SELECT log_date, error_key, batch_seq, position, message FROM m WHERE message IS NOT NULL
"""

APPLY_SETTING_CHANGES_SQL = """
WITH v AS (
  SELECT seq, key, lower(trim(op)) AS op, value, secret FROM setting_changes
  WHERE key IS NOT NULL AND key <> ''
    AND ((lower(trim(op)) = 'add' AND value IS NOT NULL AND value <> '') OR lower(trim(op)) = 'del')
), last AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
)
SELECT key, value, secret, NULL::BIGINT AS last_seq FROM settings_store s
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.key = s.key)
UNION ALL
SELECT key, value, secret, seq FROM last WHERE op = 'add'
"""


def collect_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bucket per effective error key, batches nested in arrival order."""
    return frames.collect_errors(inputs.table(spark, tables_dir, "error_batches"))


def drain_errors(spark: SparkSession, tables_dir: str, key: str = "team",
                 log_dir: str | None = None) -> DataFrame:
    """Take one key's batches out of the log and write the rest back as the new log.

    Returns every counted batch with ``drained`` marking the taken ones.
    """
    errors = inputs.table(spark, tables_dir, "error_batches")
    drained, remaining = frames.drain_errors(errors, key)
    write_replace(remaining, log_dir or work_dir(spark, "error_log"))
    cols = ["batch_seq", "error_key", "items"]
    return drained.select(*cols, F.lit(True).alias("drained")).unionByName(
        remaining.select(*cols, F.lit(False).alias("drained"))
    )


def add_to_daily_log(messages: DataFrame, log_dir: str) -> None:
    """Add the messages that the log at ``log_dir`` lacks, each in the folder of its date.

    Dates without a new message are not touched, so a rerun changes nothing and a late
    batch only adds to its own date. Files only ever appear: a run that was stopped while
    its files did is put right by the next one. Busy dates are written by several tasks.
    """
    spark = messages.sparkSession
    if exists(spark, log_dir):
        logged = spark.read.schema(messages.schema).parquet(log_dir).select("log_date", "batch_seq", "position")
        messages = messages.join(logged, ["log_date", "batch_seq", "position"], "left_anti")
    new = cut_lineage(messages)
    new.repartitionByRange("log_date", "batch_seq").write.mode("append").partitionBy("log_date").parquet(log_dir)


def publish_daily_error_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish the error batches as one log per date, a message a row, and return the logs."""
    messages = frames.error_messages(inputs.table(spark, tables_dir, "error_batches"))
    target = log_dir or work_dir(spark, "daily_error_log")
    add_to_daily_log(messages, target)
    return spark.read.schema(messages.schema).parquet(target).select(messages.columns)


def apply_setting_changes(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          merge_id: str = "0") -> DataFrame:
    """Merge the change log into the keyed settings store and return the store's new state.

    Keys without valid changes keep their row, the last valid change per key (by seq)
    decides the rest. Only buckets that hold a changed key are rewritten. A merge that was
    stopped resumes under the same ``merge_id``; a later change log needs a new one.
    """
    store = store_dir or f"{work_dir(spark, 'settings_store')}/store"
    buckets = init_store(spark, store, inputs.table(spark, tables_dir, "settings_store"))
    last = frames.last_change_per_key(inputs.table(spark, tables_dir, "setting_changes"))
    merge_changes(spark, store, last, buckets, merge_id)
    return store_state(spark, store)
