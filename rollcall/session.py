"""Session settings and the shared folder used for checkpoints and work tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: runtime re-planning, skew splitting of hot join
# keys and broadcast of small join sides only once adaptive execution has measured
# them (static size estimates are off for exploded members and aggregated keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's partition even when that costs an extra shuffle: one key
    # (a shared mailbox) can hold a large share of a roster.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Arrow batches to Python workers are bounded by bytes as well as rows, so a
    # batch of large XML documents stays small.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Stream state (one row per settings key) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` for every key set neither at launch nor at runtime."""
    chosen = {row["key"] for row in spark.sql("SET").collect()}
    for key, value in RECOMMENDED_CONF.items():
        if key not in chosen:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. When the session has none, the
    warehouse folder (shared storage on a cluster) is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of the job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/rollcall/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the re-read plan.

    Reliable checkpoints survive executor loss, unlike cached or local copies.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` to a fresh folder of ``work_dir`` and return it as read from there.

    This cuts the lineage: what follows neither repeats the work nor depends on the
    executors that did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
