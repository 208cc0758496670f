"""Reruns after a stop: the write paths must apply everything exactly once."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollcall.plans import logs
from rollcall.sources import keyed_store, schemas, snapshots
from rollcall.streaming import streams
from tests.compare import rows_of_spark


def test_settings_stream_restart_with_new_files(spark, tables_odd, scratch_dir):
    land, store, ckpt = f"{scratch_dir}/land", f"{scratch_dir}/store", f"{scratch_dir}/ckpt"
    os.makedirs(land)
    t = pq.read_table(f"{tables_odd}/setting_changes.parquet")
    half = t.num_rows // 2
    # Later changes land first; the earlier half arrives after a restart.
    pq.write_table(t.slice(half), f"{land}/a.parquet")
    streams.init_store(spark, store, spark.read.parquet(f"{tables_odd}/settings_store.parquet"), 4)
    src = streams.parquet_stream(spark, land, schemas.SETTING_CHANGES, max_files_per_trigger=1)
    streams.start_setting_changes(spark, src, store, ckpt, buckets=4).awaitTermination()
    pq.write_table(t.slice(0, half), f"{land}/b.parquet")
    pq.write_table(t.slice(0, 10), f"{land}/c.parquet")  # a repeated submission
    src = streams.parquet_stream(spark, land, schemas.SETTING_CHANGES, max_files_per_trigger=1)
    streams.start_setting_changes(spark, src, store, ckpt, buckets=4).awaitTermination()
    want = logs.apply_setting_changes(spark, tables_odd)
    assert rows_of_spark(streams.store_state(spark, store)) == rows_of_spark(want)


def test_keyed_merge_is_idempotent(spark, scratch_dir):
    store, work = f"{scratch_dir}/store", f"{scratch_dir}/work"
    base = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    keyed_store.write_keyed(base, store, "k", 8)
    changes = spark.range(95, 105).select(F.col("id").alias("k"), F.lit(-1).cast("long").alias("v"))
    keyed_store.merge_keyed(spark, store, changes, "k", 8, work, "m1")
    once = rows_of_spark(keyed_store.read_keyed(spark, store))
    keyed_store.merge_keyed(spark, store, changes, "k", 8, work, "m1")
    keyed_store.merge_keyed(spark, store, changes, "k", 8, work, "m2")
    assert rows_of_spark(keyed_store.read_keyed(spark, store)) == once
    got = {r["k"]: r["v"] for r in keyed_store.read_keyed(spark, store).collect()}
    assert len(got) == 105 and got[3] == 30 and got[97] == -1 and got[104] == -1


def test_merge_keeps_later_sequence(spark, scratch_dir):
    store, work = f"{scratch_dir}/store", f"{scratch_dir}/work"
    base = spark.createDataFrame([("a", 5), ("b", None)], "k string, seq long")
    keyed_store.write_keyed(base, store, "k", 4)
    older = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2)], "k string, seq long")
    newer = F.col("_old_seq").isNull() | (F.col("seq") > F.col("_old_seq"))
    keyed_store.merge_keyed(spark, store, older, "k", 4, work, "x", keep=newer)
    got = {r["k"]: r["seq"] for r in keyed_store.read_keyed(spark, store).collect()}
    assert got == {"a": 5, "b": 1, "c": 2}


def test_publish_twice_writes_once(spark, scratch_dir):
    root = f"{scratch_dir}/pub"
    a = spark.range(3).toDF("x")
    snapshots.publish(spark, root, {"t": a, "u": a}, "v1")
    marker = f"{root}/_manifests/version=v1/_SUCCESS"
    first = os.path.getmtime(marker)
    snapshots.publish(spark, root, {"t": spark.range(9).toDF("x"), "u": a}, "v1")
    assert os.path.getmtime(marker) == first
    assert snapshots.read_current(spark, root, "t").count() == 3
    snapshots.publish(spark, root, {"t": spark.range(5).toDF("x"), "u": a}, "v2")
    assert snapshots.current_version(spark, root) == "v2"
    assert snapshots.read_current(spark, root, "t").count() == 5
