import pyarrow.parquet as pq
import pytest

from rollcall.plans import contacts as cj
from rollcall.plans import logs, streams as sj, sync, xml_jobs
from rollcall.sources import schemas
from rollcall.streaming import streams
from tests.compare import rows_of_spark


def land_in_chunks(table_path, folder, chunks, reverse=True):
    """Split a table into several files in a landing folder, later rows first."""
    import os

    import pyarrow as pa

    t = pq.read_table(table_path)
    n = t.num_rows
    step = max(1, -(-n // chunks))
    parts = [t.slice(i, step) for i in range(0, n, step)]
    if reverse:
        parts = parts[::-1]
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts):
        pq.write_table(p, f"{folder}/part-{i:04d}.parquet")
    return len(parts)


def test_stage_stream_matches_batch(spark, tables_small):
    assert rows_of_spark(sj.stream_stage_contacts(spark, tables_small)) == rows_of_spark(
        cj.stage_contacts(spark, tables_small)
    )


def test_stage_stream_chunks_and_restart(spark, tables_odd, scratch_dir):
    land = f"{scratch_dir}/land"
    land_in_chunks(f"{tables_odd}/address_entries.parquet", land, 5)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    src = streams.parquet_stream(spark, land, schemas.ADDRESS_ENTRIES, max_files_per_trigger=1)
    q = streams.start_staging(src, sink, ckpt, available_now=False)
    q.processAllAvailable()
    q.stop()
    # A restart on the same checkpoint must neither lose nor repeat entries.
    q = streams.start_staging(src, sink, ckpt)
    q.awaitTermination()
    assert rows_of_spark(spark.read.parquet(sink)) == rows_of_spark(cj.stage_contacts(spark, tables_odd))


def test_settings_stream_late_and_repeated(spark, tables_odd, scratch_dir):
    land = f"{scratch_dir}/land"
    land_in_chunks(f"{tables_odd}/setting_changes.parquet", land, 6, reverse=True)
    store, ckpt = f"{scratch_dir}/store", f"{scratch_dir}/ckpt"
    streams.init_store(spark, store, spark.read.parquet(f"{tables_odd}/settings_store.parquet"), 4)
    src = streams.parquet_stream(spark, land, schemas.SETTING_CHANGES, max_files_per_trigger=2)
    q = streams.start_setting_changes(spark, src, store, ckpt, buckets=4)
    q.awaitTermination()
    want = logs.apply_setting_changes(spark, tables_odd)
    assert rows_of_spark(streams.store_state(spark, store)) == rows_of_spark(want)


def test_settings_stream_job(spark, tables_small):
    assert rows_of_spark(sj.stream_apply_setting_changes(spark, tables_small)) == rows_of_spark(
        logs.apply_setting_changes(spark, tables_small)
    )


def test_error_stream(spark, tables_odd, scratch_dir):
    land = f"{scratch_dir}/land"
    land_in_chunks(f"{tables_odd}/error_batches.parquet", land, 4)
    src = streams.parquet_stream(spark, land, schemas.ERROR_BATCHES, max_files_per_trigger=1)
    streams.start_error_buckets(src, f"{scratch_dir}/b", f"{scratch_dir}/c").awaitTermination()
    from rollcall.operators import frames

    got = frames.collect_errors(spark.read.parquet(f"{scratch_dir}/b"))
    assert rows_of_spark(got) == rows_of_spark(logs.collect_errors(spark, tables_odd))
    assert rows_of_spark(sj.stream_collect_errors(spark, tables_odd)) == rows_of_spark(got)


def test_xml_stream(spark, tables_small, scratch_dir):
    land = f"{scratch_dir}/land"
    land_in_chunks(f"{tables_small}/xml_files.parquet", land, 3)
    src = streams.parquet_stream(spark, land, schemas.XML_FILES, max_files_per_trigger=1)
    target, errors = f"{scratch_dir}/t", f"{scratch_dir}/e"
    streams.start_xml_loading(spark, src, target, errors, f"{scratch_dir}/c").awaitTermination()
    want = xml_jobs.load_xml_contacts(spark, tables_small)
    got = spark.read.parquet(target).select(*want.columns)
    assert rows_of_spark(got) == rows_of_spark(want)
    assert spark.read.parquet(errors).count() == xml_jobs.quarantine_malformed_xml(spark, tables_small).count()


def test_sync_stream_one_export(spark, tables_small):
    row = sj.stream_sync_snapshots(spark, tables_small).first()
    want = sync.sync_rosters(spark, tables_small).first()
    assert tuple(row)[:-1] == tuple(want) and row["exports"] == 1
