"""Folder tables, stopped writes and incomplete files: jobs must read all or say why not."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.plans import contacts, iterate, logs, streams, sync, xml_jobs
from rollcall.session import apply_recommended
from rollcall.sources import keyed_store, schemas, tables, xml_export
from rollcall.streaming.streams import init_store, merge_changes, store_state
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def folder_tables(tables_small, tmp_path_factory):
    """The small tables, each stored as a folder of three part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in schemas.TABLES:
        whole = pq.read_table(f"{tables_small}/{name}.parquet")
        step = -(-whole.num_rows // 3)
        (root / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(whole.slice(part * step, step), root / f"{name}.parquet" / f"part-{part}.parquet")
    return str(root)


@pytest.mark.parametrize(
    "stream,batch",
    [
        (streams.stream_stage_contacts, contacts.stage_contacts),
        (streams.stream_apply_setting_changes, logs.apply_setting_changes),
        (streams.stream_collect_errors, logs.collect_errors),
        (streams.stream_load_xml_files, xml_jobs.load_xml_contacts),
    ],
)
def test_streams_read_folder_tables_whole(spark, tables_small, folder_tables, stream, batch):
    assert rows_of_spark(stream(spark, folder_tables)) == rows_of_spark(batch(spark, tables_small))


def test_export_in_several_files_is_one_export(spark, tables_small, folder_tables):
    got = streams.stream_sync_snapshots(spark, folder_tables).first().asDict()
    assert got.pop("exports") == 1
    assert got == sync.sync_rosters(spark, tables_small).first().asDict()


@pytest.mark.parametrize("stopped", ["before any record file", "before the marker"])
def test_stopped_xml_load_is_completed_once(spark, tables_small, scratch_dir, stopped):
    target, errors = f"{scratch_dir}/contacts", f"{scratch_dir}/errors"
    want = rows_of_spark(xml_jobs.load_xml_contacts(spark, tables_small))
    if stopped == "before any record file":
        os.makedirs(f"{target}/load=0/_temporary")
    else:
        xml_jobs.load_xml_contacts(spark, tables_small, target, errors)
        os.remove(f"{target}/load=0/_SUCCESS")
    for _ in range(2):
        assert rows_of_spark(xml_jobs.load_xml_contacts(spark, tables_small, target, errors)) == want
    again = xml_jobs.load_xml_contacts(spark, tables_small, target, errors, load_id="1")
    assert rows_of_spark(again) == want


def test_merge_without_changes_and_into_half_written_store(spark, scratch_dir):
    store, work = f"{scratch_dir}/store", f"{scratch_dir}/work"
    base = spark.range(20).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    os.makedirs(f"{store}/store_bucket=3")
    buckets = keyed_store.ensure_keyed(spark, store, base, "k")
    assert buckets == keyed_store.MIN_BUCKETS
    keyed_store.merge_keyed(spark, store, base.limit(0), "k", buckets, work, "none")
    assert rows_of_spark(keyed_store.read_keyed(spark, store)) == rows_of_spark(base)
    keyed_store.merge_keyed(spark, store, base.where("k < 3").withColumn("v", F.lit("new")), "k", buckets, work, "some")
    assert keyed_store.ensure_keyed(spark, store, base, "k") == buckets
    assert keyed_store.read_keyed(spark, store).where("v = 'new'").count() == 3


def test_merge_into_empty_store_and_invalid_changes(spark, scratch_dir):
    from rollcall.operators.frames import last_change_per_key

    store = f"{scratch_dir}/store"
    buckets = init_store(spark, store, spark.createDataFrame([], "key string, value string, secret boolean"))
    # Made-up settings; the first log holds no valid change.
    invalid = spark.createDataFrame(
        [(1, "add", "a", None, False), (2, "put", "b", "x", False)], "seq bigint, op string, key string, value string, secret boolean"
    )
    merge_changes(spark, store, last_change_per_key(invalid), buckets, "1")
    assert store_state(spark, store).count() == 0
    valid = invalid.withColumns({"op": F.lit("add"), "value": F.lit("x")})
    merge_changes(spark, store, last_change_per_key(valid), buckets, "2")
    assert store_state(spark, store).count() == 2


def test_repeated_merges_of_one_export(spark, tables_small, scratch_dir):
    results = [
        rows_of_spark(iterate.merge_distro_changes(spark, tables_small, f"{scratch_dir}/store", merge_id=str(run)))
        for run in range(4)
    ]
    assert results[2] == results[3]


@pytest.mark.parametrize("name,column", [("address_entries", "members"), ("distro_roster", "email"), ("team_roster", "email")])
def test_one_file_without_a_column_fails_the_read(spark, tables_small, scratch_dir, name, column):
    folder = f"{scratch_dir}/{name}.parquet"
    os.makedirs(folder)
    whole = pq.read_table(f"{tables_small}/{name}.parquet")
    pq.write_table(whole, f"{folder}/part-0.parquet")
    assert tables.read_table(spark, scratch_dir, name).count() == whole.num_rows
    pq.write_table(whole.drop_columns([column]), f"{folder}/part-1.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, scratch_dir, name)


def test_failed_replace_keeps_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert tables.write_replace(spark.range(5), path) is None
    with pytest.raises(Exception, match="stop here"):
        tables.write_replace(spark.range(9).select(F.raise_error(F.lit("stop here")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    previous = tables.write_replace(spark.read.parquet(path).where("id < 2"), path)
    assert spark.read.parquet(path).count() == 2 and spark.read.parquet(previous).count() == 5


def test_xml_export_returns_values_as_written(spark, scratch_dir):
    values = [" ", "\t \n", " a ", "<b> & \"c\" 'd'", "&lt;", "x\ry", "é", "</record>"]
    rows = spark.createDataFrame([(v,) for v in values], "text string")
    xml_export.write_xml_records(rows, f"{scratch_dir}/xml")
    back = xml_export.read_xml_record_files(spark, f"{scratch_dir}/xml").select(F.explode("var").alias("v"))
    assert sorted(r["v"]["_VALUE"] for r in back.collect()) == sorted(values)


def test_runtime_settings_are_respected(spark):
    key = "spark.sql.adaptive.skewJoin.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    apply_recommended(spark)
    assert spark.conf.get(key) == "false"
    spark.conf.set(key, before)
