"""New team members whose initials many rows share: their copies are counted, then made in many tasks."""

import glob
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rollcall.operators import frames
from rollcall.plans import iterate, streams, sync
from rollcall.sources import schemas, snapshots

ROWS, NEWCOMERS = 400, 3
EXPORTED_AT = datetime(2024, 1, 1)


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(frames, "COPIES_PER_PIECE", 50)


@pytest.fixture()
def tables(spark, scratch_dir):
    """Made-up people: 400 team rows with the initials AB and three newcomers who share them."""
    folder = f"{scratch_dir}/tables"
    team = [(i, "Ops", "Member", f"Al Old{i}", "AB", "Active", None, f"OLD{i}@EXAMPLE.COM") for i in range(ROWS)]
    people = [(f"new{i}@example.com", "Ann", f"Ann Bee{i}", f"Bee{i}", "555-0100") for i in range(NEWCOMERS)]
    rows = {
        "team_roster": spark.createDataFrame(team, schemas.TABLES["team_roster"]),
        "distro_roster": spark.createDataFrame([], schemas.TABLES["distro_roster"]),
        "employee_directory": spark.createDataFrame([], schemas.TABLES["employee_directory"]),
        "address_entries": spark.createDataFrame(
            [(1, "EX", "CostAssurance", people, EXPORTED_AT)], schemas.TABLES["address_entries"]
        ),
    }
    for name, df in rows.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def made_in(df) -> list[int]:
    """How many inserted rows each task makes."""
    new = df.where("cat_id IS NULL").groupBy(F.spark_partition_id().alias("task")).count()
    return [row["count"] for row in new.collect()]


def files_with_inserts(spark, folder) -> int:
    files = glob.glob(f"{folder}/*.parquet")
    assert files
    found = spark.read.parquet(*files).where("cat_id IS NULL")
    assert found.count() == ROWS * NEWCOMERS
    return found.select(F.input_file_name()).distinct().count()


def counted_rows(spark, folder) -> int:
    """Rows that later steps read in place of all copies."""
    return spark.read.parquet(*glob.glob(f"{folder}/team_roster_counted/version=*")).count()


def test_changes_make_copies_in_many_tasks(spark, tables, small_tasks):
    made = made_in(sync.team_changes(spark, tables).where("change = 'insert'"))
    assert sum(made) == ROWS * NEWCOMERS and max(made) <= ROWS


def test_team_snapshot_is_written_by_many_tasks(spark, tables, scratch_dir, small_tasks):
    sync.sync_team(spark, tables, output_dir=f"{scratch_dir}/out")
    assert files_with_inserts(spark, f"{scratch_dir}/out/team_roster/version=*") > 1


def test_team_snapshot_is_returned_by_many_tasks(spark, tables, small_tasks):
    made = made_in(sync.sync_team(spark, tables))
    assert sum(made) == ROWS * NEWCOMERS and max(made) <= ROWS


def test_copied_rows_are_written_whole(spark, scratch_dir, small_tasks):
    rows = [(1, "a", 1), (None, None, 450), (3, "b", 0), (None, "c", 2)]
    df = spark.createDataFrame(rows, "id bigint, name string, copies bigint")
    none = df.where("copies > 999")
    snapshots.publish(spark, scratch_dir, {"t": df, "empty": none}, "1", "copies")
    assert snapshots.read_version(spark, scratch_dir, "empty", "1").collect() == []
    found = snapshots.read_version(spark, scratch_dir, "t", "1")
    assert found.columns == ["id", "name"]
    assert Counter(map(tuple, found.collect())) == {(1, "a"): 1, (None, None): 450, (None, "c"): 2}


def test_stopped_write_of_copied_rows_leaves_no_rows(spark, scratch_dir):
    df = spark.createDataFrame([(1, 3)], "id bigint, copies bigint")
    df.select("id").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        snapshots.table_folder(scratch_dir, "t", "1")
    )
    snapshots.publish(spark, scratch_dir, {"t": df}, "1", "copies")
    assert snapshots.read_version(spark, scratch_dir, "t", "1").count() == 3


def test_published_rosters_are_written_by_many_tasks(spark, tables, scratch_dir, small_tasks):
    sizes = sync.sync_rosters(spark, tables, output_dir=f"{scratch_dir}/out").first()
    assert sizes["team_rows"] == ROWS * (NEWCOMERS + 1)
    assert files_with_inserts(spark, f"{scratch_dir}/out/team_roster/version=*") > 1
    assert counted_rows(spark, f"{scratch_dir}/out") == ROWS + NEWCOMERS


def test_streamed_rosters_are_written_by_many_tasks(spark, tables, scratch_dir, small_tasks):
    sizes = streams.stream_sync_snapshots(spark, tables, work=f"{scratch_dir}/work").first()
    assert sizes["team_rows"] == ROWS * (NEWCOMERS + 1)
    assert files_with_inserts(spark, f"{scratch_dir}/work/rosters/team_roster/version=*") > 1
    assert counted_rows(spark, f"{scratch_dir}/work/rosters") == ROWS + NEWCOMERS


def test_runs_keep_copies_counted(spark, tables, scratch_dir, small_tasks):
    row = iterate.sync_until_stable(spark, tables, work=f"{scratch_dir}/work").first()
    assert (row["runs"], row["stable"], row["team_rows"]) == (2, True, ROWS * (NEWCOMERS + 1))
    for run in glob.glob(f"{scratch_dir}/work/runs/team_roster/version=*"):
        assert spark.read.parquet(run).count() == ROWS + NEWCOMERS
    assert files_with_inserts(spark, f"{scratch_dir}/work/final/team_roster/version=final") > 1


def test_copies_take_consecutive_ids(spark, small_tasks):
    people = [(None, "b", 3), (7, "z", 1), (None, "c", 450), (None, None, 2), (None, "a", 1), (None, "a", 2)]
    df = spark.createDataFrame(people, "id bigint, name string, copies bigint")
    out = sync.assign_ids(df, "id", [F.col("name").asc_nulls_first()], F.lit(10), "copies")
    names = [None] * 2 + ["a"] * 3 + ["b"] * 3 + ["c"] * 450
    assert sorted(out.collect()) == [(7, "z"), *((11 + i, name) for i, name in enumerate(names))]
