"""Streaming jobs: each streams one table's files to completion and returns the result.

The stream reads the table in ``tables_dir``, a single file or a folder of part files,
runs until everything available is processed and returns the table its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import frames
from rollcall.plans import inputs
from rollcall.plans.sync import DISTRO_COLUMNS, TEAM_COLUMNS, roster_counts
from rollcall.plans.xml_jobs import loaded_contacts
from rollcall.session import work_dir
from rollcall.sources import schemas, snapshots
from rollcall.streaming import streams


def _stream(spark, tables_dir, name):
    # A glob for the exact name: a plain path to a stream has to be a folder.
    return streams.parquet_stream(spark, f"{tables_dir.rstrip('/')}/{name}[.]parquet", schemas.TABLES[name])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stage_contacts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stage directory entries as they arrive; returns the staged contacts table."""
    work = work or work_dir(spark, "stream_stage_contacts")
    sink = f"{work}/staged_contacts"
    _run(streams.start_staging(_stream(spark, tables_dir, "address_entries"), sink, f"{work}/checkpoint"))
    return spark.read.parquet(sink)


def stream_collect_errors(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Maintain the error buckets from arriving batches; returns the nested buckets."""
    work = work or work_dir(spark, "stream_collect_errors")
    sink = f"{work}/buckets"
    _run(streams.start_error_buckets(_stream(spark, tables_dir, "error_batches"), sink, f"{work}/checkpoint"))
    return frames.collect_errors(spark.read.parquet(sink))


def stream_apply_setting_changes(spark: SparkSession, tables_dir: str, work: str | None = None,
                                 buckets: int | None = None) -> DataFrame:
    """Keep the settings store current from the arriving change log."""
    work = work or work_dir(spark, "stream_settings")
    store = f"{work}/store"
    buckets = streams.init_store(spark, store, inputs.table(spark, tables_dir, "settings_store"), buckets)
    _run(
        streams.start_setting_changes(
            spark, _stream(spark, tables_dir, "setting_changes"), store, f"{work}/checkpoint", buckets
        )
    )
    return streams.store_state(spark, store)


def stream_load_xml_files(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load XML files as they land; returns the loaded contact records."""
    work = work or work_dir(spark, "stream_xml")
    target, errors = f"{work}/contacts", f"{work}/errors"
    _run(streams.start_xml_loading(spark, _stream(spark, tables_dir, "xml_files"), target, errors, f"{work}/checkpoint"))
    return loaded_contacts(spark, target)


def stream_sync_snapshots(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Reconcile both rosters per arriving export; returns the latest rosters' sizes
    and the number of published versions."""
    work = work or work_dir(spark, "stream_sync")
    root = f"{work}/rosters"
    distro = inputs.table(spark, tables_dir, "distro_roster").select(*DISTRO_COLUMNS)
    team = inputs.table(spark, tables_dir, "team_roster").select(*TEAM_COLUMNS)
    employees = inputs.table(spark, tables_dir, "employee_directory")
    _run(
        streams.start_roster_sync(
            spark, _stream(spark, tables_dir, "address_entries"), distro, team, employees, root, f"{work}/checkpoint"
        )
    )
    version = snapshots.current_version(spark, root)
    if version is None:
        d, t = distro, team
    else:
        d = snapshots.read_version(spark, root, "distro_roster", version)
        t = snapshots.read_counted(spark, root, "team_roster", version, "copies")
    from pyspark.sql import functions as F

    exports = spark.read.json(f"{root}/_manifests").select("version").distinct().count() if version else 0
    return roster_counts(spark, d, t).withColumn("exports", F.lit(exports).cast("bigint"))
