"""Jobs that run the reconciliation more than once or merge it into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import reconcile as rc
from rollcall.operators.frames import counted
from rollcall.plans import inputs
from rollcall.plans.sync import (
    DISTRO_COLUMNS,
    TEAM_COLUMNS,
    _distro_changed,
    assign_ids,
    roster_counts,
    stage_once,
)
from rollcall.session import work_dir
from rollcall.sources import keyed_store, snapshots

# Between runs, the copies of a new team row stay one row with their number.
COUNTED_TEAM_COLUMNS = [*TEAM_COLUMNS, "copies"]


def _run_tables(distro, team, contacts, employees):
    d = rc.reconcile_distro(distro, contacts, employees)
    d = d.withColumn("_changed", F.col("_inserted") | _distro_changed())
    t = rc.reconcile_team(team, contacts, copies="copies")
    t = t.withColumn("_changed", F.col("_inserted") | ~F.col("status").eqNullSafe(F.col("_old_status")))
    return (
        d.select(*DISTRO_COLUMNS, "_inserted", "_changed"),
        t.select(*COUNTED_TEAM_COLUMNS, "_inserted", "_changed"),
    )


def _same_rows(prev: DataFrame, new: DataFrame, changed_rows: int, inserted_rows: int) -> bool:
    """Whether a run left a roster equal as a multiset of rows.

    No changed row means equal. An insert adds a row and nothing is ever deleted,
    so the sizes differ. Otherwise (updates only, same size) rows could still have
    swapped values, so the multisets are compared exactly. A column ``copies`` says how
    often a row occurs.
    """
    if changed_rows == 0:
        return True
    if inserted_rows > 0:
        return False
    before, after = counted(prev, "copies"), counted(new, "copies")
    both = before.unionByName(after.withColumn("copies", -F.col("copies")))
    values = [c for c in both.columns if c != "copies"]
    return both.groupBy(*values).agg(F.sum("copies").alias("copies")).where("copies <> 0").isEmpty()


def sync_until_stable(spark: SparkSession, tables_dir: str, work: str | None = None,
                      output_dir: str | None = None, max_runs: int = 10) -> DataFrame:
    """Repeat the default-mode job on one export until neither roster changes.

    Renames of returning people only happen on the run after they are reactivated,
    so one run is not a fixpoint. Each run's rosters are committed under
    ``<work>/runs`` with a status row; a restart with the same ``work`` resumes
    after the last completed run. In them, the copies of a new team row are one row with
    their number; they are made once, at the end. Only the final rosters are published, under
    ``output_dir`` (default ``<work>/final``). Returns one row: runs, stable and the
    sizes of the final rosters.
    """
    work = work or work_dir(spark, "sync_until_stable")
    runs_root, final_root = f"{work}/runs", output_dir or f"{work}/final"
    contacts = stage_once(spark, tables_dir, work, "staged")
    employees = inputs.table(spark, tables_dir, "employee_directory")
    distro = inputs.table(spark, tables_dir, "distro_roster").select(*DISTRO_COLUMNS)
    team = counted(inputs.table(spark, tables_dir, "team_roster").select(*TEAM_COLUMNS), "copies")
    runs, stable = 0, False
    last = snapshots.current_version(spark, runs_root)
    if last is not None:
        runs = int(last)
        distro = snapshots.read_version(spark, runs_root, "distro_roster", last).select(*DISTRO_COLUMNS)
        team = snapshots.read_version(spark, runs_root, "team_roster", last)
        team = counted(team, "copies").select(*COUNTED_TEAM_COLUMNS)
        stable = bool(snapshots.read_version(spark, runs_root, "status", last).first()["stable"])
    if contacts.isEmpty() and runs == 0:
        runs, stable = 1, True
    while not stable and runs < max_runs:
        runs += 1
        version = f"{runs:04d}"
        d_new, t_new = _run_tables(distro, team, contacts, employees)
        written = {}
        for name, df in (("distro_roster", d_new), ("team_roster", t_new)):
            folder = snapshots.table_folder(runs_root, name, version)
            if not snapshots.committed(spark, folder):
                df.write.mode("overwrite").parquet(folder)
            written[name] = spark.read.parquet(folder)
        same = True
        for name, prev, cols in (("distro_roster", distro, DISTRO_COLUMNS), ("team_roster", team, COUNTED_TEAM_COLUMNS)):
            stats = written[name].agg(
                F.count(F.when(F.col("_changed"), 1)).alias("c"), F.count(F.when(F.col("_inserted"), 1)).alias("i")
            ).first()
            same = same and _same_rows(prev, written[name].select(*cols), stats["c"], stats["i"])
        status = spark.createDataFrame([(runs, same)], "run int, stable boolean")
        snapshots.publish(spark, runs_root, {**written, "status": status}, version)
        distro = written["distro_roster"].select(*DISTRO_COLUMNS)
        team = written["team_roster"].select(*COUNTED_TEAM_COLUMNS)
        stable = same
    folders = snapshots.publish(spark, final_root, {"distro_roster": distro, "team_roster": team}, "final", "copies")
    team = snapshots.read_counted(spark, final_root, "team_roster", "final", "copies")
    counts = roster_counts(spark, spark.read.parquet(folders["distro_roster"]), team)
    return counts.select(F.lit(runs).alias("runs"), F.lit(stable).alias("stable"), *counts.columns)


def merge_distro_changes(spark: SparkSession, tables_dir: str, store: str | None = None,
                         buckets: int | None = None, merge_id: str = "1") -> DataFrame:
    """Merge one default-mode reconciliation into the stored distro table by key.

    The stored table (created from the roster if absent) is bucketed by distro_id.
    Changed rows are updated, unchanged rows are left in place and new rows get ids
    above every existing one; no row is deleted. Only buckets holding a changed or
    new id are rewritten. Returns the stored table after the merge.
    """
    root = work_dir(spark, "distro_store") if store is None else None
    store = store or f"{root}/store"
    work = f"{store.rstrip('/')}_merges"
    roster = inputs.table(spark, tables_dir, "distro_roster").select(*DISTRO_COLUMNS)
    buckets = keyed_store.ensure_keyed(spark, store, roster, "distro_id", buckets)
    merged = f"{work}/merge={merge_id}/applied"
    if not snapshots.committed(spark, merged):
        stored = keyed_store.read_keyed(spark, store, roster.schema)
        contacts = stage_once(spark, tables_dir, work, f"contacts-{merge_id}")
        employees = inputs.table(spark, tables_dir, "employee_directory")
        if not contacts.isEmpty():
            out = rc.reconcile_distro(stored, contacts, employees)
            updates = out.where(F.col("distro_id").isNotNull() & _distro_changed()).select(*DISTRO_COLUMNS)
            start = stored.agg(F.coalesce(F.max("distro_id"), F.lit(0)).alias("m")).scalar()
            order = [F.col(c).asc_nulls_first() for c in DISTRO_COLUMNS[1:]]
            inserts = assign_ids(out.where(F.col("distro_id").isNull()).select(*DISTRO_COLUMNS), "distro_id", order, start)
            keyed_store.merge_keyed(spark, store, updates.unionByName(inserts), "distro_id", buckets, work, merge_id)
    return keyed_store.read_keyed(spark, store, roster.schema)
