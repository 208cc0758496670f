"""The reconciliation jobs: sync each roster, publish both, report changes and counts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import match_key
from rollcall.operators import pipelines
from rollcall.operators import reconcile as rc
from rollcall.operators.frames import counted, repeat_rows, with_line_numbers
from rollcall.plans import inputs
from rollcall.session import cut_lineage, work_dir
from rollcall.sources import snapshots

# Email keys holding at least this share of a side are split over tasks in the
# sync jobs (a shared mailbox can hold a large part of a roster).
SKEW_SHARE = 0.01

DISTRO_COLUMNS = ["distro_id", "active", "email", "first_name", "maiden_name", "last_name", "phone", "employee_id"]
TEAM_COLUMNS = ["cat_id", "team", "position", "full_name", "initials", "status", "phone", "email"]


def new_version() -> str:
    """A sortable version id for a run."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"


def stage_once(spark: SparkSession, tables_dir: str, root: str, version: str) -> DataFrame:
    """Stage the contacts of the export once, as a committed table every step reads.

    The written batch cuts the lineage back to the export and survives executor
    loss; a rerun of the same version reuses it.
    """
    folder = snapshots.table_folder(root, "staged_contacts", version)
    if not snapshots.committed(spark, folder):
        inputs.contacts(spark, tables_dir).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _distro_inputs(spark, tables_dir):
    return inputs.table(spark, tables_dir, "distro_roster"), inputs.table(spark, tables_dir, "employee_directory")


def _sync_one(spark, tables_dir, output_dir, name, strict, which):
    root = output_dir or work_dir(spark, name)
    version = new_version()
    contacts = stage_once(spark, tables_dir, root, version)
    if which == "distro":
        distro, employees = _distro_inputs(spark, tables_dir)
        new = pipelines.sync_distro(distro, contacts, employees, strict, skew_share=SKEW_SHARE).select(
            *DISTRO_COLUMNS
        )
        table = "distro_roster"
    else:
        team = inputs.table(spark, tables_dir, "team_roster")
        new = pipelines.sync_team(team, contacts, strict, skew_share=SKEW_SHARE, copies="copies")
        snapshots.publish(spark, root, {"team_roster": new.select(*TEAM_COLUMNS, "copies")}, version, "copies")
        # Files of copies are small however many rows they hold, so few tasks would read them.
        published = snapshots.read_counted(spark, root, "team_roster", version, "copies")
        return repeat_rows(published, "copies").select(*TEAM_COLUMNS)
    folders = snapshots.publish(spark, root, {table: new}, version)
    return spark.read.parquet(folders[table])


def sync_distro(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reconcile the distro roster in default mode and publish it as a new snapshot."""
    return _sync_one(spark, tables_dir, output_dir, "sync_distro", False, "distro")


def sync_distro_strict(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reconcile the distro roster in strict mode (list-1 contacts never count)."""
    return _sync_one(spark, tables_dir, output_dir, "sync_distro_strict", True, "distro")


def sync_team(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reconcile the team roster in default mode and publish it as a new snapshot."""
    return _sync_one(spark, tables_dir, output_dir, "sync_team", False, "team")


def sync_team_strict(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reconcile the team roster in strict mode (one insert per newcomer)."""
    return _sync_one(spark, tables_dir, output_dir, "sync_team_strict", True, "team")


def roster_counts(spark: SparkSession, distro: DataFrame, team: DataFrame) -> DataFrame:
    """One row describing two rosters: sizes, active, enriched, renamed, inactive.

    A column ``copies`` of ``team`` says how often a row counts.
    """
    d = distro.agg(
        F.count(F.lit(1)).alias("distro_rows"),
        F.count(F.when(F.col("active") == 1, 1)).alias("distro_active"),
        F.count("employee_id").alias("with_employee_id"),
        F.count("maiden_name").alias("with_maiden_name"),
    )
    inactive = F.when(match_key("status") == "inactive", F.col("copies"))
    t = counted(team, "copies").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("team_rows"),
        F.coalesce(F.sum(inactive), F.lit(0)).alias("team_inactive"),
    )
    # Two one-row aggregates side by side: a join on a constant of one row each.
    return d.withColumn("_one", F.lit(1)).join(t.withColumn("_one", F.lit(1)), "_one").drop("_one")


def publish_rosters(spark, tables_dir, root, version, strict):
    """Stage once, reconcile both rosters and publish them under one manifest.

    With no contacts at all, both rosters are published exactly as stored.
    """
    contacts = stage_once(spark, tables_dir, root, version)
    distro, employees = _distro_inputs(spark, tables_dir)
    team = inputs.table(spark, tables_dir, "team_roster")
    present = not contacts.isEmpty()
    new_distro = pipelines.sync_distro(distro, contacts, employees, strict, present, SKEW_SHARE).select(
        *DISTRO_COLUMNS
    )
    new_team = pipelines.sync_team(team, contacts, strict, present, SKEW_SHARE, "copies").select(*TEAM_COLUMNS, "copies")
    return snapshots.publish(spark, root, {"distro_roster": new_distro, "team_roster": new_team}, version, "copies")


def sync_rosters(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 version: str | None = None, strict: bool = False) -> DataFrame:
    """The whole job: stage, reconcile both rosters, publish together, report sizes.

    If the export yields no contacts, both rosters are republished unchanged. If only
    one list is empty, its roster is still reconciled, so all of its in-scope members
    are soft-deleted: the empty-batch guard covers the whole batch only. Passing the
    ``version`` of an interrupted run resumes it and publishes exactly once.
    """
    root = output_dir or work_dir(spark, "sync_rosters_strict" if strict else "sync_rosters")
    version = version or new_version()
    folders = publish_rosters(spark, tables_dir, root, version, strict)
    team = snapshots.read_counted(spark, root, "team_roster", version, "copies")
    return roster_counts(spark, spark.read.parquet(folders["distro_roster"]), team)


def sync_rosters_strict(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        version: str | None = None) -> DataFrame:
    """The whole job in strict mode."""
    return sync_rosters(spark, tables_dir, output_dir, version, strict=True)


# ------------------------------------------------------------------ change reports


def _distro_reconciled(spark, tables_dir):
    contacts = stage_once(spark, tables_dir, work_dir(spark, "distro_report"), new_version())
    distro, employees = _distro_inputs(spark, tables_dir)
    return rc.reconcile_distro(distro, contacts, employees), contacts


def _distro_changed() -> F.Column:
    return rc.changed(
        [
            (F.col("active"), F.col("_old_active")),
            (F.col("maiden_name"), F.col("_old_maiden_name")),
            (F.col("last_name"), F.col("_old_last_name")),
            (F.col("employee_id"), F.col("_old_employee_id")),
        ]
    )


def distro_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed change set of one default-mode reconciliation: updates and inserts.

    Only active, maiden_name, last_name and employee_id can change, and the
    reconciliation carries their stored values, so no join back on the id is needed.
    """
    out, contacts = _distro_reconciled(spark, tables_dir)
    if contacts.isEmpty():
        return out.limit(0).select(F.lit("update").alias("change"), *DISTRO_COLUMNS)
    change = F.when(F.col("distro_id").isNull(), F.lit("insert")).when(_distro_changed(), F.lit("update"))
    return out.withColumn("change", change).where(F.col("change").isNotNull()).select("change", *DISTRO_COLUMNS)


def distro_sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per outcome of one reconciliation; a row can count under several."""
    out, contacts = _distro_reconciled(spark, tables_dir)
    if contacts.isEmpty():
        out = inputs.table(spark, tables_dir, "distro_roster").withColumns(
            {f"_old_{c}": F.col(c) for c in ["active", "maiden_name", "last_name", "employee_id"]}
        )
    has_id = F.col("distro_id").isNotNull()

    def old_new(c):
        return ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))

    counts = out.agg(
        F.count(F.when(~has_id, 1)).alias("inserted"),
        F.count(F.when(has_id & (F.col("_old_active") == 0) & (F.col("active") == 1), 1)).alias("reactivated"),
        F.count(F.when(has_id & (F.col("_old_active") == 1) & (F.col("active") == 0), 1)).alias("deactivated"),
        F.count(F.when(has_id & (old_new("maiden_name") | old_new("last_name")), 1)).alias("renamed"),
        F.count(F.when(has_id & old_new("employee_id"), 1)).alias("enriched"),
        F.count(F.when(has_id & ~_distro_changed(), 1)).alias("unchanged"),
    )
    return _outcomes(counts, ["inserted", "reactivated", "deactivated", "renamed", "enriched", "unchanged"])


def _outcomes(counts: DataFrame, names) -> DataFrame:
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("outcome"), F.col(n).alias("rows")) for n in names])).alias("o")
    ).select("o.outcome", "o.rows")


def _team_reconciled(spark, tables_dir):
    contacts = stage_once(spark, tables_dir, work_dir(spark, "team_report"), new_version())
    team = inputs.table(spark, tables_dir, "team_roster")
    if contacts.isEmpty():
        return team.withColumns({"_inserted": F.lit(False), "_old_status": F.col("status")})
    return rc.reconcile_team(team, contacts)


def team_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed change set of one default-mode team reconciliation (only status changes)."""
    out = _team_reconciled(spark, tables_dir)
    change = F.when(F.col("cat_id").isNull(), F.lit("insert")).when(
        ~F.col("status").eqNullSafe(F.col("_old_status")), F.lit("update")
    )
    return out.withColumn("change", change).where(F.col("change").isNotNull()).select("change", *TEAM_COLUMNS)


def team_sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted, deactivated and unchanged.

    A newcomer counts once per stored row with the same initials, as the default insert
    copies it; the copies are summed, not made.
    """
    contacts = stage_once(spark, tables_dir, work_dir(spark, "team_counts"), new_version())
    team = inputs.table(spark, tables_dir, "team_roster")
    newcomers = rc.with_collisions(team, rc.new_team_contacts(team, contacts))
    inserted = newcomers.agg(
        F.coalesce(F.sum(F.greatest("colliding_rows", F.lit(1))), F.lit(0)).cast("bigint").alias("inserted")
    )
    if contacts.isEmpty():
        status = F.col("status")
        flagged = team
    else:
        status = rc.deactivate_status(F.col("present"))
        flagged = rc.team_presence(team, contacts)
    same = status.eqNullSafe(F.col("status"))
    stored = flagged.agg(
        F.count(F.when(~same, 1)).alias("deactivated"),
        F.count(F.when(same, 1)).alias("unchanged"),
    )
    outcomes = ["inserted", "deactivated", "unchanged"]
    counts = inserted.unionByName(stored, allowMissingColumns=True).agg(*[F.sum(name).alias(name) for name in outcomes])
    return _outcomes(counts, outcomes)


def assign_ids(df: DataFrame, id_col: str, order_by, start: F.Column, copies: str | None = None) -> DataFrame:
    """Give rows with a NULL ``id_col`` ids start+1, start+2, ... in ``order_by`` order.

    ``start`` is a one-row scalar (such as the largest existing id). Numbering uses
    the distributed line numbers, never a single-partition window.

    ``copies`` names a column that says how many rows a row without id stands for. Such a
    row takes as many consecutive ids, and its copies are made after the sort.
    """
    columns = [c for c in df.columns if c != copies]
    numbered = with_line_numbers(df.where(F.col(id_col).isNull()), order_by, "_n", copies)
    line = F.col("_n")
    if copies:
        numbered = repeat_rows(numbered, copies, "_nth")
        line = line + F.col("_nth")
    numbered = numbered.withColumn(id_col, (start + line + 1).cast("bigint"))
    return df.where(F.col(id_col).isNotNull()).select(*columns).unionByName(numbered.select(*columns))


def assign_cat_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for inserted team rows, continuing from the largest stored cat_id.

    New rows are numbered in (email, full_name, initials, phone) order, NULL first.
    """
    team = inputs.table(spark, tables_dir, "team_roster")
    synced = pipelines.sync_team(team, inputs.contacts(spark, tables_dir), copies="copies")
    synced = cut_lineage(synced.select(*TEAM_COLUMNS, "copies"))
    start = team.agg(F.coalesce(F.max("cat_id"), F.lit(0)).alias("m")).scalar()
    order = [F.col(c).asc_nulls_first() for c in ["email", "full_name", "initials", "phone"]]
    return assign_ids(synced, "cat_id", order, start, "copies")


def pending_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of one default-mode reconciliation that the next run would rename.

    Renaming needs an active row, and reactivation runs after renaming, so a person
    who returns under a new surname is renamed only on the following run. These are
    the active rows of the reconciled roster whose stored surname is a list-0
    contact's maiden name (first names equal) and whose maiden or last name would
    change: the work a second run has to do.
    """
    from rollcall.operators.matching import lookup_join

    out, contacts = _distro_reconciled(spark, tables_dir)
    if contacts.isEmpty():
        return out.limit(0).select(
            "distro_id", "first_name", "last_name",
            F.col("maiden_name").alias("new_maiden_name"), F.col("last_name").alias("new_last_name"),
        )
    roster = out.select(*DISTRO_COLUMNS)
    joined = lookup_join(
        roster, [match_key("first_name"), match_key("last_name")], rc.rename_targets(contacts), ["_rn_f", "_rn_m"]
    )
    new_m, new_l = F.col("_pair.maiden_name"), F.col("_pair.last_name")
    pending = (
        (F.col("active") == 1)
        & F.col("_pair").isNotNull()
        & (~new_m.eqNullSafe(F.col("maiden_name")) | ~new_l.eqNullSafe(F.col("last_name")))
    )
    return joined.where(pending).select(
        "distro_id", "first_name", "last_name", new_m.alias("new_maiden_name"), new_l.alias("new_last_name")
    )
