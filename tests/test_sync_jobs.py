import pytest

from rollcall.plans import sync
from rollcall.plans import sync_sql as q
from tests.compare import assert_same, duck

CASES = [
    (sync.sync_distro, q.SYNC_DISTRO_SQL),
    (sync.sync_distro_strict, q.SYNC_DISTRO_STRICT_SQL),
    (sync.sync_team, q.SYNC_TEAM_SQL),
    (sync.sync_team_strict, q.SYNC_TEAM_STRICT_SQL),
    (sync.sync_rosters, q.SYNC_ROSTERS_SQL),
    (sync.sync_rosters_strict, q.SYNC_ROSTERS_STRICT_SQL),
    (sync.distro_changes, q.DISTRO_CHANGES_SQL),
    (sync.distro_sync_counts, q.DISTRO_SYNC_COUNTS_SQL),
    (sync.team_changes, q.TEAM_CHANGES_SQL),
    (sync.team_sync_counts, q.TEAM_SYNC_COUNTS_SQL),
    (sync.assign_cat_ids, q.ASSIGN_CAT_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_matches_oracle(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_pending_renames(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(sync.pending_renames(spark, tables), duck(tables), q.PENDING_RENAMES_SQL)


def test_pending_renames_is_second_run_work(spark, tables_small):
    """Every pending rename is exactly what a second run changes in those names."""
    from rollcall.plans import inputs
    from rollcall.operators.pipelines import sync_distro

    contacts = inputs.contacts(spark, tables_small)
    employees = inputs.table(spark, tables_small, "employee_directory")
    first = sync_distro(inputs.table(spark, tables_small, "distro_roster"), contacts, employees).cache()
    second = sync_distro(first, contacts, employees)
    pending = {r["distro_id"] for r in sync.pending_renames(spark, tables_small).collect()}
    a = {r["distro_id"]: (r["maiden_name"], r["last_name"]) for r in first.where("distro_id IS NOT NULL").collect()}
    b = {r["distro_id"]: (r["maiden_name"], r["last_name"]) for r in second.where("distro_id IS NOT NULL").collect()}
    renamed = {k for k in a if a[k] != b[k]}
    assert renamed == {k for k in pending if k is not None}
