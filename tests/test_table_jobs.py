import pytest

from rollcall.plans import distro as dj
from rollcall.plans import logs
from rollcall.plans import tables as tb
from tests.compare import assert_same, duck

CASES = [
    (tb.number_rows, dj.NUMBER_ROWS_SQL),
    (tb.exclude_rejected_rows, dj.EXCLUDE_REJECTED_ROWS_SQL),
    (tb.union_distinct_rosters, tb.UNION_DISTINCT_ROSTERS_SQL),
    (tb.strip_string_cells, tb.STRIP_STRING_CELLS_SQL),
    (tb.publish_roster_snapshot, tb.PUBLISH_ROSTER_SNAPSHOT_SQL),
    (tb.append_numbered_rows, tb.APPEND_NUMBERED_ROWS_SQL),
    (logs.collect_errors, logs.COLLECT_ERRORS_SQL),
    (logs.drain_errors, logs.DRAIN_ERRORS_SQL),
    (logs.apply_setting_changes, logs.APPLY_SETTING_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_matches_oracle(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_declared_read_fails_on_nonconforming(spark, scratch_dir):
    from rollcall.sources.tables import SchemaMismatch, read_directory

    spark.createDataFrame([(1, "EX")], "entry_id string, entry_type string").write.parquet(f"{scratch_dir}/bad")
    with pytest.raises(SchemaMismatch):
        read_directory(spark, f"{scratch_dir}/bad")
