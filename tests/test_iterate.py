from pyspark.sql import functions as F

from rollcall.plans import iterate, sync
from rollcall.plans import sync_sql as q
from tests.compare import duck, rows_of_duck, rows_of_spark


def test_merge_equals_sync_with_new_ids(spark, tables_small, scratch_dir):
    store = f"{scratch_dir}/store"
    merged = iterate.merge_distro_changes(spark, tables_small, store=store, buckets=4)
    top = spark.read.parquet(f"{tables_small}/distro_roster.parquet").agg(F.max("distro_id")).first()[0]
    new_ids = [r[0] for r in merged.where(F.col("distro_id") > top).select("distro_id").collect()]
    assert len(new_ids) == len(set(new_ids))
    as_sync = merged.withColumn("distro_id", F.when(F.col("distro_id") <= top, F.col("distro_id")))
    con = duck(tables_small)
    assert rows_of_spark(as_sync) == rows_of_duck(con, q.SYNC_DISTRO_SQL)
    again = iterate.merge_distro_changes(spark, tables_small, store=store, buckets=4)
    assert rows_of_spark(again) == rows_of_spark(merged)


def test_until_stable_and_resume(spark, tables_small, scratch_dir):
    work = f"{scratch_dir}/w"
    row = iterate.sync_until_stable(spark, tables_small, work=work).first()
    assert row["stable"] and row["runs"] >= 2
    first = sync.sync_rosters(spark, tables_small).first()
    assert row["distro_rows"] >= first["distro_rows"]
    resumed = iterate.sync_until_stable(spark, tables_small, work=work).first()
    assert resumed == row


def _repeat_oracle(con, max_runs=10):
    """Brute force: rerun the OR-form statements on their own output until stable."""
    from rollcall.plans.contacts import STAGED_CONTACTS_SQL

    con.execute("CREATE OR REPLACE TABLE d_cur AS SELECT * FROM distro_roster")
    con.execute("CREATE OR REPLACE TABLE t_cur AS SELECT * FROM team_roster")
    runs, stable = 0, False
    while not stable and runs < max_runs:
        runs += 1
        con.execute(
            "CREATE OR REPLACE TABLE d_next AS " + STAGED_CONTACTS_SQL + q.distro_ctes(False, "d_cur")
            + f"SELECT {q.DISTRO_OUT} FROM synced_distro"
        )
        con.execute(
            "CREATE OR REPLACE TABLE t_next AS " + STAGED_CONTACTS_SQL + q.team_ctes(False, "t_cur")
            + f"SELECT {q.TEAM_OUT} FROM synced_team"
        )
        same = all(
            con.execute(f"SELECT count(*) FROM ((SELECT * FROM {a} EXCEPT ALL SELECT * FROM {b}) UNION ALL "
                        f"(SELECT * FROM {b} EXCEPT ALL SELECT * FROM {a}))").fetchone()[0] == 0
            for a, b in (("d_cur", "d_next"), ("t_cur", "t_next"))
        )
        con.execute("CREATE OR REPLACE TABLE d_cur AS SELECT * FROM d_next")
        con.execute("CREATE OR REPLACE TABLE t_cur AS SELECT * FROM t_next")
        stable = same
    counts = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE active = 1), count(employee_id), count(maiden_name) FROM d_cur"
    ).fetchone() + con.execute(
        "SELECT count(*), count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'inactive') FROM t_cur"
    ).fetchone()
    return (runs, stable) + tuple(counts)


def test_until_stable_matches_repeated_oracle(spark, tables_small):
    want = _repeat_oracle(duck(tables_small))
    got = tuple(iterate.sync_until_stable(spark, tables_small).first())
    assert got == want
