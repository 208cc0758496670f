"""Roster inputs derived from ``customer``: 15 scenarios, one per key residue.

The people, lists and rosters below are made up from customer keys for the test.
"""

import pytest

from rollcall.operators.contacts import stage_contacts
from rollcall.operators.pipelines import sync_distro, sync_team
from rollcall.operators.reconcile import missing_contacts
from rollcall.plans.sync import roster_counts

PEOPLE = """
WITH keyed AS (
  SELECT c_custkey AS k, c_custkey % 15 AS s, CAST(floor(c_custkey / 15) AS INT) AS b,
         CAST(c_custkey AS STRING) AS ks
  FROM customer
)
SELECT k, s, ks,
       CASE WHEN s = 8 THEN 'Z' ELSE chr(65 + b % 25) END || 'f' || ks AS fn,
       chr(65 + CAST(floor(b / 25) AS INT) % 26) || 'l' || ks AS ln,
       CASE WHEN s IN (4, 5, 13) THEN 'Old' || ks END AS mn,
       'user' || ks || '@example.com' AS em
FROM keyed
"""

EXPECTED = {
    "sf0.001": {False: (80, 70, 60, 10, 110, 20), True: (80, 60, 60, 10, 70, 20)},
    "sf0.01": {False: (800, 700, 600, 100, 1100, 200), True: (800, 600, 600, 100, 700, 200)},
}


def build(spark, tables):
    spark.read.parquet(f"{tables}/customer.parquet").createOrReplaceTempView("customer")
    spark.sql(PEOPLE).createOrReplaceTempView("people")
    entries = spark.sql("""
      SELECT k AS entry_id, 'EX' AS entry_type,
             CASE WHEN s <= 6 THEN 'strategic' WHEN s = 14 THEN 'sales' ELSE 'CostAssurance' END AS group_name,
             array(named_struct('email', em, 'first_name', fn,
                                'display_name', fn || coalesce(' (' || mn || ')', '') || ' ' || ln,
                                'last_name', ln, 'phone', ' 555-' || ks || ' ')) AS members,
             CAST(NULL AS TIMESTAMP) AS exported_at
      FROM people WHERE s NOT IN (3, 10, 11)""")
    distro = spark.sql("""
      SELECT k AS distro_id, CASE WHEN s IN (2, 5, 7) THEN 0 ELSE 1 END AS active,
             CASE WHEN s = 6 THEN em WHEN mn IS NOT NULL THEN upper('old.' || em) ELSE upper(em) END AS email,
             fn AS first_name, CAST(NULL AS STRING) AS maiden_name,
             CASE WHEN s = 6 THEN 'Other' || ks ELSE coalesce(mn, ln) END AS last_name,
             '555' || ks AS phone, CAST(NULL AS BIGINT) AS employee_id
      FROM people WHERE s IN (0, 2, 3, 4, 5, 6, 7)""")
    employees = spark.sql(
        "SELECT k + 1000000 AS employee_id, fn || ' ' || coalesce(mn, ln) AS name FROM people WHERE s <= 5"
    )
    team = spark.sql("""
      SELECT k AS cat_id, CASE WHEN s = 11 THEN 'Finance' ELSE 'CAT' END AS team, 'Member' AS position,
             fn || ' ' || coalesce(mn, ln) AS full_name, left(fn, 1) || left(ln, 1) AS initials,
             CASE WHEN s = 12 THEN 'InActive' ELSE 'Active' END AS status, '555' || ks AS phone,
             CASE WHEN mn IS NOT NULL THEN upper('old.' || em) ELSE upper(em) END AS email
      FROM people WHERE s IN (7, 10, 11, 12, 13)""")
    return stage_contacts(entries).cache(), distro, employees, team


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_missing_slice(spark, sf):
    import os

    contacts, distro, _, _ = build(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf))
    n = 10 if sf == "sf0.001" else 100
    assert missing_contacts(distro, contacts).count() == n
    plan = missing_contacts(distro, contacts)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_expected_counts(spark, sf, strict):
    import os

    contacts, distro, employees, team = build(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf))
    counts = roster_counts(
        spark, sync_distro(distro, contacts, employees, strict), sync_team(team, contacts, strict)
    ).first()
    assert tuple(counts) == EXPECTED[sf][strict]
