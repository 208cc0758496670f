"""Jobs over the team roster (list 1): presence, initials, inserts, soft-deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import full_name, initials, match_key
from rollcall.operators import reconcile as rc
from rollcall.operators.matching import lookup_join
from rollcall.plans import inputs
from rollcall.plans.sync_sql import FN, K, SCOPE, _t_rules
from rollcall.plans.contacts import STAGED_CONTACTS_SQL

TEAM_COLUMNS = ["cat_id", "team", "position", "full_name", "initials", "status", "phone", "email"]
INSERT_COLUMNS = ["team", "position", "full_name", "initials", "status", "phone", "email"]

_INI2 = "coalesce(left(c.first_name, 1), '') || coalesce(left(c.last_name, 1), '')"
_NEW = STAGED_CONTACTS_SQL + f"""
, c1 AS (SELECT * FROM contacts WHERE table_type = 1),
new_c AS (SELECT * FROM c1 c WHERE NOT EXISTS (SELECT 1 FROM team_roster t WHERE {_t_rules('t', 'c')}))
"""

TEAM_MATCH_FLAGS_SQL = _NEW + f"""
SELECT t.cat_id, EXISTS (SELECT 1 FROM c1 c WHERE {_t_rules('t', 'c')}) AS present FROM team_roster t
"""

TEAM_INITIALS_SQL = _NEW + f"""
SELECT c.email, c.first_name, c.last_name, {_INI2} AS initials2,
       EXISTS (SELECT 1 FROM team_roster t WHERE {K('t.initials')} = {K(_INI2)}) AS taken,
       coalesce(left(c.first_name, 1), '') || coalesce(left(c.last_name,
         CASE WHEN EXISTS (SELECT 1 FROM team_roster t WHERE {K('t.initials')} = {K(_INI2)}) THEN 2 ELSE 1 END), '')
         AS initials
FROM c1 c
"""

INITIALS_COLLISIONS_SQL = _NEW + f"""
SELECT c.email, c.first_name, c.last_name, {_INI2} AS initials2,
       (SELECT count(*) FROM team_roster t WHERE {K('t.initials')} = {K(_INI2)}) AS colliding_rows
FROM new_c c
"""

INSERT_TEAM_MEMBERS_SQL = _NEW + f"""
SELECT 'CAT' AS team, 'Member' AS position, {FN('c.first_name', 'c.last_name')} AS full_name,
       coalesce(left(c.first_name, 1), '') || coalesce(left(c.last_name,
         CASE WHEN t.marker IS NULL THEN 1 ELSE 2 END), '') AS initials,
       'Active' AS status, c.phone, c.email
FROM new_c c LEFT JOIN (SELECT 1 AS marker, initials FROM team_roster) t ON {K(_INI2)} = {K('t.initials')}
"""

INSERT_TEAM_MEMBERS_STRICT_SQL = _NEW + f"""
SELECT 'CAT' AS team, 'Member' AS position, {FN('c.first_name', 'c.last_name')} AS full_name,
       coalesce(left(c.first_name, 1), '') || coalesce(left(c.last_name,
         CASE WHEN EXISTS (SELECT 1 FROM team_roster t WHERE {K('t.initials')} = {K(_INI2)}) THEN 2 ELSE 1 END), '')
         AS initials,
       'Active' AS status, c.phone, c.email
FROM new_c c
"""

DEACTIVATE_TEAM_ABSENT_SQL = _NEW + f"""
SELECT t.cat_id, t.team, t.position, t.full_name, t.initials,
       CASE WHEN EXISTS (SELECT 1 FROM contacts)
                 AND {K('t.status')} = 'active' AND {K('t.team')} IN {SCOPE}
                 AND NOT EXISTS (SELECT 1 FROM c1 c WHERE {_t_rules('t', 'c')})
            THEN 'InActive' ELSE t.status END AS status,
       t.phone, t.email
FROM team_roster t
"""

TEAM_RETURNERS_BLOCKED_SQL = _NEW + f"""
SELECT email, first_name, last_name, matched_rows FROM (
  SELECT c.email, c.first_name, c.last_name,
         (SELECT count(*) FROM team_roster t WHERE {_t_rules('t', 'c')}) AS matched_rows,
         (SELECT count(*) FROM team_roster t WHERE {_t_rules('t', 'c')}
            AND {K('t.status')} = 'active') AS active_rows
  FROM c1 c)
WHERE matched_rows > 0 AND active_rows = 0
"""


def _team_and_contacts(spark, tables_dir):
    return inputs.table(spark, tables_dir, "team_roster"), inputs.contacts(spark, tables_dir)


def team_match_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether some list-1 contact matches each team row (T1, T2 or T3)."""
    team, contacts = _team_and_contacts(spark, tables_dir)
    return rc.team_presence(team.select("cat_id", "full_name", "email"), contacts).select("cat_id", "present")


def team_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initials each list-1 contact would get: two letters, or three when taken."""
    team, contacts = _team_and_contacts(spark, tables_dir)
    people = rc.with_collisions(team, contacts.where(F.col("table_type") == 1))
    taken = F.col("colliding_rows") > 0
    return people.select(
        "email", "first_name", "last_name", "initials2", taken.alias("taken"),
        initials("first_name", "last_name", taken).alias("initials"),
    )


def initials_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new list-1 contact, how many stored rows share its two-letter initials."""
    team, contacts = _team_and_contacts(spark, tables_dir)
    people = rc.with_collisions(team, rc.new_team_contacts(team, contacts))
    return people.select("email", "first_name", "last_name", "initials2", F.col("colliding_rows").cast("bigint"))


def insert_team_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the default mode inserts: one copy per stored row sharing the initials."""
    team, contacts = _team_and_contacts(spark, tables_dir)
    return rc.team_inserts(team, contacts, strict=False).select(*INSERT_COLUMNS)


def insert_team_members_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the strict mode inserts: exactly one per new list-1 contact."""
    team, contacts = _team_and_contacts(spark, tables_dir)
    return rc.team_inserts(team, contacts, strict=True).select(*INSERT_COLUMNS)


def deactivate_team_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent in-scope active members become 'InActive' (the soft-delete alone)."""
    team, contacts = _team_and_contacts(spark, tables_dir)
    if contacts.isEmpty():
        return team.select(*TEAM_COLUMNS)
    return rc.deactivate_in_scope(team, contacts).select(*TEAM_COLUMNS)


def team_returners_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-1 people back on the list whose matched rows are all inactive.

    The team roster has no reactivation, so they stay inactive.
    """
    team, contacts = _team_and_contacts(spark, tables_dir)
    return returners_blocked(team, contacts.where(F.col("table_type") == 1))


def returners_blocked(team: DataFrame, people: DataFrame) -> DataFrame:
    """Contacts matching at least one team row, none of them with status 'Active'.

    ``matched_rows`` counts distinct rows matched under T1, T2 or T3 without pairing
    a contact with each row it matches (a shared mailbox would make that quadratic).
    A row has one email key and one name key, so by inclusion-exclusion

        |E u A u B| = |E| + |A| + |B| - |E n A| - |E n B|   (A, B disjoint when the
                                                               two name keys differ)

    where E holds the rows with the contact's email key, A and B the rows with its
    F(first, last) and F(first, maiden) keys. Every term is a row count per key, or
    per (email key, name key) pair, pre-aggregated on the roster and looked up with
    an equi-join: five lookups, no fan-out. Active rows are counted the same way.
    """
    active = (match_key("status") == "active").cast("int")
    rows = team.select(match_key("email").alias("_e"), match_key("full_name").alias("_n"), active.alias("_a"))

    def per(cols, name):
        agg = rows.where(reduce_and([F.col(c).isNotNull() for c in cols])).groupBy(*cols).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.sum("_a").alias(f"{name}_act")
        )
        return agg

    by_e, by_n, by_en = per(["_e"], "e"), per(["_n"], "n"), per(["_e", "_n"], "en")
    keyed = people.select(
        "email", "first_name", "last_name",
        match_key("email").alias("_ce"),
        match_key(full_name("first_name", "last_name")).alias("_ca"),
        match_key(full_name("first_name", "maiden_name")).alias("_cb"),
    )

    def look(df, table, on, suffix):
        t = table.select(*[F.col(a).alias(f"{a}{suffix}") for a in table.columns])
        return lookup_join(df, [F.col(c) for c, _ in on], t, [f"{r}{suffix}" for _, r in on])

    j = look(keyed, by_e, [("_ce", "_e")], "_1")
    j = look(j, by_n, [("_ca", "_n")], "_2")
    j = look(j, by_n, [("_cb", "_n")], "_3")
    j = look(j, by_en, [("_ce", "_e"), ("_ca", "_n")], "_4")
    j = look(j, by_en, [("_ce", "_e"), ("_cb", "_n")], "_5")
    distinct_b = ~F.col("_ca").eqNullSafe(F.col("_cb"))

    def total(kind):
        def z(c):
            return F.coalesce(F.col(c), F.lit(0))

        b = F.when(distinct_b, z(f"n_{kind}_3") - z(f"en_{kind}_5")).otherwise(F.lit(0))
        return z(f"e_{kind}_1") + z(f"n_{kind}_2") - z(f"en_{kind}_4") + b

    counted = j.withColumns({"matched_rows": total("rows").cast("bigint"), "_active": total("act")})
    return counted.where((F.col("matched_rows") > 0) & (F.col("_active") == 0)).select(
        "email", "first_name", "last_name", "matched_rows"
    )


def reduce_and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
