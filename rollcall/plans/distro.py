"""Jobs over the distro roster (list 0): matching reports, single steps, the sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import full_name, lookup_name, match_key
from rollcall.operators import reconcile as rc
from rollcall.operators.matching import in_key_sets, union_keys
from rollcall.operators.profiling import duplicate_roster_emails as _dup_emails
from rollcall.operators.profiling import hot_keys, roster_email_key
from rollcall.plans import inputs
from rollcall.plans.contacts import STAGED_CONTACTS_SQL

DISTRO_COLUMNS = ["distro_id", "active", "email", "first_name", "maiden_name", "last_name", "phone", "employee_id"]


def _k(c) -> F.Column:
    return match_key(c)


# DuckDB statements. ``K(x)`` in the comments means lower(rtrim(x, ' ')): equality
# ignoring case and trailing spaces, NULL matching nothing. The rules are written in
# their OR form, independent of the one-join-per-rule plan the library uses.
_N = "lower(rtrim({}, ' '))"


def _kq(col: str) -> str:
    return _N.format(col)


N_RULES_SQL = (
    f"(({_kq('c.first_name')} = {_kq('d.first_name')} AND {_kq('c.last_name')} = {_kq('d.last_name')})"
    f" OR ({_kq('c.first_name')} = {_kq('d.first_name')} AND {_kq('c.maiden_name')} = {_kq('d.last_name')})"
    f" OR {_kq('c.email')} = {_kq('d.email')})"
)

MISSING_FROM_DISTRO_SQL = STAGED_CONTACTS_SQL + f"""
SELECT email, first_name, maiden_name, last_name, phone FROM contacts c
WHERE table_type = 0 AND NOT EXISTS (SELECT 1 FROM distro_roster d WHERE {N_RULES_SQL})
"""

INSERT_MISSING_DISTRO_SQL = STAGED_CONTACTS_SQL + f"""
SELECT distro_id, active, email, first_name, maiden_name, last_name, phone, employee_id
FROM distro_roster
UNION ALL
SELECT NULL::BIGINT, 1, email, first_name, maiden_name, last_name, phone, NULL::BIGINT
FROM contacts c
WHERE table_type = 0 AND NOT EXISTS (SELECT 1 FROM distro_roster d WHERE {N_RULES_SQL})
"""

DISTRO_NAME_KEYS_SQL = """
SELECT distro_id,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
       coalesce(first_name, '') || ' ' || coalesce(coalesce(maiden_name, last_name), '') AS lookup_name
FROM distro_roster
"""

EMPLOYEE_LOOKUP_SQL = """
SELECT lower(rtrim(name, ' ')) AS name_key, min(employee_id) AS employee_id,
       count(DISTINCT employee_id) AS ids
FROM employee_directory WHERE name IS NOT NULL GROUP BY 1
"""

_LOOKUP_JOIN_SQL = """
WITH lookup AS (
  SELECT lower(rtrim(name, ' ')) AS name_key, min(employee_id) AS employee_id
  FROM employee_directory WHERE name IS NOT NULL GROUP BY 1
), keyed AS (
  SELECT d.*, lower(rtrim(coalesce(first_name, '') || ' ' ||
                          coalesce(coalesce(maiden_name, last_name), ''), ' ')) AS lk
  FROM distro_roster d
)
"""

ENRICH_EMPLOYEE_IDS_SQL = _LOOKUP_JOIN_SQL + """
SELECT k.distro_id, k.active, k.email, k.first_name, k.maiden_name, k.last_name, k.phone,
       CASE WHEN l.name_key IS NOT NULL THEN l.employee_id ELSE k.employee_id END AS employee_id
FROM keyed k LEFT JOIN lookup l ON k.lk = l.name_key
"""

EMPLOYEE_ID_OVERWRITES_SQL = _LOOKUP_JOIN_SQL + """
SELECT k.distro_id, k.employee_id AS old_employee_id, l.employee_id AS new_employee_id
FROM keyed k JOIN lookup l ON k.lk = l.name_key
WHERE k.employee_id IS NOT NULL AND l.employee_id <> k.employee_id
"""

APPLY_DISTRO_RENAMES_SQL = STAGED_CONTACTS_SQL + f"""
, target AS (
  SELECT d.distro_id,
         min({{'m': c.maiden_name, 'l': c.last_name}}) AS pair
  FROM distro_roster d JOIN contacts c
    ON c.table_type = 0 AND {_kq('c.first_name')} = {_kq('d.first_name')}
   AND {_kq('c.maiden_name')} = {_kq('d.last_name')}
  WHERE d.active = 1
  GROUP BY d.distro_id
)
SELECT d.distro_id, d.active, d.email, d.first_name,
       CASE WHEN t.distro_id IS NOT NULL THEN t.pair.m ELSE d.maiden_name END AS maiden_name,
       CASE WHEN t.distro_id IS NOT NULL THEN t.pair.l ELSE d.last_name END AS last_name,
       d.phone, d.employee_id
FROM distro_roster d LEFT JOIN target t ON d.distro_id = t.distro_id
"""

_PRESENT_SQL = STAGED_CONTACTS_SQL + f"""
, flags AS (
  SELECT d.*,
    EXISTS (SELECT 1 FROM contacts c WHERE
      (c.table_type = 0 AND {_kq('c.first_name')} = {_kq('d.first_name')} AND {_kq('c.last_name')} = {_kq('d.last_name')})
      OR ({_kq('c.first_name')} = {_kq('d.first_name')} AND {_kq('c.maiden_name')} = {_kq('d.last_name')})
      OR {_kq('c.email')} = {_kq('d.email')}) AS present,
    EXISTS (SELECT 1 FROM contacts c WHERE c.table_type = 0 AND {N_RULES_SQL}) AS present_strict
  FROM distro_roster d
)
"""

DISTRO_MATCH_FLAGS_SQL = _PRESENT_SQL + """
SELECT distro_id, present, present_strict FROM flags
"""

REFRESH_DISTRO_ACTIVITY_SQL = _PRESENT_SQL + """
SELECT distro_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM contacts) THEN active
            WHEN active = 0 AND present THEN 1
            WHEN active = 1 AND NOT present THEN 0
            ELSE active END AS active,
       email, first_name, maiden_name, last_name, phone, employee_id
FROM flags
"""

MATCH_RULE_COVERAGE_SQL = STAGED_CONTACTS_SQL + f"""
, f AS (
  SELECT
    EXISTS (SELECT 1 FROM contacts c WHERE c.table_type = 0
            AND {_kq('c.first_name')} = {_kq('d.first_name')} AND {_kq('c.last_name')} = {_kq('d.last_name')}) AS n1,
    EXISTS (SELECT 1 FROM contacts c WHERE
            {_kq('c.first_name')} = {_kq('d.first_name')} AND {_kq('c.maiden_name')} = {_kq('d.last_name')}) AS n2,
    EXISTS (SELECT 1 FROM contacts c WHERE {_kq('c.email')} = {_kq('d.email')}) AS n3
  FROM distro_roster d
)
SELECT 'n1_list0' AS rule, count(*) FILTER (WHERE n1) AS rows FROM f
UNION ALL SELECT 'n2', count(*) FILTER (WHERE n2) FROM f
UNION ALL SELECT 'n3', count(*) FILTER (WHERE n3) FROM f
UNION ALL SELECT 'any', count(*) FILTER (WHERE n1 OR n2 OR n3) FROM f
"""

DUPLICATE_ROSTER_EMAILS_SQL = """
SELECT lower(rtrim(email, ' ')) AS email_key, count(*) AS rows,
       count(*) FILTER (WHERE active = 1) AS active_rows
FROM distro_roster WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

HOT_MATCH_KEYS_SQL = """
SELECT lower(rtrim(email, ' ')) AS email_key,
       count(*) / (SELECT count(*) FROM distro_roster)::DOUBLE AS share
FROM distro_roster WHERE email IS NOT NULL GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM distro_roster)::DOUBLE >= 0.0075
"""

NUMBER_ROWS_SQL = """
SELECT *, (row_number() OVER (ORDER BY distro_id) - 1) AS linenumber FROM distro_roster
"""

EXCLUDE_REJECTED_ROWS_SQL = """
SELECT * FROM distro_roster d WHERE NOT EXISTS (
  SELECT 1 FROM distro_roster r
  WHERE (r.active IS NULL OR r.active NOT IN (0, 1)) AND r.distro_id = d.distro_id)
"""


def missing_from_distro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-0 contacts that no distro row matches by N1, N2 or N3: insert candidates."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    return rc.missing_contacts(distro, inputs.contacts(spark, tables_dir)).select(
        "email", "first_name", "maiden_name", "last_name", "phone"
    )


def insert_missing_distro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster plus an active row for each list-0 newcomer (insert step alone)."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    return rc.insert_missing(distro, inputs.contacts(spark, tables_dir)).select(*DISTRO_COLUMNS)


def enrich_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids attached by lookup name, smallest id winning (enrich step alone)."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    employees = inputs.table(spark, tables_dir, "employee_directory")
    return rc.enrich_from_lookup(distro, employees).select(*DISTRO_COLUMNS)


def employee_id_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stored employee id the enrichment would replace by another one."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    employees = inputs.table(spark, tables_dir, "employee_directory")
    enriched = rc.enrich_from_lookup(
        distro.withColumn("_old", F.col("employee_id")), employees
    )
    return enriched.where(
        F.col("_old").isNotNull() & (F.col("employee_id") != F.col("_old"))
    ).select("distro_id", F.col("_old").alias("old_employee_id"), F.col("employee_id").alias("new_employee_id"))


def employee_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One employee id per name key, with the number of ids sharing the key."""
    return rc.employee_lookup(inputs.table(spark, tables_dir, "employee_directory"))


def distro_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full name and employee lookup name of every roster row."""
    d = inputs.table(spark, tables_dir, "distro_roster")
    return d.select(
        "distro_id",
        full_name("first_name", "last_name").alias("full_name"),
        lookup_name("first_name", "maiden_name", "last_name").alias("lookup_name"),
    )


def apply_distro_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows take a list-0 contact's maiden and last name under N2 (rename alone)."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    return rc.apply_renames(distro, inputs.contacts(spark, tables_dir)).select(*DISTRO_COLUMNS)


def refresh_distro_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactivate present and soft-delete absent rows (the flag steps alone)."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    contacts = inputs.contacts(spark, tables_dir)
    if contacts.isEmpty():
        return distro.select(*DISTRO_COLUMNS)
    return rc.refresh_activity(distro, contacts).select(*DISTRO_COLUMNS)


def distro_match_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of every roster row under the default and the strict rule sets.

    Both rule sets compare the row's (first, last) keys, so one join answers N1/N2
    for both, and one more join answers N3 for both.
    """
    distro = inputs.table(spark, tables_dir, "distro_roster")
    c = inputs.contacts(spark, tables_dir)
    l0 = F.col("table_type") == 0
    f, la, m, e = _k("first_name"), _k("last_name"), _k("maiden_name"), _k("email")
    names = in_key_sets(
        distro.select("distro_id", "first_name", "last_name", "email"),
        [f, la],
        {
            "_nd": union_keys([(c, [f, la], l0), (c, [f, m], None)], ["a", "b"]),
            "_ns": union_keys([(c, [f, la], l0), (c, [f, m], l0)], ["a", "b"]),
        },
    )
    emails = in_key_sets(
        names, [e], {"_ed": union_keys([(c, [e], None)], ["a"]), "_es": union_keys([(c, [e], l0)], ["a"])}
    )
    return emails.select(
        "distro_id",
        (F.col("_nd") | F.col("_ed")).alias("present"),
        (F.col("_ns") | F.col("_es")).alias("present_strict"),
    )


def match_rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many roster rows each rule reaches: n1 (list 0), n2, n3 and any."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    c = inputs.contacts(spark, tables_dir)
    l0 = F.col("table_type") == 0
    f, la, m, e = _k("first_name"), _k("last_name"), _k("maiden_name"), _k("email")
    flagged = in_key_sets(
        distro.select("first_name", "last_name", "email"),
        [f, la],
        {"n1": union_keys([(c, [f, la], l0)], ["a", "b"]), "n2": union_keys([(c, [f, m], None)], ["a", "b"])},
    )
    flagged = in_key_sets(flagged, [e], {"n3": union_keys([(c, [e], None)], ["a"])})
    counts = flagged.agg(
        F.count(F.when(F.col("n1"), 1)).alias("n1_list0"),
        F.count(F.when(F.col("n2"), 1)).alias("n2"),
        F.count(F.when(F.col("n3"), 1)).alias("n3"),
        F.count(F.when(F.col("n1") | F.col("n2") | F.col("n3"), 1)).alias("any"),
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in ["n1_list0", "n2", "n3", "any"]])
        ).alias("s")
    ).select("s.rule", "s.rows")


def duplicate_roster_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email keys held by several roster rows (double inserts, shared mailboxes)."""
    return _dup_emails(inputs.table(spark, tables_dir, "distro_roster"))


def hot_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email keys holding at least about 1% of the roster: the skewed join keys."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    return hot_keys(distro, roster_email_key()).withColumnRenamed("key", "email_key")
