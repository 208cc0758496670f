"""DuckDB statements stating what the roster reconciliation returns.

They follow the job's statements step by step in their OR form: one EXISTS over an
OR of equalities per test, each step on the previous step's result. ``K(x)`` is
lower(rtrim(x, ' ')). They serve as an independent statement of the results.
"""

from rollcall.plans.contacts import STAGED_CONTACTS_SQL


def K(x: str) -> str:
    return f"lower(rtrim({x}, ' '))"


def FN(a: str, b: str) -> str:
    return f"(coalesce({a}, '') || ' ' || coalesce({b}, ''))"


def _n_rules(c: str, d: str) -> str:
    return (
        f"(({K(c + '.first_name')} = {K(d + '.first_name')} AND {K(c + '.last_name')} = {K(d + '.last_name')})"
        f" OR ({K(c + '.first_name')} = {K(d + '.first_name')} AND {K(c + '.maiden_name')} = {K(d + '.last_name')})"
        f" OR {K(c + '.email')} = {K(d + '.email')})"
    )


def _t_rules(t: str, c: str) -> str:
    return (
        f"({K(t + '.email')} = {K(c + '.email')}"
        f" OR {K(t + '.full_name')} = {K(FN(c + '.first_name', c + '.last_name'))}"
        f" OR {K(t + '.full_name')} = {K(FN(c + '.first_name', c + '.maiden_name'))})"
    )


def distro_ctes(strict: bool, source: str = "distro_roster") -> str:
    """CTEs ending in ``synced_distro`` (with ``rid`` and the stored columns)."""
    if strict:
        present = f"EXISTS (SELECT 1 FROM contacts c WHERE c.table_type = 0 AND {_n_rules('c', 'd')})"
    else:
        present = (
            "EXISTS (SELECT 1 FROM contacts c WHERE "
            f"(c.table_type = 0 AND {K('c.first_name')} = {K('d.first_name')} AND {K('c.last_name')} = {K('d.last_name')})"
            f" OR ({K('c.first_name')} = {K('d.first_name')} AND {K('c.maiden_name')} = {K('d.last_name')})"
            f" OR {K('c.email')} = {K('d.email')})"
        )
    return f"""
, d_insert AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT distro_id, active, email, first_name, maiden_name, last_name, phone, employee_id
    FROM {source}
    UNION ALL
    SELECT NULL::BIGINT, 1, email, first_name, maiden_name, last_name, phone, NULL::BIGINT
    FROM contacts c
    WHERE table_type = 0 AND NOT EXISTS (SELECT 1 FROM {source} d WHERE {_n_rules('c', 'd')}))
), d_lookup AS (
  SELECT {K('name')} AS name_key, min(employee_id) AS employee_id
  FROM employee_directory WHERE name IS NOT NULL GROUP BY 1
), d_enrich AS MATERIALIZED (
  SELECT d.rid, d.distro_id, d.active, d.email, d.first_name, d.maiden_name, d.last_name, d.phone,
         CASE WHEN l.name_key IS NOT NULL THEN l.employee_id ELSE d.employee_id END AS employee_id
  FROM d_insert d LEFT JOIN d_lookup l
    ON {K(FN('d.first_name', 'coalesce(d.maiden_name, d.last_name)'))} = l.name_key
), d_target AS (
  SELECT d.rid,
         first(c.maiden_name ORDER BY c.maiden_name ASC NULLS FIRST, c.last_name ASC NULLS FIRST) AS t_maiden,
         first(c.last_name ORDER BY c.maiden_name ASC NULLS FIRST, c.last_name ASC NULLS FIRST) AS t_last
  FROM d_enrich d JOIN contacts c
    ON c.table_type = 0 AND {K('c.first_name')} = {K('d.first_name')}
   AND {K('c.maiden_name')} = {K('d.last_name')}
  WHERE d.active = 1
  GROUP BY d.rid
), d_rename AS MATERIALIZED (
  SELECT d.rid, d.distro_id, d.active, d.email, d.first_name,
         CASE WHEN t.rid IS NOT NULL THEN t.t_maiden ELSE d.maiden_name END AS maiden_name,
         CASE WHEN t.rid IS NOT NULL THEN t.t_last ELSE d.last_name END AS last_name,
         d.phone, d.employee_id
  FROM d_enrich d LEFT JOIN d_target t ON d.rid = t.rid
), d_flag AS MATERIALIZED (
  SELECT d.*, {present} AS present FROM d_rename d
), synced_distro AS (
  SELECT rid, distro_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM contacts) THEN active
              WHEN active = 0 AND present THEN 1
              WHEN active = 1 AND NOT present THEN 0
              ELSE active END AS active,
         email, first_name, maiden_name, last_name, phone, employee_id
  FROM d_flag
  WHERE EXISTS (SELECT 1 FROM contacts)
  UNION ALL
  SELECT NULL, distro_id, active, email, first_name, maiden_name, last_name, phone, employee_id
  FROM {source} WHERE NOT EXISTS (SELECT 1 FROM contacts)
)
"""


SCOPE = "('cda', 'dart', 'dart/carp', 'audit', 'pfa', 'carp', 'cat')"


def team_ctes(strict: bool, source: str = "team_roster") -> str:
    """CTEs ending in ``synced_team``."""
    ini2 = "coalesce(left(c.first_name, 1), '') || coalesce(left(c.last_name, 1), '')"
    if strict:
        inserted = f"""
  SELECT NULL::BIGINT AS cat_id, 'CAT' AS team, 'Member' AS position,
         {FN('c.first_name', 'c.last_name')} AS full_name,
         coalesce(left(c.first_name, 1), '') || coalesce(left(c.last_name,
           CASE WHEN EXISTS (SELECT 1 FROM {source} t WHERE {K('t.initials')} = {K(ini2)}) THEN 2 ELSE 1 END), '')
           AS initials,
         'Active' AS status, c.phone, c.email
  FROM t_new c"""
    else:
        inserted = f"""
  SELECT NULL::BIGINT AS cat_id, 'CAT' AS team, 'Member' AS position,
         {FN('c.first_name', 'c.last_name')} AS full_name,
         coalesce(left(c.first_name, 1), '') || coalesce(left(c.last_name,
           CASE WHEN t.marker IS NULL THEN 1 ELSE 2 END), '') AS initials,
         'Active' AS status, c.phone, c.email
  FROM t_new c LEFT JOIN (SELECT 1 AS marker, initials FROM {source}) t
    ON {K(ini2)} = {K('t.initials')}"""
    return f"""
, t_contacts AS (SELECT * FROM contacts WHERE table_type = 1),
t_new AS (
  SELECT * FROM t_contacts c
  WHERE NOT EXISTS (SELECT 1 FROM {source} t WHERE {_t_rules('t', 'c')})
), t_union AS (
  SELECT cat_id, team, position, full_name, initials, status, phone, email FROM {source}
  UNION ALL {inserted}
), synced_team AS (
  SELECT t.cat_id, t.team, t.position, t.full_name, t.initials,
         CASE WHEN {K('t.status')} = 'active' AND {K('t.team')} IN {SCOPE}
                   AND NOT EXISTS (SELECT 1 FROM t_contacts c WHERE {_t_rules('t', 'c')})
              THEN 'InActive' ELSE t.status END AS status,
         t.phone, t.email
  FROM t_union t WHERE EXISTS (SELECT 1 FROM contacts)
  UNION ALL
  SELECT cat_id, team, position, full_name, initials, status, phone, email
  FROM {source} WHERE NOT EXISTS (SELECT 1 FROM contacts)
)
"""


DISTRO_OUT = "distro_id, active, email, first_name, maiden_name, last_name, phone, employee_id"
TEAM_OUT = "cat_id, team, position, full_name, initials, status, phone, email"

SYNC_DISTRO_SQL = STAGED_CONTACTS_SQL + distro_ctes(False) + f"SELECT {DISTRO_OUT} FROM synced_distro"
SYNC_DISTRO_STRICT_SQL = STAGED_CONTACTS_SQL + distro_ctes(True) + f"SELECT {DISTRO_OUT} FROM synced_distro"
SYNC_TEAM_SQL = STAGED_CONTACTS_SQL + team_ctes(False) + f"SELECT {TEAM_OUT} FROM synced_team"
SYNC_TEAM_STRICT_SQL = STAGED_CONTACTS_SQL + team_ctes(True) + f"SELECT {TEAM_OUT} FROM synced_team"


def _counts_sql(strict: bool) -> str:
    return STAGED_CONTACTS_SQL + distro_ctes(strict) + team_ctes(strict) + f"""
SELECT (SELECT count(*) FROM synced_distro) AS distro_rows,
       (SELECT count(*) FILTER (WHERE active = 1) FROM synced_distro) AS distro_active,
       (SELECT count(employee_id) FROM synced_distro) AS with_employee_id,
       (SELECT count(maiden_name) FROM synced_distro) AS with_maiden_name,
       (SELECT count(*) FROM synced_team) AS team_rows,
       (SELECT count(*) FILTER (WHERE {K('status')} = 'inactive') FROM synced_team) AS team_inactive
"""


SYNC_ROSTERS_SQL = _counts_sql(False)
SYNC_ROSTERS_STRICT_SQL = _counts_sql(True)

DISTRO_CHANGES_SQL = STAGED_CONTACTS_SQL + distro_ctes(False) + f"""
SELECT 'update' AS change, s.distro_id, s.active, s.email, s.first_name, s.maiden_name,
       s.last_name, s.phone, s.employee_id
FROM synced_distro s JOIN distro_roster o ON s.distro_id = o.distro_id
WHERE s.active IS DISTINCT FROM o.active OR s.email IS DISTINCT FROM o.email
   OR s.first_name IS DISTINCT FROM o.first_name OR s.maiden_name IS DISTINCT FROM o.maiden_name
   OR s.last_name IS DISTINCT FROM o.last_name OR s.phone IS DISTINCT FROM o.phone
   OR s.employee_id IS DISTINCT FROM o.employee_id
UNION ALL
SELECT 'insert', {DISTRO_OUT} FROM synced_distro WHERE distro_id IS NULL
"""

DISTRO_SYNC_COUNTS_SQL = STAGED_CONTACTS_SQL + distro_ctes(False) + """
, pairs AS (
  SELECT s.*, o.active AS o_active, o.maiden_name AS o_maiden, o.last_name AS o_last,
         o.employee_id AS o_emp, o.email AS o_email, o.first_name AS o_first, o.phone AS o_phone
  FROM synced_distro s LEFT JOIN distro_roster o ON s.distro_id = o.distro_id
)
SELECT 'inserted' AS outcome, count(*) FILTER (WHERE distro_id IS NULL) AS rows FROM pairs
UNION ALL SELECT 'reactivated', count(*) FILTER (WHERE distro_id IS NOT NULL AND o_active = 0 AND active = 1) FROM pairs
UNION ALL SELECT 'deactivated', count(*) FILTER (WHERE distro_id IS NOT NULL AND o_active = 1 AND active = 0) FROM pairs
UNION ALL SELECT 'renamed', count(*) FILTER (WHERE distro_id IS NOT NULL AND
    (maiden_name IS DISTINCT FROM o_maiden OR last_name IS DISTINCT FROM o_last)) FROM pairs
UNION ALL SELECT 'enriched', count(*) FILTER (WHERE distro_id IS NOT NULL AND employee_id IS DISTINCT FROM o_emp) FROM pairs
UNION ALL SELECT 'unchanged', count(*) FILTER (WHERE distro_id IS NOT NULL
    AND active IS NOT DISTINCT FROM o_active AND maiden_name IS NOT DISTINCT FROM o_maiden
    AND last_name IS NOT DISTINCT FROM o_last AND employee_id IS NOT DISTINCT FROM o_emp
    AND email IS NOT DISTINCT FROM o_email AND first_name IS NOT DISTINCT FROM o_first
    AND phone IS NOT DISTINCT FROM o_phone) FROM pairs
"""

TEAM_CHANGES_SQL = STAGED_CONTACTS_SQL + team_ctes(False) + f"""
SELECT 'update' AS change, s.cat_id, s.team, s.position, s.full_name, s.initials, s.status, s.phone, s.email
FROM synced_team s JOIN team_roster o ON s.cat_id = o.cat_id
WHERE s.team IS DISTINCT FROM o.team OR s.position IS DISTINCT FROM o.position
   OR s.full_name IS DISTINCT FROM o.full_name OR s.initials IS DISTINCT FROM o.initials
   OR s.status IS DISTINCT FROM o.status OR s.phone IS DISTINCT FROM o.phone
   OR s.email IS DISTINCT FROM o.email
UNION ALL
SELECT 'insert', {TEAM_OUT} FROM synced_team WHERE cat_id IS NULL
"""

TEAM_SYNC_COUNTS_SQL = STAGED_CONTACTS_SQL + team_ctes(False) + """
, pairs AS (
  SELECT s.*, o.status AS o_status, o.cat_id AS o_id FROM synced_team s
  LEFT JOIN team_roster o ON s.cat_id = o.cat_id
)
SELECT 'inserted' AS outcome, count(*) FILTER (WHERE cat_id IS NULL) AS rows FROM pairs
UNION ALL SELECT 'deactivated', count(*) FILTER (WHERE cat_id IS NOT NULL AND status = 'InActive'
    AND o_status IS DISTINCT FROM status) FROM pairs
UNION ALL SELECT 'unchanged', count(*) FILTER (WHERE cat_id IS NOT NULL AND status IS NOT DISTINCT FROM o_status) FROM pairs
"""

ASSIGN_CAT_IDS_SQL = STAGED_CONTACTS_SQL + team_ctes(False) + f"""
, m AS (SELECT max(cat_id) AS m FROM team_roster)
SELECT cat_id, team, position, full_name, initials, status, phone, email FROM synced_team WHERE cat_id IS NOT NULL
UNION ALL
SELECT (SELECT m FROM m) + row_number() OVER (ORDER BY email ASC NULLS FIRST, full_name ASC NULLS FIRST,
         initials ASC NULLS FIRST, phone ASC NULLS FIRST),
       team, position, full_name, initials, status, phone, email
FROM synced_team WHERE cat_id IS NULL
"""

PENDING_RENAMES_SQL = STAGED_CONTACTS_SQL + distro_ctes(False) + f"""
, p_target AS (
  SELECT d.rid,
         first(c.maiden_name ORDER BY c.maiden_name ASC NULLS FIRST, c.last_name ASC NULLS FIRST) AS t_maiden,
         first(c.last_name ORDER BY c.maiden_name ASC NULLS FIRST, c.last_name ASC NULLS FIRST) AS t_last
  FROM synced_distro d JOIN contacts c
    ON c.table_type = 0 AND {K('c.first_name')} = {K('d.first_name')}
   AND {K('c.maiden_name')} = {K('d.last_name')}
  WHERE d.active = 1
  GROUP BY d.rid
)
SELECT d.distro_id, d.first_name, d.last_name, t.t_maiden AS new_maiden_name, t.t_last AS new_last_name
FROM synced_distro d JOIN p_target t ON d.rid = t.rid
WHERE t.t_maiden IS DISTINCT FROM d.maiden_name OR t.t_last IS DISTINCT FROM d.last_name
"""
