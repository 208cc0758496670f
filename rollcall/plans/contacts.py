"""Jobs over the directory export: expanding, cleaning, staging and profiling lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import contacts as ops
from rollcall.operators import profiling
from rollcall.plans import inputs
from rollcall.session import work_dir
from rollcall.sources.tables import summarize_entries, write_replace

# DuckDB statement stating the staged contacts of ``address_entries``: members of the
# two lists (exact tests), email upper-cased, maiden name from a three-token display
# name, phone without hyphens and outer white space. Other oracles build on it.
STAGED_CONTACTS_SQL = r"""
WITH listed AS (
  SELECT CASE WHEN group_name = 'strategic' THEN 0 ELSE 1 END AS table_type,
         entry_id,
         unnest(members) AS m,
         generate_subscripts(members, 1) AS position
  FROM address_entries
  WHERE entry_type = 'EX' AND group_name IN ('strategic', 'CostAssurance')
),
contacts AS (
  SELECT table_type, entry_id, position,
         upper(m.email) AS email,
         m.first_name AS first_name,
         CASE WHEN len(string_split(m.display_name, ' ')) = 3
              THEN replace(replace(string_split(m.display_name, ' ')[2], '(', ''), ')', '')
         END AS maiden_name,
         m.last_name AS last_name,
         regexp_replace(replace(m.phone, '-', ''),
                        '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS phone
  FROM listed
  WHERE m IS NOT NULL
)
"""

STAGE_CONTACTS_SQL = STAGED_CONTACTS_SQL + """
SELECT table_type, email, first_name, maiden_name, last_name, phone FROM contacts
"""

EXPAND_GROUP_MEMBERS_SQL = r"""
WITH listed AS (
  SELECT CASE WHEN group_name = 'strategic' THEN 0 ELSE 1 END AS table_type,
         entry_id, unnest(members) AS m, generate_subscripts(members, 1) AS position
  FROM address_entries
  WHERE entry_type = 'EX' AND group_name IN ('strategic', 'CostAssurance')
)
SELECT table_type, entry_id, CAST(position AS INTEGER) AS position, m.email AS email,
       m.first_name AS first_name, m.display_name AS display_name, m.last_name AS last_name,
       m.phone AS phone
FROM listed WHERE m IS NOT NULL
"""

CLEAN_MEMBER_FIELDS_SQL = r"""
WITH listed AS (
  SELECT entry_id, unnest(members) AS m, generate_subscripts(members, 1) AS position
  FROM address_entries
)
SELECT entry_id, CAST(position AS INTEGER) AS position, upper(m.email) AS email_upper,
       CASE WHEN len(string_split(m.display_name, ' ')) = 3
            THEN replace(replace(string_split(m.display_name, ' ')[2], '(', ''), ')', '')
       END AS maiden_name,
       regexp_replace(replace(m.phone, '-', ''),
                      '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS phone_clean
FROM listed WHERE m IS NOT NULL
"""

READ_DIRECTORY_SQL = """
SELECT entry_id, entry_type, group_name, exported_at,
       CAST(coalesce(len(list_filter(members, lambda x: x IS NOT NULL)), 0) AS INTEGER) AS member_count,
       CAST(coalesce(len(list_filter(members, lambda x: x IS NULL)), 0) AS INTEGER) AS null_members
FROM address_entries
"""

GROUP_MEMBER_COUNTS_SQL = """
WITH m AS (
  SELECT entry_type, group_name, unnest(members) AS m FROM address_entries
), per_group AS (
  SELECT entry_type, group_name, count(*) AS entries FROM address_entries GROUP BY ALL
), per_member AS (
  SELECT entry_type, group_name,
         count(m) AS members,
         count(*) FILTER (WHERE m IS NULL) AS null_members,
         count(DISTINCT rtrim(upper(m.email), ' ')) AS listed_emails
  FROM m GROUP BY ALL
)
SELECT g.entry_type, g.group_name, g.entries,
       coalesce(p.members, 0) AS members, coalesce(p.null_members, 0) AS null_members,
       coalesce(p.listed_emails, 0) AS listed_emails
FROM per_group g LEFT JOIN per_member p
  ON g.entry_type = p.entry_type AND g.group_name = p.group_name
"""

CONTACTS_ON_BOTH_LISTS_SQL = STAGED_CONTACTS_SQL + """
SELECT rtrim(email, ' ') AS email_key,
       count(*) FILTER (WHERE table_type = 0) AS list0_rows,
       count(*) FILTER (WHERE table_type = 1) AS list1_rows
FROM contacts WHERE email IS NOT NULL AND email <> ''
GROUP BY 1
HAVING count(*) FILTER (WHERE table_type = 0) > 0 AND count(*) FILTER (WHERE table_type = 1) > 0
"""

DUPLICATE_LIST_MEMBERS_SQL = STAGED_CONTACTS_SQL + """
SELECT table_type, rtrim(email, ' ') AS email_key, count(*) AS copies
FROM contacts WHERE email IS NOT NULL AND email <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""

UNMATCHABLE_CONTACTS_SQL = STAGED_CONTACTS_SQL + """
SELECT email, first_name, maiden_name, last_name, phone FROM contacts
WHERE table_type = 0
  AND (first_name IS NULL OR last_name IS NULL)
  AND (first_name IS NULL OR maiden_name IS NULL)
  AND email IS NULL
"""


def expand_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the two mailing lists, one row each, values exactly as stored."""
    return ops.expand_group_members(inputs.entries(spark, tables_dir))


def clean_member_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact cleaning rules applied to every member of every entry."""
    return ops.clean_member_fields(inputs.entries(spark, tables_dir))


def read_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export read by declared schema, with member and unresolved counts per entry."""
    return summarize_entries(inputs.entries(spark, tables_dir))


def stage_contacts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage the contact batch and replace the stored staged-contacts table with it."""
    target = output_dir or work_dir(spark, "staged_contacts")
    write_replace(inputs.contacts(spark, tables_dir), target)
    return spark.read.parquet(target)


def group_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, members, unresolved members and distinct emails per (type, name)."""
    return profiling.group_member_counts(inputs.entries(spark, tables_dir))


def contacts_on_both_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People on both lists by email, with how often each list carries them."""
    return profiling.contacts_on_both_lists(inputs.contacts(spark, tables_dir))


def duplicate_list_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People listed more than once on the same list, by email."""
    return profiling.duplicate_list_members(inputs.contacts(spark, tables_dir))


def approx_distinct_list_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct emails per list (HyperLogLog++, 1% relative error)."""
    return profiling.approx_distinct_list_members(inputs.contacts(spark, tables_dir))


def unmatchable_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-0 contacts no distro rule can match, so every run inserts them again."""
    c = inputs.contacts(spark, tables_dir)
    first, last, maiden, email = (F.col(x).isNull() for x in ["first_name", "last_name", "maiden_name", "email"])
    return c.where((F.col("table_type") == 0) & (first | last) & (first | maiden) & email).select(
        "email", "first_name", "maiden_name", "last_name", "phone"
    )
