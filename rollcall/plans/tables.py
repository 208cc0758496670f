"""Jobs for the table helpers: numbering, rejects, unions, stripping, publish, append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollcall.operators import frames
from rollcall.plans import inputs
from rollcall.session import work_dir
from rollcall.sources import schemas
from rollcall.sources.tables import create_empty, write_append, write_replace

UNION_DISTINCT_ROSTERS_SQL = r"""
WITH listed AS (
  SELECT unnest(members) AS m FROM address_entries
  WHERE entry_type = 'EX' AND group_name IN ('strategic', 'CostAssurance')
)
SELECT DISTINCT * FROM (
  SELECT email, first_name, last_name, phone, NULL::VARCHAR AS full_name FROM distro_roster
  UNION ALL
  SELECT email, NULL, NULL, phone, full_name FROM team_roster
  UNION ALL
  SELECT upper(m.email), m.first_name, m.last_name,
         regexp_replace(replace(m.phone, '-', ''),
                        '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), NULL
  FROM listed WHERE m IS NOT NULL)
"""

STRIP_STRING_CELLS_SQL = r"""
SELECT cat_id,
""" + ",\n".join(
    f"  regexp_replace({c}, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g') AS {c}"
    for c in ["team", "position", "full_name", "initials", "status", "phone", "email"]
) + "\nFROM team_roster\n"

PUBLISH_ROSTER_SNAPSHOT_SQL = "SELECT * FROM distro_roster"

APPEND_NUMBERED_ROWS_SQL = """
SELECT t.* FROM (
  SELECT *, (row_number() OVER (ORDER BY cat_id) - 1) AS linenumber FROM team_roster) t, range(2)
"""


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row with a contiguous zero-based line number in distro_id order."""
    return frames.with_line_numbers(inputs.table(spark, tables_dir, "distro_roster"), "distro_id")


def exclude_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows minus those a reject set names by id (rows with an invalid flag)."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    rejects = distro.where(F.col("active").isNull() | ~F.col("active").isin(0, 1))
    return frames.exclude_rows(distro, rejects, "distro_id")


def union_distinct_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distro, team and staged contacts combined by column name, without duplicates."""
    distro = inputs.table(spark, tables_dir, "distro_roster").select("email", "first_name", "last_name", "phone")
    team = inputs.table(spark, tables_dir, "team_roster").select("email", "full_name", "phone")
    contacts = inputs.contacts(spark, tables_dir).select("email", "first_name", "last_name", "phone")
    return frames.union_distinct([distro, team, contacts]).select(
        "email", "first_name", "last_name", "phone", "full_name"
    )


def strip_string_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string cell of the team roster without outer white space."""
    return frames.strip_strings(inputs.table(spark, tables_dir, "team_roster"))


def publish_roster_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace a stored table with the roster twice, then read it back.

    Replacing is idempotent: the second write leaves exactly the rows of one write,
    with the roster's columns and types and no index column.
    """
    target = target or work_dir(spark, "published_distro")
    distro = inputs.table(spark, tables_dir, "distro_roster")
    write_replace(distro, target)
    write_replace(distro, target)
    return spark.read.schema(schemas.DISTRO).parquet(target)


def append_numbered_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the team roster twice to an empty table with line numbers, read it back.

    Each append carries ``linenumber``, the zero-based position in cat_id order, and
    is written in batches of 1,000 rows.
    """
    target = target or work_dir(spark, "numbered_team")
    team = inputs.table(spark, tables_dir, "team_roster")
    create_empty(spark, target, StructType(team.schema.fields + [StructField("linenumber", LongType())]))
    write_append(team, target, batch_rows=1000, index_by="cat_id")
    write_append(team, target, batch_rows=1000, index_by="cat_id")
    return spark.read.parquet(target)
