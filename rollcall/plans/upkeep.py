"""Jobs that keep the distro roster clean: near matches, duplicates, details, lost members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import reconcile as rc
from rollcall.operators.matching import match_any, text_rule
from rollcall.operators.similar_names import nearest_rows
from rollcall.operators.upkeep import merge_duplicates, refresh_details
from rollcall.operators.xml_records import record_fields
from rollcall.plans import inputs
from rollcall.plans.contacts import STAGED_CONTACTS_SQL
from rollcall.plans.sync import SKEW_SHARE, new_version
from rollcall.session import work_dir
from rollcall.sources import schemas, snapshots

_SAME = "lower(rtrim({0}.{2}, ' ')) = lower(rtrim({1}.{2}, ' '))"

CONSOLIDATE_DISTRO_ROSTER_SQL = """
WITH keyed AS (
  SELECT *, CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
                 THEN [lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), lower(rtrim(email, ' '))]
                 ELSE [distro_id::VARCHAR] END AS person
  FROM distro_roster
)
SELECT min(distro_id) AS distro_id,
       CASE WHEN bool_or(active = 1) THEN 1
            ELSE arg_min(active, distro_id) FILTER (WHERE active IS NOT NULL) END AS active,
""" + ",\n".join(
    f"       arg_min({c}, distro_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ["email", "first_name", "maiden_name", "last_name", "phone", "employee_id"]
) + """,
       count(*) AS merged_rows
FROM keyed GROUP BY person
"""

_CONTACTS_OF_ROW = (
    f"FROM contacts c WHERE c.table_type = 0 AND {_SAME.format('c', 'd', 'first_name')}"
    f" AND {_SAME.format('c', 'd', 'last_name')}"
)

REFRESH_DISTRO_DETAILS_SQL = STAGED_CONTACTS_SQL + f"""
, found AS (
  SELECT d.*,
    (SELECT count(*) FROM distro_roster o
     WHERE {_SAME.format('o', 'd', 'first_name')} AND {_SAME.format('o', 'd', 'last_name')}) AS sharing,
    (SELECT list(DISTINCT c.email) FILTER (WHERE c.email <> '') {_CONTACTS_OF_ROW}) AS emails,
    (SELECT list(DISTINCT c.phone) FILTER (WHERE c.phone <> '') {_CONTACTS_OF_ROW}) AS phones
  FROM distro_roster d
)
SELECT distro_id, active, CASE WHEN sharing = 1 AND len(emails) = 1 THEN emails[1] ELSE email END AS email,
       first_name, maiden_name, last_name,
       CASE WHEN sharing = 1 AND len(phones) = 1 THEN phones[1] ELSE phone END AS phone, employee_id
FROM found
"""


def suggest_distro_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert candidates whose name is at most one character away from a distro row's name.

    One row per such contact, with the distance and the smallest distro_id at that distance:
    people who are probably on the roster already.
    """
    distro = inputs.table(spark, tables_dir, "distro_roster")
    people = rc.missing_contacts(distro, inputs.contacts(spark, tables_dir), skew_share=SKEW_SHARE)
    near = nearest_rows(people.select("email", "first_name", "last_name"), distro, "distro_id", SKEW_SHARE)
    return near.select("email", "first_name", "last_name", "distro_id", "distance")


def consolidate_distro_roster(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              version: str | None = None) -> DataFrame:
    """Merge repeated roster rows into one per person and publish the result.

    The new roster and ``removed_distro_ids``, which maps each removed id to the one
    kept, are published under one version, both or neither.
    """
    merged, removed = merge_duplicates(inputs.table(spark, tables_dir, "distro_roster"))
    root, version = output_dir or work_dir(spark, "consolidated_distro"), version or new_version()
    snapshots.publish(spark, root, {"distro_roster": merged, "removed_distro_ids": removed}, version)
    return snapshots.read_version(spark, root, "distro_roster", version)


def refresh_distro_details(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           version: str | None = None) -> DataFrame:
    """Bring emails and phones of the roster up to date from list 0 and publish the new roster."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    contacts = inputs.contacts(spark, tables_dir).where("table_type = 0")
    root, version = output_dir or work_dir(spark, "refreshed_distro"), version or new_version()
    snapshots.publish(spark, root, {"distro_roster": refresh_details(distro, contacts)}, version)
    return snapshots.read_version(spark, root, "distro_roster", version)


def _restored(spark: SparkSession, restored_dir: str, name: str, schema) -> DataFrame:
    """The rows that all finished runs wrote into the table ``name``."""
    runs = snapshots.committed_folders(spark, f"{restored_dir.rstrip('/')}/{name}/run=*")
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def restored_roster(spark: SparkSession, tables_dir: str, restored_dir: str) -> DataFrame:
    """The distro roster with the people that ``recover_lost_members`` appended to it."""
    distro = inputs.table(spark, tables_dir, "distro_roster")
    return distro.unionByName(_restored(spark, restored_dir, "distro_roster", schemas.DISTRO))


def recover_lost_members(spark: SparkSession, tables_dir: str, restored_dir: str | None = None,
                         run_id: str = "0") -> DataFrame:
    """Append people from archived XML records who have no roster row, and return them.

    ``documents`` counts the archives that hold a person. Each run writes its own folders
    below ``restored_dir``: the parsed records, one error per malformed document under the
    key 'xml', the people found, and their active roster rows. A run that was stopped goes on
    with what it finished under the same ``run_id``; later runs see the rows of earlier ones,
    so nobody is appended twice. ``restored_roster`` reads the roster with these rows.
    """
    root = (restored_dir or work_dir(spark, "restored_members")).rstrip("/")
    docs = inputs.table(spark, tables_dir, "xml_files")

    def once(name: str, rows) -> DataFrame:
        folder = f"{root}/{name}/run={run_id}"
        if not snapshots.committed(spark, folder):
            rows().write.mode("overwrite").parquet(folder)
        return spark.read.parquet(folder)

    fields = {"Email": "email", "First_Name": "first_name", "Last_Name": "last_name"}
    records = once("records", lambda: record_fields(docs, list(fields), mark_malformed=True).withColumnsRenamed(fields))
    once(
        "errors",
        lambda: docs.join(records.where("record IS NULL").select("doc_id"), "doc_id", "left_semi").select(
            F.col("doc_id").alias("batch_seq"),
            F.lit("xml").alias("error_key"),
            F.array("file_name").alias("items"),
            F.current_timestamp().alias("logged_at"),
        ),
    )

    def lost() -> DataFrame:
        named = records.where("record IS NOT NULL AND (email IS NOT NULL OR (first_name IS NOT NULL AND last_name IS NOT NULL))")
        people = named.select(*fields.values(), "doc_id").distinct().groupBy(*fields.values()).agg(F.count("*").alias("documents"))
        rules = [
            text_rule("email", [("email", "email")]),
            text_rule("names", [("first_name", "first_name"), ("last_name", "last_name")]),
        ]
        return match_any(people, restored_roster(spark, tables_dir, root), rules, how="anti")

    people = once("people", lost)
    once(
        "distro_roster",
        lambda: people.select(
            F.lit(None).cast("bigint").alias("distro_id"),
            F.lit(1).alias("active"),
            "email",
            "first_name",
            F.lit(None).cast("string").alias("maiden_name"),
            "last_name",
            F.lit(None).cast("string").alias("phone"),
            F.lit(None).cast("bigint").alias("employee_id"),
        ),
    )
    return people.select(*fields.values(), "documents")
