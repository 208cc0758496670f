"""Jobs over raw XML files: quarantine, flattening, folding, loading and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import xml_records as xr
from rollcall.plans import inputs
from rollcall.session import work_dir
from rollcall.sources import snapshots
from rollcall.sources.xml_export import read_xml_record_files, write_xml_records

EXPORT_TEAM_XML_SQL = (
    "SELECT cat_id, 'cat_id' AS var_name, CAST(cat_id AS VARCHAR) AS value FROM team_roster WHERE cat_id <> 0\n"
    "UNION ALL SELECT cat_id, 'team', team FROM team_roster WHERE team IS NOT NULL AND team <> ''\n"
    "UNION ALL SELECT cat_id, 'position', position FROM team_roster WHERE position IS NOT NULL AND position <> ''\n"
    "UNION ALL SELECT cat_id, 'full_name', full_name FROM team_roster WHERE full_name IS NOT NULL AND full_name <> ''\n"
    "UNION ALL SELECT cat_id, 'initials', initials FROM team_roster WHERE initials IS NOT NULL AND initials <> ''\n"
    "UNION ALL SELECT cat_id, 'status', status FROM team_roster WHERE status IS NOT NULL AND status <> ''\n"
    "UNION ALL SELECT cat_id, 'phone', phone FROM team_roster WHERE phone IS NOT NULL AND phone <> ''\n"
    "UNION ALL SELECT cat_id, 'email', email FROM team_roster WHERE email IS NOT NULL AND email <> ''\n"
)


def _docs(spark, tables_dir):
    return inputs.table(spark, tables_dir, "xml_files")


def quarantine_malformed_xml(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Documents that are not well-formed XML, set aside in a quarantine table."""
    bad = xr.malformed(_docs(spark, tables_dir)).select("doc_id", "file_name")
    target = quarantine_dir or work_dir(spark, "xml_quarantine")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def parse_xml_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact element flattened into the ten contact fields (stripped)."""
    return xr.read_xml_records(_docs(spark, tables_dir), columns=xr.CONTACT_FIELDS)


def xml_field_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field name of the flattened contacts, with how many contacts carry it."""
    return xr.field_names(_docs(spark, tables_dir))


def fold_xml_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the root's contact children folded into one first-wins map."""
    return xr.fold_xml_first(_docs(spark, tables_dir))


def read_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-format documents as (doc_id, record, var_name, value) rows."""
    return xr.record_vars(_docs(spark, tables_dir))


def load_contacts(spark: SparkSession, docs: DataFrame, target: str, error_log: str, load_id: str) -> None:
    """Parse ``docs``, append new distinct contact records to ``target`` and log each
    malformed document under error key 'xml' in ``error_log``.

    Each load writes its own committed folder (``load=<id>``) in both tables; a
    rerun with the same ``load_id`` after a stop finds them committed and appends
    nothing twice. Records of other finished loads are not appended again; files left by
    an unfinished load do not count. Documents are parsed once, into a folder beside
    ``target`` that both tables are written from.
    """
    rec_folder = f"{target.rstrip('/')}/load={load_id}"
    err_folder = f"{error_log.rstrip('/')}/load={load_id}"
    parsed_folder = f"{target.rstrip('/')}_parsed/load={load_id}"
    if snapshots.committed(spark, err_folder) and snapshots.committed(spark, rec_folder):
        return
    if not snapshots.committed(spark, parsed_folder):
        found = xr.read_xml_records(docs, columns=xr.CONTACT_FIELDS, mark_malformed=True)
        found.write.mode("overwrite").parquet(parsed_folder)
    parsed = spark.read.parquet(parsed_folder)
    if not snapshots.committed(spark, err_folder):
        broken = parsed.where(F.col("position").isNull()).select("doc_id")
        bad = docs.join(broken, "doc_id", "left_semi").select(
            F.col("doc_id").alias("batch_seq"),
            F.lit("xml").alias("error_key"),
            F.array(F.col("file_name")).alias("items"),
            F.current_timestamp().alias("logged_at"),
        )
        bad.write.mode("overwrite").parquet(err_folder)
    if snapshots.committed(spark, rec_folder):
        return
    records = parsed.where(F.col("position").isNotNull()).select(*xr.CONTACT_FIELDS).distinct()
    records.subtract(loaded_contacts(spark, target)).write.mode("overwrite").parquet(rec_folder)


def loaded_contacts(spark: SparkSession, target: str) -> DataFrame:
    """The contact records of every finished load in ``target``."""
    loads = snapshots.committed_folders(spark, f"{target.rstrip('/')}/load=*")
    schema = ", ".join(f"{name} string" for name in xr.CONTACT_FIELDS)
    return spark.read.schema(schema).parquet(*loads) if loads else spark.createDataFrame([], schema)


def load_xml_contacts(spark: SparkSession, tables_dir: str, target: str | None = None,
                      error_log: str | None = None, load_id: str = "0") -> DataFrame:
    """Load the XML files into a contacts table with malformed files in the error log."""
    root = work_dir(spark, "xml_contacts") if target is None else None
    target = target or f"{root}/contacts"
    error_log = error_log or f"{root}/errors"
    load_contacts(spark, _docs(spark, tables_dir), target, error_log, load_id)
    return loaded_contacts(spark, target)


def export_team_xml(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the team roster as record-format XML and read back what was written.

    One row per written var: the record's cat_id, var_name and value. A record
    without a cat_id var holds cat_id 0 (zero is not written, and cat_id is never
    NULL in the roster).
    """
    target = target or work_dir(spark, "team_xml")
    write_xml_records(inputs.table(spark, tables_dir, "team_roster"), target)
    back = read_xml_record_files(spark, target)
    ids = F.filter("var", lambda v: v["_var_name"] == "cat_id")
    with_id = back.select(
        F.coalesce(F.get(ids, 0)["_VALUE"].cast("bigint"), F.lit(0)).alias("cat_id"), F.explode("var").alias("v")
    )
    return with_id.select("cat_id", F.col("v._var_name").alias("var_name"), F.col("v._VALUE").alias("value"))
