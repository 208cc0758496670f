"""Jobs about single people: one identity across rosters, logged errors, contact history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import match_key
from rollcall.operators.people import count_mentions, detail_history, link_records, phrase
from rollcall.operators.xml_records import dated_contacts
from rollcall.plans import inputs
from rollcall.plans.sync import SKEW_SHARE
from rollcall.session import work_dir
from rollcall.sources import snapshots

DETAILS = ["name", "email", "phone", "unit"]


def _filled(text: str | Column) -> Column:
    """Comparison key of a text, NULL if there is nothing in it but spaces."""
    return F.nullif(match_key(text), F.lit(""))


def _name(first: str, last: str) -> Column:
    both = _filled(first).isNotNull() & _filled(last).isNotNull()
    return F.when(both, match_key(F.concat(first, F.lit(" "), last)))


def _contacts() -> Column:
    digits = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    return F.array(F.concat(F.lit("email "), _filled("email")), F.concat(F.lit("phone "), digits))


def link_people(spark: SparkSession, tables_dir: str, people_dir: str | None = None) -> DataFrame:
    """Write and return an index of people: ``source``, ``record_id`` and ``person`` of each roster row.

    Rows of either roster that share a name (current or maiden) and also an email or a
    phone are one person, named after the smallest distro_id, or the smallest cat_id of
    people who are on the team roster only. ``people_dir`` is replaced.
    """
    node = lambda place, key: F.struct(F.lit(place).alias("place"), F.col(key).alias("id")).alias("node")
    distro = inputs.table(spark, tables_dir, "distro_roster").select(
        node(0, "distro_id"),
        F.array(_name("first_name", "last_name"), _name("first_name", "maiden_name")).alias("names"),
        _contacts().alias("contacts"),
    )
    team = inputs.table(spark, tables_dir, "team_roster").select(
        node(1, "cat_id"), F.array(_filled("full_name")).alias("names"), _contacts().alias("contacts")
    )
    source = lambda c: F.when(F.col(f"{c}.place") == 0, "distro").otherwise("team")
    people = link_records(distro.unionByName(team)).select(
        source("node").alias("source"),
        F.col("node.id").alias("record_id"),
        F.concat(source("person"), F.lit(":"), F.col("person.id").cast("string")).alias("person"),
    )
    target = people_dir or work_dir(spark, "people")
    people.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def trace_roster_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distro roster rows whose email or full name logged errors contain, with how many and when."""
    first, last = phrase("first_name"), phrase("last_name")
    rows = inputs.table(spark, tables_dir, "distro_roster").select(
        "distro_id", phrase("email").alias("email"), F.concat(first, F.lit(" "), last).alias("name")
    )
    messages = inputs.table(spark, tables_dir, "error_batches").select(
        "batch_seq", "logged_at", F.posexplode("items").alias("position", "message")
    )
    messages = messages.select(F.struct("batch_seq", "position").alias("message_id"), "message", "logged_at")
    return count_mentions(rows, ("email", "name"), messages, SKEW_SHARE).drop("email", "name")


def build_contact_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                          load_id: str = "0") -> DataFrame:
    """Load dated XML exports and return the history of every contact's details.

    Each load adds what its documents say to ``contacts`` below ``history_dir``, logs
    documents that are not well-formed under the error key 'xml' in ``errors``, once each, and
    publishes the history of all loads as a version named after ``load_id``. So exports
    may arrive in any order, and a document that comes again changes nothing. A load that
    was stopped goes on under its id; later loads need ids that sort after it.
    """
    root = (history_dir or work_dir(spark, "contact_history")).rstrip("/")
    docs = inputs.table(spark, tables_dir, "xml_files")

    def loads(name: str) -> list[str]:
        return snapshots.committed_folders(spark, f"{root}/{name}/load=*")

    contacts, errors = f"{root}/contacts/load={load_id}", f"{root}/errors/load={load_id}"
    if not snapshots.committed(spark, contacts):
        dated_contacts(docs, DETAILS, mark_malformed=True).write.mode("overwrite").parquet(contacts)
    if not snapshots.committed(spark, errors):
        bad = spark.read.parquet(contacts).where("position IS NULL").select("doc_id")
        if loads("errors"):
            bad = bad.join(spark.read.parquet(*loads("errors")), F.col("doc_id") == F.col("batch_seq"), "left_anti")
        docs.join(bad, "doc_id", "left_semi").select(
            F.col("doc_id").alias("batch_seq"),
            F.lit("xml").alias("error_key"),
            F.array("file_name").alias("items"),
            F.current_timestamp().alias("logged_at"),
        ).write.mode("overwrite").parquet(errors)
    observed = spark.read.parquet(*loads("contacts")).where("position IS NOT NULL")
    snapshots.publish(spark, root, {"history": detail_history(observed, DETAILS)}, load_id)
    return snapshots.read_version(spark, root, "history", load_id)
