"""Expanding mailing lists into contacts and cleaning their fields."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import maiden_from_display, normalize_email, normalize_phone

# The two mailing lists the job reconciles and the list tag each one carries:
# list 0 feeds the distro roster and list 1 the team roster.
DEFAULT_LISTS = {"strategic": 0, "CostAssurance": 1}
DEFAULT_ENTRY_TYPE = "EX"

MEMBER_FIELDS = ["email", "first_name", "display_name", "last_name", "phone"]
CONTACT_COLUMNS = ["table_type", "email", "first_name", "maiden_name", "last_name", "phone"]


def explode_members(entries: DataFrame) -> DataFrame:
    """One row per non-NULL member of every entry, with its 1-based ``position``.

    NULL elements (members that resolve to no user) are skipped but still counted in
    the positions. The explode is a generator within each task: no shuffle.
    """
    return (
        entries.select("*", F.posexplode("members").alias("_pos", "_member"))
        .where(F.col("_member").isNotNull())
        .withColumn("position", (F.col("_pos") + 1).cast("int"))
        .drop("_pos", "members")
    )


def expand_group_members(
    entries: DataFrame, lists: dict[str, int] | None = None, entry_type: str = DEFAULT_ENTRY_TYPE
) -> DataFrame:
    """Members of the configured lists, one row each, raw values kept.

    An entry qualifies when its type is exactly ``entry_type`` and its name exactly a
    key of ``lists``; the tests are exact in case and spaces. One level deep and
    without deduplication: a person listed twice, or on both lists, gives several rows.
    The filter reaches the Parquet scan before any member is read.
    """
    lists = DEFAULT_LISTS if lists is None else lists
    tag = F.create_map(*[x for name, t in lists.items() for x in (F.lit(name), F.lit(t))])
    chosen = entries.where(
        (F.col("entry_type") == entry_type) & F.col("group_name").isin(list(lists))
    ).select("entry_id", tag[F.col("group_name")].cast("int").alias("table_type"), "members")
    return explode_members(chosen).select(
        "table_type", "entry_id", "position", *[F.col(f"_member.{f}").alias(f) for f in MEMBER_FIELDS]
    )


def clean_members(members: DataFrame) -> DataFrame:
    """Apply the cleaning rules to exploded members.

    email: upper case, not trimmed. maiden_name: middle token of a three-token display
    name without parentheses. phone: hyphens removed, then outer white space.
    """
    return members.withColumns(
        {
            "email": normalize_email("email"),
            "maiden_name": maiden_from_display("display_name"),
            "phone": normalize_phone("phone"),
        }
    )


def stage_contacts(
    entries: DataFrame, lists: dict[str, int] | None = None, entry_type: str = DEFAULT_ENTRY_TYPE
) -> DataFrame:
    """The staged contact batch: cleaned members of the two lists.

    Columns: table_type, email, first_name, maiden_name, last_name, phone.
    """
    return clean_members(expand_group_members(entries, lists, entry_type)).select(*CONTACT_COLUMNS)


def clean_member_fields(entries: DataFrame) -> DataFrame:
    """The cleaning rules applied to every member of every entry, keyed by position."""
    members = explode_members(entries.select("entry_id", "members"))
    return members.select(
        "entry_id",
        "position",
        normalize_email("_member.email").alias("email_upper"),
        maiden_from_display("_member.display_name").alias("maiden_name"),
        normalize_phone("_member.phone").alias("phone_clean"),
    )


@contextmanager
def staged(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Materialise ``df`` once for every later step and release it even on failure.

    A persisted batch is recomputed from its lineage if an executor holding blocks
    is lost, so the result stays correct.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
