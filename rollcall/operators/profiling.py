"""Profiles of the export and rosters: list sizes, duplicates and hot join keys.

All are grouped aggregations that combine map-side before the shuffle, so a hot
key (a shared mailbox, a common name) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def email_key(c="email") -> F.Column:
    """Staged email with trailing spaces removed (staging already upper-cases)."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def _with_email(contacts: DataFrame) -> DataFrame:
    return contacts.where(F.col("email").isNotNull() & (F.col("email") != "")).withColumn(
        "email_key", email_key()
    )


def group_member_counts(entries: DataFrame) -> DataFrame:
    """Per exact (entry_type, group_name): entries, members, NULL members, emails."""
    members = F.coalesce(F.col("members"), F.array())
    per_entry = entries.select(
        "entry_type",
        "group_name",
        F.size(F.array_compact(members)).alias("_m"),
        F.size(F.filter(members, lambda m: m.isNull())).alias("_n"),
        F.transform(F.array_compact(members), lambda m: F.rtrim(F.upper(m["email"]))).alias("_e"),
    )
    counts = per_entry.groupBy("entry_type", "group_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("_m").cast("bigint").alias("members"),
        F.sum("_n").cast("bigint").alias("null_members"),
    )
    # Distinct emails: (group, email) pairs are de-duplicated before counting, so no
    # group's email set is ever gathered in one place.
    emails = (
        per_entry.select("entry_type", "group_name", F.explode("_e").alias("_email"))
        .where(F.col("_email").isNotNull())
        .distinct()
        .groupBy("entry_type", "group_name")
        .agg(F.count(F.lit(1)).alias("listed_emails"))
    )
    return counts.join(emails, ["entry_type", "group_name"], "left").select(
        "entry_type", "group_name", "entries", "members", "null_members",
        F.coalesce("listed_emails", F.lit(0)).cast("bigint").alias("listed_emails"),
    )


def contacts_on_both_lists(contacts: DataFrame) -> DataFrame:
    """Email keys carried by both lists, with each list's row count."""
    return (
        _with_email(contacts)
        .groupBy("email_key")
        .agg(
            F.count(F.when(F.col("table_type") == 0, 1)).alias("list0_rows"),
            F.count(F.when(F.col("table_type") == 1, 1)).alias("list1_rows"),
        )
        .where((F.col("list0_rows") > 0) & (F.col("list1_rows") > 0))
    )


def duplicate_list_members(contacts: DataFrame) -> DataFrame:
    """(list, email key) pairs carried by at least two contacts."""
    return (
        _with_email(contacts)
        .groupBy("table_type", "email_key")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def approx_distinct_list_members(contacts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct email keys per list; both lists always present.

    The sketch merges map-side, so the estimate costs one small state per task.
    """
    spark = contacts.sparkSession
    lists = spark.range(2).select(F.col("id").cast("int").alias("table_type"))
    est = (
        _with_email(contacts)
        .groupBy("table_type")
        .agg(F.approx_count_distinct("email_key", rsd).alias("_est"))
    )
    return lists.join(est, "table_type", "left").select(
        "table_type", F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("distinct_emails")
    )


def roster_email_key(c="email") -> F.Column:
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def duplicate_roster_emails(distro: DataFrame) -> DataFrame:
    """Email keys held by at least two roster rows, with how many are active."""
    return (
        distro.where(F.col("email").isNotNull())
        .groupBy(roster_email_key().alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("active") == 1, 1)).alias("active_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def hot_keys(df: DataFrame, key: F.Column, min_share: float = 0.01, report_share: float = 0.0075) -> DataFrame:
    """Keys holding at least ``report_share`` of all rows, with their exact share.

    Shares come from a partial-then-final count per key; only the keys above the
    threshold leave the aggregation, so the result is small whatever the data size.
    The total row count is a one-row scalar subquery. ``min_share`` documents the
    share every reported key set must cover; ``report_share`` sits between it and
    half of it so keys near the boundary are reported consistently.
    """
    total = df.select(F.count(F.lit(1)).cast("double").alias("n")).scalar()
    counts = df.where(key.isNotNull()).groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("key", (F.col("rows") / total).alias("share")).where(
        F.col("share") >= F.lit(report_share)
    )
