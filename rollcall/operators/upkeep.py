"""Keeping a roster clean: merging repeated rows and refreshing contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import match_key
from rollcall.operators.matching import lookup_join

IDENTITY = ["first_name", "last_name", "email"]


def _keys(columns: list[str]) -> dict[str, Column]:
    return {f"_k{i}": match_key(c) for i, c in enumerate(columns)}


def _filled(names: list[str]) -> Column:
    return F.expr(" AND ".join(f"`{n}` IS NOT NULL" for n in names))


def merge_duplicates(roster: DataFrame, key: str = "distro_id", active: str = "active") -> tuple[DataFrame, DataFrame]:
    """Merge the rows that agree in first name, last name and email into one.

    Equality ignores case and trailing spaces; a row with a NULL among the three stands
    alone. The merged row has the smallest ``key``, is active if any of its rows is 1, and
    takes every other column from the row with the smallest key in which it is filled.
    Returns the new roster with ``merged_rows`` and a table of each removed and kept key.
    The aggregates combine before the shuffle, so a group of any size is a few rows a task.
    """
    keys = _keys(IDENTITY)
    keyed = roster.withColumns(keys)
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col(key))).alias(c)
    others = [c for c in roster.columns if c not in (key, active)]
    groups = (
        keyed.where(_filled(list(keys)))
        .groupBy(*keys)
        .agg(
            F.min(key).alias(key),
            F.coalesce(F.max(F.when(F.col(active) == 1, 1)), F.min_by(active, F.when(F.col(active).isNotNull(), F.col(key)))).alias(active),
            *(first(c) for c in others),
            F.count("*").alias("merged_rows"),
        )
    )
    alone = keyed.where(~_filled(list(keys))).withColumn("merged_rows", F.lit(1).cast("long"))
    columns = [*roster.columns, "merged_rows"]
    kept = groups.where("merged_rows > 1").select(*keys, F.col(key).alias("kept_id"))
    removed = (
        keyed.where(_filled(list(keys)))
        .select(F.col(key).alias("removed_id"), *keys)
        .join(kept, list(keys))
        .where("removed_id <> kept_id")
        .select("removed_id", "kept_id")
    )
    return groups.select(columns).unionByName(alone.select(columns)), removed


def refresh_details(roster: DataFrame, contacts: DataFrame, details: tuple[str, ...] = ("email", "phone")) -> DataFrame:
    """Take each detail of a roster row from the contacts of the same name, if that is unambiguous.

    It is when no other roster row has the name and all filled details of the contacts are
    the same; otherwise the row keeps its own. Names are equal ignoring case and trailing
    spaces, NULL matches nothing. Whether values are unique is decided by aggregates, so
    a common name never pairs its contacts with its rows.
    """
    keys = _keys(["first_name", "last_name"])
    only = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_new_{c}")
    filled = {c: F.when(F.col(c) != "", F.col(c)) for c in details}
    listed = contacts.select(*(e.alias(k) for k, e in keys.items()), *(e.alias(c) for c, e in filled.items()))
    listed = listed.where(_filled(list(keys))).groupBy(*keys).agg(*(only(c) for c in details))
    single = roster.select(*(e.alias(k) for k, e in keys.items())).where(_filled(list(keys)))
    single = single.groupBy(*keys).count().where("count = 1").drop("count")
    updates = listed.join(single, list(keys))
    joined = lookup_join(roster, list(keys.values()), updates, list(keys))
    return joined.withColumns({c: F.coalesce(f"_new_{c}", c) for c in details}).select(roster.columns)
