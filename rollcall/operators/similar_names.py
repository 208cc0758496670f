"""Approximate join of people by name: equal names or names one edit apart.

Names that differ by one insertion, deletion or replacement share a form: one of them as it
is, or both with one character left out. An equi-join on these forms finds the candidates,
and the exact distance confirms them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import full_name
from rollcall.operators.matching import find_hot_keys, lookup_join
from rollcall.session import cut_lineage


def fold(text: str) -> str:
    """Lower case, without accents, with single spaces inside and none outside.

    Composed and decomposed forms of a name fold alike.
    """
    if text.isascii():
        return " ".join(text.lower().split())
    plain = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in plain if unicodedata.category(c) != "Mn").split())


def _folded(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        names = [fold(name) or None for name in batch.column("full_name").to_pylist()]
        yield batch.drop_columns(["full_name"]).append_column("folded_name", pa.array(names, pa.string()))


def with_folded_name(people: DataFrame, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """Add ``folded_name``, NULL when there is nothing to compare. Spark has no decomposition of characters."""
    named = people.withColumn("full_name", full_name(first, last))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in people.schema.fields)
    return named.mapInArrow(_folded, f"{kept}, folded_name string")


def _forms(names: DataFrame, name: str) -> DataFrame:
    """Hashes of each name and of all its forms with one character left out."""
    text = F.col(name)
    places = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(places, lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)))
    forms = F.array_distinct(F.concat(F.array(text), shorter))
    return names.select("*", F.explode(F.transform(forms, lambda form: F.xxhash64(form))).alias("form"))


def nearest_rows(people: DataFrame, roster: DataFrame, key: str, hot_share: float = 0.01) -> DataFrame:
    """``people`` that have a roster row with an equal name or one that is one edit away.

    Adds ``distance`` (0 or 1, the smallest found) and the smallest ``key`` of the roster at that
    distance; people without such a row are left out and duplicates are kept. Both sides are
    reduced to their distinct names before they meet, so a common name costs one comparison.
    A form is shared by few names, however large the tables are, as only one character is
    free. People whose name makes up ``hot_share`` of all are split over tasks in the last join.
    """
    people = cut_lineage(with_folded_name(people))
    by_name = roster.groupBy("first_name", "last_name").agg(F.min(key).alias(key))
    known = (
        with_folded_name(by_name).where("folded_name IS NOT NULL").groupBy(F.col("folded_name").alias("known_name")).agg(F.min(key).alias(key))
    )
    asked = people.where("folded_name IS NOT NULL").select("folded_name").distinct()
    pairs = _forms(asked, "folded_name").join(_forms(known, "known_name"), "form")
    distance = F.levenshtein("folded_name", "known_name")
    nearest = (
        pairs.withColumn("distance", distance)
        .where("distance <= 1")
        .groupBy(F.col("folded_name").alias("_name"))
        .agg(F.min(F.struct("distance", key)).alias("_nearest"))
    )
    hot = find_hot_keys(people, F.col("folded_name"), hot_share)
    found = lookup_join(people, [F.col("folded_name")], nearest, ["_name"], "left", hot).where("_nearest IS NOT NULL")
    return found.select("*", f"_nearest.{key}", "_nearest.distance").drop("folded_name", "_name", "_nearest")
