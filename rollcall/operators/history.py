"""History of a keyed store: which value was in force from which change to which."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.frames import valid_changes
from rollcall.session import cut_lineage

# Changes of one key are compared in ranges of this many sequence numbers, each a group of
# its own; one row a range is then compared across ranges.
SPAN = 100_000
_START = -(1 << 62)  # place of the stored row, before every change


def _beside(rows: DataFrame, value: str, name: str, later: bool) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous or next row by ``at``.

    Works range by range and takes what lies beyond a border from the neighbouring
    range, so a key with many changes is spread over many tasks. ``value`` must not be NULL.
    """
    neighbour = F.lead if later else F.lag
    within = Window.partitionBy("key", "_range").orderBy("at")
    edge = F.min_by(value, "at") if later else F.max_by(value, "at")
    edges = rows.groupBy("key", "_range").agg(edge.alias("_edge"))
    edges = edges.select("key", "_range", neighbour("_edge").over(Window.partitionBy("key").orderBy("_range")).alias("_beyond"))
    inside = rows.withColumn("_near", neighbour(value).over(within))
    return inside.join(edges, ["key", "_range"]).withColumn(name, F.coalesce("_near", "_beyond")).drop("_near", "_beyond")


def change_history(base: DataFrame, changes: DataFrame, seq: str = "seq", span: int = SPAN) -> DataFrame:
    """One row per unbroken period in which a key held the same value and secret flag.

    Columns: key, value, secret, ``from_seq`` (NULL when the period began in ``base``) and
    ``to_seq`` (NULL while it lasts). Invalid changes, adds that repeat what is in force and
    deletes of absent keys change nothing. What a change leaves behind does not depend on
    the changes before it, so comparing each with its neighbour finds all periods.
    """
    held: Column = F.struct("value", "secret")
    stored = base.select("key", F.lit(_START).alias("at"), F.struct(held.alias("held")).alias("state"))
    changed = valid_changes(changes).select(
        "key", F.col(seq).cast("long").alias("at"), F.struct(F.when(F.col("op") == "add", held).alias("held")).alias("state")
    )
    rows = stored.unionByName(changed).withColumn("_range", F.floor(F.col("at") / span))
    before = _beside(cut_lineage(rows), "state", "_before", later=False)
    turns = cut_lineage(before.where(~F.col("state.held").eqNullSafe(F.col("_before.held"))).drop("_before"))
    periods = _beside(turns, "at", "to_seq", later=True).where("state.held IS NOT NULL")
    return periods.select(
        "key",
        "state.held.value",
        "state.held.secret",
        F.when(F.col("at") != _START, F.col("at")).alias("from_seq"),
        "to_seq",
    )
