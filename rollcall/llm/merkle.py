"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf. The rows of a group form a tree, and the groups' roots form one more
tree above. Each level of a tree is one table. Its nodes find their siblings by an equi-join
on computed places, and those in slot 0 become the parents of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored
from rollcall.operators.frames import with_line_numbers

BROADCAST_GROUPS = 100_000
_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*(part.cast("binary") for part in parts)), 256)


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row's values, each written as its UTF-8 byte count, a colon and its text, or '-' for null."""
    texts = [column.cast("string") for column in columns]
    return digest(
        *(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    )


def _parent(fanout: int) -> Column:
    return F.floor(F.col("place") / fanout).cast("long")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``before`` and ``after``: the digests of a node's siblings on either side, in order.

    With two nodes to a parent the sibling's place is the own one with its last bit turned.
    """
    slot = F.pmod("place", F.lit(fanout))
    found = nodes
    for shift in range(1, fanout):
        beside = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + F.pmod(slot + shift, F.lit(fanout))
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("node").alias(f"_node{shift}"))
        found = (
            found.withColumn("_beside", beside)
            .join(other, (F.col("tree") == F.col("_tree")) & (F.col("_beside") == F.col("_place")), "left")
            .drop("_tree", "_place", "_beside")
        )
    side = lambda before: F.concat_ws(
        "",
        *(
            F.when(slot == own, F.concat_ws("", *(F.col(f"_node{(s - own) % fanout}") for s in slots)))
            for own in range(fanout)
            if (slots := range(own) if before else range(own + 1, fanout))
        ),
    )
    return found.withColumns({"before": side(True), "after": side(False)}).drop(*(f"_node{s}" for s in range(1, fanout)))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Tables of nodes from the leaves up: tree, place, node, size of its level, and siblings.

    A tree ends at the level where it has one node. Further columns stay with the leaves.
    """
    levels, nodes = [], leaves
    while True:
        single = nodes.where("size = 1").withColumns({"before": F.lit(""), "after": F.lit("")})
        level = stored(_with_siblings(nodes.where("size > 1"), fanout).unionByName(single), "level")
        levels.append(level)
        if level.where("size > 1").isEmpty():
            return levels
        nodes = level.where((F.col("size") > 1) & (F.pmod("place", F.lit(fanout)) == 0)).select(
            "tree",
            _parent(fanout).alias("place"),
            digest(F.col("node"), F.col("after")).alias("node"),
            F.ceil(F.col("size") / fanout).cast("long").alias("size"),
        )


def _with_proofs(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The leaves with ``proof``: the siblings on the way to the root of their tree, upwards."""
    above = None
    for number, level in reversed(list(enumerate(levels))):
        found = level.where("size = 1").withColumn("proof", F.array().cast(_STEPS))
        if above is not None:
            inner = level.where("size > 1").withColumn("_parent", _parent(fanout))
            inner = inner.join(above, (F.col("tree") == F.col("_tree")) & (F.col("_parent") == F.col("_place")))
            proof = F.concat(F.array(F.struct("before", "after")), F.col("_above"))
            found = found.unionByName(inner.withColumn("proof", proof).select(found.columns))
        if number:
            found = stored(found, "proofs")
            above = found.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("proof").alias("_above"))
    return found.drop("size", "before", "after")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; it is the manifest's root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level from the leaf, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def merkle_manifest(
    rows: DataFrame, columns: list[str], group: str, order: str, fanout: int = 2, keep: list[str] | None = None
) -> DataFrame:
    """One row per input row: ``order``, ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``columns``. The leaves of a ``group`` value stand in order of the
    ``order`` column; ``fanout`` neighbours have a common parent, the last one possibly fewer.
    The tree of the group ends in ``subroot``. Subroots stand in order of the group, null first, and lead
    to ``root`` in the same way. ``proof`` lists the siblings on the way from the leaf to the root;
    see ``folded``. Rows that repeat an ``order`` value stand in order of their leaves. An empty table
    has an empty manifest.
    """
    keep = keep or []
    leaves = rows.select(
        F.col(group).alias("_group"),
        F.col(order).alias("_order"),
        row_digest([F.col(c) for c in columns]).alias("node"),
        F.struct(F.lit(0).alias("_"), *keep).alias("_keep"),
    )
    numbered = stored(with_line_numbers(stored(leaves, "rows"), ["_group", "_order", "node"], "_line"), "numbered")
    groups = numbered.groupBy("_group").agg(F.min("_line").alias("tree"), F.count("*").alias("size"))
    groups = stored(with_line_numbers(groups, "tree", "_number"), "groups")
    few = groups.count() <= BROADCAST_GROUPS
    by_group = groups.select(F.col("_group").alias("_named"), "tree", "size")
    numbered = numbered.join(F.broadcast(by_group) if few else by_group, F.col("_group").eqNullSafe(F.col("_named")))
    numbered = stored(numbered.withColumn("place", F.col("_line") - F.col("tree")).drop("_named", "_line", "_group"), "placed")

    levels = _levels(numbered, fanout)
    subroots = reduce(DataFrame.unionByName, (level.where("size = 1").select("tree", "node") for level in levels))
    upper = groups.select("tree", "_number").join(subroots, "tree")
    upper = upper.select(F.lit(0).cast("long").alias("tree"), F.col("_number").alias("place"), "node", F.col("tree").alias("_of"))
    top = _levels(stored(upper.withColumn("size", F.lit(groups.count())), "subroots"), fanout)
    root = top[-1].where("size = 1").select(F.col("node").alias("root"))
    upper = _with_proofs(top, fanout).select(
        F.col("_of").alias("tree"), F.col("node").alias("subroot"), F.col("proof").alias("_upper"), root.scalar().alias("root")
    )
    upper = stored(upper, "upper")
    found = _with_proofs(levels, fanout).withColumnRenamed("node", "leaf").join(F.broadcast(upper) if few else upper, "tree")
    return found.select(
        F.col("_order").alias(order),
        *(F.col(f"_keep.{name}").alias(name) for name in keep),
        "leaf",
        "subroot",
        "root",
        F.concat("proof", "_upper").alias("proof"),
    )
