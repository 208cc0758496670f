"""Near-duplicate texts by MinHash with tensored banding.

Two small collections of hashes are computed for each text, and every pair of one hash
from each collection is a table key. Texts that share a key are candidates, and a
candidate counts only when the full shingle sets confirm it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import stored
from rollcall.llm.words import long_lists, mix, shingle_sets, slices, word_hashes
from rollcall.operators.components import connected_components


@dataclass(frozen=True)
class NearTexts:
    """What counts as a near-duplicate, and how thoroughly candidates are looked for.

    With ``collection`` hashes of ``rows`` minima in each of the two collections there
    are ``collection ** 2`` keys from ``2 * collection * rows`` minima. Two texts of
    similarity s share a key with probability ``(1 - (1 - s**rows)**collection) ** 2``.
    The collections are as large as it takes for pairs of exactly ``percent`` to share
    none with a chance of at most ``missed``; more similar ones are missed far less.
    """

    shingle_words: int = 5
    percent: int = 80
    rows: int = 3
    missed: float = 0.002

    @property
    def collection(self) -> int:
        alike = (self.percent / 100) ** self.rows
        return 1 if alike >= 1 else math.ceil(math.log(self.missed / 2) / math.log(1 - alike))


# The shingles of a text are counted in this many bins. Two texts have at most the sum of
# the lesser counts in common, which rules out most pairs without their shingles.
BINS = 128
_SLICE_BYTES = 1 << 20
# Up to this many ids (8 MB) are sent to all tasks to pick rows; more are joined by shuffle.
BROADCAST_IDS = 1 << 20


SIGNATURE = (
    "id long, n_shingles long, set_a long, set_b long, left_hashes array<long>, right_hashes array<long>"
)


def _signatures(rule: NearTexts):
    minima = 2 * rule.collection * rule.rows
    numbers = np.random.default_rng(20).integers(1, 2**63, size=(2, minima), dtype=np.uint64)
    factors, shifts = numbers[0] | np.uint64(1), numbers[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                sets, ends = shingle_sets(*word_hashes(pc.ascii_lower(part.column("text"))), rule.shingle_words)
                sizes = np.diff(ends)
                filled = sizes > 0
                starts = ends[:-1][filled]
                halves = np.zeros((2, len(sizes), rule.collection), dtype=np.uint64)
                digests = np.zeros((2, len(sizes)), dtype=np.uint64)
                if len(starts):
                    for k in range(minima):
                        lowest = np.minimum.reduceat(sets * factors[k] + shifts[k], starts)
                        side, place = divmod(k // rule.rows, rule.collection)
                        halves[side, filled, place] = mix(halves[side, filled, place], lowest)
                    digests[0, filled] = np.add.reduceat(mix(sets, 1), starts)
                    digests[1, filled] = np.add.reduceat(mix(sets, 2), starts)
                every = np.arange(len(sizes) + 1) * rule.collection
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(sizes.astype(np.int64)),
                        *(pa.array(d.view(np.int64)) for d in digests),
                        *(long_lists(h.ravel(), every) for h in halves),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "left_hashes", "right_hashes"],
                )

    return run


def _sets(rule: NearTexts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                sets, ends = shingle_sets(*word_hashes(pc.ascii_lower(part.column("text"))), rule.shingle_words)
                owner = np.repeat(np.arange(part.num_rows), np.diff(ends))
                places = owner * BINS + (sets % np.uint64(BINS)).astype(np.int64)
                bins = np.bincount(places, minlength=part.num_rows * BINS).astype(np.int32)
                every = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BINS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), long_lists(sets, ends), pa.ListArray.from_arrays(every, pa.array(bins))],
                    names=["id", "shingles", "bins"],
                )

    return run


def _both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both their texts."""
    other = sets.select(F.col("id").alias("other"), F.col(column).alias(f"other_{column}"))
    return pairs.join(sets.select("id", column), "id").join(other, "other")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Only the sets of pairs that the bins leave open are moved.
    """
    add = lambda total, value: total + value
    whole = lambda bins: F.aggregate(bins, F.lit(0), add)
    most = F.aggregate(F.zip_with("bins", "other_bins", lambda a, b: F.least(a, b)), F.lit(0), add)
    possible = _both(pairs, sets, "bins").where(
        (100 + percent) * most.cast("long") >= percent * (whole("bins").cast("long") + whole("other_bins"))
    )
    possible = stored(possible.select("id", "other"), "possible")
    named = stored(possible.select(F.explode(F.array("id", "other")).alias("id")).distinct(), "named")
    sets = sets.join(F.broadcast(named) if named.count() <= BROADCAST_IDS else named, "id", "left_semi")
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    return (
        _both(possible, sets, "shingles")
        .where(100 * common >= percent * (F.size("shingles") + F.size("other_shingles") - common))
        .select("id", "other")
    )


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the keys whose members, the smallest aside, are still in several groups."""
    grouped = (
        members.where("id != other")
        .select("key", "id")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    torn = (
        grouped.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("key")
    )
    return stored(grouped.join(torn, "key"), "apart")


def _sharing_rare_shingles(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs from different groups that can be similar enough, by an exact prefix filter.

    Shingles are ranked from rare to frequent, alike in all texts. After the first shingle
    that two texts share, each has to have enough left for the overlap that their sizes
    ask for. So it is among the rarest ``100 - percent`` % and one more of the larger text,
    and among about half as many of the smaller one.
    """
    shingles = apart.join(sets, "id").select(
        "id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    often = shingles.groupBy("shingle").agg(F.count("*").alias("often"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("often", "shingle"))
    rare = stored(
        shingles.join(often, "shingle")
        .withColumn("left", F.col("n") - rank + 1)
        .where((100 * F.col("left") >= percent * F.col("n")) & (F.col("often") > 1))
        .select("shingle", "id", "component", "n", "left"),
        "rare",
    )
    smaller = rare.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n"))
    larger = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "left")))
    enough = (100 + percent) * F.least("left", "other_left") >= percent * (F.col("n") + F.col("other_n"))
    in_order = (F.col("n") < F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("id") < F.col("other_id")))
    return (
        smaller.join(larger, "shingle")
        .where(enough & in_order & (F.col("component") != F.col("other_component")))
        .select("id", F.col("other_id").alias("other"))
        .distinct()
    )


def near_text_groups(
    documents: DataFrame, rule: NearTexts = NearTexts(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group texts that are linked by chains of near-duplicates.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (true for that id). Texts without words link
    with nothing and are kept. Rows that repeat an id are one document. A row without an
    id takes the group of its text but never gives its name to one; its ``component_id``
    is null and it is kept if no row with an id is in the group.

    Texts with equal shingle sets are one class from the start, so any number of copies
    costs one comparison. Within a key, every class is compared with the smallest one.
    Where that leaves several groups, classes meet one other class of each key at a time
    for as long as this finds many more links. Those still apart are then compared with every
    class that shares one of their rarest shingles, which misses no link among them. No bucket
    is capped and none is gathered in one task.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stored(texts.mapInArrow(_signatures(rule), SIGNATURE), "signatures")
    classes = stored(
        rows.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b")
        .agg(
            F.min("id").alias("id"),
            F.any_value("left_hashes").alias("left_hashes"),
            F.any_value("right_hashes").alias("right_hashes"),
        ),
        "classes",
    )
    keys = classes.select(
        "id",
        F.explode(
            F.flatten(
                F.transform(
                    "left_hashes",
                    lambda l, i: F.transform("right_hashes", lambda r, j: F.xxhash64(i, j, l, r)),
                )
            )
        ).alias("key"),
    )
    shared = keys.groupBy("key").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other < last")
    members = stored(keys.join(shared.drop("last"), "key"), "members")
    pairs = members.where("id != other").select("id", "other").distinct()
    wanted = members.select("id").distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_sets(rule), "id long, shingles array<long>, bins array<int>"), "sets")
    links = stored(_confirmed(pairs, sets, rule.percent), "links")
    groups = connected_components(links, "id", "other")

    turn, more, found = 0, links, links.count()
    while 100 * more.count() > found:
        apart, turn = _apart(members, groups), turn + 1
        leaders = apart.groupBy("key").agg(
            F.min_by(F.struct(F.col("id").alias("other"), F.col("component").alias("with")), F.xxhash64("id", "key", F.lit(turn))).alias("leader")
        )
        pairs = apart.join(leaders, "key").where("component != leader.with").select("id", "leader.other").distinct()
        more = stored(_confirmed(pairs, sets, rule.percent), "links")
        links = links.unionByName(more)
        groups = connected_components(links, "id", "other") if not more.isEmpty() else groups
    pairs = _sharing_rare_shingles(_apart(members, groups).select("id", "component").distinct(), sets, rule.percent)
    more = stored(_confirmed(pairs, sets, rule.percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "id", "other")

    named = classes.select("set_a", "set_b", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.when(F.col("id").isNull(), F.col("component").isNull()).otherwise(component == F.col("id")).alias("kept"),
    )
