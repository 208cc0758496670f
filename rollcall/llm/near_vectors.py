"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start from two
random hyperplane trees, improve by looking at the neighbours of neighbours until few
change, and grow where links fill them. The lists only lead the search: whatever is compared on the way
also tells which vectors its links join, however many they are. Links are then counted
within each joined group. Sampled vectors, compared with all others, tell how many links
the groups hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import stored
from rollcall.operators.components import connected_components

NEIGHBOURS = 16
LEAF = 128  # vectors that a leaf of a tree has on average
AROUND = 128  # neighbours of one vector that are compared at once
BLOCK = 512
FIRST_TREES = 2  # doubled for each round that still finds links
MOST_ROUNDS = 6
SETTLED = 0.01  # share of new neighbours below which another refinement is not worth it
AUDITED = 500  # vectors of large groups, and as many others, that are compared with all
RECALL = 0.99

_PAIRS = "id long, other long, cosine double, joined boolean"
_LISTS = ["id", "other", "cosine", "joined", "new"]


def _units(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _joined(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches by links."""
    first = np.arange(len(near))
    while True:
        lowest = np.minimum(first, np.where(near, first, len(near)).min(axis=1, initial=len(near)))
        lowest = lowest[lowest]
        if (lowest == first).all():
            return first
        first = lowest


def _nearest(threshold: float, longest: int):
    """Compare the vectors of each gathered group.

    The nearest few of each vector are returned, up to ``longest`` where links fill its
    list, and one ``joined`` row for each vector that links lead to an earlier one of its
    group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                own = members.values
                ids = own.field("id").to_numpy()
                if len(ids) < 2:
                    continue
                units = _units(own.field("vector"))
                cosines = units @ units.T
                np.fill_diagonal(cosines, -2)
                links = (cosines >= threshold).sum(axis=1)
                room = np.where(links >= NEIGHBOURS, np.minimum(2 * links, longest), NEIGHBOURS)
                most = min(room.max(), len(ids) - 1)
                near = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
                near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, 1), axis=1), 1)
                row, place = np.nonzero(np.arange(most) < room[:, None])
                near = near[row, place]
                linked = np.flatnonzero(links)
                first = _joined(cosines[np.ix_(linked, linked)] >= threshold)
                later = first != np.arange(len(linked))
                columns = [
                    np.concatenate([ids[row], ids[linked[later]]]),
                    np.concatenate([ids[near], ids[linked[first[later]]]]),
                    np.concatenate([cosines[row, near], np.ones(later.sum())]),
                    np.arange(len(row) + later.sum()) >= len(row),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["id", "other", "cosine", "joined"]
                )

    return run


def _parted(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Add ``part`` and ``parts``: groups of over ``most`` vectors are split at random."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias("parts"))
    return rows.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64("id", *keys), F.col("parts")))


def _gathered(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.collect_list(F.struct("id", "vector")).alias("members")).select("members")


def _best(pairs: DataFrame, threshold: float, longest: int) -> DataFrame:
    """The nearest few neighbours of every vector, and all that links have joined it to.

    A list that links fill may be twice as long as it has links, but not over ``longest``.
    Pairs are ``new`` if no row says otherwise.
    """
    own = Window.partitionBy("id", "joined")
    links = F.count_if(F.col("cosine") >= threshold).over(own)
    room = F.when(links >= NEIGHBOURS, F.least(2 * links, F.lit(longest))).otherwise(NEIGHBOURS)
    once = pairs.groupBy("id", "other", "joined").agg(F.max("cosine").alias("cosine"), F.min("new").alias("new"))
    placed = once.withColumns({"place": F.row_number().over(own.orderBy(F.desc("cosine"), "other")), "room": room})
    return placed.where("joined or place <= room").select(*_LISTS)


def _planted(vectors: DataFrame, threshold: float, trees: int, longest: int) -> DataFrame:
    """Lists of vectors that fall into the same leaf of one of ``trees`` random hyperplane trees.

    All vectors of a leaf are compared, those of a large leaf block against block. Other
    numbers of trees have other planes.
    """

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in set(batch.column("width").to_pylist()):
                wide = batch.filter(pa.array(batch.column("width").to_numpy() == width))
                units = _units(wide.column("vector"))
                inner = (1 << wide.column("depth").to_numpy().astype(np.int64)) - 1
                for tree in range(trees):
                    planes = np.random.default_rng([trees, tree, width]).normal(size=(width, 30))
                    leaf = ((units @ planes > 0) @ (1 << np.arange(30)) & inner) + (tree << 30)
                    yield pa.RecordBatch.from_arrays(
                        [wide.column(c) for c in ("id", "label", "width", "vector")] + [pa.array(leaf)],
                        names=["id", "label", "width", "vector", "leaf"],
                    )

    depth = F.least(F.lit(30), F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / LEAF)))).cast("int")
    sizes = vectors.groupBy("label", "width").agg(depth.alias("depth"))
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    rows = vectors.join(sizes, ["label", "width"]).select("id", "label", "width", "vector", "depth")
    placed = rows.mapInArrow(leaves, f"id long, label {kinds['label']}, width int, vector {kinds['vector']}, leaf long")
    leaf = ["label", "width", "leaf"]
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with")
    blocks = _parted(stored(placed, "leaves"), leaf, BLOCK).select(*leaf, "id", "vector", "part", every)
    blocks = blocks.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")})
    found = _gathered(blocks, [*leaf, "low", "high"]).mapInArrow(_nearest(threshold, longest), _PAIRS)
    return _best(found.withColumn("new", F.lit(True)), threshold, longest)


def _refined(pairs: DataFrame, vectors: DataFrame, threshold: float, longest: int) -> DataFrame:
    """Compare all neighbours of each vector, in either direction, with each other.

    Vectors without a new neighbour are passed over, as theirs were compared before.
    """
    lists = pairs.where("not joined")
    sides = lists.select(F.col("id").alias("at"), F.col("other").alias("id"), "new").unionByName(
        lists.select(F.col("other").alias("at"), "id", "new")
    )
    moved = sides.where("new").select("at").distinct()
    sides = sides.select("at", "id").unionByName(moved.select("at", F.col("at").alias("id"))).distinct()
    around = _parted(sides.join(moved, "at", "left_semi"), ["at"], AROUND).join(vectors.select("id", "vector"), "id")
    found = _gathered(around, ["at", "part"]).mapInArrow(_nearest(threshold, longest), _PAIRS)
    known = pairs.withColumn("new", F.lit(False))
    return _best(known.unionByName(found.withColumn("new", F.lit(True))), threshold, longest)


def _settled(pairs: DataFrame, vectors: DataFrame, threshold: float, longest: int) -> DataFrame:
    """Refine the lists until few of their neighbours are new."""
    while True:
        pairs = stored(_refined(pairs, vectors, threshold, longest), "neighbours")
        new = pairs.where("not joined").agg(F.avg(F.col("new").cast("int"))).first()[0]
        if (new or 0) <= SETTLED:
            return pairs


def _link_counts(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """For each linked vector, how many vectors of its group are near enough, block against block."""
    members = groups.join(vectors.select("id", "vector", "copies"), "id")
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with")
    left = members.select("component", "part", every, F.lit(True).alias("counted"), "id", "copies", "vector")
    right = members.select("component", every, "part", "id", "copies", "vector").select(
        "component", F.col("with").alias("part"), F.col("part").alias("with"), F.lit(False).alias("counted"), "id", "copies", "vector"
    )
    blocks = left.unionByName(right).groupBy("component", "part", "with")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                own = members.values
                counted = own.field("counted").to_numpy(zero_copy_only=False)
                units, copies = _units(own.field("vector")), own.field("copies").to_numpy()
                near = units[counted] @ units[~counted].T >= threshold
                ids = own.field("id").to_numpy()
                near |= ids[counted][:, None] == ids[~counted]  # itself, whatever the rounding
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[counted]), pa.array(near @ copies[~counted])], names=["id", "n"]
                )

    gathered = blocks.agg(F.collect_list(F.struct("counted", "id", "copies", "vector")).alias("members"))
    return gathered.select("members").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Joined pairs whose vectors are in different groups."""
    of = lambda column: groups.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))
    return (
        pairs.where("joined")
        .join(of("id"), "id", "left")
        .join(of("other"), "other", "left")
        .where(F.coalesce("id_group", "id") != F.coalesce("other_group", "other"))
    )


def link_recall(groups: DataFrame, vectors: DataFrame, threshold: float) -> float:
    """Share of its links that a vector has within its group, measured on sampled vectors.

    Up to ``AUDITED`` vectors of groups larger than a leaf and as many others are compared
    with all vectors of their label. The lower of both means is returned, so a large group
    cannot hide what small ones miss; 1 if no sampled vector has a link.
    """
    sizes = groups.groupBy("component").agg((F.count("*") > LEAF).alias("large"))
    member = groups.withColumnRenamed("node", "id").join(sizes, "component")
    rows = vectors.join(member, "id", "left").select(
        "id",
        "vector",
        F.xxhash64("label", "width").alias("kind"),
        F.coalesce("component", "id").alias("component"),
        F.coalesce("large", F.lit(False)).alias("large"),
    )
    order = F.xxhash64("id", F.lit("audit"))
    sample = [r for large in (True, False) for r in rows.where(F.col("large") == large).orderBy(order).limit(AUDITED).collect()]
    kinds = {}
    for row in sample:
        kinds.setdefault(row["kind"], []).append((row["id"], row["component"], row["vector"]))
    shared = vectors.sparkSession.sparkContext.broadcast(kinds)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_kinds = batch.column("kind").to_numpy()
            for kind in set(own_kinds.tolist()) & shared.value.keys():
                part = batch.filter(pa.array(own_kinds == kind))
                ids, components, sampled = zip(*shared.value[kind], strict=True)
                near = _units(pa.array(sampled)) @ _units(part.column("vector")).T >= threshold
                near &= np.array(ids)[:, None] != part.column("id").to_numpy()
                same = near & (np.array(components)[:, None] == part.column("component").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(near.sum(axis=1)), pa.array(same.sum(axis=1))],
                    names=["id", "links", "found"],
                )

    compared = rows.select("id", "vector", "kind", "component").mapInArrow(compare, "id long, links long, found long")
    shares = compared.groupBy("id").agg((F.sum("found") / F.nullif(F.sum("links"), F.lit(0))).alias("share"))
    found = {r["id"]: r["share"] for r in shares.where("share is not null").collect()}
    strata = ([found[r["id"]] for r in sample if r["large"] == large and r["id"] in found] for large in (True, False))
    return min((float(np.mean(own)) for own in strata if own), default=1.0)


def near_vector_groups(
    embeddings: DataFrame, threshold: float, id_column: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (true for that id).
    Vectors that are null, empty, zero or hold null or non-finite numbers, and rows
    without a label or an id, link with nothing. Only vectors of equal length are
    compared. Equal vectors are one class, so copies cost nothing.

    After each round of refinement, new trees look for links independently of all before.
    Rounds go on, with twice the trees and list lengths, until these join no two groups,
    small or large, and sampled vectors have ``RECALL`` of their links within their groups.
    If the last round does not get there, an error is raised.
    """
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label")
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    vectors = stored(
        rows.where(usable & F.col("label").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector")),
        "vectors",
    )
    trees, longest = FIRST_TREES, NEIGHBOURS
    pairs = stored(_planted(vectors, threshold, trees, longest), "neighbours")
    for _ in range(MOST_ROUNDS):
        trees, longest = trees * 2, longest * 2
        pairs = _settled(pairs, vectors, threshold, longest)
        groups = connected_components(pairs.where("joined"), "id", "other")
        fresh = stored(_planted(vectors, threshold, trees, longest), "neighbours")
        if _still_apart(fresh, groups).isEmpty() and link_recall(groups, vectors, threshold) >= RECALL:
            break
        pairs = _best(pairs.withColumn("new", F.lit(False)).unionByName(fresh), threshold, longest)
    else:
        raise RuntimeError(f"After {MOST_ROUNDS} rounds, links between groups of vectors are still being found.")
    counts = _link_counts(groups.withColumnRenamed("node", "id"), vectors, threshold)
    named = (
        vectors.select("label", "vector", "id", "copies")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .join(counts, "id", "left")
        .select("label", "vector", F.coalesce("component", "id").alias("component"), F.coalesce("n", "copies").alias("n"))
    )
    joined = rows.withColumn("usable", usable).join(named, ["label", "vector"], "left")
    linked = F.col("usable") & F.col("component").isNotNull()
    component = F.when(linked, F.col("component")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_column),
        F.when(linked, F.col("n") - 1).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
