"""Find benchmark items inside documents by size-partitioned MinHash containment.

The MinHash similarity of a short item and a long document is close to zero even if the
document holds the whole item. Items are therefore split by size, and for each size
class documents are read in overlapping windows of about that size, where a contained
item is similar enough to share minima. Candidates are then verified by counting the
item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.key_filter import key_bits, may_hold
from rollcall.llm.storage import stored
from rollcall.llm.words import long_lists, mix, phrase_hashes, slices, starts_inside, word_hashes

SHINGLE_WORDS = 5
CONTAINED = 0.8
SMALLEST = 8  # items of up to so many shingles are looked up shingle by shingle
# An item fills at least a fifth of its window, so 40 minima miss it once in 5,000 times.
MINIMA = 40

_FACTORS = np.random.default_rng(11).integers(1, 2**63, size=MINIMA, dtype=np.uint64) | np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the letters-and-digits words in order, case ignored, and text offsets."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    hashes, offsets = word_hashes(plain)
    inside = starts_inside(offsets, SHINGLE_WORDS)
    before = np.concatenate([[0], np.cumsum(inside)])
    return phrase_hashes(hashes, SHINGLE_WORDS)[inside], before[np.minimum(offsets, len(inside))]


def _key(minima: np.ndarray, width: int) -> np.ndarray:
    """Table keys of rows of minima: which function gave each, and for which size class."""
    return mix(minima, np.arange(MINIMA, dtype=np.uint64) + np.uint64(width << 8))


def _size_class(count: int) -> int:
    return max(SMALLEST, 1 << (count - 1).bit_length())


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, ends = _shingles(batch.column("text"))
        rows = []
        for row, (start, stop) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            own = np.unique(shingles[start:stop])
            if len(own):
                width = _size_class(len(own))
                keys = own if width == SMALLEST else _key((own[:, None] * _FACTORS).min(axis=0), width)
                rows.append((row, len(own), width, own.view(np.int64), keys.view(np.int64)))
        taken = pa.array([r[0] for r in rows], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("item_id").take(taken),
                batch.column("item_key").take(taken),
                *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2)),
                *(pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (3, 4)),
            ],
            names=["item_id", "item_key", "n_shingles", "width", "shingles", "keys"],
        )


def _with_similar_window(shingles: np.ndarray, ends: np.ndarray, widths: list[int], keys: np.ndarray) -> np.ndarray:
    """True for each document with a window that shares a minimum with an item."""
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    found = np.zeros(len(ends) - 1, dtype=bool)
    found[owner[may_hold(keys, shingles)]] = True
    if not len(shingles) or max(widths) == SMALLEST:
        return found
    place = np.arange(len(owner)) - ends[owner]
    starts = np.flatnonzero(place % SMALLEST == 0)
    blocks = np.stack([np.minimum.reduceat(shingles * f, starts) for f in _FACTORS], axis=1)
    owner, width = owner[starts], SMALLEST
    while width < max(widths):
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(first, np.arange(len(owner)), 0))
        starts = np.flatnonzero(place % 2 == 0)
        blocks, owner, width = np.minimum.reduceat(blocks, starts, axis=0), owner[starts], width * 2
        if width in widths:
            windows = blocks.copy()
            together = np.flatnonzero(owner[1:] == owner[:-1])
            windows[together] = np.minimum(blocks[together], blocks[together + 1])
            found[owner[may_hold(keys, _key(windows, width)).any(axis=1)]] = True
    return found


def _candidates(found: DataFrame, tests: DataFrame, contained: float) -> DataFrame:
    """Distinct pairs of a document and an item that share one of the item's rarest shingles.

    A document that holds the share ``contained`` of an item can lack only the rest of its
    shingles, so it has at least one of any choice of one more than that. The choice falls on
    those in the fewest documents: a phrase common to many items and documents pairs none of them.
    """
    held = found.select("doc_id", "doc_key", F.explode("shingles").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count("*").alias("often"))
    rank = F.row_number().over(Window.partitionBy("item_key").orderBy("often", "shingle"))
    rare = (
        tests.select("item_key", "n_shingles", F.explode("shingles").alias("shingle"))
        .join(often, "shingle", "left")
        .withColumn("rank", rank)  # shingles of no document come first
        .where(F.col("rank") <= F.col("n_shingles") - F.ceil(contained * F.col("n_shingles") - 1e-9) + 1)
    )
    return held.join(rare.select("shingle", "item_key"), "shingle").select("doc_id", "doc_key", "item_key").distinct()


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_column: str = "text",
    contained: float = CONTAINED,
) -> DataFrame:
    """Pairs of a document and an item that it contains: both ids and ``containment``.

    ``containment`` is the share of the item's distinct five-word shingles that occur
    anywhere in the document; pairs below ``contained`` are left out. Case, punctuation
    and white space don't count. Items or documents that are null or have fewer than five
    words match nothing. Of rows that repeat an id, the best match counts.

    Two bit tables of bounded size go to the tasks, so documents are read where they lie
    and only shingles that may belong to an item are shuffled.
    """
    tests = items.select(
        F.col(item_id).alias("item_id"),
        F.xxhash64(item_id, text_column).alias("item_key"),
        F.col(text_column).alias("text"),
    ).distinct()
    tests = tests.mapInArrow(
        _item_rows,
        f"item_id {items.schema[item_id].dataType.simpleString()}, item_key long, n_shingles long, "
        "width long, shingles array<long>, keys array<long>",
    )
    widths = [r["width"] for r in tests.select("width").distinct().collect()]  # one for each power of two
    wanted = tests.select("item_id", "item_key", "n_shingles", F.explode("shingles").alias("shingle"))
    sc = documents.sparkSession.sparkContext
    keys = sc.broadcast(key_bits(tests.select(F.explode("keys").alias("key")), "key"))
    known = sc.broadcast(key_bits(wanted, "shingle"))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, ends = _shingles(part.column("text"))
                similar = _with_similar_window(shingles, ends, widths or [SMALLEST], keys.value)
                lists = [np.zeros(0, np.uint64)] * len(similar)
                for row in np.flatnonzero(similar):
                    own = np.unique(shingles[ends[row] : ends[row + 1]])
                    lists[row] = own[may_hold(known.value, own)]
                taken = np.array([len(x) > 0 for x in lists], dtype=bool)
                kept = [x for x in lists if len(x)]
                if kept:
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in kept])])
                    found = part.filter(pa.array(taken))
                    yield pa.RecordBatch.from_arrays(
                        [found.column("doc_id"), found.column("doc_key"), long_lists(np.concatenate(kept), offsets)],
                        names=["doc_id", "doc_key", "shingles"],
                    )

    found = documents.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text_column).alias("doc_key"), F.col(text_column).alias("text")
    ).mapInArrow(
        hits, f"doc_id {documents.schema[doc_id].dataType.simpleString()}, doc_key long, shingles array<long>"
    )
    found = stored(found, "possible_leaks").dropDuplicates(["doc_id", "doc_key"])
    tests = stored(tests, "tests")
    shared = F.size(F.array_intersect("shingles", "_item_shingles"))
    return (
        _candidates(found, tests, contained)
        .join(found, ["doc_id", "doc_key"])
        .join(tests.select("item_key", "item_id", "n_shingles", F.col("shingles").alias("_item_shingles")), "item_key")
        .withColumn("containment", shared / F.col("n_shingles"))
        .where(F.col("containment") >= contained)
        .groupBy(F.col("doc_id").alias(doc_id), F.col("item_id").alias(item_id))
        .agg(F.max("containment").alias("containment"))
    )
