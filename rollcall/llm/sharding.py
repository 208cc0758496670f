"""Reproducible global shuffle into equal shards by a Feistel permutation of row numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import stored
from rollcall.llm.words import mix

ROUNDS = 6
_INDEX_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition here


def shuffled_positions(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where a permutation of 0 to ``total`` - 1 puts each of ``numbers``.

    A Feistel network permutes the next even power of two; a value that lands outside the
    range walks on along its cycle until it is inside, which keeps the mapping one to one.
    Any row's place can be computed alone, without the others.
    """
    half = np.uint64(max(1, ((max(total, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    places = numbers.astype(np.uint64)
    outside = np.ones(len(places), dtype=bool)
    while outside.any():
        left, right = places[outside] >> half, places[outside] & mask
        for step in range(ROUNDS):
            left, right = right, left ^ (mix(right, seed * ROUNDS + step) & mask)
        places[outside] = (left << half) | right
        outside = places >= np.uint64(total)
    return places.astype(np.int64)


def numbered(rows: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` from 0 in the given order, and return the number of rows.

    The sorted rows are stored once; only one count for each partition is broadcast.
    """
    placed = stored(rows.sort(*order_by).withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", _INDEX_BITS)
    counts = placed.groupBy(part.alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    number = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    joined = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return joined.withColumn("row_number", number).drop("_part", "_place", "_start"), total


def shard_rows(rows: DataFrame, order_by: list[str], shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` and ``slot``: the rows in random order, dealt evenly to ``shards`` shards.

    Shards differ by one row at most and slots count from 0 without gaps. The result
    depends only on the rows, ``shards`` and ``seed``. Rows that are equal in
    ``order_by`` may swap places; nulls come first. Existing columns of the two names are
    replaced.
    """
    ordered, total = numbered(rows.drop("shard", "slot", "row_number"), order_by)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = shuffled_positions(batch.column("row_number").to_numpy(), total, seed)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "row_number"}
            columns["shard"] = pa.array((places % shards).astype(np.int32))
            columns["slot"] = pa.array(places // shards)
            yield pa.RecordBatch.from_pydict(columns)

    schema = ordered.drop("row_number").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    return ordered.mapInArrow(deal, schema)
