"""Writing tables in which a few rows occur very often."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from rollcall.operators.frames import deal_copies, repeat_rows

# Rows held and written at a time.
ROWS_PER_GROUP = 500_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _reachable(path: str) -> bool:
    try:
        _open(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _groups(batches: Iterator[pa.RecordBatch], copies: str) -> Iterator[pa.Table]:
    """The rows in tables that stand for about ROWS_PER_GROUP rows or one batch."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch.column(copies).to_numpy().sum())
        if size >= ROWS_PER_GROUP:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _repeated(rows: pa.Table, copies: str) -> pa.Table:
    """Each row as often as ``copies`` says; equal texts are stored once and numbered."""
    times = rows.column(copies).to_numpy()
    rows = rows.drop_columns([copies]).combine_chunks()
    texts = [pa.types.is_string(column.type) for column in rows.columns]
    encoded = [c.dictionary_encode() if text else c for c, text in zip(rows.columns, texts)]
    return pa.table(encoded, names=rows.column_names).take(np.repeat(np.arange(len(times)), times))


def write_copies(df: DataFrame, copies: str, folder: str) -> list[str]:
    """Write Parquet files with each row of ``df`` as often as its column ``copies`` says.

    Returns the files. Spark's writer encodes every value of every copy; here a task encodes
    a row once and repeats its number. Each task writes a file under a hidden name of its
    own, and only files of tasks that ended well are listed, so a repeated task leaves no
    double rows. ``folder`` is a full URI.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer = f"_{uuid.uuid4().hex}.parquet", None
        store, place = _open(folder)
        for rows in _groups(batches, copies):
            table = _repeated(rows, copies)
            if writer is None:
                store.create_dir(place)
                writer = pq.ParquetWriter(f"{place}/{name}", table.schema, filesystem=store, store_schema=False)
            writer.write_table(table)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    return [row["name"] for row in deal_copies(df, copies).drop("_first").mapInArrow(write, "name string").collect()]


def write_table(df: DataFrame, copies: str, folder: str) -> list[str]:
    """Write the copies of ``df`` to the new ``folder``; returns files that are still hidden.

    Where Arrow cannot reach the storage, or there are no rows, Spark writes the table.
    """
    hidden = write_copies(df, copies, folder) if _reachable(folder) else []
    if not hidden:
        repeat_rows(df, copies).write.parquet(folder)
    return hidden
