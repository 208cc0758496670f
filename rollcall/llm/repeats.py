"""Remove long passages that a document shares with an earlier one.

The suffixes of all texts form a tree whose nodes are word sequences; a node at depth
``window`` that is reached from several documents is a repeated passage. The tree is
built level by level over the cluster, each node as one aggregated row: first for short
phrases, which tell nearly all suffixes apart, then, only below phrases that several
documents share, for full windows. A passage that a third of all documents hold is one
row there, so no subtree has to fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.key_filter import key_bits, may_hold
from rollcall.llm.words import mix, phrase_hashes, slices, split_words, starts_inside, word_hashes

WINDOW_WORDS = 50
PHRASE_WORDS = 8


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values that start at each position."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window in order: its text's row, its hash, and the lowest phrase hash in it."""
    hashes, offsets = word_hashes(texts)
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    inside = starts_inside(offsets, window)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(inside)][inside]
    phrase = min(PHRASE_WORDS, window)
    lowest = _lowest(phrase_hashes(hashes, phrase), window - phrase + 1)
    return rows, phrase_hashes(hashes, window)[inside], lowest[inside]


def _phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, _, phrases = _windows(part.column("text"), window)
                new = np.ones(len(rows), dtype=bool)
                new[1:] = (phrases[1:] != phrases[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows[new])), pa.array(phrases[new].view(np.int64))],
                    names=["id", "phrase"],
                )

    return run


def _shared_windows(window: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, windows, phrases = _windows(part.column("text"), window)
                found = may_hold(shared.value, phrases)
                rows, windows = rows[found], windows[found]
                once = np.unique(mix(windows, rows), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows[once])), pa.array(windows[once].view(np.int64))],
                    names=["id", "window"],
                )

    return run


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, offsets = split_words(part.column("text"))
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                repeated = part.column("windows")
                if repeated.null_count < len(repeated):
                    rows, windows, _ = _windows(part.column("text"), window)
                    at = np.flatnonzero(starts_inside(offsets, window))
                    bounds = np.searchsorted(rows, np.arange(len(part) + 1))
                    for row in np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False)):
                        own = slice(bounds[row], bounds[row + 1])
                        gone = repeated[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
                        starts = at[own][np.isin(windows[own], gone)]
                        covered[starts] += 1
                        np.subtract.at(covered, starts + window, 1)
                keep = np.cumsum(covered)[:-1] == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
                lists = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words.filter(pa.array(keep)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(offsets) - np.diff(kept)),
                        pc.binary_join(lists, " "),
                    ],
                    names=["id", "n_words", "n_removed", "text"],
                )

    return run


def without_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Texts without the words of any ``window``-word passage that an earlier document has.

    Earlier means a smaller id. A word goes if any passage that covers it also starts in
    an earlier document; all passages are judged on the texts as given. Returns a row for
    each input row: the id, ``n_words``, ``n_removed`` and ``text``, the words that stay
    joined by single spaces (empty for null texts). Texts shorter than ``window`` words
    stay whole. Rows that repeat an id are one document; rows without an id neither lose
    words nor cost others any.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.where("id is not null and text is not null")
    spread = lambda rows, key: rows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    phrases = spread(known.mapInArrow(_phrases(window), "id long, phrase long"), "phrase")
    shared = documents.sparkSession.sparkContext.broadcast(key_bits(phrases.where("first < last").select("phrase"), "phrase"))
    windows = known.mapInArrow(_shared_windows(window, shared), "id long, window long")
    repeated = spread(windows, "window").where("first < last").drop("last")
    gone = (
        windows.join(repeated, "window").where("first < id").groupBy("id").agg(F.collect_set("window").alias("windows"))
    )
    return (
        texts.join(gone, "id", "left")
        .mapInArrow(_without(window), "id long, n_words long, n_removed long, text string")
        .withColumnRenamed("id", id_column)
    )
