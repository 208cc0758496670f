"""Vectorised word hashing for the tasks that compare texts by their words.

A text column arrives as Arrow strings. Words are split by Arrow, each distinct word
is hashed once, and everything after that is numpy arithmetic on 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text bytes that are turned into words at once; a longer text is handled alone.
SLICE_BYTES = 4 * 1024 * 1024

_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)
_LAST = np.uint64(0xD6E8FEB86659FD93)


def mix(left: np.ndarray, right) -> np.ndarray:
    """Hash of two hashes, order included."""
    x = left * _LEFT + (np.atleast_1d(right).astype(np.uint64) ^ _LAST) * _RIGHT
    x ^= x >> np.uint64(29)
    x *= _LAST
    x ^= x >> np.uint64(32)
    return x


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, and where each text's words begin and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(flat, "")
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), kept[offsets].astype(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the offsets of each text's words."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    distinct = np.fromiter(
        (xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), dtype=np.uint64
    )
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return (distinct[codes] if len(codes) else np.zeros(0, np.uint64)), offsets


def phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each position.

    Phrases of 1, 2, 4, ... words are combined as the bits of ``length`` ask for, so the
    cost grows with the logarithm of the length. The result is shorter by
    ``length - 1``; phrases may run over the end of a text, see ``starts_inside``.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total, taken, power, width = None, 0, hashes, 1
    while True:
        if length & width:
            part = power[taken:]
            total = part if total is None else mix(total[: len(part)], part)
            taken += width
        if width * 2 > length:
            return total[: len(hashes) - length + 1]
        power = mix(power[:-width], power[width:])
        width *= 2


def starts_inside(offsets: np.ndarray, length: int) -> np.ndarray:
    """True at the positions where a phrase of ``length`` words ends in the text it starts in."""
    total = max(0, int(offsets[-1]) - length + 1)
    inside = np.ones(total, dtype=bool)
    for back in range(1, length):
        cut = offsets[1:] - back
        cut = cut[(cut >= offsets[:-1]) & (cut < total)]
        inside[cut] = False
    return inside


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of each text in ascending order, and their offsets.

    A text with fewer words has its whole word sequence as one phrase; a text without
    words has none.
    """
    phrases = phrase_hashes(hashes, length)
    sets = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if stop - start >= length:
            sets.append(np.unique(phrases[start : stop - length + 1]))
        elif stop > start:
            sets.append(mix(phrase_hashes(hashes[start:stop], stop - start), stop - start))
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), ends


def long_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Hashes as an Arrow list column of signed longs."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
