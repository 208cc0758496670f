"""Periodic runs of words inside texts, found with an enhanced suffix array.

A run is a stretch of words that repeats with some period. Suffixes ``i`` and ``i + q`` of
a run with period ``q`` agree up to its end, so the last square of the run shows up where
the suffix array branches at depth ``q``. Every branching place is tested from its smaller
side; squares are then rotated to the left until the run begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollcall.llm.words import phrase_hashes, slices, split_words, mix

# Words of texts that are sorted together; a longer text is handled alone.
SORTED_WORDS = 200_000


@dataclass(frozen=True)
class RunRule:
    """A run has at least ``words`` words and at least ``periods`` times its period."""

    words: int = 24
    periods: int = 3

    @property
    def shared(self) -> int:
        """Words that the first two suffixes of any run have in common, at least."""
        return min(max(self.words, self.periods * q) - q for q in range(1, self.words + 1))


def _suffix_ranks(codes: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until all differ.

    ``stops`` holds for each position where its text ends. Only suffixes that still tie
    are sorted again.
    """
    order = np.argsort(codes, kind="stable")
    first = np.concatenate([[True], codes[order][1:] != codes[order][:-1]])
    rank = np.empty(len(codes), dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(codes)), 0))
    levels, width = [rank], 1
    while True:
        size = np.bincount(rank, minlength=len(rank))
        tied = np.flatnonzero(size[rank] > 1)
        if not len(tied):
            return levels
        after = tied + width
        inside = after < stops[tied]
        second = np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        order = np.lexsort((second, rank[tied]))
        tied, old, second = tied[order], rank[tied][order], second[order]
        place = np.arange(len(tied))
        new_old = np.concatenate([[True], old[1:] != old[:-1]])
        new = new_old | np.concatenate([[True], second[1:] != second[:-1]])
        start = lambda flags: np.maximum.accumulate(np.where(flags, place, 0))
        rank = rank.copy()
        rank[tied] = old + start(new) - start(new_old)
        levels.append(rank)
        width *= 2


def _common(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Codes that the suffixes at ``left`` and ``right`` have in common at their start."""
    length = np.zeros(len(left), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + length, right + length
        inside = (a < stops[left]) & (b < stops[right])
        same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
        length += same.astype(np.int64) << k
    return length


def _common_before(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Codes before ``left`` that equal those before ``right``, for ``left < right`` in one text."""
    length = np.zeros(len(left), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left - length - (1 << k), right - length - (1 << k)
        inside = a >= starts[left]
        same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
        length += same.astype(np.int64) << k
    return length


def _branches(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place between neighbours, the range around it in which they share no less.

    Suffixes from the start of the range up to the place, and from the place up to the end
    of the range, have exactly ``lcp`` codes in common with each other.
    """
    values, stack = lcp.tolist(), []
    starts, stops = [0] * len(values), [len(values)] * len(values)
    for place, value in enumerate(values):
        while stack and values[stack[-1]] >= value:
            stops[stack.pop()] = place
        starts[place] = stack[-1] if stack else 0
        stack.append(place)
    return np.array(starts, dtype=np.int64), np.array(stops, dtype=np.int64)


def _last_squares(levels: list[np.ndarray], stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the code after it does not continue."""
    rank = levels[-1]
    suffixes = np.empty(len(rank), dtype=np.int64)
    suffixes[rank] = np.arange(len(rank))
    lcp = np.concatenate([[0], _common(levels, suffixes[:-1], suffixes[1:], stops)])
    begin, end = _branches(lcp)
    place = np.flatnonzero(lcp > 0)
    begin, end, depth = begin[place], end[place], lcp[place]
    lower = place - begin <= end - place
    low, high = np.where(lower, begin, place), np.where(lower, place, end)
    other_low, other_high = np.where(lower, place, begin), np.where(lower, end, place)
    sizes = high - low
    node = np.repeat(np.arange(len(place)), sizes)
    member = suffixes[np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)]
    found = []
    for step in (depth[node], -depth[node]):
        partner = member + step
        inside = (partner >= 0) & (partner < len(rank))
        at = rank[np.where(inside, partner, 0)]
        hit = inside & (at >= other_low[node]) & (at < other_high[node])
        found.append((np.minimum(member, partner)[hit], depth[node][hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(codes: np.ndarray, offsets: np.ndarray, rule: RunRule = RunRule()) -> np.ndarray:
    """All runs in texts of word codes: rows of text, start, length and smallest period.

    ``offsets`` says where each text begins and ends. Rows are ordered by text, start and period.
    """
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    if not len(text):
        return np.zeros((0, 4), dtype=np.int64)
    starts, stops = offsets[:-1][text], offsets[1:][text]
    # texts share no code, so no suffix is compared beyond its own text
    levels = _suffix_ranks(codes.astype(np.int64) + text * (int(codes.max()) + 1), stops)
    square, period = _last_squares(levels, stops)
    begin = square - _common_before(levels, square, square + period, starts)
    length = square + 2 * period - begin
    long = (length >= rule.words) & (length >= rule.periods * period)
    begin, length, period = begin[long], length[long], period[long]
    order = np.lexsort((period, length, begin))
    begin, length, period = begin[order], length[order], period[order]
    # a stretch of period q is found again under 2q, 3q, ...
    least = np.ones(len(begin), dtype=bool)
    least[1:] = (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
    begin, length, period = begin[least], length[least], period[least]
    order = np.lexsort((period, begin))
    runs = np.stack([text[begin], begin - starts[begin], length, period], axis=1)
    return runs[order]


def _may_hold_runs(codes: np.ndarray, offsets: np.ndarray, shared: int) -> np.ndarray:
    """Texts in which some phrase of ``shared`` words occurs twice; others hold no run."""
    phrases = phrase_hashes(mix(codes.astype(np.uint64), 7), shared)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(phrases)]
    inside = np.arange(len(phrases)) + shared <= offsets[1:][text]
    keys = np.sort(mix(phrases[inside], text[inside]))
    twice = keys[1:][keys[1:] == keys[:-1]]
    found = np.zeros(len(offsets) - 1, dtype=bool)
    if len(twice):
        twice = np.unique(twice)
        mine = mix(phrases, text)
        place = np.minimum(np.searchsorted(twice, mine), len(twice) - 1)
        found[text[inside & (twice[place] == mine)]] = True
    return found


def _runs_of_batch(codes: np.ndarray, offsets: np.ndarray, rule: RunRule) -> np.ndarray:
    texts = np.flatnonzero(_may_hold_runs(codes, offsets, rule.shared))
    sizes = np.diff(offsets)[texts]
    found = [np.zeros((0, 4), dtype=np.int64)]
    group = (np.cumsum(sizes) - sizes) // SORTED_WORDS
    for number in np.unique(group):
        mine = texts[group == number]
        part = np.concatenate([codes[offsets[t] : offsets[t + 1]] for t in mine])
        runs = find_runs(part, np.concatenate([[0], np.cumsum(np.diff(offsets)[mine])]), rule)
        runs[:, 0] = mine[runs[:, 0]]
        found.append(runs)
    return np.concatenate(found)


def _kept(count: int, offsets: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """False for the words of a run after its first period."""
    change = np.zeros(count + 1, dtype=np.int64)
    first = offsets[runs[:, 0]] + runs[:, 1]
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


def _collapse(rule: RunRule):
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, offsets = split_words(part.column("text"))
                coded = words.dictionary_encode()
                coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
                codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                runs = _runs_of_batch(codes, offsets, rule)
                kept = _kept(len(codes), offsets, runs)
                ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
                left = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept)))
                places = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
                rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(places), rows),
                        pc.binary_join(left, " "),
                    ],
                    names=["id", "n_words", "runs", "text"],
                )

    return run


def collapse_runs(
    documents: DataFrame, rule: RunRule = RunRule(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find the periodic runs of every text and cut each one down to its first period.

    Words are what stands between ASCII white space, compared exactly. Returns one row per
    input row: the id column, ``n_words``, ``runs`` (an array of ``start`` as a word number
    from 0, ``length`` and smallest ``period``, by start and period) and ``text``, the words
    left, joined by single spaces. Null and empty texts have no words, no runs and an empty
    text. Rows that repeat an id are handled each on its own; other columns are not used.
    A text is read whole by one task, which needs some 300 bytes a word for it.
    """
    ids = documents.schema[id_column].dataType.simpleString()
    texts = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    schema = f"id {ids}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return texts.mapInArrow(_collapse(rule), schema).withColumnRenamed("id", id_column)
