"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import slices

LONGEST = 3  # characters in an n-gram
BUCKET_BITS = 16
UNKNOWN = "und"
_SLICE_BYTES = 1 << 18  # each character takes part in three n-grams of several words of memory
_SPACE = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket (columns) under each language (rows)."""

    languages: list[str]
    log_share: np.ndarray

    @property
    def expected(self) -> np.ndarray:
        """Mean log-probability of the n-grams of each language's own texts."""
        return (np.exp(self.log_share, dtype=float) * self.log_share).sum(axis=1)


@cache
def _letters() -> np.ndarray:
    """Lower-case code of every letter's code point, and a space for all other characters."""
    table = np.full(0x110000, _SPACE, dtype=np.uint32)
    for code in range(0x110000):
        if (character := chr(code)).isalpha():
            table[code] = ord(character.lower()[0])
    return table


def _grams(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """N-gram buckets: the text row and bucket of each, and the number of letters by text."""
    texts = ["" if t is None else t for t in texts]
    raw = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _letters()[raw]
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    kept = np.ones(len(codes), dtype=bool)
    kept[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    codes, rows = codes[kept].astype(np.uint64), rows[kept]
    letters = np.bincount(rows[codes != _SPACE], minlength=len(texts))
    owners, buckets, gram = [], [], codes
    for size in range(1, LONGEST + 1):
        if size > 1:
            gram = gram[:-1] * _FACTOR + codes[size - 1 :]
        whole = rows[: len(gram)] == rows[size - 1 :] if size > 1 else codes != _SPACE
        owners.append(rows[: len(gram)][whole])
        buckets.append(((gram[whole] + np.uint64(size)) * _FACTOR >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return owners, buckets, letters


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text", _SLICE_BYTES):
            owners, buckets, _ = _grams(part.column("text").to_pylist())
            names = part.column("lang").dictionary_encode()
            codes = names.indices.to_numpy(zero_copy_only=False)
            width = 1 << BUCKET_BITS
            for owner, bucket in zip(owners, buckets, strict=True):
                counts = np.bincount(codes[owner] * width + bucket, minlength=len(names.dictionary) * width)
                for name, own in zip(names.dictionary.to_pylist(), counts.reshape(-1, width), strict=True):
                    totals[name] = totals.get(name, 0) + own
    for name, counts in totals.items():
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(filled), pa.string()), pa.array(filled), pa.array(counts[filled])],
            names=["lang", "bucket", "n"],
        )


def train_language_model(documents: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Count n-grams over all rows that have a text and a language.

    Tasks send one count for each language and bucket they saw, so what reaches the
    driver is bounded by the number of languages times 65,536 buckets.
    """
    rows = (
        documents.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
        .where("text is not null and lang is not null")
        .mapInArrow(_count_grams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, the share of the likelihood that the language has, and ``fit``.

    ``score`` only compares the known languages. ``fit`` tells whether the text is in one of them at
    all: by how much the mean log-probability of its n-grams exceeds that of the language's own texts,
    which is far below 0 for foreign text. Texts that are null or have no letter are ``und`` with score
    and fit 0, as is every text if the model has learned no language. Existing columns of these
    names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        expected = np.append(known.expected, 0.0)
        for batch in batches:
            for part in slices(batch, text_column, _SLICE_BYTES):
                owners, buckets, letters = _grams(part.column(text_column).to_pylist())
                fit = np.zeros((max(1, len(known.languages)), len(part)))
                for row, log_share in enumerate(known.log_share):
                    for owner, bucket in zip(owners, buckets, strict=True):
                        fit[row] += np.bincount(owner, log_share[bucket], minlength=len(part))
                best = fit.argmax(axis=0)
                score = 1 / np.exp(fit - fit.max(axis=0)).sum(axis=0)
                count = np.maximum(1, sum(np.bincount(owner, minlength=len(part)) for owner in owners))
                sure = (letters > 0) & bool(known.languages)
                names = np.array([*known.languages, UNKNOWN], dtype=object)
                columns = {name: part.column(name) for name in part.schema.names}
                columns["lang_pred"] = pa.array(names[np.where(sure, best, -1)], pa.string())
                columns["score"] = pa.array(np.where(sure, score, 0.0))
                columns["fit"] = pa.array(np.where(sure, fit.max(axis=0) / count - expected[best], 0.0))
                yield pa.RecordBatch.from_pydict(columns)

    kept = documents.drop("lang_pred", "score", "fit")
    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0), "fit": F.lit(0.0)}).schema
    return kept.mapInArrow(run, schema)
