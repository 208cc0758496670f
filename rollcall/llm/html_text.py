"""Main text of web pages by a linear-chain conditional random field over text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.labelled_pages import labelled_pages

# A quote opens a value only right after the equals sign. What is still open at the end of the page ends there.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """Text blocks in page order: text, names of the enclosing elements, share of link text."""
    blocks, parts, place, linked = [], [], 0, 0
    stack: list[tuple[str, tuple[str, ...]]] = []
    tags, open_names = Counter(), {}  # how many elements of each tag and of each name are open

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, tuple(open_names), linked / len(text)))
        parts.clear()
        linked = 0

    def leave(tag: str) -> None:
        """Close the innermost element of this tag and all elements in it."""
        while tags[tag]:
            inner, names = stack.pop()
            tags[inner] -= 1
            for name in names:
                open_names[name] -= 1
                if not open_names[name]:
                    del open_names[name]
            if inner == tag:
                return

    for token in TOKENS.finditer(page):
        text = page[place : token.start()]
        parts.append(text)
        linked += len(text) if tags["a"] else 0
        place, tag = token.end(), (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
            if not token[2]:
                leave("p")
        if token[2]:
            leave(tag)
        elif tag not in VOID:
            words = re.findall(r"[a-z]+", " ".join("".join(m) for m in NAMES.findall(token[4])).lower()) if token[4] else []
            names = (f"<{tag}>", *words)
            stack.append((tag, names))
            tags[tag] += 1
            for name in names:
                open_names[name] = open_names.get(name, 0) + 1
    parts.append(page[place:])
    close()
    return blocks


def _features(text: str, names: tuple[str, ...], linked: float) -> list[str]:
    return [
        "any",
        *names,
        f"{min(6, len(text).bit_length() // 2)} long",
        "mostly links" if linked > 0.5 else "few links",
        "sentence" if text[-1] in ".!?" else "no sentence",
    ]


@dataclass(frozen=True)
class PageModel:
    """Weight of each feature for main text, and of each step from one label to the next."""

    weights: dict[str, float]
    steps: np.ndarray


def _log_add(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(values, axis=axis)


@cache
def train_page_model(pages: int = 600, rounds: int = 250) -> PageModel:
    """Fit the field to labelled example pages by gradient ascent on the likelihood."""
    sequences = []
    for page, main in labelled_pages(pages):
        blocks = page_blocks(page)
        sequences.append(([_features(*b) for b in blocks], [int(b[0] in main) for b in blocks]))
    names = sorted({f for features, _ in sequences for block in features for f in block})
    index = {name: k for k, name in enumerate(names)}
    longest = max(len(labels) for _, labels in sequences)
    inputs = np.zeros((len(sequences), longest, len(names)), dtype=np.float32)
    labels, real = (np.zeros((len(sequences), longest), dtype=int) for _ in range(2))
    for row, (features, own) in enumerate(sequences):
        labels[row, : len(own)], real[row, : len(own)] = own, 1
        for at, block in enumerate(features):
            inputs[row, at, [index[f] for f in block]] = 1
    pairs = (labels[:, :-1] * 2 + labels[:, 1:])[real[:, 1:] == 1]
    seen = np.bincount(pairs, minlength=4).reshape(2, 2)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.zeros(len(names)), np.zeros((2, 2))]
    for _ in range(rounds):
        scores = np.stack([np.zeros(real.shape), inputs @ weights.astype(np.float32)], axis=2) * real[:, :, None]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for at in range(1, longest):
            ahead[:, at] += _log_add(ahead[:, at - 1, :, None] + steps * real[:, at, None, None], 1)
        for at in range(longest - 2, -1, -1):
            behind[:, at] = _log_add(steps * real[:, at + 1, None, None] + (scores + behind)[:, at + 1, None, :], 2)
        whole = _log_add(ahead[:, -1], 1)
        chance = np.exp((ahead + behind)[:, :, 1] - whole[:, None])
        both = ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None]
        expected = (np.exp(np.minimum(both, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        slopes = (np.einsum("nt,ntf->f", (labels - chance) * real, inputs) - 0.05 * weights, seen - expected - 0.05 * steps)
        for value, slope, past in zip((weights, steps), slopes, speed, strict=True):
            past += slope**2
            value += 0.5 * slope / np.sqrt(past + 1e-9)
    return PageModel(dict(zip(names, weights.tolist(), strict=True)), steps)


def main_text(page: str | None, model: PageModel, known: dict) -> str:
    """The blocks that the most likely labelling calls main text, joined by empty lines."""
    blocks = page_blocks(page or "")
    best, back = [0.0, 0.0], []
    steps = model.steps.tolist()
    for at, block in enumerate(blocks):
        features = tuple(_features(*block))
        if (score := known.get(features)) is None:
            score = known[features] = sum(model.weights.get(f, 0.0) for f in features)
        if not at:
            best = [0.0, score]
            continue
        origins = [int(best[1] + steps[1][to] > best[0] + steps[0][to]) for to in (0, 1)]
        best = [best[origins[to]] + steps[origins[to]][to] + (score if to else 0.0) for to in (0, 1)]
        back.append(origins)
    label, kept = int(best[1] > best[0]), []
    for at in range(len(blocks) - 1, -1, -1):
        if label:
            kept.append(blocks[at][0])
        label = back[at - 1][label] if at else label
    return "\n\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the page column by ``text``: its article without menus, adverts, comments and the like.

    White space within a block becomes one space; blocks are joined by an empty line. Null
    pages and pages without main text give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_page_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict = {}
            texts = [main_text(page.as_py(), shared.value, known) for page in batch.column(html_column)]
            columns = {name: batch.column(name) for name in batch.schema.names if name not in (html_column, "text")}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})

    kept = pages.drop(*({"text"} - {html_column}))
    return kept.mapInArrow(run, kept.drop(html_column).withColumn("text", F.lit("").cast("string")).schema)
