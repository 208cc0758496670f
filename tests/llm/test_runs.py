"""Periodic runs against a plain search of every period."""

import random

import numpy as np
import pytest

from rollcall.llm.runs import RunRule, _runs_of_batch, collapse_runs


def all_runs(words, rule):
    """Every maximal stretch of every period, kept under its smallest period."""
    found = set()
    for q in range(1, len(words) // rule.periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(rule.words, rule.periods * q):
                found.add((i, j - i + q, q))
            i = j + 1
    least = [r for r in found if not any((r[0], r[1], q) in found for q in range(1, r[2]))]
    return sorted(least, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("rule", [RunRule(), RunRule(6, 2)])
def test_runs_equal_a_search_of_every_period(rule):
    draw, seen = random.Random(1), 0
    for _ in range(150):
        texts = []
        for _ in range(draw.randrange(1, 6)):
            text = []
            for _ in range(draw.randrange(5)):
                part = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.randrange(1, 14))]
                text += part * draw.randrange(1, 9)
                text = text[: len(text) - draw.randrange(3)]
            texts.append(text)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = _runs_of_batch(np.array(sum(texts, []), dtype=np.int64), offsets, rule).tolist()
        for k, text in enumerate(texts):
            want = all_runs(text, rule)
            assert [tuple(r[1:]) for r in found if r[0] == k] == want
            seen += len(want)
    assert seen > 100


def test_texts_are_cut_down_to_one_period(spark):
    long = " ".join(f"w{i}" for i in range(50_000)) + " a b" * 20_000
    rows = [(1, "x " + "one two\n" * 12 + "three"), (2, None), (3, ""), (4, "one two " * 11), (5, long), (5, "z"), (None, "a " * 30)]
    table = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, n_words string")
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(table).collect()]
    assert len(got) == 7
    assert (1, 26, [(1, 24, 2)], "x one two three") in got
    assert (2, 0, [], "") in got and (3, 0, [], "") in got and (4, 22, [], "one two " * 10 + "one two") in got
    assert (5, 90_000, [(50_000, 40_000, 2)], long[: -len(" a b" * 19_999)]) in got
    assert (5, 1, [], "z") in got and (None, 30, [(0, 30, 1)], "a") in got
    assert collapse_runs(table.limit(0)).count() == 0
