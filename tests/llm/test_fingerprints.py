"""Fingerprints of invented texts: equal ones agree, edited ones partly, others not."""

import random

from pyspark.sql import functions as F

from rollcall.llm.fingerprints import add_fingerprints, build_lexicon, likeness

ROWS = "doc_id long, text string, fingerprint string, term string"


def test_likeness_follows_the_shared_terms(spark):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    texts = [draw.choices(vocabulary, k=120) for _ in range(200)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(t[:100] + draw.choices(vocabulary, k=20))) for i, t in enumerate(texts)]
    rows += [(2000 + i, ", ".join(reversed(t)).upper()) for i, t in enumerate(texts)]
    rows += [(3000, None), (3001, ""), (3002, "qq rr"), (3003, "RR qq!"), (3004, "qq"), (3004, "qq"), (None, rows[0][1])]
    table = spark.createDataFrame([(i, t, "old", "x") for i, t in rows], ROWS)
    found = add_fingerprints(table, build_lexicon(table, least=0.003, most=0.5))
    assert found.count() == len(rows) and set(found.columns) == {"doc_id", "fingerprint", "term"}
    assert found.where("term = 'x'").count() == len(rows)
    prints = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert all(prints[i] == prints[2000 + i] for i in range(200)) and prints[None] == prints[0]
    assert prints[3000] == prints[3001] != prints[3002] == prints[3003] != prints[3004]
    pairs = [(prints[i], prints[1000 + i], prints[(i + 1) % 200]) for i in range(200)] + [(prints[3000], prints[3002], prints[5])]
    columns = [likeness(F.col("a"), F.col(c)).alias(c) for c in ("a", "b", "c")]
    got = spark.createDataFrame(pairs, "a string, b string, c string").select(*columns).collect()
    assert all(r["a"] == 1 for r in got) and tuple(got.pop()) == (1, 0, 0)
    assert all(r["b"] > r["c"] for r in got)
    assert sum(r["b"] for r in got) / 200 > 0.5 > 0.1 > sum(r["c"] for r in got) / 200


def test_no_documents(spark):
    none = spark.createDataFrame([], ROWS)
    assert add_fingerprints(none, build_lexicon(none)).count() == 0
