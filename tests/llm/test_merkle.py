"""The Merkle manifest against trees built one by one."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rollcall.llm.merkle import folded, merkle_manifest, row_digest

ROWS = "doc_id long, lang string, text string, tree string, place long"


def joined_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [joined_digest(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_trees(spark, fanout):
    langs = ["en"] * 11 + ["de"] * 5 + [None] * 2 + ["é"]
    rows = [(i * 3 % 19, lang, None if i % 4 == 0 else f"é {i}", "own", i) for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, ROWS)
    changed = row_digest([F.col("doc_id"), F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))])
    found = merkle_manifest(table.withColumn("seen", changed), ["doc_id", "text"], "lang", "doc_id", fanout, keep=["seen", "tree", "place"])
    found = found.withColumns({"back": folded(F.col("leaf"), F.col("proof")), "other": folded(F.col("seen"), F.col("proof"))}).collect()
    written = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaves = {i: joined_digest(written(i), written(text)) for i, _, text, _, _ in rows}
    groups = [[leaves[i] for i, own, *_ in sorted(rows) if own == lang] for lang in (None, "de", "en", "é")]
    subroots = [root_of(group, fanout) for group in groups]
    root = root_of(subroots, fanout)
    assert len(found) == len(rows) and {r["leaf"] for r in found} == set(leaves.values())
    for r in found:
        assert r["leaf"] == leaves[r["doc_id"]] and r["back"] == r["root"] == root and r["tree"] == "own"
        assert r["subroot"] == subroots[next(k for k, g in enumerate(groups) if r["leaf"] in g)]
        text = next(row[2] for row in rows if row[0] == r["doc_id"])
        assert (r["other"] == root) == (r["doc_id"] % 2 == 1 or text is None)


def test_one_row_repeated_rows_and_none(spark):
    one = spark.createDataFrame([(1, "en", "a", None, 0)], ROWS)
    row = merkle_manifest(one, ["text"], "lang", "doc_id").first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    twice = merkle_manifest(one.unionByName(one), ["text"], "lang", "doc_id").collect()
    assert len(twice) == 2 and len({r["root"] for r in twice}) == 1 and twice[0]["root"] != row["root"]
    assert merkle_manifest(one.limit(0), ["text"], "lang", "doc_id").count() == 0
