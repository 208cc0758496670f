"""The stages of the corpus pipeline on small invented documents."""

import random

import pytest

import corpus_pipeline as pipeline

ROWS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw, letters, count):
    return " ".join("".join(draw.choices(letters, k=draw.randrange(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """200 clean documents; copies, a benchmark passage, foreign text and odd rows beside them."""
    draw = random.Random(4)
    rows = [(i, sentence(draw, "aeinrst" if i % 2 else "douglhm", 80), "en" if i % 2 else "de", f"s{i % 3}") for i in range(200)]
    item = sentence(draw, "aeinrst", 30)
    rows += [(300 + i, rows[i][1], rows[i][2], "s1") for i in range(10)]
    rows += [(400, rows[3][1] + " " + item, "en", "s0"), (401, "人人生而自由在尊严和权利上一律平等" * 3, None, "s0"), (402, None, None, None), (403, "", "en", "s0")]
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], ROWS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(documents):
    return {r["doc_id"] for r in documents.select("doc_id").collect()}


def test_each_stage_removes_what_it_is_for(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(pipeline.STAGES)
    everything = ids(documents)
    removed = {
        name: everything - ids(stages[name](spark, documents, tables)) for name in ("language", "near_duplicates", "decontamination")
    }
    assert removed["language"] == {401, 402, 403}
    assert removed["near_duplicates"] == set(range(300, 310))
    assert removed["decontamination"] == {400}
    assert len(ids(stages["mixing"](spark, documents, tables))) < len(everything)
    assert all(stages[name](spark, documents, tables).columns == documents.columns for name in list(stages)[:-1])


def test_the_whole_run_deals_what_is_left(spark, tables):
    rows = pipeline.run(spark, tables).collect()
    assert 50 < len(rows) < 200 and {r["doc_id"] for r in rows} <= set(range(200))
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)


def test_an_empty_table_stays_empty(spark, tables, tmp_path):
    spark.createDataFrame([], ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).isEmpty()
