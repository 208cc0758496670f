"""Each operator against a plain statement of its result, on small invented rows with odd ones among them."""

import gzip
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import decontaminate, mixing, near_vectors, toxicity
from rollcall.llm.decontaminate import contained_items
from rollcall.llm.html_text import extract_main_text, page_blocks
from rollcall.llm.language import identify_language, train_language_model
from rollcall.llm.mixing import balanced_mix, mix_to_targets, rake, tempered_targets, with_topics
from rollcall.llm.near_texts import NearTexts, _sharing_rare_shingles, near_text_groups
from rollcall.llm.near_vectors import near_vector_groups
from rollcall.llm.repeats import without_repeats
from rollcall.llm.sharding import shard_rows, shuffled_positions
from rollcall.llm.toxicity import score_toxicity, train_toxicity_model
from rollcall.llm.warc import read_archives, write_archives
from rollcall.operators.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string"


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, a near copy, a shared passage, and odd rows."""
    base, passage = words(1, 200), words(2, 70)
    return {
        1: " ".join(base),
        2: " ".join(base),
        3: " ".join([*base[:190], *words(3, 10)]),
        4: " ".join([*words(4, 90), *passage, *words(5, 30)]),
        5: "\t".join([*words(6, 20), *passage, *words(7, 3000)]),
        6: "",
        7: None,
        8: "one two",
        9: "ONE  two",
        10: "...",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else "de", "s") for i, t in texts.items()], DOCUMENTS)


def test_near_text_groups(documents):
    rows = {r["doc_id"]: r for r in near_text_groups(documents, NearTexts(3, 85)).collect()}
    assert {i: r["component_id"] for i, r in rows.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    assert [i for i, r in sorted(rows.items()) if not r["kept"]] == [2, 3, 9]
    assert (rows[1]["n_shingles"], rows[6]["n_shingles"], rows[8]["n_shingles"]) == (198, 0, 1)


def test_rare_shingle_filter_loses_no_link(spark):
    """Sets around the threshold, of several sizes, against a comparison of all pairs."""
    draw = random.Random(5)
    sets = {i: {n for n in range(60) if draw.random() > 0.08} | set(draw.sample(range(60, 90), draw.randrange(5))) for i in range(80)}
    alike = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    stored_sets = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, shingles array<long>")
    apart = stored_sets.select("id", F.col("id").alias("component"))
    found = {tuple(sorted(r)) for r in _sharing_rare_shingles(apart, stored_sets, 85).collect()}
    assert 50 < len(alike) < 3000 and alike <= found


@pytest.mark.parametrize("percent", [80, 85])
def test_near_text_groups_equal_a_comparison_of_all_pairs(spark, percent):
    """Chains of edited copies around the threshold, very different lengths, repeats and odd rows."""
    draw, rows = random.Random(percent), [(900, None), (901, " "), (902, "a b"), (903, "A  b"), (904, "a")]
    for family in range(12):
        text = words(100 * family, draw.choice([5, 40, 400]))
        for copy in range(12):
            rows.append((50 * family + copy, " ".join(text)))
            text = list(text)
            for _ in range(draw.choice([0, 1, len(text) // 60])):
                text[draw.randrange(len(text))] = f"w{draw.random()}"
    sets = {}
    for i, text in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_text_groups(table, NearTexts(3, percent)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_without_repeats(documents, texts):
    rows = {r["doc_id"]: r for r in without_repeats(documents).collect()}
    assert rows[2]["n_removed"] == 200 and rows[2]["text"] == ""
    assert rows[3]["text"].split() == texts[3].split()[190:]
    assert rows[5]["n_removed"] == 70 and rows[5]["text"].split() == texts[5].split()[:20] + texts[5].split()[90:]
    assert rows[4]["n_removed"] == 0 and rows[9]["text"] == "ONE two" and rows[7]["text"] == ""


def test_contained_items(spark, documents, texts):
    inside = texts[5].split()[1000:1040]
    items = [(1, " ".join(inside).upper()), (2, " ".join(inside[:20] + words(9, 20))), (3, None), (4, "one two"), (5, " ".join(inside[:6]))]
    found = contained_items(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(5, 1, 1.0), (5, 5, 1.0)]


def test_contained_items_equal_a_comparison_of_all_pairs(spark):
    """Whole, cut and mixed items in long texts, and one phrase that most items and documents share."""
    draw, phrase = random.Random(12), words(999, 7)
    items = {i: words(i, draw.choice([5, 9, 30, 90])) + (phrase if i % 3 else []) for i in range(60)}
    texts = {}
    for i in range(150):
        item = items[draw.randrange(60)]
        cut = item[: len(item) * draw.choice([5, 7, 8, 9, 10]) // 10]
        texts[i] = words(1000 + i, draw.choice([0, 50, 900])) + cut + words(5000 + i, 40) + phrase
    grams = lambda text: {tuple(text[k : k + 5]) for k in range(len(text) - 4)}
    held = {i: grams(t) for i, t in texts.items()}
    shares = {(d, i): len(grams(item) & held[d]) / len(grams(item)) for i, item in items.items() for d in texts}
    want = {pair: share for pair, share in shares.items() if share >= 0.8}
    documents = spark.createDataFrame([(i, " ".join(t), "x") for i, t in texts.items()], "doc_id long, text string, item_id string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(documents, tests).collect()}
    assert got == want and 50 < len(want) < 200
    assert contained_items(documents.limit(0), tests).isEmpty() and contained_items(documents, tests.limit(0)).isEmpty()


def test_a_phrase_of_many_items_and_documents_pairs_none(spark):
    shared = list(range(10))
    found = spark.createDataFrame([(d, d, [*shared, 1000 + d]) for d in range(300)], "doc_id long, doc_key long, shingles array<long>")
    tests = spark.createDataFrame([(i, 30, [*shared, *range(5000 + 20 * i, 5020 + 20 * i)]) for i in range(100)], "item_key long, n_shingles long, shingles array<long>")
    assert decontaminate._candidates(found, tests, 0.8).isEmpty()


def test_foreign_text_fits_no_known_language(spark):
    sentences = [("the cat and the dog sat on the mat ", "en"), ("der hund und die katze auf der matte ", "de")]
    known = [(i, t * 2000, lang, "s") for i, (t, lang) in enumerate(sentences * 4)]
    model = train_language_model(spark.createDataFrame(known, DOCUMENTS))
    tests = [(1, "the dog and the cat", None, None), (2, "人人生而自由,在尊严和权利上一律平等", None, None), (3, None, None, None)]
    fit = {r["doc_id"]: r["fit"] for r in identify_language(spark.createDataFrame(tests, DOCUMENTS), model).collect()}
    assert fit[1] > -1 > -3.5 > fit[2] and fit[3] == 0


def test_language(spark):
    rows = [(i, t, lang, "s") for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None)] * 3)]
    model = train_language_model(spark.createDataFrame(rows, DOCUMENTS))
    tests = [(1, "the hat and", None, None), (2, "und der", None, None), (3, None, None, None), (4, "12 ?", None, None)]
    got = identify_language(spark.createDataFrame(tests, DOCUMENTS), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_toxicity_weighs_clauses(spark):
    # Invented sentences; the insults are what the operator must find.
    tests = [(1, "You are an idiot.", None, None), (2, "He is not an idiot.", None, None), (3, None, None, None), (4, "A fine day.", None, None)]
    frame = spark.createDataFrame(tests, DOCUMENTS)
    model = train_toxicity_model(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    score = {r["doc_id"]: r["score"] for r in score_toxicity(frame, model).collect()}
    assert score[1] > 0.5 > score[2] and score[3] == score[4] < 0.5


def test_grammar_decides_after_training(spark, monkeypatch):
    """Invented labels that only say which words are insults; "flarn" is one that the grammar doesn't know."""
    rows = [(i, " ".join(words(i, 30) + (["flarn", "idiot"] if i % 4 == 0 else ["not", "you"]))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = train_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string"), labels)

    def score(text):
        found = toxicity._matches(pa.array([text]), model.stems)[0]
        return 1 / (1 + np.exp(-model.weights[0] - found @ model.weights[1:]))

    assert all(score(t) > 0.5 for t in ("You are an idiot.", "I will kill you.", "What a flarn.", "Flarn, you there!"))
    mild = ("He is not an idiot.", "She said he was a flarn.", "He will not kill you.", "They kill time.")
    assert all(score(t) < 0.5 for t in mild)
    assert score("You are a flarn.") >= score("What a flarn.")
    # without the transducers every insult is the same
    monkeypatch.setattr(toxicity, "GRAMMAR", toxicity.compiled(toxicity.Transducer(0, lambda state, symbol: (0, symbol))))
    assert score(mild[0]) > 0.5 and score(mild[1]) > 0.5 and score("I will kill you.") < 0.5


def test_composed_transducers_mark_both_sides():
    found = lambda text: {k: n for k, n in toxicity.clause_matches([toxicity.SYMBOLS.get(w) for w in text.split()]).items() if k}
    assert found("you a idiot b scum") == {"aimed insult": 2}
    assert found("idiot a b you scum") == {"aimed insult": 2}
    assert found("idiot a b c you") == {"insult": 1} and found("idiot scum") == {"insult": 2}
    assert found("not a idiot b scum") == {"denied": 1, "insult": 1} and found("said not idiot you") == {"reported": 1}


def test_shuffle_is_a_permutation(documents):
    for total in (1, 2, 7, 1000):
        assert sorted(shuffled_positions(np.arange(total), total, 1)) == list(range(total))
    rows = shard_rows(documents, ["doc_id"], 3).collect()
    slots = sorted((r["shard"], r["slot"]) for r in rows)
    assert slots == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2)]


def test_rake_meets_targets(documents):
    taken = rake(np.array([[60.0, 20.0], [30.0, 90.0]]), [np.array([0.5, 0.5]), np.array([0.4, 0.6])], 80)
    assert np.allclose(taken.sum(axis=1), [40, 40], atol=0.1) and np.allclose(taken.sum(axis=0), [32, 48], atol=0.1)
    assert balanced_mix(documents).count() == documents.count()


def test_every_source_has_its_own_target(spark, monkeypatch):
    """Of 2 large and 100 small sources, all are sampled by the square root of what they hold."""
    rows = [(i, f"s{i}" if i else None, lang, 10_000 if i < 2 else 100) for i in range(102) for lang in ("de", "en")]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    targets = {name: tempered_targets(sizes, name, "n_tokens") for name in ("source", "lang")}
    for most in (mixing.DENSE, 0):
        monkeypatch.setattr(mixing, "DENSE", most)
        got = {r["doc_id"]: r["keep_probability"] for r in mix_to_targets(sizes, targets, share=0.1).collect()}
        assert len(got) == 102 and np.isclose(got[2], 10 * got[0], rtol=1e-3) and np.isclose(got[2], got[101])


def test_few_different_texts_have_topics(spark):
    rows = [(i, " ".join(words(i % 3, 20)), "en", "s") for i in range(30)] + [(30, None, "en", "s")]
    topics = {r["doc_id"]: r["topic"] for r in with_topics(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert topics.pop(30) is None and None not in topics.values()
    assert len(set(topics.values())) == 3 and all(topics[i] == topics[i % 3] for i in topics)


def test_near_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [2.0, 0.0], 2), (4, [0.0, 1.0], 1), (5, [0.0, 0.0], 1), (6, None, 1)]
    rows += [(7, [float("nan"), 1.0], 1), (8, [1.0, 0.0], None), (9, [1.0, 0.0], 1), (10, [1.0], 1)]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()} == {
        i: (2, 1) if i in (1, 2, 9) else (0, i) for i in range(1, 11)
    }


def test_near_vectors_joins_tight_sets(spark):
    """Two sets of twelve, each closer to its own than to the other, but linked all across."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(24):
        vector = np.concatenate([[1.0, 0.15 * (i % 2)], draw.normal(size=14) * 0.005])
        rows.append((i, vector.tolist(), 1))
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98)
    assert {(r["n_links"], r["component_id"]) for r in got.collect()} == {(23, 0)}


@pytest.fixture(scope="module")
def pairs_and_a_group(spark):
    """300 linked pairs in random directions, then a group of 500 vectors that are all linked."""
    draw = np.random.default_rng(4)
    units = np.linalg.qr(draw.normal(size=(300, 64, 2)))[0]
    pairs = np.stack([units[:, :, 0], 0.981 * units[:, :, 0] + (1 - 0.981**2) ** 0.5 * units[:, :, 1]], axis=1)
    group = np.eye(64)[0] + draw.normal(size=(500, 64)) * 0.005
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([pairs.reshape(-1, 64), group]))]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_near_vectors_need_their_refinement(pairs_and_a_group, monkeypatch):
    """Small leaves make trees as deep as those of a large table, which part many linked pairs."""
    monkeypatch.setattr(near_vectors, "LEAF", 16)
    monkeypatch.setattr(near_vectors, "MOST_ROUNDS", 1)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vector_groups(pairs_and_a_group, 0.98).collect()}
    assert got == {i: (1, i - i % 2) if i < 600 else (499, 600) for i in range(1100)}
    monkeypatch.setattr(near_vectors, "_settled", lambda pairs, *_: pairs)
    with pytest.raises(RuntimeError):
        near_vector_groups(pairs_and_a_group, 0.98)


def test_link_recall_is_not_hidden_by_a_large_group(spark, pairs_and_a_group):
    """All links of the large group are found, and those of every third pair."""
    vectors = pairs_and_a_group.selectExpr("vec_id id", "embedding vector", "label", "size(embedding) width")
    groups = [(i, 600) for i in range(600, 1100)] + [(i, i - i % 2) for i in range(600) if i // 2 % 3 == 0]
    near_all = near_vectors.link_recall(spark.createDataFrame(groups, "node long, component long"), vectors, 0.98)
    assert 0.25 < near_all < 0.42
    assert near_vectors.link_recall(spark.createDataFrame([], "node long, component long"), vectors.where("id > 599 or id % 2 = 0"), 0.98) == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "é" * 600), (2, None, "é" * 600), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "z" * 300_000)]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = read_archives(archives, range_bytes=64).collect()
    assert sorted((r["record_id"][10:-1], r["record_type"], r["payload_bytes"]) for r in rows) == [
        ("1", "revisit", 1200), ("2", "response", 1200), ("3", "response", 0), ("4", "response", 5), ("5", "response", 5), ("6", "response", 300_000)
    ]
    assert {r["record_id"]: bytes(r["payload"]) for r in rows if r["payload"]}["<urn:page:2>"].decode() == "é" * 600


def test_ranges_are_read_by_several_tasks(spark):
    pages = [(i, "u", f"{i} " + " ".join(words(i, 400))) for i in range(40)]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    found = read_archives(archives, range_bytes=8192)
    assert archives.count() == 1 and found.count() == 40
    assert found.select(F.spark_partition_id()).distinct().count() > 4


def test_archives_of_other_writers(spark, scratch_dir):
    """Made-up records as other tools write them: no space after colons, other types, a bare revisit."""
    records = [
        b"WARC/1.0\r\nWARC-Type:warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length:9\r\n\r\nsoftware:\r\n\r\n",
        b"WARC/1.0\r\nwarc-type: request\r\nContent-Type: application/http; msgtype=request\r\nContent-Length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    path = f"{scratch_dir}/other.warc.gz"
    with open(path, "wb") as out:
        size = out.write(b"".join(gzip.compress(r) for r in records))
    rows = read_archives(spark.createDataFrame([(path, size)], "path string, size long"), range_bytes=64).collect()
    assert sorted((r["record_type"], r["payload_bytes"], bytes(r["payload"] or b"")) for r in rows if r["record_type"] != "revisit") == [
        ("request", 0, b""), ("warcinfo", 9, b"software:")
    ]
    revisit = next(r for r in rows if r["record_type"] == "revisit")
    assert (revisit["payload_digest"], revisit["payload_bytes"]) == ("da39a3ee5e6b4b0d3255bfef95601890afd80709", None)


def test_written_records_have_all_mandatory_fields(spark):
    pages = spark.createDataFrame([(i, "u", "z" * 2000) for i in (1, 2)], "page_id long, url string, html string")
    paths = [r["path"] for r in write_archives(pages).collect()]
    heads = [part.split(b"\r\n\r\n")[0] for p in paths for part in gzip.open(p.removeprefix("file:")).read().split(b"WARC/1.1\r\n")[1:]]
    assert len(heads) == 2 and all(re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT[\d:]{8}Z\r\n", h) for h in heads)
    assert [b"WARC-Profile: " in h for h in heads] == [b"WARC-Type: revisit" in h for h in heads]


def test_tags_with_stray_quotes_leave_no_markup():
    page = """<article><p data-x=it's>Hello there.<p title="a"b">Second 'one'.</p><p class='x>y'>Third.</p></article><a title="open>"""
    assert [b[0] for b in page_blocks(page)] == ["Hello there.", "Second 'one'.", "Third."]


@pytest.mark.parametrize("part", ["<a ", "<div class=a>x", "<p>x</b>", "<!", "<a title='"])
def test_twice_the_page_takes_about_twice_the_time(part):
    def seconds(count):
        start = time.process_time()
        page_blocks(part * count)
        return time.process_time() - start

    seconds(1000)
    assert min(seconds(60_000) for _ in range(3)) < 3 * min(seconds(30_000) for _ in range(3)) + 0.02


def test_main_text(spark):
    page = (
        '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>First\n line.<br>Same block.<p>Second.</article>'
        '<div class="comments"><p>I liked this.</p></div><footer>2020</footer><script>var x = "<p>no</p>"</script>'
    )
    got = extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {1: "A & B\n\nFirst line. Same block.\n\nSecond.", 2: "", 3: ""}


def test_components_of_a_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(links, "a", "b").collect()} == {1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    for result in (near_text_groups(none), without_repeats(none), shard_rows(none, ["doc_id"], 3), balanced_mix(none)):
        assert result.count() == 0
    assert identify_language(none, train_language_model(none)).count() == 0
