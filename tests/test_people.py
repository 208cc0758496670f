"""Identities, mentions and contact history, each against a plain version that compares everything."""

import re
import xml.etree.ElementTree as ET
from datetime import date

import pytest
from pyspark.sql import functions as F

from rollcall.operators.people import count_mentions, detail_history, link_records
from rollcall.plans import inputs, people
from rollcall.sources import snapshots
from tests.compare import rows_of_spark

WHICH = pytest.mark.parametrize("which", ["tables_small", "tables_odd"])


def key(text):
    return (text or "").rstrip(" ").lower() or None


def plain_people(distro, team):
    """Union-find over every pair of name and contact."""
    records = {}
    for r in distro:
        names = {key(f"{r.first_name} {other}") for other in (r.last_name, r.maiden_name) if key(r.first_name) and key(other)}
        records[(0, r.distro_id)] = names, r
    for r in team:
        records[(1, r.cat_id)] = {key(r.full_name)} - {None}, r
    parent = {node: node for node in records}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    seen = {}
    for node, (names, r) in records.items():
        phone = re.sub("[^0-9]", "", r.phone or "")
        for pair in {(n, c) for n in names for c in (key(r.email), phone and f"#{phone}") if c}:
            low, high = sorted((root(node), root(seen.setdefault(pair, node))))
            parent[high] = low
    kinds = ("distro", "team")
    return sorted((kinds[k], i, f"{kinds[root((k, i))[0]]}:{root((k, i))[1]}") for k, i in records)


@WHICH
def test_people_across_rosters(spark, request, which):
    tables = request.getfixturevalue(which)
    want = plain_people(*(inputs.table(spark, tables, t).collect() for t in ("distro_roster", "team_roster")))
    assert sorted(map(tuple, people.link_people(spark, tables).collect())) == want


def test_people_linked_through_others(spark):
    rows = [(5, ["a"], ["x"]), (3, ["a", "b"], ["x", "y"]), (9, ["b"], ["y"]), (1, ["b"], ["x2"]), (2, [None], ["x"]), (4, ["a"], [None]), (7, [], [])]
    got = link_records(spark.createDataFrame(rows, "node long, names array<string>, contacts array<string>")).collect()
    assert {r["node"]: r["person"] for r in got} == {5: 3, 3: 3, 9: 3, 1: 1, 2: 2, 4: 4, 7: 7}


def plain_mentions(roster, batches):
    """Every row's words looked for in every message."""
    words = lambda text: f" {' '.join(text.lower().split())} " if text and text.split() else None
    messages = {(b.batch_seq, i): (words(m), b.logged_at) for b in batches for i, m in enumerate(b["items"] or []) if m and m.split()}
    found = {}
    for r in roster:
        name = words(f"{r.first_name} {r.last_name}") if words(r.first_name) and words(r.last_name) else None
        wanted = frozenset({words(r.email), name} - {None})
        if wanted not in found:
            found[wanted] = [at for text, at in messages.values() if any(w in text for w in wanted)]
        if found[wanted]:
            yield (r.distro_id, len(found[wanted]), min(found[wanted]), max(found[wanted]))


@WHICH
def test_errors_about_roster_rows(spark, request, which):
    tables = request.getfixturevalue(which)
    roster, batches = (inputs.table(spark, tables, t).collect() for t in ("distro_roster", "error_batches"))
    want = list(plain_mentions(roster, batches))
    assert sorted(map(tuple, people.trace_roster_errors(spark, tables).collect())) == sorted(want)


def test_a_message_with_both_phrases_counts_once(spark):
    rows = spark.createDataFrame([(1, "a@x", "ann lee"), (2, "a@x", None), (3, "same", "same"), (4, None, "nobody"), (5, None, None)], "id long, email string, name string")
    # Made-up messages: white space of several kinds, a repeated row, and names inside longer words.
    said = [(1, "A@x is Ann LEE", 10), (1, "A@x is Ann LEE", 10), (2, "Ann  Lee, ann leeds", 20), (3, "same same\tann lee", 30), (4, None, 40), (5, " ", 50)]
    messages = spark.createDataFrame(said, "message_id long, message string, logged_at long")
    got = count_mentions(rows, ("email", "name"), messages).select("id", "messages", "first_logged_at", "last_logged_at").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 10, 30), (2, 1, 10, 10), (3, 1, 30, 30)]
    assert count_mentions(rows.limit(0), ("email", "name"), messages).isEmpty()


def plain_history(docs):
    shown, malformed = {}, set()
    for doc in sorted(docs, key=lambda d: d.doc_id):
        try:
            root = ET.fromstring(doc.xml)
            day = date.fromisoformat(root.get("exported", "")) if root.tag == "directory" else None
        except ET.ParseError:
            malformed.add(doc.doc_id)
            continue
        except ValueError:
            continue
        for contact in root.iter("contact") if day else ():
            own, values = (contact.get("id") or "").strip(), {}
            for element in contact.iter():
                pairs = list(element.items())
                for name, value in [*pairs[:1], *([(element.tag, element.text)] if element.text else []), *pairs[1:]]:
                    values.setdefault(name, value.strip())
            if own:
                shown.setdefault(own, {}).setdefault(day, tuple(values.get(d) for d in people.DETAILS))
    rows = []
    for own, days in shown.items():
        turns = [d for i, d in enumerate(sorted(days)) if i == 0 or days[d] != days[sorted(days)[i - 1]]]
        rows += [(own, *days[d], d, end) for d, end in zip(turns, [*turns[1:], None], strict=True)]
    return rows, malformed


HISTORY = "contact_id string, name string, email string, phone string, unit string, valid_from date, valid_to date"


@WHICH
def test_contact_history(spark, request, scratch_dir, which):
    tables = request.getfixturevalue(which)
    want, malformed = plain_history(inputs.table(spark, tables, "xml_files").collect())
    for load in ("1", "1", "2"):  # a rerun and a later load of the same documents change nothing
        got = people.build_contact_history(spark, tables, scratch_dir, load)
        assert want and rows_of_spark(got) == rows_of_spark(spark.createDataFrame(want, HISTORY))
    logged = [r["batch_seq"] for r in spark.read.parquet(f"{scratch_dir}/errors").collect()]
    assert sorted(logged) == sorted(malformed)


def test_a_late_export_corrects_the_history(spark, scratch_dir):
    export = lambda day, name: f'<directory exported="{day}"><contact id=" 7 "><name> {name} </name><org><id>1</id></org></contact><contact><org><id>8</id></org></contact></directory>'
    loads = {
        "1": [(1, export("2026-01-01", "Ann")), (2, export("2026-03-01", "Ann")), (3, export("2026-02-30", "Bad")), (4, export("2026-3-01", "Bad")), (5, "<directory>")],
        "2": [(6, export("2026-02-01", "Anna")), (7, export("2026-01-01", "Second"))],
    }
    found = {}
    for load, docs in loads.items():
        table = spark.createDataFrame([(i, f"{i}.xml", x) for i, x in docs], "doc_id long, file_name string, xml string")
        table.write.parquet(f"{scratch_dir}/in{load}/xml_files.parquet")
        rows = people.build_contact_history(spark, f"{scratch_dir}/in{load}", f"{scratch_dir}/out", load).collect()
        found[load] = sorted((r["contact_id"], r["name"], str(r["valid_from"]), str(r["valid_to"])) for r in rows)
    assert found["1"] == [("7", "Ann", "2026-01-01", "None")]
    assert found["2"] == [("7", "Ann", "2026-01-01", "2026-02-01"), ("7", "Ann", "2026-03-01", "None"), ("7", "Anna", "2026-02-01", "2026-03-01")]
    assert snapshots.current_version(spark, f"{scratch_dir}/out") == "2"


def test_details_that_appear_or_vanish_are_changes(spark):
    rows = [("a", d, 1, 1, v) for d, v in [("2026-01-01", None), ("2026-01-02", None), ("2026-01-03", "x"), ("2026-01-04", None)]]
    seen = spark.createDataFrame(rows, "contact_id string, day string, doc_id long, position int, name string")
    got = detail_history(seen.withColumn("exported", F.to_date("day")), ["name"]).collect()
    assert sorted((str(r["valid_from"]), r["name"], str(r["valid_to"])) for r in got) == [
        ("2026-01-01", None, "2026-01-03"), ("2026-01-03", "x", "2026-01-04"), ("2026-01-04", None, "None")
    ]
