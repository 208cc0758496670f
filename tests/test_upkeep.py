"""Roster upkeep, setting history and daily logs, against DuckDB statements and plain versions."""

import unicodedata
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F

from rollcall.functions import crypto
from rollcall.operators import frames, history, upkeep
from rollcall.operators.similar_names import nearest_rows
from rollcall.plans import inputs, logs, secure
from rollcall.plans import upkeep as jobs
from rollcall.sources import schemas, snapshots
from tests.compare import assert_same, duck, rows_of_spark

CASES = [
    (jobs.consolidate_distro_roster, jobs.CONSOLIDATE_DISTRO_ROSTER_SQL),
    (jobs.refresh_distro_details, jobs.REFRESH_DISTRO_DETAILS_SQL),
    (logs.publish_daily_error_log, logs.PUBLISH_DAILY_ERROR_LOG_SQL),
    (secure.build_setting_history, secure.BUILD_SETTING_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_matches_statement(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


# ---------------------------------------------------------------- names one edit apart


def plain_fold(first, last):
    text = unicodedata.normalize("NFD", f"{first or ''} {last or ''}".lower())
    return " ".join("".join(c for c in text if unicodedata.category(c) != "Mn").split())


def within_one(a, b):
    """0 for equal texts, 1 for one edit, else None."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return 1 if len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :] else None


def plain_nearest(people, roster):
    """Every person compared with every row."""
    known = [(plain_fold(f, la), i) for i, f, la in roster]
    for email, first, last in people:
        name = plain_fold(first, last)
        near = [(d, i) for other, i in known if name and other and (d := within_one(name, other)) is not None]
        if near:
            yield (email, first, last, min(near)[1], min(near)[0])


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_suggestions_equal_a_comparison_of_all_pairs(spark, request, which):
    from rollcall.plans.distro import missing_from_distro

    tables = request.getfixturevalue(which)
    people = [tuple(r) for r in missing_from_distro(spark, tables).select("email", "first_name", "last_name").collect()]
    roster = inputs.table(spark, tables, "distro_roster").select("distro_id", "first_name", "last_name").collect()
    want = spark.createDataFrame(list(plain_nearest(people, roster)), "email string, first_name string, last_name string, distro_id long, distance int")
    assert rows_of_spark(jobs.suggest_distro_matches(spark, tables)) == rows_of_spark(want)


def test_names_one_edit_apart(spark):
    roster = [(9, "Ann", "Lee"), (4, "ANN ", " lee"), (5, "Zoé", "Orr"), (6, None, None), (7, "", "x"), (8, "Bo", "Ek")]
    people = [("1", "Anne", "Lee"), ("2", "Ann", "Le"), ("3", "Zoé", "Orr"), ("4", "Zoe", "Ort"), ("5", None, ""), ("6", "A", "L"),
              ("7", "y", None), ("8", "Be", "Ok"), ("9", "ann", "lee"), ("9", "ann", "lee")]
    got = nearest_rows(
        spark.createDataFrame(people, "email string, first_name string, last_name string"),
        spark.createDataFrame(roster, "distro_id long, first_name string, last_name string"),
        "distro_id",
    )
    assert sorted((r["email"], r["distro_id"], r["distance"]) for r in got.collect()) == [
        ("1", 4, 1), ("2", 4, 1), ("3", 5, 0), ("4", 5, 1), ("7", 7, 1), ("9", 4, 0), ("9", 4, 0)
    ]


# ---------------------------------------------------------------- duplicates and details


def test_consolidating_again_merges_nothing(spark, tables_small, scratch_dir):
    before = inputs.table(spark, tables_small, "distro_roster")
    merged = jobs.consolidate_distro_roster(spark, tables_small, scratch_dir, "v1")
    assert merged.agg(F.sum("merged_rows")).first()[0] == before.count() > merged.count()
    again, removed = upkeep.merge_duplicates(merged.drop("merged_rows"))
    assert removed.isEmpty() and again.where("merged_rows > 1").isEmpty()
    ids = snapshots.read_current(spark, scratch_dir, "removed_distro_ids")
    gone = before.select("distro_id").subtract(merged.select("distro_id"))
    assert rows_of_spark(ids.select("removed_id")) == rows_of_spark(gone)
    assert ids.join(merged, F.col("kept_id") == F.col("distro_id")).count() == ids.count()


def test_refreshing_again_changes_nothing(spark, tables_small):
    once = jobs.refresh_distro_details(spark, tables_small)
    changed = once.subtract(inputs.table(spark, tables_small, "distro_roster"))
    contacts = inputs.contacts(spark, tables_small).where("table_type = 0")
    assert not changed.isEmpty() and rows_of_spark(upkeep.refresh_details(once, contacts)) == rows_of_spark(once)


# ---------------------------------------------------------------- lost members


def test_lost_members_are_restored_once(spark, tables_odd, scratch_dir):
    docs, roster = (inputs.table(spark, tables_odd, t).collect() for t in ("xml_files", "distro_roster"))
    key = lambda text: None if text is None else text.rstrip(" ").lower()
    emails = {key(r["email"]) for r in roster} - {None}
    names = {(key(r["first_name"]), key(r["last_name"])) for r in roster if None not in (r["first_name"], r["last_name"])}
    want, malformed = {}, 0
    for doc in docs:
        try:
            root = ET.fromstring(doc["xml"])
        except ET.ParseError:
            malformed += 1
            continue
        for record in root.findall("record") if root.tag == "records" else ():
            first = lambda name: next((v.text for v in record.findall("var") if v.get("var_name") == name and v.text), None)
            who = first("Email"), first("First_Name"), first("Last_Name")
            if (who[0] is not None or None not in who[1:]) and key(who[0]) not in emails and (key(who[1]), key(who[2])) not in names:
                want.setdefault(who, set()).add(doc["doc_id"])
    for run in ("a", "a", "b"):
        got = jobs.recover_lost_members(spark, tables_odd, scratch_dir, run).collect()
        found = {(r["email"], r["first_name"], r["last_name"]): r["documents"] for r in got}
        assert found == ({who: len(ids) for who, ids in want.items()} if run == "a" else {})
    now = jobs.restored_roster(spark, tables_odd, scratch_dir)
    assert want and now.count() == len(roster) + len(want)
    assert now.where("distro_id IS NULL AND active = 1").count() == len(want)
    errors = spark.read.parquet(f"{scratch_dir}/errors/run=a")
    assert errors.count() == malformed > 0 and errors.select("error_key").distinct().collect() == [("xml",)]


# ---------------------------------------------------------------- history and daily logs


@pytest.mark.parametrize("span", [3, 1000])
def test_history_across_ranges(spark, span):
    """A hot key whose changes fall into many ranges, and quiet keys beside it."""
    store = [("hot", "0", False), ("quiet", "q", True), ("ended", "e", False)]
    changes = [(i, "hot", "del" if i % 7 == 0 else "ADD ", str(i // 4), False) for i in range(1, 40)]
    changes += [(40, "ended", "del", None, None), (41, "new", "del", None, None), (42, "new", "add", "", False), (50, "new", "add", "n", True), (51, None, "add", "n", True)]
    base = spark.createDataFrame(store, "key string, value string, secret boolean")
    log = spark.createDataFrame(changes, "seq long, key string, op string, value string, secret boolean")
    con = duckdb.connect()
    con.register("settings_store", base.toPandas())
    con.register("setting_changes", log.toPandas())
    assert_same(history.change_history(base, log, span=span), con, secure.BUILD_SETTING_HISTORY_SQL)


def test_open_periods_are_the_current_settings(spark, tables_small, scratch_dir):
    key = crypto.new_key()
    found = secure.build_setting_history(spark, tables_small, key, f"{scratch_dir}/history")
    state = frames.apply_changes(inputs.table(spark, tables_small, "settings_store"), inputs.table(spark, tables_small, "setting_changes"))
    columns = ["key", "value", "secret"]
    assert rows_of_spark(found.where("to_seq IS NULL").select(columns)) == rows_of_spark(state.select(columns))
    stored = spark.read.parquet(f"{scratch_dir}/history").where("secret").select("value")
    assert not stored.isEmpty() and stored.join(found.select("value"), "value").isEmpty()


def test_a_late_batch_only_changes_its_own_date(spark, scratch_dir):
    def files():
        return {str(p): p.stat().st_mtime_ns for p in __import__("pathlib").Path(scratch_dir).rglob("*.parquet")}

    # Made-up messages; the last batch belongs to a date that was already published.
    rows = [(1, None, ["a", None, ""], "2026-01-01 23:59:59"), (1, None, ["a", None, ""], "2026-01-01 23:59:59"), (2, "x", [], "2026-01-02 00:00:00"), (3, "x", ["b"], "2026-01-02 00:00:00"), (4, "x", ["late"], "2026-01-01 00:00:00")]
    batches = spark.createDataFrame(rows, "batch_seq long, error_key string, items array<string>, at string")
    batches = batches.withColumn("logged_at", F.to_timestamp("at")).select([f.name for f in schemas.ERROR_BATCHES.fields])
    messages = frames.error_messages(batches)
    log = f"{scratch_dir}/log"
    logs.add_to_daily_log(messages.where("batch_seq < 4"), log)
    first = files()
    logs.add_to_daily_log(messages.where("batch_seq < 4"), log)
    assert files() == first
    logs.add_to_daily_log(messages, log)
    new = [p for p in files() if p not in first]
    assert all(files()[p] == first[p] for p in first) and new and all("log_date=2026-01-01" in p for p in new)
    got = spark.read.schema(messages.schema).parquet(log).collect()
    assert sorted((str(r["log_date"]), r["error_key"], r["batch_seq"], r["position"], r["message"]) for r in got) == [
        ("2026-01-01", "default", 1, 1, "a"), ("2026-01-01", "default", 1, 3, ""), ("2026-01-01", "x", 4, 1, "late"), ("2026-01-02", "x", 3, 1, "b")
    ]
