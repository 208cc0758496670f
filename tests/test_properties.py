"""Property checks against brute-force statements, on small generated rows."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions import crypto
from rollcall.operators import frames
from rollcall.operators.matching import match_any, text_rule
from rollcall.operators.reconcile import reconcile_distro

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Odd text on purpose: NULL, empty, case and trailing-space variants, inner space.
TEXT = st.sampled_from([None, "", "a", "A", "a ", " a", "b", "B  ", "a b", "é", "é"])


def key(v):
    return None if v is None else v.rstrip(" ").lower()


def eq(a, b):
    return a is not None and b is not None and key(a) == key(b)


rows2 = st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=0, max_size=12)


@SETTINGS
@given(left=rows2, right=rows2)
def test_match_any_is_nested_loop(spark, left, right):
    schema = "x string, y string, z string"
    ldf = spark.createDataFrame([(i, *r) for i, r in enumerate(left)], "id int, " + schema)
    rdf = spark.createDataFrame(right, schema)
    rules = [text_rule("xy", [("x", "x"), ("y", "y")]), text_rule("zy", [("z", "y")])]

    def hit(row):
        return any((eq(row[0], r[0]) and eq(row[1], r[1])) or eq(row[2], r[1]) for r in right)

    want = sorted(i for i, r in enumerate(left) if hit(r))
    semi = sorted(r["id"] for r in match_any(ldf, rdf, rules, "semi").collect())
    anti = sorted(r["id"] for r in match_any(ldf, rdf, rules, "anti").collect())
    flags = {r["id"]: r["matched"] for r in match_any(ldf, rdf, rules, "flag").collect()}
    assert semi == want
    assert sorted(semi + anti) == list(range(len(left)))
    assert [i for i, f in sorted(flags.items()) if f] == want


@SETTINGS
@given(n=st.integers(0, 40), parts=st.integers(1, 7))
def test_line_numbers_contiguous(spark, n, parts):
    df = spark.range(n).select((F.col("id") * 7 % 101).alias("k")).distinct().repartition(parts)
    out = frames.with_line_numbers(df, "k").collect()
    got = sorted((r["linenumber"], r["k"]) for r in out)
    assert [ln for ln, _ in got] == list(range(len(got)))
    assert [k for _, k in got] == sorted(k for _, k in got)


OPS = st.sampled_from(["add", "ADD", "del", "Del ", "remove", None])


@SETTINGS
@given(
    base=st.dictionaries(st.sampled_from(["k1", "k2", "k3"]), st.text(min_size=1, max_size=2), max_size=3),
    changes=st.lists(
        st.tuples(st.sampled_from(["k1", "k2", "k4", "", None]), OPS, st.sampled_from(["v", "", None])),
        max_size=10,
    ),
)
def test_apply_changes_replays(spark, base, changes):
    bdf = spark.createDataFrame([(k, v, False) for k, v in base.items()], "key string, value string, secret boolean")
    rows = [(i, k, op, v, True) for i, (k, op, v) in enumerate(changes)]
    cdf = spark.createDataFrame(rows, "seq long, key string, op string, value string, secret boolean")
    state = {k: (v, False, None) for k, v in base.items()}
    for seq, k, op, v, sec in rows:
        o = (op or "").strip().lower()
        if not k:
            continue
        if o == "add" and v:
            state[k] = (v, sec, seq)
        elif o == "del":
            state.pop(k, None)
    got = {r["key"]: (r["value"], r["secret"], r["last_seq"]) for r in frames.apply_changes(bdf, cdf).collect()}
    assert got == state


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(max_size=5)), max_size=6))
def test_decrypt_inverts_encrypt(spark, values):
    k = crypto.key_column(spark, crypto.new_key())
    other = crypto.key_column(spark, crypto.new_key())
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    enc = crypto.encrypt_columns(df, ["v"], k)
    back = enc.select("i", crypto.decrypt(F.col("v"), k).alias("v"), crypto.decrypt(F.col("v"), other).alias("w"))
    got = sorted((r["i"], r["v"], r["w"]) for r in back.collect())
    assert got == [(i, v, None) for i, v in enumerate(values)]


def test_results_ignore_partitioning(spark, tables_odd):
    from rollcall.plans import inputs

    d = inputs.table(spark, tables_odd, "distro_roster")
    e = inputs.table(spark, tables_odd, "employee_directory")
    c = inputs.contacts(spark, tables_odd)
    one = reconcile_distro(d, c, e)
    many = reconcile_distro(d.repartition(7), c.repartition(3), e.repartition(5))
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))


PLAN_JOBS = [
    "missing_from_distro", "distro_match_flags", "match_rule_coverage", "enrich_employee_ids",
    "apply_distro_renames", "refresh_distro_activity", "team_match_flags", "team_initials",
    "initials_collisions", "insert_team_members", "team_returners_blocked", "distro_changes",
    "distro_sync_counts", "team_changes", "team_sync_counts", "union_distinct_rosters",
    "group_member_counts", "contacts_on_both_lists", "duplicate_list_members", "collect_errors",
    "exclude_rejected_rows", "number_rows", "hot_match_keys", "employee_id_overwrites",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_have_no_nested_loops_or_python(spark, tables_small, name):
    import importlib

    for mod in ["contacts", "distro", "team", "sync", "tables", "logs"]:
        fn = getattr(importlib.import_module(f"rollcall.plans.{mod}"), name, None)
        if fn is not None:
            break
    plan = fn(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInArrow"]:
        assert bad not in plan, bad


def test_null_keys_spread_over_tasks(spark):
    from rollcall.operators.matching import lookup_join

    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        # A third of the rows carry a NULL key, as a hot group would.
        left = spark.range(3000).select(
            "id", F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 50).cast("string")).alias("k")
        )
        right = spark.range(50).select(F.col("id").cast("string").alias("rk"), F.lit(True).alias("hit"))
        out = lookup_join(left, [F.col("k")], right, ["rk"], "left")
        nulls = out.where(F.col("k").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
        assert nulls > 4
        assert out.count() == 3000
        assert out.where(F.col("hit")).count() == 2000
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_list_filter_and_columns_reach_the_scan(spark, tables_small):
    from rollcall.plans import contacts, distro

    plan = _formatted(contacts.expand_group_members(spark, tables_small))
    assert "EqualTo(entry_type,EX)" in plan and "In(group_name" in plan
    assert "exported_at" not in plan.split("ReadSchema:")[1].splitlines()[0]
    plan = _formatted(distro.duplicate_roster_emails(spark, tables_small))
    assert "ReadSchema: struct<active:int,email:string>" in plan


def test_hot_key_split_changes_nothing(spark, tables_odd):
    from rollcall.operators.reconcile import reconcile_team
    from rollcall.plans import inputs

    d = inputs.table(spark, tables_odd, "distro_roster")
    e = inputs.table(spark, tables_odd, "employee_directory")
    t = inputs.table(spark, tables_odd, "team_roster")
    c = inputs.contacts(spark, tables_odd)
    plain = sorted(map(repr, reconcile_distro(d, c, e).collect()))
    split = sorted(map(repr, reconcile_distro(d, c, e, skew_share=0.005).collect()))
    assert plain == split
    assert sorted(map(repr, reconcile_team(t, c).collect())) == sorted(
        map(repr, reconcile_team(t, c, skew_share=0.005).collect())
    )


def test_hot_key_rows_spread_over_tasks(spark):
    from rollcall.operators.matching import find_hot_keys, lookup_join

    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        # One key carries a third of the rows, as a shared mailbox would.
        left = spark.range(3000).select(
            "id", F.when(F.col("id") % 3 == 0, F.lit("shared")).otherwise((F.col("id") % 50).cast("string")).alias("k")
        )
        right = spark.range(50).select(F.col("id").cast("string").alias("rk")).union(
            spark.createDataFrame([("shared",)], "rk string")
        ).withColumn("hit", F.lit(True))
        hot = find_hot_keys(left, F.col("k"), 0.1)
        assert hot == ["shared"]
        out = lookup_join(left, [F.col("k")], right, ["rk"], "left", hot)
        parts = out.where(F.col("k") == "shared").select(F.spark_partition_id().alias("p")).distinct().count()
        assert parts > 4
        assert out.count() == 3000 and out.where(F.col("hit")).count() == 3000
        anti = lookup_join(left, [F.col("k")], right.where(F.col("rk") != "7"), ["rk"], "left_anti", hot)
        assert anti.count() == left.where(F.col("k") == "7").count()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
