"""Rule matching: EXISTS / NOT EXISTS over an OR of equality rules, as equi-joins.

A rule is plain data: pairs of (left expression, right expression) that must all be
equal, plus an optional filter on the right side. "Some right row satisfies rule A
or rule B" equals "some right row satisfies A, or some right row satisfies B", so an
OR of rules is split into one join per rule instead of a nested-loop join.

Each rule's right side is first reduced to its distinct keys (partial aggregation
before the shuffle), so a left row meets at most one right row per rule: no fan-out,
and a hot key on the right becomes a single row. A hot key on the left is split by
adaptive skew-join handling, or the reduced side is broadcast when its measured size
is small. NULL keys never match.

Rules whose left expressions are the same can share one join: the union of their
right key sets answers "A or B" with a single lookup (``union_keys``, ``in_key_sets``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from rollcall.functions.text import match_key


@dataclass(frozen=True)
class Rule:
    """All ``pairs`` equal (left expression, right expression); right rows filtered."""

    name: str
    pairs: tuple[tuple[Column, Column], ...]
    right_filter: Column | None = None
    left_filter: Column | None = None
    extra: dict = field(default_factory=dict, compare=False)


def text_rule(name, pairs, right_filter=None, left_filter=None, case_sensitive=False, hot=None) -> Rule:
    """A rule over text columns compared by ``match_key`` (case and trailing spaces).

    ``hot`` lists comparison-key values of the first left column to split over tasks.
    """
    return Rule(
        name,
        tuple(
            (match_key(left, case_sensitive), match_key(right, case_sensitive))
            for left, right in pairs
        ),
        right_filter,
        left_filter,
        {"hot": hot} if hot else {},
    )


# Rows whose key has a NULL part match nothing but are kept by left and anti joins;
# they would all hash to one partition. Their first key part is replaced by a row
# hash in 0..NULL_SPREAD-1 followed by a space. Join keys here are comparison keys
# (``match_key``), whose trailing spaces are removed, so no right key ever ends in a
# space and the replacement never matches; the right side is left as it is, so its
# partitioning by key still serves the join. The NULL group is split across tasks.
NULL_SPREAD = 64


def _row_hash(df: DataFrame, buckets: int = NULL_SPREAD) -> Column:
    atomic = [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    return F.pmod(F.xxhash64(*atomic), F.lit(buckets)) if atomic else F.lit(0)


# Hot key values (a shared mailbox) are split HOT_SPREAD ways: left rows with such
# a key take a salt from a row hash, and the right side's row for the key (one per
# key, as every right side here is reduced to distinct keys) is replicated once per
# salt value. Other rows keep salt 0, so every match is still found exactly once.
HOT_SPREAD = 16


def find_hot_keys(df: DataFrame, key: Column, min_share: float = 0.01) -> list:
    """Key values holding at least ``min_share`` of the rows of ``df``.

    There are at most 1 / ``min_share`` of them, so collecting them is bounded.
    """
    from rollcall.operators.profiling import hot_keys

    return [r["key"] for r in hot_keys(df, key, min_share, min_share).collect()]


def lookup_join(left: DataFrame, left_exprs, right: DataFrame, right_cols, how: str = "left",
                hot: list | None = None) -> DataFrame:
    """Equi-join ``left`` (by key expressions) to ``right`` (by key column names).

    ``how`` is ``left`` or ``left_anti``; right columns must not clash with left
    ones, and ``right`` holds at most one row per key. Keys are comparison keys
    (text without trailing spaces); left rows with a NULL key part are spread over
    tasks (see NULL_SPREAD), and left rows whose first key part is one of the ``hot``
    values are split HOT_SPREAD ways.
    """
    lk = [f"_lj_l{i}" for i in range(len(right_cols))]
    keyed = left.withColumns(dict(zip(lk, left_exprs)))
    if isinstance(keyed.schema[lk[0]].dataType, StringType):
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in lk])
        keyed = keyed.withColumn(
            lk[0],
            F.when(any_null, F.concat(_row_hash(left).cast("string"), F.lit(" "))).otherwise(F.col(lk[0])),
        )
    cond = reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(lk, right_cols)])
    if hot:
        salt = F.when(F.col(lk[0]).isin(hot), _row_hash(keyed, HOT_SPREAD))
        keyed = keyed.withColumn("_lj_s", F.coalesce(salt, F.lit(0)).cast("int"))
        copies = F.when(F.col(right_cols[0]).isin(hot), F.sequence(F.lit(0), F.lit(HOT_SPREAD - 1))).otherwise(
            F.array(F.lit(0))
        )
        right = right.withColumn("_lj_rs", F.explode(copies))
        cond = cond & (F.col("_lj_s") == F.col("_lj_rs"))
        return keyed.join(right, cond, how).drop(*lk, "_lj_s", *(["_lj_rs"] if how != "left_anti" else []))
    return keyed.join(right, cond, how).drop(*lk)


def _keys(df: DataFrame, exprs, prefix: str, where: Column | None = None) -> DataFrame:
    names = [f"{prefix}{i}" for i in range(len(exprs))]
    keyed = df if where is None else df.where(where)
    keyed = keyed.select(*[e.alias(n) for e, n in zip(exprs, names)])
    return keyed.where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])).distinct()


def right_keys(right: DataFrame, rule: Rule, prefix: str) -> DataFrame:
    """The distinct non-NULL right keys of a rule."""
    return _keys(right, [r for _, r in rule.pairs], prefix, rule.right_filter)


def flag_rule(left: DataFrame, right: DataFrame, rule: Rule, flag: str) -> DataFrame:
    """Add boolean ``flag``: some right row equals this left row under ``rule``."""
    prefix = f"_{flag}_k"
    keys = right_keys(right, rule, prefix).withColumn(f"_{flag}_hit", F.lit(True))
    names = [f"{prefix}{i}" for i in range(len(rule.pairs))]
    joined = lookup_join(left, [lhs for lhs, _ in rule.pairs], keys, names, "left")
    hit = F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))
    if rule.left_filter is not None:
        hit = hit & F.coalesce(rule.left_filter, F.lit(False))
    return joined.withColumn(flag, hit).drop(*names, f"_{flag}_hit")


def flag_any(left: DataFrame, right: DataFrame, rules, flag: str = "matched") -> DataFrame:
    """Add boolean ``flag``: some right row matches under at least one rule."""
    names = []
    out = left
    for i, rule in enumerate(rules):
        name = f"_{flag}_r{i}"
        out = flag_rule(out, right, rule, name)
        names.append(name)
    return out.withColumn(flag, reduce(lambda a, b: a | b, [F.col(n) for n in names])).drop(*names)


def anti_any(left: DataFrame, right: DataFrame, rules) -> DataFrame:
    """Left rows that no right row matches under any rule; left duplicates kept."""
    out = left
    for rule in rules:
        # Rule-independent names: rules with the same right expressions (N1 and N2
        # both read the roster's first and last names) build identical key sets,
        # which Spark then computes once and reuses.
        prefix = "_anti_k"
        keys = right_keys(right, rule, prefix)
        names = [f"{prefix}{j}" for j in range(len(rule.pairs))]
        lhs = [lhs for lhs, _ in rule.pairs]
        hot = rule.extra.get("hot")
        if rule.left_filter is not None:
            # A left row outside the rule's scope cannot match it: keep it unconditionally.
            scope = F.coalesce(rule.left_filter, F.lit(False))
            out = lookup_join(out.where(scope), lhs, keys, names, "left_anti", hot).unionByName(out.where(~scope))
        else:
            out = lookup_join(out, lhs, keys, names, "left_anti", hot)
    return out


def match_any(left: DataFrame, right: DataFrame, rules, how: str = "semi", flag: str = "matched") -> DataFrame:
    """Correlated EXISTS (``semi``), NOT EXISTS (``anti``) or a boolean ``flag`` column."""
    if how == "anti":
        return anti_any(left, right, rules)
    flagged = flag_any(left, right, rules, flag)
    if how == "flag":
        return flagged
    if how == "semi":
        return flagged.where(F.col(flag)).drop(flag)
    raise ValueError(f"unknown match mode {how!r}")


def union_keys(parts, names) -> DataFrame:
    """Distinct union of several key sets, each a (DataFrame, expressions, filter)."""
    frames = [_keys(df, exprs, "_u", where).toDF(*names) for df, exprs, where in parts]
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def in_key_set(left: DataFrame, keys: DataFrame, left_exprs, flag: str, hot: list | None = None) -> DataFrame:
    """Add boolean ``flag``: the left key tuple occurs in the distinct key set ``keys``."""
    rk = [f"_{flag}_r{i}" for i in range(len(keys.columns))]
    right = keys.toDF(*rk).withColumn(f"_{flag}_hit", F.lit(True))
    return (
        lookup_join(left, left_exprs, right, rk, "left", hot)
        .withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False)))
        .drop(*rk, f"_{flag}_hit")
    )


def in_key_sets(left: DataFrame, left_exprs, sets: dict) -> DataFrame:
    """Add one boolean column per entry of ``sets`` (flag -> distinct key set), all
    answered by a single join: the key sets are outer-joined into one right side
    holding a hit column per flag, so the left side is shuffled once."""
    n = len(left_exprs)
    rk = [f"_ks_r{i}" for i in range(n)]
    sides = [keys.toDF(*rk).withColumn(f"_ks_{flag}", F.lit(True)) for flag, keys in sets.items()]
    right = reduce(lambda a, b: a.join(b, rk, "full"), sides)
    joined = lookup_join(left, left_exprs, right, rk, "left")
    joined = joined.withColumns({flag: F.coalesce(F.col(f"_ks_{flag}"), F.lit(False)) for flag in sets})
    return joined.drop(*rk, *[f"_ks_{flag}" for flag in sets])
