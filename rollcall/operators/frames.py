"""Table helpers: line numbers, reject exclusion, union-distinct, string stripping,
error buckets and keyed change logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollcall.functions.text import strip_ws
from rollcall.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition row index in its low 33 bits


def with_line_numbers(df: DataFrame, order_by, name: str = "linenumber", copies: str | None = None) -> DataFrame:
    """Contiguous zero-based row numbers in ``order_by`` order, as a default index gives.

    No single-partition window: the rows are range-partitioned and sorted, each row
    takes its in-partition index, and one row per partition (a count) is turned into
    partition offsets. The offsets table has one row per partition, a bound fixed by
    the partition count, so it is broadcast. The sorted, indexed rows are
    checkpointed first, so both uses see the same partitioning even if an executor
    is lost and a stage is recomputed. ``order_by`` must be unique for the numbering
    to be deterministic; ties are numbered in an arbitrary but consistent order.

    ``copies`` names a column that says how many lines a row stands for; the row gets the
    number of its first line.
    """
    cols = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    indexed = cut_lineage(df.sort(*cols).withColumn("_rowid", F.monotonically_increasing_id()))
    indexed = indexed.withColumns(
        {
            "_part": F.shiftright(F.col("_rowid"), _ROW_BITS),
            "_idx": F.col("_rowid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    if copies:
        earlier = Window.partitionBy("_part").orderBy("_rowid").rowsBetween(Window.unboundedPreceding, -1)
        indexed = indexed.withColumn("_idx", F.coalesce(F.sum(copies).over(earlier), F.lit(0)))
    counts = indexed.groupBy("_part").agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx")).cast("bigint"))
        .drop("_rowid", "_part", "_idx", "_off")
    )


# Rows that one task makes of copied rows, and copies of one row made in one piece.
ROWS_PER_TASK = 2_000_000
COPIES_PER_PIECE = 10_000


def counted(df: DataFrame, copies: str) -> DataFrame:
    """``df`` with the column ``copies``, how often each row counts: 1 where it has none yet."""
    return df if copies in df.columns else df.withColumn(copies, F.lit(1).cast("bigint"))


def deal_copies(df: DataFrame, copies: str) -> DataFrame:
    """The rows of ``df``, dealt to as many tasks as the copies they stand for need.

    A few small rows can stand for very many copies, and the size of the rows does not show
    it. So the rows are stored, their column ``copies`` is summed, and rows with many copies
    are split into pieces of at most COPIES_PER_PIECE. ``_first`` is the zero-based number of
    a piece's first copy, ``copies`` the size of the piece.
    """
    kept = cut_lineage(df.where(F.col(copies) > 0))
    total = kept.agg(F.sum(copies)).first()[0] or 0
    tasks = -(-total // ROWS_PER_TASK)
    first = F.lit(0).cast("bigint")
    if tasks <= 1:
        return kept.withColumn("_first", first)
    step = F.lit(COPIES_PER_PIECE).cast("bigint")
    pieces = kept.withColumn("_first", F.explode(F.sequence(first, F.col(copies) - 1, step)))
    return pieces.withColumn(copies, F.least(F.col(copies) - F.col("_first"), step)).repartition(tasks)


def repeat_rows(df: DataFrame, copies: str, index: str | None = None) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column.

    The copies are made in as many tasks as they need (``deal_copies``). ``index`` names a
    column for the zero-based number of each copy.
    """
    first = F.col("_first")
    made = deal_copies(df, copies).withColumn(index or "_copy", F.explode(F.sequence(first, first + F.col(copies) - 1)))
    return made.drop(copies, "_first", "_copy")


def exclude_rows(df: DataFrame, rejects: DataFrame, key) -> DataFrame:
    """Rows of ``df`` whose identity ``key`` does not occur in ``rejects``.

    Identity decides, not values; an empty reject set keeps every row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(rejects.select(*keys).distinct(), keys, "left_anti")


def union_distinct(dfs) -> DataFrame | None:
    """Union by column name, missing columns as NULL, exact duplicates removed.

    NULL equals NULL and comparison is exact. Non-DataFrames are skipped; with no
    frames, None is returned. A column whose types disagree across inputs is cast
    to string so the union is defined.
    """
    frames = [d for d in dfs if isinstance(d, DataFrame)]
    if not frames:
        return None
    types: dict[str, set] = {}
    for d in frames:
        for f in d.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    clash = {name for name, seen in types.items() if len(seen) > 1}
    if clash:
        frames = [
            d.withColumns({c: F.col(c).cast(StringType()) for c in clash if c in d.columns}) for d in frames
        ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).distinct()


def strip_strings(df: DataFrame) -> DataFrame:
    """Outer white space of any Unicode kind removed from every string column."""
    return df.select(
        *[
            strip_ws(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# ----------------------------------------------------------------------- error buckets

DEFAULT_ERROR_KEY = "default"


def error_key(c="error_key") -> Column:
    """The effective bucket: the key, or 'default' when it is NULL or empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit(DEFAULT_ERROR_KEY)).otherwise(col)


def error_batches(errors: DataFrame) -> DataFrame:
    """Batches that count: effective key set, NULL or empty item lists dropped.

    This long form (one row per batch) is how buckets are kept at scale.
    """
    return errors.where(F.col("items").isNotNull() & (F.size("items") > 0)).withColumn(
        "error_key", error_key()
    )


def collect_errors(errors: DataFrame, seq: str = "batch_seq") -> DataFrame:
    """One row per bucket: its batches in arrival order, nested, and their count.

    The nested form puts a whole bucket in one row, so it suits reporting on
    bounded logs; ``error_batches`` gives the long form for large ones. Repeated
    rows (a retried append) appear as often as they were logged.
    """
    return (
        error_batches(errors)
        .groupBy("error_key")
        .agg(
            F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col("items").alias("i")))).alias("_b"),
            F.count(F.lit(1)).alias("batch_count"),
        )
        .select("error_key", F.transform("_b", lambda b: b["i"]).alias("batches"), "batch_count")
    )


def error_messages(errors: DataFrame) -> DataFrame:
    """One row per message of the log: log_date, error_key, batch_seq, position and message.

    A batch logged twice counts once. ``position`` counts from 1 within the batch, missing
    messages included; these give no row themselves. ``log_date`` is the batch's own date in UTC,
    whatever the session's time zone.
    """
    days = F.floor(F.unix_micros("logged_at") / 86_400_000_000).cast("int")
    batches = error_batches(errors).dropDuplicates(["batch_seq"])
    return (
        batches.select(F.date_from_unix_date(days).alias("log_date"), "error_key", "batch_seq", F.posexplode("items").alias("_at", "message"))
        .where("message IS NOT NULL")
        .select("log_date", "error_key", "batch_seq", (F.col("_at") + 1).alias("position"), "message")
    )


def drain_errors(errors: DataFrame, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split the log into (drained, remaining) for one bucket; no key means 'default'.

    An unknown key drains no rows.
    """
    want = key if key else DEFAULT_ERROR_KEY
    batches = error_batches(errors)
    hit = F.col("error_key") == F.lit(want)
    return batches.where(hit), batches.where(~hit)


# --------------------------------------------------------------------- keyed changes


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes that count: a non-empty key and an 'add' with a value, or a 'del'.

    The op is compared trimmed and lower-cased.
    """
    op = F.lower(F.trim(F.col("op")))
    value_ok = F.col("value").isNotNull() & (F.col("value") != "")
    return changes.where(
        F.col("key").isNotNull()
        & (F.col("key") != "")
        & (((op == "add") & value_ok) | (op == "del"))
    ).withColumn("op", op)


def last_change_per_key(changes: DataFrame, seq: str = "seq") -> DataFrame:
    """The valid change with the largest ``seq`` per key (one row per key).

    ``max_by`` aggregates partially before the shuffle, so a hot key is one row per task.
    """
    return (
        valid_changes(changes)
        .groupBy("key")
        .agg(F.max_by(F.struct("op", "value", "secret", F.col(seq).alias("seq")), F.col(seq)).alias("_c"))
        .select("key", "_c.op", "_c.value", "_c.secret", F.col("_c.seq").alias("last_seq"))
    )


def apply_changes(base: DataFrame, changes: DataFrame, seq: str = "seq") -> DataFrame:
    """Apply buffered upserts and deletes to a keyed table; the last change wins.

    Keys without valid changes keep their row (``last_seq`` NULL); 'add' sets value
    and secret; 'del' removes the key, and deleting an absent key does nothing.
    """
    last = last_change_per_key(changes, seq)
    kept = base.join(last.select("key"), "key", "left_anti").select(
        "key", "value", "secret", F.lit(None).cast("bigint").alias("last_seq")
    )
    added = last.where(F.col("op") == "add").select("key", "value", "secret", "last_seq")
    return kept.unionByName(added)
