"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import math

import duckdb

TABLES = [
    "address_entries", "distro_roster", "employee_directory", "team_roster", "xml_files",
    "error_batches", "settings_store", "setting_changes", "customer", "orders", "events",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, repr(round(v, 9)))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (2, tuple(_norm(x) for x in v.values()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        return (1, v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat())
    return (1, repr(v) if not isinstance(v, str) else v)


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"differs; missing {missing}; extra {extra}")
