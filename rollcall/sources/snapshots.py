"""Versioned table snapshots published together or not at all.

A snapshot root holds one folder per table and version,
``<root>/<table>/version=<v>``, and one manifest per published version,
``<root>/_manifests/version=<v>``, listing the folder of every table of that version.
Tables are written first; the manifest is written last. Spark commits a write by
moving finished files into place and marking ``_SUCCESS``, so a manifest is either
committed or invisible, and readers that follow the newest committed manifest see
all tables of a version or none. Re-running a publish with a version whose manifest
is committed writes nothing, so a rerun after a stop publishes exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.frames import counted
from rollcall.sources import copied_rows


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (a metadata call on the driver)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder; fails if the file system refuses."""
    fs, old = _fs_path(spark, path)
    if not fs.rename(old, _fs_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` finished (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching the glob ``pattern`` into which a Spark write finished."""
    fs, markers = _fs_path(spark, f"{pattern}/_SUCCESS")
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(markers) or [])


def table_folder(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/version={version}"


def manifest_folder(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/_manifests/version={version}"


def _counted_folder(root: str, name: str, version: str) -> str:
    return table_folder(root, f"{name}_counted", version)


def _write_counted(spark: SparkSession, root: str, name: str, version: str, df: DataFrame, copies: str) -> None:
    """Store the rows of ``df`` with their number, then the table with all their copies.

    The table is written beside its folder and renamed when it is whole. What a stopped
    attempt left in the folder is kept under a hidden name.
    """
    rows, folder = _counted_folder(root, name, version), table_folder(root, name, version)
    if not committed(spark, rows):
        df.write.mode("overwrite").parquet(rows)
    run = uuid.uuid4().hex
    fs, new = _fs_path(spark, f"{root.rstrip('/')}/{name}/_new-{run}")
    written = fs.makeQualified(new).toString()
    for file in copied_rows.write_table(spark.read.parquet(rows), copies, written):
        rename(spark, f"{written}/{file}", f"{written}/part-{file[1:]}")
    fs.create(_fs_path(spark, f"{written}/_SUCCESS")[1]).close()
    if exists(spark, folder):
        rename(spark, folder, f"{root.rstrip('/')}/{name}/_stopped-{run}")
    rename(spark, written, folder)


def publish(spark: SparkSession, root: str, tables: dict, version: str, copies: str | None = None) -> dict:
    """Write every DataFrame of ``tables`` as ``version`` and commit one manifest.

    An interrupted earlier attempt of the same version left at most uncommitted or
    unlisted folders; they are replaced. Returns table name -> folder.

    ``copies`` names a column that says how often a row occurs. A table with this column is
    published with all copies and without the column; ``read_counted`` returns its rows
    with their number, which can be far fewer.
    """
    folders = {name: table_folder(root, name, version) for name in tables}
    manifest = manifest_folder(root, version)
    if committed(spark, manifest):
        return folders
    for name, df in tables.items():
        if committed(spark, folders[name]):
            continue
        if copies in df.columns:
            _write_counted(spark, root, name, version, df, copies)
        else:
            df.write.mode("overwrite").parquet(folders[name])
    rows = [(name, folder) for name, folder in folders.items()]
    spark.createDataFrame(rows, "table string, folder string").coalesce(1).write.mode(
        "overwrite"
    ).json(manifest)
    return folders


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None."""
    path = f"{root.rstrip('/')}/_manifests"
    if not exists(spark, path):
        return None
    found = spark.read.schema("table string, folder string, version string").json(path)
    row = found.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_version(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    return spark.read.parquet(table_folder(root, name, version))


def read_counted(spark: SparkSession, root: str, name: str, version: str, copies: str) -> DataFrame:
    """The table ``name`` of a version with the column ``copies``, how often each row occurs."""
    rows = _counted_folder(root, name, version)
    if committed(spark, rows):
        return spark.read.parquet(rows)
    return counted(read_version(spark, root, name, version), copies)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return read_version(spark, root, name, version)
