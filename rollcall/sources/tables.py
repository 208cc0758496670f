"""Reading tables with declared schemas, and replacing or appending stored tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rollcall.sources import schemas
from rollcall.sources.snapshots import exists, rename


class SchemaMismatch(ValueError):
    """A stored file does not conform to the declared schema."""


def _conforms(declared, found) -> bool:
    """True when ``found`` carries every declared field with the same type.

    Nullability is ignored: Parquet writers differ in what they record.
    """
    if isinstance(declared, StructType):
        if not isinstance(found, StructType):
            return False
        by_name = {f.name: f.dataType for f in found.fields}
        return all(
            f.name in by_name and _conforms(f.dataType, by_name[f.name]) for f in declared.fields
        )
    if isinstance(declared, ArrayType):
        return isinstance(found, ArrayType) and _conforms(declared.elementType, found.elementType)
    return declared == found


def _spark_names(declared, prefix: str = "") -> set[str]:
    """Dotted names of all fields, those of structs inside arrays included."""
    if isinstance(declared, ArrayType):
        return _spark_names(declared.elementType, prefix)
    if not isinstance(declared, StructType):
        return set()
    names = set()
    for field in declared.fields:
        names |= {prefix + field.name} | _spark_names(field.dataType, f"{prefix}{field.name}.")
    return names


def _arrow_names(found, prefix: str = "") -> set[str]:
    """The same names for the fields of an Arrow schema or type."""
    import pyarrow as pa

    if isinstance(found, pa.DataType):
        if pa.types.is_list(found) or pa.types.is_large_list(found):
            return _arrow_names(found.value_type, prefix)
        if not pa.types.is_struct(found):
            return set()
    names = set()
    for field in found:
        names |= {prefix + field.name} | _arrow_names(field.type, f"{prefix}{field.name}.")
    return names


def incomplete_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet files under ``path`` that lack a declared column: (path, missing).

    Tasks read only the files' footers, through pyarrow's file systems.
    """
    declared = _spark_names(schema)

    def check(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs

        for batch in batches:
            paths, missing = [], []
            for name in batch.column("path").to_pylist():
                # Hadoop writes file:/folder and s3a:// where pyarrow expects file:///folder and s3://.
                uri = re.sub("^file:/+", "file:///", name).replace("s3a://", "s3://", 1)
                files, inside = fs.FileSystem.from_uri(uri)
                with files.open_input_file(inside) as file:
                    lacking = declared - _arrow_names(pq.read_schema(file))
                if lacking:
                    paths.append(name)
                    missing.append(", ".join(sorted(lacking)))
            yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "missing": pa.array(missing, pa.string())})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    return files.mapInArrow(check, "path string, missing string")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema and fail on files that do not conform.

    Parquet: every file must hold every declared field, which a job over the files'
    footers checks, and the first one with its declared type, or the read fails; the
    result has exactly the declared columns in declared order. A data file whose column
    types differ from the declared ones fails when it is scanned. JSON is read in FAILFAST mode,
    so a malformed record stops the read.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if not _conforms(schema, df.schema):
            raise SchemaMismatch(f"{path} does not conform to {schema.simpleString()}")
        bad = incomplete_files(spark, path, schema).first()
        if bad:
            raise SchemaMismatch(f"{bad['path']} lacks {bad['missing']}")
        return df.select(*[f.name for f in schema.fields])
    return spark.read.schema(schema).option("mode", "FAILFAST").format(fmt).load(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the job's tables from ``tables_dir``, checked against its declared schema."""
    schema = schemas.TABLES.get(name)
    path = table_path(tables_dir, name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)


def read_directory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a directory export (address entries with their members) by declared schema."""
    return read_declared(spark, path, schemas.ADDRESS_ENTRIES, fmt)


def summarize_entries(entries: DataFrame) -> DataFrame:
    """Per address entry: non-NULL members and NULL (unresolved) members; 0 for user entries."""
    members = F.coalesce(F.col("members"), F.array())
    return entries.select(
        "entry_id",
        "entry_type",
        "group_name",
        "exported_at",
        F.size(F.array_compact(members)).cast("int").alias("member_count"),
        F.size(F.filter(members, lambda m: m.isNull())).cast("int").alias("null_members"),
    )


def _indexed(df: DataFrame, index_by, index_label: str) -> DataFrame:
    if index_by is None:
        return df
    from rollcall.operators.frames import with_line_numbers

    return with_line_numbers(df, index_by, index_label)


def write_replace(df: DataFrame, path: str, fmt: str = "parquet", index_by=None,
                  index_label: str = "linenumber", **options) -> str | None:
    """Put a table with the rows of ``df`` in place of the one at ``path``.

    No index column unless ``index_by`` names the order whose zero-based row
    numbers are written as ``index_label``. The new table is written in full beside the
    old one and then renamed, so a failed write keeps the old table, and ``df`` may read
    from ``path``. The old table is kept under a new name, which is returned (None if
    there was none); removing it is up to the caller.
    """
    base, run = path.rstrip("/"), uuid.uuid4().hex
    written, previous = f"{base}.new-{run}", f"{base}.previous-{run}"
    _indexed(df, index_by, index_label).write.format(fmt).options(**options).save(written)
    had_table = exists(df.sparkSession, base)
    if had_table:
        rename(df.sparkSession, base, previous)
    rename(df.sparkSession, written, base)
    return previous if had_table else None


def create_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` at ``path`` (replacing what is there)."""
    spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).save(path)


def write_append(df: DataFrame, path: str, fmt: str = "parquet", batch_rows: int = 1000, index_by=None,
                 index_label: str = "linenumber", **options) -> None:
    """Append ``df`` to the table at ``path`` in batches of ``batch_rows`` rows.

    For files a batch is one output file of at most ``batch_rows`` records. With
    ``index_by``, each appended row carries its zero-based position in that order
    as ``index_label``.
    """
    (
        _indexed(df, index_by, index_label)
        .write.mode("append")
        .format(fmt)
        .option("maxRecordsPerFile", batch_rows)
        .options(**options)
        .save(path)
    )
