"""Relational databases over JDBC: parallel range reads and batched writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bounds(spark: SparkSession, url: str, query: str, column: str, **options) -> tuple:
    """(min, max) of ``column`` over the result of ``query``, computed by the database."""
    probe = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) bounds_q"
    row = spark.read.format("jdbc").option("url", url).option("query", probe).options(**options).load().first()
    return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


def read_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
               lower=None, upper=None, num_partitions: int = 8, **options) -> DataFrame:
    """The result of a SELECT as a DataFrame.

    With ``partition_column`` (numeric, date or timestamp) the result is read by
    ``num_partitions`` tasks in parallel, each fetching one range of the column;
    bounds not given are asked from the database first. The ranges only split the
    work: rows outside the bounds are still read, by the first and last task.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower is None or upper is None:
        lo, hi = bounds(spark, url, query, partition_column, **options)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) read_q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", num_partitions)
        .load()
    )


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_rows: int = 1000,
                truncate: bool = True, **options) -> None:
    """Replace (``overwrite``) or extend (``append``) a database table.

    Rows are sent in batches of ``batch_rows``. Replacing truncates by default, so
    the table keeps its constraints and indexes; materialise ``df`` first when it is
    read from the table being replaced.
    """
    (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("truncate", str(truncate).lower())
        .options(**options)
        .save()
    )
