"""Loading the job's tables and the staged contact batch from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.contacts import stage_contacts
from rollcall.session import apply_recommended
from rollcall.sources.tables import read_directory, read_table, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_recommended(spark)
    return read_table(spark, tables_dir, name)


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_recommended(spark)
    return read_directory(spark, table_path(tables_dir, "address_entries"))


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged contacts of the directory export in ``tables_dir``."""
    return stage_contacts(entries(spark, tables_dir))
