"""Record-format XML export with Spark's XML data source.

Layout: a root ``records`` element, one ``record`` per row, and inside it one
``<var var_name="column">value</var>`` per column whose value is truthy: not NULL,
not the empty string, not zero and not false. Values are written as text (integers
in decimal), markup characters escaped, UTF-8, one document per output partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

VAR_PATTERN = '<var var_name="([^"]*)">([^<]*)</var>'
# Character references as the writer puts them; the ampersand comes last.
REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&#xd;": "\r", "&#13;": "\r", "&amp;": "&"}


def _truthy(field) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return c.isNotNull() & (c != "")
    if isinstance(field.dataType, NumericType):
        return c.isNotNull() & (c != 0)
    if isinstance(field.dataType, BooleanType):
        return c.isNotNull() & c
    return c.isNotNull()


def as_var_records(df: DataFrame) -> DataFrame:
    """One row per record holding the array of its truthy (name, text) vars."""
    entries = [
        F.when(_truthy(f), F.struct(F.lit(f.name).alias("_var_name"), F.col(f.name).cast("string").alias("_VALUE")))
        for f in df.schema.fields
    ]
    return df.select(F.array_compact(F.array(*entries)).alias("var"))


def write_xml_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as record-format XML documents under ``path`` (replacing it)."""
    (
        as_var_records(df)
        .write.mode("overwrite")
        .format("xml")
        .option("rootTag", "records")
        .option("rowTag", "record")
        .option("charset", "UTF-8")
        .save(path)
    )


def read_xml_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read record-format XML files back: one row per record with its var array.

    The files are split at the end of each record and read as text, because Spark's XML
    source turns a value of white space alone into NULL. Values come back as written.
    """
    records = spark.read.option("lineSep", "</record>").text(path).where(F.col("value").contains("<record>"))
    names, values = (F.regexp_extract_all("value", F.lit(VAR_PATTERN), F.lit(group)) for group in (1, 2))
    pairs = F.zip_with(
        names, values, lambda name, value: F.struct(name.alias("_var_name"), _plain(value).alias("_VALUE"))
    )
    return records.select(pairs.alias("var"))


def _plain(text: F.Column) -> F.Column:
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text
