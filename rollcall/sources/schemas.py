"""Declared schemas of the tables the job reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEMBER = StructType(
    [
        StructField("email", StringType()),
        StructField("first_name", StringType()),
        StructField("display_name", StringType()),
        StructField("last_name", StringType()),
        StructField("phone", StringType()),
    ]
)

ADDRESS_ENTRIES = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("entry_type", StringType()),
        StructField("group_name", StringType()),
        StructField("members", ArrayType(MEMBER)),
        StructField("exported_at", TimestampType()),
    ]
)

CONTACTS = StructType(
    [
        StructField("table_type", IntegerType()),
        StructField("email", StringType()),
        StructField("first_name", StringType()),
        StructField("maiden_name", StringType()),
        StructField("last_name", StringType()),
        StructField("phone", StringType()),
    ]
)

DISTRO = StructType(
    [
        StructField("distro_id", LongType()),
        StructField("active", IntegerType()),
        StructField("email", StringType()),
        StructField("first_name", StringType()),
        StructField("maiden_name", StringType()),
        StructField("last_name", StringType()),
        StructField("phone", StringType()),
        StructField("employee_id", LongType()),
    ]
)

EMPLOYEES = StructType(
    [StructField("employee_id", LongType()), StructField("name", StringType())]
)

TEAM = StructType(
    [
        StructField("cat_id", LongType()),
        StructField("team", StringType()),
        StructField("position", StringType()),
        StructField("full_name", StringType()),
        StructField("initials", StringType()),
        StructField("status", StringType()),
        StructField("phone", StringType()),
        StructField("email", StringType()),
    ]
)

XML_FILES = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("file_name", StringType()),
        StructField("xml", StringType()),
    ]
)

ERROR_BATCHES = StructType(
    [
        StructField("batch_seq", LongType()),
        StructField("error_key", StringType()),
        StructField("items", ArrayType(StringType())),
        StructField("logged_at", TimestampType()),
    ]
)

SETTINGS_STORE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("secret", BooleanType()),
        StructField("stored_at", TimestampType()),
    ]
)

SETTING_CHANGES = StructType(
    [
        StructField("seq", LongType()),
        StructField("key", StringType()),
        StructField("op", StringType()),
        StructField("value", StringType()),
        StructField("secret", BooleanType()),
        StructField("changed_at", TimestampType()),
    ]
)

TABLES = {
    "address_entries": ADDRESS_ENTRIES,
    "distro_roster": DISTRO,
    "employee_directory": EMPLOYEES,
    "team_roster": TEAM,
    "xml_files": XML_FILES,
    "error_batches": ERROR_BATCHES,
    "settings_store": SETTINGS_STORE,
    "setting_changes": SETTING_CHANGES,
}
