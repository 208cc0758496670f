"""Jobs that keep sensitive columns encrypted: round trips, comparisons, the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import crypto
from rollcall.operators import frames
from rollcall.operators.history import change_history
from rollcall.plans import inputs
from rollcall.session import work_dir
from rollcall.sources.tables import write_replace

ENCRYPT_DECRYPT_ROUNDTRIP_SQL = """
SELECT distro_id, email, CAST(employee_id AS VARCHAR) AS employee_id, NULL::VARCHAR AS wrong_key_email
FROM distro_roster
"""

ENCRYPT_SECRET_SETTINGS_SQL = """
WITH v AS (
  SELECT seq, key, lower(trim(op)) AS op, value, secret FROM setting_changes
  WHERE key IS NOT NULL AND key <> ''
    AND ((lower(trim(op)) = 'add' AND value IS NOT NULL AND value <> '') OR lower(trim(op)) = 'del')
), last AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
), state AS (
  SELECT key, value, secret FROM settings_store s WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.key = s.key)
  UNION ALL
  SELECT key, value, secret FROM last WHERE op = 'add'
)
SELECT key, secret, coalesce(secret, false) AS stored_encrypted, value FROM state
"""

BUILD_SETTING_HISTORY_SQL = """
WITH states AS (
  SELECT key, -1 AS since, {'value': value, 'secret': secret} AS held FROM settings_store
  UNION ALL
  SELECT key, seq, CASE WHEN lower(trim(op)) = 'add' THEN {'value': value, 'secret': secret} END
  FROM setting_changes
  WHERE key IS NOT NULL AND key <> ''
    AND ((lower(trim(op)) = 'add' AND value IS NOT NULL AND value <> '') OR lower(trim(op)) = 'del')
), turns AS (
  SELECT * FROM states
  QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY key ORDER BY since)
), periods AS (
  SELECT *, lead(since) OVER (PARTITION BY key ORDER BY since) AS to_seq FROM turns
)
SELECT key, held.value AS value, held.secret AS secret, nullif(since, -1) AS from_seq, to_seq
FROM periods WHERE held IS NOT NULL
"""

ENCRYPTED_EQUALS_SQL = """
SELECT d.distro_id, d.email IS NOT NULL AND EXISTS (SELECT 1 FROM team_roster t WHERE t.email = d.email) AS in_team
FROM distro_roster d
"""


def encrypt_decrypt_roundtrip(spark: SparkSession, tables_dir: str, key: bytes | None = None,
                              other_key: bytes | None = None, work: str | None = None) -> DataFrame:
    """Encrypt email and employee_id, keep only ciphertext, decrypt back.

    The encrypted table is written and read back, so decryption works from stored
    ciphertext only. Email is also decrypted under a second key, which yields NULL.
    Keys default to fresh random ones.
    """
    key = key or crypto.new_key()
    other_key = other_key or crypto.new_key()
    if other_key == key:
        raise ValueError("the second key must differ from the first")
    k, wrong = crypto.key_column(spark, key), crypto.key_column(spark, other_key)
    distro = inputs.table(spark, tables_dir, "distro_roster").select("distro_id", "email", "employee_id")
    target = work or work_dir(spark, "encrypted_distro")
    crypto.encrypt_columns(distro, ["email", "employee_id"], k).write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    return stored.select(
        "distro_id",
        crypto.decrypt(F.col("email"), k).alias("email"),
        crypto.decrypt(F.col("employee_id"), k).alias("employee_id"),
        crypto.decrypt(F.col("email"), wrong).alias("wrong_key_email"),
    )


def encrypted_equals(spark: SparkSession, tables_dir: str, key_a: bytes | None = None,
                     key_b: bytes | None = None, work: str | None = None) -> DataFrame:
    """Which distro emails (under key B) also occur among team emails (under key A).

    Both sides are stored encrypted under their own keys; each is decrypted with its
    own key inside the join, which compares plain text exactly (case and spaces
    matter). The team side is reduced to distinct values before the join.
    """
    key_a, key_b = key_a or crypto.new_key(), key_b or crypto.new_key()
    ka, kb = crypto.key_column(spark, key_a), crypto.key_column(spark, key_b)
    root = work or work_dir(spark, "encrypted_emails")
    team = inputs.table(spark, tables_dir, "team_roster").select("email")
    distro = inputs.table(spark, tables_dir, "distro_roster").select("distro_id", "email")
    crypto.encrypt_columns(team, ["email"], ka).write.mode("overwrite").parquet(f"{root}/team")
    crypto.encrypt_columns(distro, ["email"], kb).write.mode("overwrite").parquet(f"{root}/distro")
    team_plain = (
        spark.read.parquet(f"{root}/team")
        .select(crypto.decrypt(F.col("email"), ka).alias("_t"))
        .where(F.col("_t").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    stored = spark.read.parquet(f"{root}/distro").withColumn("_d", crypto.decrypt(F.col("email"), kb))
    return stored.join(team_plain, F.col("_d") == F.col("_t"), "left").select(
        "distro_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("in_team")
    )


def encrypt_secret_settings(spark: SparkSession, tables_dir: str, key: bytes | None = None,
                            store_dir: str | None = None) -> DataFrame:
    """Apply the change log, store secret values encrypted, read back and decrypt.

    The stored table holds ``value`` as base64 ciphertext for secret rows and as
    plain text otherwise, with ``encrypted`` telling which.
    """
    key = key or crypto.new_key()
    k = crypto.key_column(spark, key)
    state = frames.apply_changes(
        inputs.table(spark, tables_dir, "settings_store"), inputs.table(spark, tables_dir, "setting_changes")
    )
    secret = F.coalesce(F.col("secret"), F.lit(False))
    stored = state.select(
        "key",
        "secret",
        secret.alias("encrypted"),
        crypto.sealed(F.col("value"), secret, k).alias("value"),
        "last_seq",
    )
    target = store_dir or work_dir(spark, "settings_store_encrypted")
    stored.write.mode("overwrite").parquet(target)
    back = spark.read.parquet(target)
    return back.select(
        "key",
        "secret",
        F.col("encrypted").alias("stored_encrypted"),
        crypto.unsealed(F.col("value"), F.col("encrypted"), k).alias("value"),
    )


def build_setting_history(spark: SparkSession, tables_dir: str, key: bytes | None = None,
                          history_dir: str | None = None) -> DataFrame:
    """Write every period in which a setting held one value, and read it back in plain text.

    The stored table holds the values of secret periods as ciphertext under the caller's
    key. A table already at ``history_dir`` is kept under another name.
    """
    k = crypto.key_column(spark, key or crypto.new_key())
    history = change_history(
        inputs.table(spark, tables_dir, "settings_store"), inputs.table(spark, tables_dir, "setting_changes")
    )
    secret = F.coalesce("secret", F.lit(False))
    target = history_dir or work_dir(spark, "setting_history")
    write_replace(history.withColumn("value", crypto.sealed(F.col("value"), secret, k)), target)
    back = spark.read.schema(history.schema).parquet(target)
    return back.withColumn("value", crypto.unsealed(F.col("value"), secret, k))
