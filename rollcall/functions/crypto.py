"""Column encryption: randomised, authenticated AES-GCM with a caller's key.

Keys are 16, 24 or 32 bytes and are handed to Spark as a one-row DataFrame read
through a scalar subquery, so the key bytes never appear in plan text (explain,
event logs); a literal key would. Ciphertexts are ``BinaryType`` (a random 12-byte
IV, the ciphertext and the tag); encrypting one value twice gives two ciphertexts.
Integers are encrypted as their decimal text, so everything decrypts to a string.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

MODE = "GCM"
_TEXT_TYPES = (StringType,)
_INT_TYPES = (ByteType, ShortType, IntegerType, LongType)


def new_key(bits: int = 256) -> bytes:
    """A random key of ``bits`` bits."""
    return os.urandom(bits // 8)


def key_column(spark: SparkSession, key: bytes) -> Column:
    """The key as a scalar-subquery Column; its bytes stay out of query plans."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return spark.createDataFrame([(bytearray(key),)], "k binary").scalar()


def encrypt(c: Column, key: Column) -> Column:
    """Ciphertext of a text column; NULL stays NULL."""
    return F.aes_encrypt(c, key, F.lit(MODE))


def decrypt(c: Column, key: Column) -> Column:
    """Plain text of a ciphertext column; NULL for NULL or for a wrong key."""
    return F.try_aes_decrypt(c, key, F.lit(MODE)).cast("string")


def encrypt_columns(df: DataFrame, cols, key: Column) -> DataFrame:
    """Replace each of ``cols`` by its ciphertext. Strings and integers only."""
    out = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in cols:
        t = types[c]
        if isinstance(t, _TEXT_TYPES):
            out[c] = encrypt(F.col(c), key)
        elif isinstance(t, _INT_TYPES):
            out[c] = encrypt(F.col(c).cast("string"), key)
        else:
            raise TypeError(f"column {c} of type {t.simpleString()} cannot be encrypted")
    return df.withColumns(out)


def decrypt_columns(df: DataFrame, cols, key: Column) -> DataFrame:
    """Replace each ciphertext column of ``cols`` by its plain text."""
    return df.withColumns({c: decrypt(F.col(c), key) for c in cols})


def encrypted_equals(a: Column, key_a: Column, b: Column, key_b: Column) -> Column:
    """Whether two ciphertexts under their own keys hold the same plain text."""
    return decrypt(a, key_a) == decrypt(b, key_b)


def sealed(value: Column, secret: Column, key: Column) -> Column:
    """``value`` as it is stored: base64 ciphertext where ``secret`` is true, else plain text."""
    return F.when(secret, F.base64(encrypt(value, key))).otherwise(value)


def unsealed(value: Column, secret: Column, key: Column) -> Column:
    """The plain text of a value stored by ``sealed``."""
    return F.when(secret, decrypt(F.unbase64(value), key)).otherwise(value)
