"""Column expressions for substrings, case conversion and hashing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def before(text: Column, *delimiters: str) -> Column:
    """Return ``text`` up to the first delimiter, or unchanged if it contains none."""
    for delimiter in delimiters:
        text = F.substring_index(text, delimiter, 1)
    return text


def remove_prefix(text: Column, prefix: str | Column) -> Column:
    """Remove one leading ``prefix`` from ``text``, if present."""
    prefix = F.lit(prefix)
    return F.when(
        text.startswith(prefix), F.substr(text, F.length(prefix) + 1)
    ).otherwise(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, used in place of long lines to reduce shuffle size."""
    return F.unhex(F.sha2(text, 256))


def set_fingerprint(*columns: Column) -> Column:
    """Aggregate a set of distinct rows into its row count and a 128-bit hash, without collecting the rows."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), *columns)).alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(F.count("*").alias("size"), *hashes)
