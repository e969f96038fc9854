"""Shared conventions and helpers for document tables.

A document is identified by a composite ``key`` of its ``doc_id`` and a hash of its text. Rows with
a null or reused id therefore remain distinct unless both id and text match. Operators read only
the columns they need and pass the rest through in a single struct, so input column names cannot
collide with internal ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
KEY_FIELD = f"key {KEY_TYPE}"


def document_key() -> Column:
    """Build the ``key`` column. Spark treats null struct fields as equal in comparisons."""
    # Match the exact type of stored keys so joins need no cast and can reuse the partitioning.
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each row."""
    return docs.select(document_key(), text_or_empty())


def select_keyed_rows(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Select ``key`` (the document key by default) and a ``row`` struct of all input columns."""
    return docs.select(document_key() if key is None else key, struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Like ``select_keyed_rows``, but deterministically keep one row per key."""
    keyed_df = select_keyed_rows(docs, key)
    min_hash_row = min_by("row", xxhash64(col("row").cast("string")))
    return keyed_df.groupBy(keyed_df.columns[0]).agg(min_hash_row.alias("row"))


def is_held_out(folds: int, fold: int = 1) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for null ids."""
    id_bytes = col("doc_id").cast("string").cast("binary")
    return (crc32(id_bytes) % folds).eqNullSafe(fold)
