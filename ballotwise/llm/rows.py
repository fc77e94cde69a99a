"""Name rows of a document table, and keep those that an operator chose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text column, as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def row_key() -> tuple[Column, Column]:
    """``path``, a hash of doc_id that is never null, and ``digest`` of the text.

    Only rows that repeat a document share a key, however often a doc_id or
    a text occurs.
    """
    return F.xxhash64(F.col("doc_id").cast("long")).alias("path"), text_digest().alias("digest")


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` with a key (path, digest) in ``keys``, one for each key, in their own columns."""
    keyed = docs.select(*row_key(), F.struct("*").alias("document")).dropDuplicates(["path", "digest"])
    return keyed.join(keys.select("path", "digest"), ["path", "digest"], "left_semi").select("document.*")
