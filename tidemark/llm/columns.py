"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left as it is.

    ``lower`` does exactly that on pure ASCII text and is much faster than
    ``translate``, so only text with other characters takes the slow way.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """Stable bucket of a document, from the crc32 of its id written as text."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % F.lit(buckets)


def without(docs: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and text hash are among the ``doc_id, text_hash`` of ``gone``.

    Columns stay as they are, whatever their names.  Null ids match each other.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"))
    return rows.join(gone, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")),
                     "left_anti").select("row.*")
