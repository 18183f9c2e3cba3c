"""Exact duplicates: find texts that are equal but for A-Z case, keep one row of each.

Equal texts are combined in three steps: within each task, then per salt, then
over the salts.  Each step groups by the text itself next to its digest, so texts
are equal only when their whole content is.  No task ever sees the rows of a large
group, only one combined row for each task or salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower

SALTS = 16


def _fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    content = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    return (docs.select(F.col(id_col).alias("doc_id"), content.alias("content"))
            .withColumn("text_sha256", F.sha2(F.encode("content", "UTF-8"), 256)))


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256, check, keep_id, group_size``.

    ``check`` is a second hash, which tells apart texts of one digest when rows are
    looked up by fingerprint.  ``keep_id`` is the largest id of the group.
    """
    per_salt = (_fingerprints(docs, id_col, text_col)
                .withColumn("salt", F.spark_partition_id() % salts)
                .groupBy("text_sha256", "content", "salt")
                .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (per_salt.groupBy("text_sha256", "content")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .select("text_sha256", F.xxhash64("content").alias("check"), "keep_id", "group_size"))


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row; other columns are ignored.  A null text counts as empty, and empty texts
    equal each other.  A null id is smaller than any other and stays only in a group
    without ids.  Rows repeated with the same id and text are all marked as kept,
    because nothing tells them apart; ``drop_copies`` returns one of them.
    """
    rows = _fingerprints(docs, id_col, text_col).select(
        "doc_id", "text_sha256", F.xxhash64("content").alias("check"))
    return (rows.join(text_groups(docs, id_col, text_col, salts), ["text_sha256", "check"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged.

    The row with the largest id stays.  Of rows repeated with that id, one stays.
    """
    keys = ["id", "text_sha256", "check"]
    stays = text_groups(docs, id_col, text_col, salts).select(
        F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("id"), *keys[1:])
    content = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    # The row is packed, so that its columns may have any names.
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
        F.sha2(F.encode(content, "UTF-8"), 256).alias("text_sha256"), F.xxhash64(content).alias("check"))
    return rows.join(stays, keys, "left_semi").dropDuplicates(keys).select("row.*")
