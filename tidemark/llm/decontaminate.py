"""Benchmark passages inside documents, found through positional postings of rare terms.

Every benchmark item is cut into windows of consecutive words.  A window can only occur
where its rarest term does, so the index has the postings of these terms alone, each with
its position.  The posting gives the place where the window would begin; there the next
rarest term is looked for, and then the whole phrase.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower, without
from tidemark.session import materialize

WINDOW_WORDS = 10
NEAR_WORDS = 3
NEAR_SHARE = 0.8
BLOCK_WINDOWS = 100_000
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 length: int = WINDOW_WORDS) -> DataFrame:
    """``phrase, item_ids``: each distinct window of ``length`` words and the items with it.

    A shorter item is one window, an item without words has none.  Null ids are left out.
    """
    own = items.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (own.where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(
                starts, lambda i: F.slice("words", i, length))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids")))


def _anchored(windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each window with its two rarest terms and their offsets, by their counts in ``tokens``.

    The terms are as many as the windows have words, so they are sent to every task only
    while the windows fit one block.
    """
    terms = windows.select("phrase", F.posexplode("phrase").alias("at", "term"))
    wanted = terms.select("term").distinct()
    if windows.count() <= BLOCK_WINDOWS:
        wanted = F.broadcast(wanted)
    counts = (tokens.select(F.explode("words").alias("term")).join(wanted, "term", "left_semi")
              .groupBy("term").count())
    order = F.array_sort(F.collect_list(F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "at", "term")))
    return (terms.join(counts, "term", "left").groupBy("phrase").agg(order.alias("by_count"))
            .join(windows, "phrase")
            .select("phrase", "item_ids", F.col("by_count")[0]["term"].alias("term"),
                    F.col("by_count")[0]["at"].alias("offset"),
                    F.get("by_count", F.lit(1))["term"].alias("second"),
                    F.get("by_count", F.lit(1))["at"].alias("second_offset")))


def _occurrences(tokens: DataFrame, anchored: DataFrame) -> DataFrame:
    """Places where a window, or most of its words close together, stands in a document."""
    postings = tokens.select("doc_id", "text_hash", "words",
                             F.posexplode("words").alias("position", "term"))
    start = F.col("position") - F.col("offset")
    length = F.size("phrase")

    def around(first: Column, margin: int, size: Column) -> Column:
        begin = F.greatest(first - margin, F.lit(0))
        return F.slice("words", begin + 1, F.greatest(first + size + margin - begin, F.lit(0)))

    second = F.col("second").isNull() | F.array_contains(
        around(start + F.col("second_offset"), NEAR_WORDS, F.lit(1)), F.col("second"))
    exact = (start >= 0) & (around(start, 0, length) == F.col("phrase"))
    common = F.size(F.array_intersect("phrase", around(start, NEAR_WORDS, length)))
    near = common >= F.ceil(F.size(F.array_distinct("phrase")) * NEAR_SHARE)
    return (postings.join(F.broadcast(anchored), "term").where(second)
            .select("doc_id", "text_hash", start.alias("start"), (start + length).alias("end"),
                    "item_ids", exact.alias("exact"), near.alias("near"))
            .where("exact OR near"))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text_hash, start, end, item_ids, exact, near`` for each window found.

    Positions count words, end exclusive.  ``exact`` marks the whole phrase, ``near`` most
    of its words within a few places.  Windows are matched in blocks of bounded size, each
    of which is sent to every task, so neither documents nor windows limit each other.
    """
    tokens = docs.select(F.col(id_col).alias("doc_id"),
                         F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
                         words(F.col(text_col)).alias("words"))
    anchored = materialize(_anchored(materialize(item_windows(items, text_col=text_col,
                                                              length=length)), tokens))
    blocks = -(-anchored.count() // BLOCK_WINDOWS) or 1
    part = F.pmod(F.xxhash64("phrase"), F.lit(blocks))
    return materialize(reduce(DataFrame.union, (
        _occurrences(tokens, anchored.where(part == i)) for i in range(blocks))))


def label_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with the items: one row per input row.

    Returns ``doc_id, text_hash, n_words, n_hit, item_ids, near_ids``.  ``n_hit`` counts the
    words inside exact windows, ``item_ids`` has the sorted items of these, ``near_ids`` those
    found only nearly.  A null text has no words.  Rows repeated with the same id and text get
    the same values.
    """
    found = find_passages(docs, items, id_col, text_col, length)
    key = ["doc_id", "text_hash"]
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    places = found.where("exact").select(*key, "start", "end").distinct()
    hit = (places.withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
           .groupBy(*key).agg(F.sum(F.greatest(
               F.col("end") - F.greatest("start", "done"), F.lit(0))).alias("n_hit")))
    ids = (found.select(*key, "exact", F.explode("item_ids").alias("item_id"))
           .groupBy(*key).agg(
               F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("exact_ids"),
               F.array_sort(F.collect_set("item_id")).alias("all_ids")))
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
                       F.size(words(F.col(text_col))).cast("long").alias("n_words"))

    def match(other: str) -> Column:
        return (F.col("d.doc_id").eqNullSafe(F.col(f"{other}.doc_id"))
                & (F.col("d.text_hash") == F.col(f"{other}.text_hash")))

    none = F.array().cast("array<string>")
    exact_ids = F.coalesce("exact_ids", none)
    return (rows.alias("d").join(hit.alias("h"), match("h"), "left")
            .join(ids.alias("i"), match("i"), "left")
            .select("d.doc_id", "d.text_hash", "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    exact_ids.alias("item_ids"),
                    F.array_except(F.coalesce("all_ids", none), exact_ids).alias("near_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that hold a window of an item word for word; columns stay."""
    found = find_passages(docs, items, id_col, text_col, length).where("exact")
    return without(docs, found.select("doc_id", "text_hash").distinct(), id_col, text_col)
