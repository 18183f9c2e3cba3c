"""The text operators applied to whole tables of a folder, with their standard parameters.

Each function takes the session and a folder that holds one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontaminate, exact_dedup, filter_audit, html_text, language_id,
                          near_dedup, ngram_model, personal_data, piece_codec, token_store, toxicity)
from tidemark.llm.columns import id_bucket
from tidemark.session import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    return exact_dedup.label_copies(_table(spark, folder, "documents"))


# States what exact_copies returns.
EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(content) AS text_sha256
FROM t WINDOW w AS (PARTITION BY content)
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred",
                    F.col("lang_score").alias("score"), "lang_known"))


def stored_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None,
                  end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents as compressed blocks and describe what they hold."""
    model = Path(tokenizer_folder or _tokenizer_folder()) / "word_bpe_49k.json"
    path = f"{shared_dir(spark)}/tidemark/tokens/{uuid.uuid4().hex}"
    token_store.write_tokens(_table(spark, folder, "documents"), path,
                             model.read_text(encoding="utf-8"), end_id)
    read = token_store.read_tokens(spark, path).select(
        "doc_id", "block", "offset", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return (read.join(token_store.block_starts(spark, path), "block")
            .select("doc_id", (F.col("block_start") + F.col("offset")).alias("start"),
                    "n_tokens", "ids_crc32", "block"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 5) == 0, F.lit(False))
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return (toxicity.score(docs, model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"),
                    (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"), "toxic_spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = html_text.extract(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def piece_model(tokenizer_folder: str | None = None) -> bytes:
    """The SentencePiece model that documents are encoded with."""
    return (Path(tokenizer_folder or _tokenizer_folder()) / "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, folder: str,
                    tokenizer_folder: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives back its text."""
    model = piece_model(tokenizer_folder)
    docs = piece_codec.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return piece_codec.decode(docs, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that every document repeats, and the words it shares with them."""
    found = decontaminate.label_contaminated(_table(spark, folder, "documents"),
                                             _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("item_ids", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").alias("n_near_items"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, places and scores."""
    docs = personal_data.find(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return docs.select(
        "doc_id", *(personal_data.count_kind(F.col("found"), kind).alias(f"n_{kind}")
                    for kind in personal_data.BASE_KINDS),
        F.sha2(F.encode(personal_data.listed(base), "UTF-8"), 256).alias("base_sha256"),
        personal_data.listed(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 85 percent of their shingles."""
    return near_dedup.label_groups(_table(spark, folder, "documents"), threshold=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 10) == 0, F.lit(False))
    return ngram_model.score_all(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every source, in each order they can take."""
    flags = filter_audit.flag_documents(_table(spark, folder, "documents"))
    return filter_audit.audit_orders(
        filter_audit.count_failures(flags, _table(spark, folder, "labels")))


# States what filter_interactions returns.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
failing AS (
  SELECT doc_id, part,
         CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g')))
                      > 5 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
  FROM texts),
counts AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good,
         count(*) FILTER (toxic = 1) AS toxic
  FROM failing LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS c),
orders AS (
  SELECT a.c || b.c || d.c || e.c || f.c AS filter_order
  FROM letters a, letters b, letters d, letters e, letters f
  WHERE len(list_distinct([a.c, b.c, d.c, e.c, f.c])) = 5),
steps AS (
  SELECT filter_order, step, filter_order[step] AS own, filter_order[1:step - 1] AS earlier
  FROM orders, range(1, 6) AS s(step)),
marked AS (
  SELECT *, contains(failed, own) AS fails,
         translate(failed, earlier, '') <> failed AS gone
  FROM steps, counts),
totals AS (
  SELECT part, filter_order, step, own,
         sum(n) FILTER (NOT gone AND NOT fails) AS kept, sum(n) FILTER (NOT gone AND fails) AS removed,
         sum(n) FILTER (gone AND fails) AS redundant, sum(n) FILTER (failed = own) AS unique_fails,
         sum(good) FILTER (NOT gone AND fails) AS good_lost,
         sum(toxic) FILTER (NOT gone AND fails) AS toxic_lost
  FROM marked GROUP BY ALL)
SELECT part, filter_order, step::INTEGER AS step,
       coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::BIGINT AS shapley
FROM totals
"""
