"""Language identification of documents that may mix several languages.

Each language has a letter-trigram model counted over all labelled documents.  A
document is a mixture: every word comes from one of the languages.  Expectation
maximisation finds the share of each language, and the set of languages is the one
with the best penalised likelihood, found by dropping the weakest language in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices

BUCKETS = 1 << 17
ITERATIONS = 8
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_p[language, bucket]`` of letter trigrams; ``seen`` marks known buckets."""

    languages: list[str]
    log_p: np.ndarray
    seen: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all words, the first trigram of each word, the first word of each text.

    Runs of other characters between letters count as one boundary, and each letter is
    the middle of one trigram, so the trigrams of a word start where its letters start.
    """
    low = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *low, ""]).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([1] + [len(t) + 1 for t in low])
    codes = np.where(_letters()[codes], codes, 0)
    middle = np.flatnonzero(codes)
    c = codes.astype(np.uint32)
    gram = c[middle - 1] * np.uint32(0x9E3779B1) ^ c[middle] * np.uint32(0x85EBCA6B) ^ (
        c[middle + 1] * np.uint32(0xC2B2AE35))
    gram = ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(
        32 - BUCKETS.bit_length() + 1)
    words = np.flatnonzero(codes[middle - 1] == 0)
    return gram, words, np.searchsorted(middle[words], ends)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          smoothing: float = 0.5) -> LanguageModel:
    """Count the trigrams of every labelled text; rows without a language are left out.

    The driver receives one count for each language and used bucket, so its share is
    bounded by the number of languages times ``BUCKETS``, however many texts there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for start, texts in text_slices(batch.column(0).to_pylist()):
                own = langs[start:start + len(texts)]
                for lang in set(own):
                    gram, _, _ = _trigrams([t for t, x in zip(texts, own) if x == lang])
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += np.bincount(gram, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()),
                                   "bucket": pa.array(used, pa.int64()),
                                   "n": pa.array(total[used], pa.int64())})

    counts = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .where("text IS NOT NULL AND lang IS NOT NULL")
              .mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    table = np.zeros((len(languages), BUCKETS))
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    table[column, counts["bucket"].to_numpy(np.int64)] = counts["n"]
    seen = table.any(axis=0)
    table += smoothing
    log_p = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, log_p.astype(np.float32), seen)


def mixture(likelihood: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``share[language, document]``, zero for languages outside the document's chosen set.

    ``likelihood[language, word]`` is relative to the word's best language.  ``first`` and
    ``count`` give each document's words; every document has at least one.
    """
    docs, n = len(first), len(likelihood)
    owner, every = np.repeat(np.arange(docs), count), np.arange(docs)
    size = count.astype(np.float32)
    share = np.full((n, docs), 1 / n, np.float32)
    best = np.zeros_like(share)
    best_score = np.full(docs, -np.inf)
    while True:
        for _ in range(ITERATIONS):
            part = likelihood * share[:, owner]
            total = np.maximum(part.sum(axis=0), np.float32(1e-30))
            part /= total
            share = np.add.reduceat(part, first, axis=1) / size
        active = (share > 0).sum(axis=0)
        score = np.add.reduceat(np.log(total), first) - np.log(count + 1) * active
        better = score > best_score
        best[:, better], best_score[better] = share[:, better], score[better]
        if active.max() <= 1:
            return best / best.sum(axis=0)
        # Negligible languages go together, then the weakest one, until one is left.
        # The first of equally strong ones always stays, so that each round drops another one.
        drop, top = share < 0.01, share.argmax(axis=0)
        others = np.where(share > 0, share, np.inf)
        others[top, every] = np.inf
        drop[others.argmin(axis=0), every] = True
        drop[top, every] = False
        share = np.where(drop, np.float32(0), share)
        share /= share.sum(axis=0)


def _identify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    names, score, known = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    gram, words, first = _trigrams(texts)
    if not len(words) or not model.languages:
        return names, score, known
    log_p = np.stack([np.add.reduceat(p[gram], words) for p in model.log_p])
    log_p -= log_p.max(axis=0)
    count = np.diff(first)
    has = np.flatnonzero(count)
    share = mixture(np.exp(log_p), first[:-1][has], count[has])
    top = share.argmax(axis=0)
    score[has] = share[top, np.arange(len(has))]
    grams = np.append(words, len(gram))[first]
    known[has] = (np.add.reduceat(model.seen[gram], grams[:-1][has], dtype=np.int64)
                  / np.diff(grams)[has])
    for i, t in zip(has, top):
        names[i] = model.languages[t]
    return names, score, known


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             prefix: str = "lang_") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_known``, or with another prefix.

    ``lang_score`` is the share of the predicted language's words, from 0 to 1.
    ``lang_known`` is the share of letter trigrams that occur in any training text; it is
    low for text in a language or script that the model has not learned.  Null texts and
    texts without a letter get ``und`` with 0 in both.  Existing columns of these names are
    replaced.  Every text is read whole.
    """
    names = [prefix + "pred", prefix + "score", prefix + "known"]
    rows = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = rows.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(place).to_pylist()):
                lang, score, known = _identify(shared.value, texts)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(known)],
                    names=[*part.schema.names, *names])

    schema = rows.limit(0).withColumns(
        {names[0]: F.lit(""), names[1]: F.lit(0.0), names[2]: F.lit(0.0)}).schema
    return rows.mapInArrow(add, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    least_known: float = 0.5) -> DataFrame:
    """``docs`` without texts in no learned language, all columns unchanged.

    These are null texts, texts without a letter, and texts of whose letter trigrams less
    than ``least_known`` occur in any training text.
    """
    own = identify(docs, model, text_col, prefix="_lang_")
    return (own.where((F.col("_lang_pred") != UNKNOWN) & (F.col("_lang_known") >= least_known))
            .select(*docs.columns))
