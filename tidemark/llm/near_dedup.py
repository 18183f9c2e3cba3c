"""Near-duplicate documents: groups linked by the similarity of their word shingles.

Each document gets a SetSketch of its shingles: the minimum of many hash functions, kept as
a power of a base near one.  Documents that agree in a band of registers form candidate
families.  Inside a family the registers estimate the similarity of a pair by likelihood,
and pairs that may be similar enough are confirmed on their whole shingle sets.  Documents
with the same shingle set are one class and are compared once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import hashed_words, mix, text_slices
from tidemark.llm.columns import without
from tidemark.session import materialize

SHINGLE_WORDS = 5
REGISTERS = 128
BANDS = 32  # all registers: one pair in 20 million at 80 percent agrees in none
BAND_REGISTERS = 4
BASE = 1.001
TILE = 1_500
CONTRACTIONS = 3
# Over five standard errors of an estimate from all registers at 80 percent, so that the exact
# comparison decides about every pair near the threshold.
MARGIN = 0.2

_WORD_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_HASH_FACTORS = np.random.default_rng(11).integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(
    2) + np.uint64(1)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    A text with fewer words than a shingle has its whole row of words as one, a text without
    words has none.
    """
    words, out = hashed_words(texts), []
    size = len(words.hashes) - SHINGLE_WORDS + 1
    joined = np.zeros(max(size, 0), np.uint64)
    for i, factor in enumerate(_WORD_FACTORS if size > 0 else ()):
        joined += words.hashes[i:i + size] * factor
    joined = mix(joined)
    for first, end in zip(words.offsets, words.offsets[1:]):
        if end - first >= SHINGLE_WORDS:
            own = np.sort(joined[first:end - SHINGLE_WORDS + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > first:
            short = words.hashes[first:end] * _WORD_FACTORS[:end - first]
            out.append(mix(short.sum(keepdims=True) + np.uint64(end - first)))
        else:
            out.append(words.hashes[:0])
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch of each set, which must not be empty; the larger register wins in a merge."""
    joined = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat(joined * factor, first) for factor in _HASH_FACTORS], 1)
    return np.floor(1 - np.log((least + 1.0) / 2.0**64) / np.log(BASE)).clip(0, 65535).astype(
        np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, from their registers and sizes.

    A register is larger in the first set, larger in the second or equal, with probabilities
    that follow from the similarity and the sizes.  Bisection finds where the derivative of
    the likelihood changes its sign.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(12):
        x = (low + high) / 2
        rising = (equal / np.maximum(x, 1e-9) - more * v / np.maximum(u - v * x, 1e-9)
                  - less * u / np.maximum(v - u * x, 1e-9)) > 0
        low, high = np.where(rising, x, low), np.where(rising, high, x)
    return (low + high) / 2


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, n_shingles, class, registers, bands`` for each document.

    ``class`` holds 128 bits of hashes of the whole set and is null for an empty set.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(2).to_pylist()):
                sets = shingle_sets(texts)
                full = [i for i, s in enumerate(sets) if len(s)]
                same, rows, bands = ([None] * len(sets) for _ in range(3))
                found = registers([sets[i] for i in full]) if full else ()
                for i, own in zip(full, found):
                    s = sets[i]
                    same[i] = np.array([s.sum(), mix(s ^ np.uint64(7)).sum()]).tobytes()
                    rows[i] = own.tobytes()
                    keys = own[:BANDS * BAND_REGISTERS].astype(np.uint64).reshape(BANDS, -1)
                    keys = mix((keys << (np.arange(BAND_REGISTERS, dtype=np.uint64) * np.uint64(
                        16))).sum(axis=1) ^ mix(np.arange(BANDS, dtype=np.uint64)))
                    bands[i] = keys.view(np.int64)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(same, pa.binary()), pa.array(rows, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "text_hash", "n_shingles", "class", "registers", "bands"])

    return _keyed(docs, id_col, text_col).mapInArrow(
        add, "doc_id long, text_hash long, n_shingles long, class binary, registers binary, "
             "bands array<long>")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _contracted(links: DataFrame) -> DataFrame:
    """Fewer links between the same components, where each link has ``a < b``.

    A node keeps the link to its smallest neighbour, and its other neighbours are linked to
    that one instead.
    """
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").where("a <> least").select(
        F.col("least").alias("a"), F.col("a").alias("b"))
    return materialize(moved.union(least.select(F.col("least").alias("a"), "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is its smallest node.  Links are first drawn towards small nodes.  Then each
    round takes the smallest label among a node's neighbours and that label's own label, so
    long chains need few rounds.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for _ in range(CONTRACTIONS):
        links = _contracted(links)
    both = materialize(links.union(links.select("b", "a")))
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("after"))
        new = materialize(lower.join(jump, "new").select(
            "node", "old", F.least("new", "after").alias("component")))
        labels = new.select("node", "component")
        if new.where("old <> component").isEmpty():
            return labels


def _links(threshold: int):
    """Confirmed links inside one tile: enough to connect what belongs together."""
    def link(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        order = np.argsort(ids)
        ids, side = ids[order], table["side"].to_numpy()[order]
        texts = table["text"].to_pylist()
        sets = shingle_sets([texts[i] for i in order])
        size = np.array([len(s) for s in sets], float)
        rows = np.stack([np.frombuffer(r, np.uint16) for r in table["registers"].to_pylist()])[order]
        least, label, found = threshold / 100 - MARGIN, np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            # Pairs that are already connected, or belong to another tile, need no look.
            others = np.flatnonzero((label[i + 1:] != label[i]) & (
                (side[i + 1:] != side[i]) | (side[i] == 2))) + i + 1
            others = others[np.minimum(size[others], size[i]) * 100 >= threshold * np.maximum(
                size[others], size[i])]
            if len(others) > 4:
                others = others[(rows[others] == rows[i]).mean(axis=1) >= least - MARGIN]
                others = others[estimate(np.broadcast_to(rows[i], rows[others].shape), rows[others],
                                         size[i], size[others]) >= least]
            for j in others:
                if label[j] == label[i]:
                    continue
                place = np.minimum(np.searchsorted(sets[i], sets[j]), len(sets[i]) - 1)
                common = int((sets[i][place] == sets[j]).sum())
                if 100 * common >= threshold * (len(sets[i]) + len(sets[j]) - common):
                    found.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return link


def label_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 threshold: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their shingle sets share ``threshold`` percent or more of
    their union.  ``component_id`` is the smallest id that links lead to.  Documents without
    words are linked with nothing, and neither are rows without an id, which are kept.  Rows
    repeated with one id and text all get the same values.

    A family with more than ``TILE`` classes is compared in tiles that run as tasks of their
    own; the work on it grows with the square of its distinct sets.
    """
    rows = materialize(sketch(docs, id_col, text_col))
    known = rows.where("class IS NOT NULL AND doc_id IS NOT NULL")
    classes = materialize(known.groupBy("class").agg(
        F.min_by(F.struct("text_hash", "registers", "bands"), "doc_id").alias("one"),
        F.min("doc_id").alias("node")).select("class", "node", "one.*"))
    bands = classes.select(F.explode("bands").alias("band"), "node")
    centers = (bands.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    pairs = bands.join(centers, "band").where("a <> node").select("a", F.col("node").alias("b"))
    families = components(pairs)
    tiles = families.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("node"), "tiles")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    placed = (families.join(tiles, "component").join(classes.drop("class", "bands"), "node")
              .withColumn("own", own).withColumn("other", other)
              .select("component", "node", "text_hash", "registers",
                      F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                      # 2: compared with all others of the tile; else only with the other side
                      F.when(F.col("own") == F.col("other"), 2)
                      .otherwise((F.col("own") > F.col("other")).cast("int")).alias("side")))
    texts = _keyed(docs, id_col, text_col).withColumnRenamed("doc_id", "node")
    links = materialize(texts.join(placed, ["node", "text_hash"])
                        .dropDuplicates(["component", "first", "second", "node"])
                        .groupBy("component", "first", "second")
                        .applyInArrow(_links(threshold), "a long, b long"))
    found = classes.select("class", "node").join(components(links), "node", "left").select(
        "class", F.coalesce("component", "node").alias("component"))
    return (rows.select("doc_id", "text_hash", "n_shingles", "class").join(found, "class", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: int = 80) -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest id.

    Columns stay as they are.
    """
    gone = label_groups(docs, id_col, text_col, threshold).where("NOT kept AND doc_id IS NOT NULL")
    return without(docs, gone.select("doc_id", "text_hash").distinct(), id_col, text_col)
