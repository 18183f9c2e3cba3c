"""Token ids of all documents in id order, stored as grammar-compressed binary blocks.

A block holds the ids of consecutive documents.  Frequent pairs of neighbouring ids are
replaced by new symbols, again and again, so repeated text shrinks to a few symbols.
Each block keeps its rules and the number of ids every symbol stands for, so any range
of ids can be decoded without the rest of the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import hashed_words, text_slices

BLOCK_TOKENS = 1 << 20
ROUNDS = 6
MIN_PAIR_COUNT = 6
MAX_WORDS = 1_000_000

BLOCK_SCHEMA = ("block long, tokens long, doc_ids array<long>, doc_ends array<long>, "
                "base long, width int, rules binary, lengths binary, symbols binary")


@dataclass(frozen=True)
class Grammar:
    """``symbols`` below ``base`` are ids; symbol ``base + i`` stands for the pair ``rules[i]``.

    ``lengths[i]`` is the number of ids that symbol ``base + i`` stands for.
    """

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        ends = np.cumsum(self._lengths(self.symbols))
        stop = int(ends[-1]) if stop is None and len(ends) else (stop or 0)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = int(np.searchsorted(ends, start, side="right"))
        last = int(np.searchsorted(ends, stop, side="left"))
        skipped = int(ends[first - 1]) if first else 0
        out = self.symbols[first:last + 1].astype(np.uint32)
        while (pair := out >= self.base).any():
            places = np.cumsum(1 + pair) - 1
            rule = out[pair] - self.base
            out = np.repeat(out, 1 + pair)
            out[places[pair] - 1] = self.rules[rule, 0]
            out[places[pair]] = self.rules[rule, 1]
        return out[start - skipped:stop - skipped]

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), np.int64)
        pair = symbols >= self.base
        out[pair] = self.lengths[symbols[pair].astype(np.int64) - self.base]
        return out


def _slot(pairs: np.ndarray) -> np.ndarray:
    """Place of a pair in a table of 2**18 slots."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)


def compress(ids: np.ndarray, base: int, rounds: int = ROUNDS,
             min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Replace the frequent pairs of ``ids``, which are all below ``base``, by rules.

    A round replaces all pairs that occur ``min_count`` times or more, the most frequent
    first while two-byte symbols last.  Of overlapping pairs the left one is replaced.
    Pairs that share a slot of the lookup table wait for the next round.
    """
    symbols = ids.astype(np.uint32)
    rules = np.zeros((0, 2), np.uint32)
    lengths = np.zeros(0, np.int64)
    room = (1 << 16) - base if base < 1 << 16 else 1 << 30
    for _ in range(rounds):
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        ordered = np.sort(keys)
        edges = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1], append=~ordered[-1:]))
        count = np.diff(edges)
        frequent = np.flatnonzero(count >= min_count)
        free = room - len(rules)
        if len(frequent) > free:
            frequent = np.sort(frequent[np.argsort(-count[frequent], kind="stable")[:free]])
        if not len(frequent):
            break
        pairs = ordered[edges[frequent]]
        table = np.zeros(1 << 18, np.int32)
        table[_slot(pairs)] = np.arange(len(pairs))
        pairs = pairs[table[_slot(pairs)] == np.arange(len(pairs))]  # one pair for each slot
        table[_slot(pairs)] = np.arange(len(pairs))
        rule = table[_slot(keys)]
        found = pairs[rule] == keys
        places = np.arange(len(keys))
        run_start = np.maximum.accumulate(np.where(found, -1, places))
        left = np.flatnonzero(found & ((places - run_start) % 2 == 1))
        symbols[left] = base + len(rules) + rule[left]
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        symbols = symbols[keep]
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.int64)
        known = np.concatenate([np.ones(base, np.int64), lengths])
        rules = np.concatenate([rules, new.astype(np.uint32)])
        lengths = np.concatenate([lengths, known[new].sum(axis=1)])
    return Grammar(base, rules, lengths.astype(np.uint32), symbols)


class WordEncoder:
    """Encodes texts word by word, each distinct word once per worker.

    The tokenizer never joins characters across white space and drops case, so a text's ids
    are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.ends_part = np.zeros(self.size, bool)
        self.ends_part[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[int, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, np.uint32)

    def learn(self, words: dict[int, str]) -> None:
        """Encode new words, given by their hashes.

        Plain words go in one call, as one text: letters are one part, a stop or comma after
        them is another, and every part has one last id.  If the ids don't add up to that,
        as with letters whose lower case has marks, the words are encoded one by one.
        """
        plain, parts = [], []
        for key, word in words.items():
            letters = word.rstrip(".,!?:;")
            if letters.isalpha():
                plain.append(key)
                parts.append(1 + (len(letters) < len(word)))
        ids = self._ids(" ".join([words[key] for key in plain]))
        ends = np.flatnonzero(self.ends_part[ids]) + 1
        if len(ends) == sum(parts) and (not len(ids) or ends[-1] == len(ids)):
            stops = (ends[np.cumsum(parts, dtype=np.int64) - 1] * 4).tolist()
            data = ids.tobytes()
            self.known.update((k, data[a:b]) for k, a, b in zip(plain, [0, *stops], stops))
        for key in words.keys() - self.known.keys():
            self.known[key] = self._ids(words[key]).tobytes()

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text, ``end_id`` last."""
        words = hashed_words(texts)
        distinct, example, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) >= MAX_WORDS:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        spans = zip(new, words.starts[example[new]].tolist(), words.ends[example[new]].tolist())
        self.learn({keys[i]: words.data[a:b].decode() for i, a, b in spans})
        own = [self.known[key] for key in keys]
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        pool = np.frombuffer(b"".join(own), np.uint32)
        first = (np.cumsum(size) - size)[place]
        size = size[place]
        after = np.concatenate([[0], np.cumsum(size)])
        ids = pool[np.repeat(first - after[:-1], size) + np.arange(after[-1])]
        limits = after[words.offsets]
        ids = np.insert(ids, limits[1:], end_id)
        return np.split(ids, limits[1:-1] + np.arange(1, len(texts)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _blocks(docs: Iterable[tuple[int | None, np.ndarray]], base: int,
            target: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32

    def block(ids: list, parts: list) -> pa.RecordBatch:
        nonlocal number
        tokens = np.concatenate(parts)
        g = compress(tokens, base)
        width = 2 if base + len(g.rules) <= 1 << 16 else 4
        row = {"block": number, "tokens": len(tokens), "doc_ids": ids,
               "doc_ends": np.cumsum([len(p) for p in parts]).tolist(), "base": base,
               "width": width, "rules": g.rules.tobytes(), "lengths": g.lengths.tobytes(),
               "symbols": g.symbols.astype(f"<u{width}").tobytes()}
        number += 1
        return pa.RecordBatch.from_pylist([row], schema=_ARROW)

    ids, parts, size = [], [], 0
    for doc_id, tokens in docs:
        ids.append(doc_id)
        parts.append(tokens)
        size += len(tokens)
        if size >= target:
            yield block(ids, parts)
            ids, parts, size = [], [], 0
    if ids:
        yield block(ids, parts)


_LONGS = pa.list_(pa.int64())
_ARROW = pa.schema([("block", pa.int64()), ("tokens", pa.int64()), ("doc_ids", _LONGS),
                    ("doc_ends", _LONGS), ("base", pa.int64()), ("width", pa.int32()),
                    ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text",
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, add ``end_id``, and write all ids to ``path`` in id order.

    A null text counts as empty.  Null ids come first; rows with the same id are kept, in
    any order.  Documents are spread over tasks by id ranges, and a block ends with the
    document that fills it, so a task holds the ids of one block at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _encoder(shared.value)

        def rows() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for start, texts in text_slices(batch.column(1).to_pylist()):
                    yield from zip(ids[start:], words.encode(texts, end_id))

        yield from _blocks(rows(), max(words.size, end_id + 1), block_tokens)

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id, block, offset, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.  ``offset``
    is the document's position in its block; ``block_starts`` has the blocks' positions.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = Grammar(row["base"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
                              np.frombuffer(row["lengths"], np.uint32),
                              np.frombuffer(row["symbols"], f"<u{row['width']}")).decode()
                ends = row["doc_ends"]
                starts = [0, *ends[:-1]]
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "block": pa.array([row["block"]] * len(ends), pa.int64()),
                    "offset": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                    "ids": pa.array([ids[a:b].astype("<u4").tobytes()
                                     for a, b in zip(starts, ends)], pa.binary())})

    return (spark.read.schema(BLOCK_SCHEMA).parquet(path)
            .mapInArrow(decode, "doc_id long, block long, offset long, n_tokens long, ids binary"))


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """``block, block_start``: the number of ids stored before each block.

    Blocks are summed within the task that wrote them, then over the tasks, so the only
    window without a key has one row for each writing task.
    """
    blocks = (spark.read.schema(BLOCK_SCHEMA).parquet(path).select("block", "tokens")
              .withColumn("task", F.shiftright("block", 32)))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    tasks = (blocks.groupBy("task").agg(F.sum("tokens").alias("tokens"))
             .select("task", F.coalesce(F.sum("tokens").over(before(Window.orderBy("task"))),
                                        F.lit(0)).alias("task_start")))
    within = before(Window.partitionBy("task").orderBy("block"))
    return (blocks.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .join(tasks, "task")
            .select("block", (F.col("task_start") + F.col("inside")).alias("block_start")))
