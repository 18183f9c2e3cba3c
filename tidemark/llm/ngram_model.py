"""Log probabilities of texts from a Katz backoff model of word n-grams.

Every n-gram of the training texts is counted and has a probability of its own.  Counts up to
``GOOD_TURING`` are discounted, and each history passes the mass that this frees on to the next
shorter one, with a weight that makes its probabilities add up to one.

Texts are stored once, as blocks of numbered words.  A block sends each of its n-grams once, as
a sorted list of hashes, to the task that adds up this range of hashes, and gets the sums back
in the same order.  So no task holds the whole model, a very common n-gram or history is as
light as any other, and n-grams take about six bytes each while they are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.batches import hashed_words, mix, text_slices
from tidemark.session import materialize, shuffles_removed

ORDER = 3
SMOOTHING = 0.1
GOOD_TURING = 5  # counts up to this are discounted
END = np.uint64(0x656E64)
START = np.uint64(0x7374617274)
BLOCK_WORDS = 2_000_000
RANGE_WORDS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

_ADDRESS = [("size", pa.int32()), ("range", pa.int64()), ("block", pa.int64())]
MESSAGE = pa.schema([*_ADDRESS, ("asks", pa.bool_()), ("keys", pa.binary()), ("amounts", pa.binary())])
ANSWER = pa.schema([*_ADDRESS, ("amounts", pa.binary()), ("seen", pa.list_(pa.int64()))])


def pack(values: np.ndarray) -> bytes:
    """``values`` as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def _short(values: np.ndarray) -> np.ndarray:
    """``values`` rounded to 37 significant bits, which take six bytes; counts stay exact."""
    return ((values.view(np.int64) + (1 << 15)) & ~0xFFFF).view(np.float64)


def _blocks(rows: DataFrame) -> DataFrame:
    """``doc_id, text, training`` rows as blocks of about ``BLOCK_WORDS`` words."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = TaskContext.get().partitionId() << 32, []

        def block() -> pa.RecordBatch:
            ids, training, sizes, hashes = zip(*parts)
            words, codes, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            order = np.argsort(-times)  # common words get small numbers, which take less room
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            ids = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([len(codes)]), *(pa.array([pack(x)], pa.binary()) for x in (
                    np.concatenate(training), np.concatenate(sizes), words[order], place[codes]))],
                names=["block", "ids", "n_words", "training", "sizes", "words", "codes"])

        for batch in batches:
            training = np.array(batch.column(2).to_pylist(), bool)
            for start, texts in text_slices(batch.column(1).to_pylist()):
                words, end = hashed_words(texts), start + len(texts)
                parts.append((batch.column(0)[start:end], training[start:end], np.diff(words.offsets) + 1,
                              np.insert(words.hashes, words.offsets[1:], END)))
                if sum(len(p[3]) for p in parts) >= BLOCK_WORDS:
                    yield block()
                    number, parts = number + 1, []
        if parts:
            yield block()

    empty = F.lit(b"")
    schema = rows.limit(0).select(
        F.lit(0).cast("long").alias("block"), F.array("doc_id").alias("ids"),
        F.lit(0).cast("long").alias("n_words"), empty.alias("training"), empty.alias("sizes"),
        empty.alias("words"), empty.alias("codes")).schema
    return rows.mapInArrow(build, schema)


class Grams(NamedTuple):
    """Sorted distinct hashes of n-grams, and the place of each word's n-gram among them."""

    keys: np.ndarray
    place: np.ndarray


class Block:
    """The words of some texts, each text with its end, and the sums found for their n-grams."""

    def __init__(self, block: pa.Table, answers: pa.Table | None = None):
        row = block.select(["block", "training", "sizes", "words", "codes"]).to_pylist()[0]
        self.number, self.ids = row["block"], block["ids"].combine_chunks().flatten()
        words, codes = unpack(row["words"], np.uint64), unpack(row["codes"], np.uint32)
        sizes = unpack(row["sizes"], np.int64)
        self.first, self.words = np.cumsum(sizes) - sizes, words[codes]
        self.training = np.repeat(unpack(row["training"], bool), sizes)
        order = np.argsort(words)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self._last, self._grams = self.words, [Grams(words[order], place[codes])]
        self.answers: dict[tuple[str, int], list] = {}
        for a in answers.sort_by("range").to_pylist() if answers else []:
            self.answers.setdefault((a["step"], a["size"]), []).append(unpack(a["amounts"], np.float64))

    def before(self, values: np.ndarray, start) -> np.ndarray:
        """The value of the word before each word, ``start`` for the first of a text."""
        out = np.concatenate([values[:1], values[:-1]])
        out[self.first] = start
        return out

    def grams(self, size: int) -> Grams:
        """The ``size`` words that end at each word."""
        while len(self._grams) < size:
            self._last = mix(self.before(self._last, START) * _STEP + self.words)
            self._grams.append(Grams(*np.unique(self._last, return_inverse=True)))
        return self._grams[size - 1]

    def histories(self, size: int) -> Grams:
        """The ``size - 1`` words before each word; the start of a text is one of them."""
        keys, place = self.grams(size - 1)
        start = np.searchsorted(keys, START)
        return Grams(np.insert(keys, start, START), self.before(place + (place >= start), start))

    def answer(self, step: str, size: int, grams: Grams, asked: np.ndarray, parts: int = 1) -> np.ndarray:
        """For each word that ``asked`` marks, the ``parts`` sums that came back for its n-gram."""
        found = [a.reshape(parts, -1) for a in self.answers.get((step, size), [])]
        place = grams.place[asked]
        sums = np.zeros((parts, len(grams.keys)))
        sums[:, np.bincount(place, minlength=len(grams.keys)) > 0] = np.concatenate(
            [np.zeros((parts, 0)), *found], axis=1)
        return sums[:, place]

    def counts(self, order: int) -> list[np.ndarray]:
        """How often the n-gram that ends at each word was seen in training, by its size."""
        every = slice(None)
        return [np.zeros(0)] + [self.answer("count", size, self.grams(size), every)[0]
                                for size in range(1, order + 1)]

    def times(self, counts: list[np.ndarray], size: int) -> np.ndarray:
        """How often the history of each word was seen; every text has one start and one end."""
        return self.before(counts[size - 1], counts[1][self.words == END][0])

    def new(self, counts: list[np.ndarray], size: int) -> np.ndarray:
        """Marks words never seen after their history, which was seen before others."""
        return (counts[size] == 0) & (self.times(counts, size) > 0)

    def messages(self, size: int, bits: int, asks: bool, grams: Grams, sent: np.ndarray,
                 *amounts: np.ndarray) -> Iterator[dict]:
        """The n-grams of the words that ``sent`` marks, with the sums of these words' ``amounts``."""
        place, n = grams.place[sent], len(grams.keys)
        used = np.flatnonzero(np.bincount(place, minlength=n))
        keys, sums = grams.keys[used], [np.bincount(place, a, n)[used] for a in amounts]
        ranges = (keys >> np.uint64(64 - bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(ranges, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            yield {"size": size, "range": int(ranges[start]), "block": self.number, "asks": asks,
                   "keys": pack(np.diff(keys[start:end], prepend=np.uint64(0))),
                   "amounts": pack(_short(np.concatenate([s[start:end] for s in sums])))}


def _sums(messages: DataFrame, step: str) -> DataFrame:
    """What blocks ask for: the sums of the amounts that all blocks sent for the same hashes.

    Counts also give ``seen``, in rows without a block: all words, distinct n-grams, and n-grams
    seen once, twice and so on.
    """
    def add_up(group: pa.Table) -> pa.Table:
        size, part = group["size"][0].as_py(), group["range"][0].as_py()
        keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in group["keys"]]
        amounts = [unpack(a.as_py(), np.float64).reshape(-1, len(k)) for a, k in zip(group["amounts"], keys)]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.stack([np.bincount(place, a, len(distinct)) for a in np.concatenate(amounts, axis=1)])
        ends = np.cumsum([len(k) for k in keys])
        address = {"size": size, "range": part}
        out = [address | {"block": block, "amounts": pack(sums[:, place[end - len(k):end]].ravel())}
               for block, asks, k, end in zip(group["block"].to_pylist(), group["asks"].to_pylist(), keys, ends)
               if asks]
        if step == "count":
            n = sums[0].astype(np.int64)
            times = np.bincount(n[n <= GOOD_TURING + 1], minlength=GOOD_TURING + 2)
            out.append(address | {"seen": [int(n.sum()), int((n > 0).sum()), *times[1:].tolist()]})
        return pa.Table.from_pylist(out, ANSWER)

    with shuffles_removed(messages.sparkSession):
        return materialize(messages.groupBy("size", "range").applyInArrow(add_up, from_arrow_schema(ANSWER))
                           .withColumn("step", F.lit(step)))


@dataclass(frozen=True)
class Katz:
    """What all blocks need to know: the number of words and of distinct ones, and for each size
    of n-grams the share of its count that one seen 0, 1, 2... times keeps."""

    order: int
    n_words: int
    distinct: int
    kept: dict[int, np.ndarray]

    def share(self, n: np.ndarray, size: int) -> np.ndarray:
        return self.kept[size][np.minimum(n, GOOD_TURING + 1).astype(np.int64)]

    def seen(self, block: Block, counts: list[np.ndarray], size: int, marked: np.ndarray) -> np.ndarray:
        """Probability of each marked word after ``size - 1`` others that it was seen after."""
        n = counts[size][marked]
        if size == 1:
            return (n + SMOOTHING) / (self.n_words + SMOOTHING * (self.distinct + 1))
        # One more than the times the history was seen: something new may always follow.
        return n * self.share(n, size) / (block.times(counts, size)[marked] + 1)

    def longer(self, block: Block, counts: list[np.ndarray], size: int, shorter: np.ndarray) -> np.ndarray:
        """Log probability of each word after ``size - 1`` others, from that after one less."""
        out, seen, new = shorter.copy(), counts[size] > 0, block.new(counts, size)
        out[seen] = np.log10(self.seen(block, counts, size, seen))
        freed, low = block.answer("rest", size, block.histories(size), new, 2)
        out[new] += np.log10((1 + freed) / (block.times(counts, size)[new] + 1) / np.maximum(1 - low, 1e-12))
        return out


def _katz(counts: DataFrame, order: int) -> Katz:
    rows = counts.where("block IS NULL").groupBy("size").agg(
        *(F.sum(F.col("seen")[i]) for i in range(GOOD_TURING + 3))).collect()
    seen = {row[0]: row[1:] for row in rows}
    kept = {}
    for size in range(1, order + 1):
        kept[size] = np.ones(GOOD_TURING + 2)
        times = seen.get(size, [0] * (GOOD_TURING + 3))[1:]
        for r in range(1, GOOD_TURING + 1):  # Good-Turing discounts
            if times[r] and times[r + 1]:
                kept[size][r] = min(1.0, (r + 1) * times[r + 1] / (r * times[r]))
    return Katz(order, *seen.get(1, (0, 0))[:2], kept)


def _each_block(blocks: DataFrame, answers: DataFrame, work: Callable[[Block], pa.Table],
                schema: StructType) -> DataFrame:
    """``work`` done on every block with the sums that came back to it."""
    return blocks.groupBy("block").cogroup(answers.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        lambda block, found: work(Block(block, found)), schema)


def score_all(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
              order: int = ORDER) -> DataFrame:
    """Score every row of ``docs`` with a model of those for which ``training`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Scores are log10
    probabilities of the whole text with its end: ``base_score`` from single words, ``score``
    from the n-gram model.  ``n_known`` words are in the training texts, which have
    ``train_tokens`` words in all.  A null text has only its end.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       training.alias("training"))
    blocks = materialize(_blocks(rows))
    n_words = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    bits = max(8, (n_words // RANGE_WORDS).bit_length())
    sizes = range(2, order + 1)

    def count(size: int) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    block = Block(pa.Table.from_batches([batch.slice(i, 1)]))
                    yield pa.RecordBatch.from_pylist(list(block.messages(
                        size, bits, True, block.grams(size), slice(None), block.training)), MESSAGE)
        return _sums(blocks.mapInArrow(work, from_arrow_schema(MESSAGE)), "count")

    answers = count(1)
    for size in sizes:
        answers = answers.union(count(size))
    katz = _katz(answers, order)

    def need(block: Block) -> pa.Table:
        counts, out = block.counts(order), []
        for size in sizes:
            new, known, before = block.new(counts, size), block.training, block.histories(size)
            out += block.messages(size, bits, False, before, new, np.ones(new.sum()))
            out += block.messages(size, bits, True, before, known, np.zeros(known.sum()))
        return pa.Table.from_pylist(out, MESSAGE)

    def rest(size: int) -> Callable[[Block], pa.Table]:
        def work(block: Block) -> pa.Table:
            counts, before = block.counts(size), block.histories(size)
            new, known = block.new(counts, size), block.training.copy()
            known[known] = block.answer("need", size, before, known)[0] > 0
            n, low = counts[size][known], katz.seen(block, counts, size - 1, known)
            # An n-gram seen n times comes n times, in any blocks, with an n-th part each.
            return pa.Table.from_pylist([
                *block.messages(size, bits, False, before, known, 1 - katz.share(n, size), low / n),
                *block.messages(size, bits, True, before, new, *np.zeros((2, new.sum())))], MESSAGE)
        return work

    found = answers.union(_sums(_each_block(blocks, answers, need, from_arrow_schema(MESSAGE)), "need"))
    for size in sizes:  # one after the other, which takes less disk at a time
        answers = answers.union(_sums(
            _each_block(blocks, found, rest(size), from_arrow_schema(MESSAGE)), "rest"))

    def score_block(block: Block) -> pa.Table:
        counts = block.counts(order)
        base = log_p = np.log10(katz.seen(block, counts, 1, slice(None)))
        for size in sizes:
            log_p = katz.longer(block, counts, size, log_p)
        n_tokens = np.diff(block.first, append=len(block.words))
        known, base, log_p = (np.add.reduceat(x, block.first)
                              for x in ((counts[1] > 0).astype(np.int64), base, log_p))
        return pa.table({"doc_id": block.ids, "n_tokens": n_tokens, "n_known": known,
                         "train_tokens": np.full(len(known), katz.n_words), "base_score": base,
                         "score": log_p})

    zero = F.lit(0).cast("long")
    return _each_block(blocks, answers, score_block, rows.limit(0).select(
        "doc_id", zero.alias("n_tokens"), zero.alias("n_known"), zero.alias("train_tokens"),
        F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")).schema)


@dataclass(frozen=True)
class NgramModel:
    """The texts that a model learns from; they are counted together with the texts to score."""

    texts: DataFrame
    order: int


def train(texts: DataFrame, text_col: str = "text", order: int = ORDER) -> NgramModel:
    """A model of all n-grams of all texts, of up to ``order`` words."""
    return NgramModel(texts.select(F.col(text_col).alias("text")), order)


def score(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs``, as ``score_all`` does, with a model of other texts.

    If these are among ``docs``, ``score_all`` does the same with half the work.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc_id"), F.col(text_col).alias("text"),
                       F.lit(False).alias("training"))
    learned = model.texts.select(F.lit(None).alias("doc_id"), "text", F.lit(True).alias("training"))
    scores = score_all(rows.union(learned), F.col("training"), order=model.order)
    return scores.where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id.id"))
