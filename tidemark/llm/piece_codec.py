"""SentencePiece ids by a streaming Viterbi search, and texts back from ids.

The search looks for the pieces with the highest total score.  It keeps only the last
positions that a piece could still reach back to, and gives out ids as soon as all paths
to these positions pass through the same boundary, so memory doesn't grow with the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices

SPACE = "▁"
MAX_CHUNKS = 800_000
WINDOW = 64
PART_CHARS = 4096
# Chunks between which no piece reaches: a line break, or a run of spaces with what follows.
CHUNK = re.compile(r"\n| *[^ \n]+| +")


class PieceCodec:
    """Encoder and decoder for one SentencePiece model, given as the bytes of its file.

    Characters without a piece, and the space mark itself, become byte pieces, so every
    text comes back exactly.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_proto=model)
        special = [own.is_control(i) or own.is_unknown(i) or own.is_unused(i)
                   for i in range(own.vocab_size())]
        self.bytes_of = [bytes([int(own.id_to_piece(i)[3:5], 16)]) if own.is_byte(i)
                         else b"" if special[i]
                         else own.id_to_piece(i).replace(SPACE, " ").encode()
                         for i in range(own.vocab_size())]
        self.byte_ids = {self.bytes_of[i][0]: i for i in range(own.vocab_size()) if own.is_byte(i)}
        self.pieces = {self.bytes_of[i].decode(): (own.get_score(i), i)
                       for i in range(own.vocab_size()) if not special[i] and not own.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        self.worst = min(score for score, _ in self.pieces.values()) - 10.0
        # Whether the text can be cut into chunks first: no piece goes on after one.
        self.cuts = not any("\n" in p[1:] or "\n" in p[:-1] or " " in p.lstrip(" ")
                            for p in self.pieces)
        for piece in list(self.pieces):
            for size in range(1, len(piece)):
                self.pieces.setdefault(piece[:size], ())
        self.known: dict[str, bytes] = {}
        size = np.array([len(b) for b in self.bytes_of])
        self.pool = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.size, self.place = size, np.cumsum(size) - size

    def stream(self, parts: Iterable[str]) -> Iterator[int]:
        """Ids of a text that arrives in parts, given out while it is read.

        Position by position, every piece that begins there is tried.  That needs the next
        ``longest`` characters, so the last ones wait for the next part.
        """
        text, done, pieces, longest, worst = "", 0, self.pieces, self.longest, self.worst
        score, before, value = [0.0], [0], [None]
        for part in chain(parts, [None]):
            text += part or ""
            more = len(text) + 1 - len(score)
            score += [-inf] * more
            before += [0] * more
            value += [None] * more
            size = len(text)
            stop = size - (0 if part is None else longest)
            while done < stop:
                own = score[done]
                if own + worst > score[done + 1]:
                    score[done + 1], before[done + 1] = own + worst, done
                    value[done + 1] = text[done]
                for end in range(done + 1, min(done + longest, size) + 1):
                    piece = pieces.get(text[done:end])
                    if piece is None:  # no piece begins like this
                        break
                    if piece and own + piece[0] >= score[end]:
                        score[end], before[end], value[end] = own + piece[0], done, piece[1]
                done += 1
                if done % WINDOW == 0 and (cut := self._boundary(done, score, before)):
                    yield from self._path(cut, before, value)
                    text, size, done, stop = text[cut:], size - cut, done - cut, stop - cut
                    score, value = score[cut:], value[cut:]
                    before = [max(0, b - cut) for b in before[cut:]]
        yield from self._path(len(text), before, value)

    def _boundary(self, done: int, score: list, before: list) -> int:
        """The last boundary that all paths to positions still in reach pass through."""
        live = {i for i in range(done, min(done + self.longest, len(score))) if score[i] > -inf}
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(before[last])
        return live.pop()

    def _path(self, end: int, before: list, value: list) -> list[int]:
        found = []
        while end:
            found.append(value[end])
            end = before[end]
        return [i for v in reversed(found) for i in self._ids(v)]

    def _ids(self, value: int | str) -> list[int]:
        return [value] if isinstance(value, int) else [self.byte_ids[b] for b in value.encode()]

    def _whole(self, text: str) -> list[int]:
        if len(text) <= PART_CHARS:
            return list(self.stream((text,)))
        return list(self.stream(text[i:i + PART_CHARS] for i in range(0, len(text), PART_CHARS)))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, which is given a space in front as these models expect."""
        return np.frombuffer(self.id_bytes(text), np.int32).tolist()

    def id_bytes(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers in a row."""
        if not text:
            return b""
        if not self.cuts:
            return np.array(self._whole(" " + text), np.int32).tobytes()
        chunks, known = CHUNK.findall(" " + text), self.known
        found = list(map(known.get, chunks))
        new: dict[str, bytes] = {}
        for i, ids in enumerate(found):
            if ids is None:
                if chunks[i] not in new:
                    new[chunks[i]] = np.array(self._whole(chunks[i]), np.int32).tobytes()
                found[i] = new[chunks[i]]
        if len(known) < MAX_CHUNKS:  # frequent chunks come early and stay
            known.update(new)
        return b"".join(found)

    def decode(self, ids: Iterable[int]) -> str:
        ids = np.fromiter(ids, np.int64)
        return self.decode_rows(ids, np.array([0, len(ids)]))[0]

    def decode_rows(self, ids: np.ndarray, limits: np.ndarray) -> list[str]:
        """The texts of rows of ids that lie one after the other, row i up to ``limits[i + 1]``."""
        size = self.size[ids]
        after = np.concatenate([[0], np.cumsum(size)])
        data = self.pool[np.repeat(self.place[ids] - after[:-1], size) + np.arange(after[-1])]
        ends = after[limits]
        return [data[a:b].tobytes().decode()[1:] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode(docs: DataFrame, model: bytes, text_col: str = "text",
           ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text; null and empty texts have none.

    An existing column of that name is replaced.
    """
    rows = docs.drop(ids_col)
    place = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start, texts in text_slices(batch.column(place).to_pylist()):
                ids = [codec.id_bytes(t) for t in texts]
                limits = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(
                        limits, np.frombuffer(b"".join(ids), np.int32))],
                    names=[*part.schema.names, ids_col])

    schema = rows.limit(0).withColumn(ids_col, F.array().cast("array<int>")).schema
    return rows.mapInArrow(add, schema)


def decode(docs: DataFrame, model: bytes, ids_col: str = "piece_ids",
           text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of ids; a null list gives an empty text.

    An existing column of that name is replaced.
    """
    rows = docs.drop(text_col)
    place = rows.columns.index(ids_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = part.column(place)
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = codec.decode_rows(ids.flatten().to_numpy(zero_copy_only=False),
                                          np.cumsum([0, *sizes]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, text_col])

    schema = rows.limit(0).withColumn(text_col, F.lit("")).schema
    return rows.mapInArrow(add, schema)
