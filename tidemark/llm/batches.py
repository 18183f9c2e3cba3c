"""Array forms of texts inside Arrow-based tasks: bounded slices and 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

SLICE_CHARS = 2_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# One random 64-bit number for each byte value.
_BYTE_VALUE = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """``(position, texts)`` slices of about ``limit`` characters; null texts become empty.

    An Arrow batch can hold thousands of long texts.  Slices keep the arrays that are
    built from them small.  A text is never cut, so a longer one has a slice of its own.
    """
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text or "")
        size += len(part[-1])
        if size >= limit:
            yield start, part
            start, size, part = i + 1, 0, []
    if part:
        yield start, part


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (one-to-one)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2**64."""
    inverse = pow(_MULTIPLIER, -1, 2**64)
    out = []
    for base in (_MULTIPLIER, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of ``data``, which ends with white space."""
    low = _LOWER[data]
    space = _SPACE[low]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(16, int(len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[low] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


@dataclass(frozen=True)
class Words:
    """The words of some texts: 64-bit hashes, and places in the UTF-8 bytes ``data``.

    ``offsets`` has the number of words before each text, and that of all words.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray


def hashed_words(texts: list[str]) -> Words:
    """Split texts into words and hash these.

    Words are runs of characters other than space and tab to carriage return.  Hashes don't
    depend on the case of A-Z.  Bytes are worked on in blocks that end between words.
    """
    encoded = [t.encode("utf-8") for t in texts]
    limits = np.cumsum([0] + [len(e) + 1 for e in encoded])
    joined = b"\n".join(encoded) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    found, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while at < len(data):
        end = min(len(data), at + SLICE_CHARS)
        while not _SPACE[data[end - 1]]:
            end += 1
        h, starts, ends = _hash_words(data[at:end])
        found.append((h, starts + at, ends + at))
        at = end
    hashes, starts, ends = map(np.concatenate, zip(*found))
    return Words(hashes, np.searchsorted(starts, limits), joined, starts, ends)
