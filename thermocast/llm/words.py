"""Words of many texts at once, as numpy arrays over one buffer of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: A to Z fold to lower case; a to z, 0 to 9 and all bytes of non-ASCII letters stay; the rest parts words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: An odd multiplier has an inverse modulo 2**64, so a word's hash needs only sums over prefixes.
STEP = 0x9E3779B97F4A7C15
SLICE_BYTES = 2 << 20

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """STEP**i and STEP**-i modulo 2**64 for i below ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((STEP, pow(STEP, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """``starts`` and ``ends`` of all words in ``buffer``; document d has the words first[d] to first[d + 1]."""

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def between(self, a: int, b: int) -> bytes:
        """Words a to b (exclusive), joined by single spaces."""
        return b" ".join(self.buffer[s:e] for s, e in zip(self.starts[a:b].tolist(), self.ends[a:b].tolist()))


def find_words(texts: list[bytes]) -> Words:
    buffer = b" ".join(texts).translate(FOLD) + b" "
    codes = np.frombuffer(buffer, np.uint8)
    gap = np.concatenate(([True], codes == 32))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(codes))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up, dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    at = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)))
    return Words(buffer, starts, ends, hashes, np.searchsorted(starts, at))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts of a batch as bytes, in runs of about ``limit`` bytes; a longer text comes alone."""
    part: list[bytes] = []
    size = 0
    for text in texts.cast(pa.binary()):
        text = text.as_py() or b""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
