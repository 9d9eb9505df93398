"""Sorts the suffixes of a text by induction, to find strings that repeat in it.

Of all suffixes, only those at local minima (a symbol below the one before it, at the start of a
rise) are sorted by recursion, on a text of at most half the length. Their order gives that of all
suffixes that fall, and theirs that of all that rise: a sorted suffix passes its rank on to the one
that starts a symbol earlier. The suffixes wait for their turn in a queue, together with the number
of symbols each shares with the one before it. Queues that outgrow memory lie in mapped files.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np

#: Queues with more suffixes than this lie on disk.
IN_MEMORY = 1 << 24
#: Texts of up to so many symbols end the recursion.
SHORT = 1 << 19


def room(size: int, kind: type, folder: str | None) -> np.ndarray:
    """An array in memory, or in a nameless file of ``folder`` if it is large."""
    if size <= IN_MEMORY or folder is None:
        return np.zeros(size, kind)
    os.makedirs(folder, exist_ok=True)
    with tempfile.TemporaryFile(dir=folder) as file:
        file.truncate(size * np.dtype(kind).itemsize)
        return np.memmap(file, kind, "r+", shape=(size,))


def windows(text: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each symbol on as one number, with the first symbol in its low (<) or high (>) bits."""
    wide = text.dtype.itemsize
    padded = np.concatenate((text, np.zeros(8 // wide, text.dtype))).astype(text.dtype.newbyteorder(order))
    return np.ndarray(len(text), f"{order}u8", padded, strides=(wide,))


def shared_length(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share, up to ``most``; ``words`` come from :func:`windows`."""
    wide = words.strides[0]
    same = np.full(len(a), most, np.int32)
    left = np.arange(len(a))
    for done in range(0, most, 8 // wide):
        if not len(left):
            break
        odd = words[a[left] + done] ^ words[b[left] + done]
        ends = odd != 0
        low = odd[ends]
        low &= ~low + np.uint64(1)
        same[left[ends]] = np.minimum(done + np.bitwise_count(low - np.uint64(1)).astype(np.int32) // (8 * wide), most)
        left = left[~ends]
    return same


def numbered(text: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Numbers for the stretches from one minimum to the next, equal for equal ones and in their order.

    A stretch that another one goes on from is the larger: there the other one still falls.
    """
    wide = text.dtype.itemsize
    step = 8 // wide
    words = windows(text, ">")
    size = np.append(np.diff(minima) + 1, 1)
    rank = np.full(len(minima), len(minima), np.int64)
    for at in range((int(size.max()) - 1) // step * step, -1, -step):
        here = np.flatnonzero(size > at)
        past = np.maximum(at + step - size[here], 0).astype(np.uint64) * np.uint64(8 * wide)
        word = words[minima[here] + at].astype(np.uint64) | (np.uint64(1) << past) - np.uint64(1)
        rest = rank[here]
        order = np.lexsort((rest, word))
        word, rest = word[order], rest[order]
        rank[here[order]] = np.cumsum(np.concatenate(([False], (word[1:] != word[:-1]) | (rest[1:] != rest[:-1]))))
    return rank


def doubled(names: np.ndarray) -> np.ndarray:
    """The sorted suffixes of a short text, from ranks by 1, 2, 4 and more symbols."""
    rank, reach = names.astype(np.int64), 1
    while True:
        key = rank * (len(rank) + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key)
        new = np.diff(key[order]) != 0
        if new.all():
            return order
        rank[order] = np.concatenate(([0], np.cumsum(new)))
        reach *= 2


def lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` from each ``first`` to its ``last``, both included."""
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    found = np.empty(len(first), values.dtype)
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            values = np.minimum(values[:-(1 << k - 1)], values[1 << k - 1:])
        here = np.flatnonzero(level == k)
        found[here] = np.minimum(values[first[here]], values[last[here] - (1 << k) + 1])
    return found


class SuffixQueue:
    """Suffixes by first symbol; those of one symbol leave in the order in which they came."""

    def __init__(self, counts: np.ndarray, most: int, folder: str | None):
        self.begin = np.concatenate(([0], np.cumsum(counts)))
        self.fill = self.begin[:-1].copy()
        self.most = most
        self.at = room(int(self.begin[-1]), np.int32, folder)
        self.same = room(int(self.begin[-1]) if most else 0, np.uint16, folder)

    def push(self, at: np.ndarray, symbol: np.ndarray, source: np.ndarray, same: np.ndarray | None) -> np.ndarray:
        """Add suffixes in order. Each starts just before suffix number ``source`` of a sorted list,
        whose members share ``same`` symbols with their neighbours. Returns where each symbol's first one went."""
        order = np.argsort(symbol, kind="stable")
        symbol = symbol[order]
        heads = np.flatnonzero(np.concatenate(([True], symbol[1:] != symbol[:-1])))
        sizes = np.diff(heads, append=len(symbol))
        groups = symbol[heads]
        begin = self.fill[groups]
        self.fill[groups] += sizes
        slot = np.arange(len(symbol)) + np.repeat(begin - heads, sizes)
        self.at[slot] = at[order]
        if self.most:
            source = source[order]
            shared = np.ones(len(symbol), np.uint16)
            rest = np.ones(len(symbol), bool)
            rest[heads] = False
            rest = np.flatnonzero(rest)
            shared[rest] = np.minimum(lowest(same, source[rest - 1] + 1, source[rest]) + 1, self.most)
            shared[heads[begin == self.begin[groups]]] = 0
            self.same[slot] = shared
        return begin


def spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``, which is left out."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def turns(text: np.ndarray, own: np.ndarray, symbols: int) -> Iterator[tuple[int, int]]:
    """Ranges of symbols whose suffixes pass nothing on within the range, so that they take their turn together."""
    after, symbol = text[own + 1], text[own]
    falls = after < symbol
    reach = np.full(symbols, symbols, np.int64)
    np.minimum.at(reach, after[falls].astype(np.int64), symbol[falls].astype(np.int64))
    begin, end = 0, symbols
    for k, far in enumerate(reach.tolist()):
        if k >= end:
            yield begin, k
            begin, end = k, symbols
        end = min(end, far)
    yield begin, symbols


def induce(text: np.ndarray, words: np.ndarray, symbols: int, wanted: np.ndarray, seeds: np.ndarray, same: np.ndarray | None, most: int,
           folder: str | None, queue: list) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Sort the ``wanted`` suffixes, which never rise at their start, from the sorted ``seeds``.

    Yields runs of both in order, with the symbols that neighbours share, up to ``most`` (0: not
    asked for). The queue with the wanted ones alone is put into ``queue``.
    """
    own = np.flatnonzero(wanted)
    level = np.append(text[1:] == text[:-1], False)
    steps, level = wanted & ~level, wanted & level
    waiting = SuffixQueue(np.bincount(text[own], minlength=symbols), most, folder)
    queue.append(waiting)
    seeded = np.concatenate(([0], np.cumsum(np.bincount(text[seeds], minlength=symbols))))
    for a, b in turns(text, own, symbols):
        low, high = waiting.begin[a], waiting.begin[b]
        fresh = waiting.begin[a:b]
        while True:  # A suffix that starts with a symbol twice follows the one without the first.
            open_ = np.flatnonzero((waiting.fill[a:b] < waiting.begin[a + 1:b + 1]) & (fresh < waiting.fill[a:b]))
            if not len(open_):
                break
            slots = spans(fresh[open_], waiting.fill[a:b][open_])
            fresh = waiting.fill[a:b].copy()
            at = waiting.at[slots]
            source = np.flatnonzero(level[at - 1])
            if len(source):
                heads = waiting.push(at[source] - 1, text[at[source]], source, waiting.same[slots] if most else None)
                if most:
                    waiting.same[heads] = shared_length(words, waiting.at[heads - 1], waiting.at[heads], most)
        order, shared = waiting.at[low:high], waiting.same[low:high] if most else None
        if seeded[b] > seeded[a]:
            more = seeds[seeded[a]:seeded[b]]
            joined = np.concatenate((order, more))
            mixed = np.argsort(text[joined], kind="stable") if b - a > 1 else slice(None)
            if most:
                shared = np.concatenate((shared, same[seeded[a]:seeded[b]]))[mixed]
                both = np.flatnonzero((seeded[a + 1:b + 1] > seeded[a:b]) & (waiting.begin[a + 1:b + 1] > waiting.begin[a:b]))
                meet = waiting.begin[a + 1:b + 1][both] - low + seeded[a:b][both] - seeded[a]
                order = joined[mixed]
                shared[meet] = shared_length(words, order[meet - 1], order[meet], most)
            else:
                order = joined[mixed]
        if len(order):
            source = np.flatnonzero(steps[order - 1])
            if len(source):
                before = order[source] - 1
                waiting.push(before, text[before], source, shared)
            yield order, shared


def sorted_suffixes(text: np.ndarray, most: int = 0, folder: str | None = None) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """All suffixes but the last, from the largest down, in runs of whole first symbols.

    ``text`` ends in a 0 that occurs nowhere else. With ``most``, each comes with the number of
    symbols that it shares with the one before it, up to ``most``.
    """
    size, symbols = len(text), int(text.max()) + 1
    differs = np.where(text[1:] != text[:-1], np.arange(size - 1), size)
    until = np.minimum.accumulate(differs[::-1])[::-1]
    rises = np.append(text[until] < text[until + 1], False)
    falls = ~rises
    falls[-1] = False
    minimum = np.concatenate(([False], falls[:-1] & ~falls[1:]))
    minima = np.flatnonzero(minimum)
    mirrored = text.dtype.type(symbols - 1) - text

    words = windows(text, "<")

    names = numbered(text, minima)
    order = np.argsort(names, kind="stable")
    if names.max() + 1 < len(names):
        if len(names) <= SHORT:
            order = doubled(names)
        else:
            order = np.concatenate((*[run for run, _ in sorted_suffixes(names.astype(np.int32), 0, folder)], [len(names) - 1]))[::-1]
    order = minima[order]
    same = np.concatenate(([0], shared_length(words, order[:-1], order[1:], most))).astype(np.uint16) if most else None
    queue: list[SuffixQueue] = []
    for _ in induce(text, words, symbols, falls, order, same, most, folder, queue):
        pass
    order, same = queue[0].at[::-1], queue[0].same
    if most:
        same = np.concatenate((same[:1], same[:0:-1]))
    yield from induce(mirrored, words, symbols, rises, order, same, most, folder, [])


def repeats(pieces: list[bytes], width: int, folder: str | None = None) -> np.ndarray:
    """For each byte of the pieces, each followed by one more: does a string of ``width`` bytes start
    there that also starts earlier? Strings never cross pieces."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    codes = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    present = np.bincount(codes, minlength=256) > 0
    rank = np.cumsum(present) + 1
    text = np.append(rank[codes], 0).astype(np.uint8 if rank[-1] < 255 else np.uint16)
    text[ends] = 1
    again = np.zeros(len(text), bool)
    for order, shared in sorted_suffixes(text, width, folder):
        heads = np.flatnonzero(shared < width)
        earliest = np.minimum.reduceat(order, heads)
        again[order] = order != np.repeat(earliest, np.diff(heads, append=len(order)))
    # Past a piece's end, equal strings are no longer strings of that piece.
    left = np.repeat(ends, sizes + 1) - np.arange(len(codes))
    return again[:-1] & (left >= width)
