"""A linear-chain conditional random field over the shapes of words."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

#: Character classes: white space, digit, lower case, upper case, and signs that tell kinds apart.
SPACE, DIGIT, LOWER, UPPER, AT, QUOTE, PLUS, DOT, OTHER = range(9)
LENGTHS = np.array([3, 7, 12, 20])
N_LENGTH, N_DIGITS, N_SIGNS, N_CASE = 5, 4, 7, 3
MARKED = re.compile(r"\{(\w+):([^}]*)\}")


def _classes() -> np.ndarray:
    table = np.full(0x3001, OTHER, np.uint8)
    for code in range(len(table)):
        char = chr(code)
        table[code] = (SPACE if char.isspace() else DIGIT if "0" <= char <= "9" else UPPER if char.isupper()
                       else LOWER if char.isalpha() else OTHER)
    for sign, kind in (("@", AT), ('"', QUOTE), ("'", QUOTE), ("+", PLUS), ("(", PLUS), (".", DOT)):
        table[ord(sign)] = kind
    return table


CLASSES = _classes()


@dataclass
class Shapes:
    """Words of a text (runs without white space) with three features each; lines are sequences."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    lines: np.ndarray


def word_shapes(codes: np.ndarray) -> Shapes:
    """``codes`` are the code points of a text."""
    kinds = CLASSES[np.minimum(codes, len(CLASSES) - 1)]
    gap = np.concatenate(([True], kinds == SPACE, [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Shapes(starts, ends, np.zeros((0, 3), np.int64), starts)
    count = lambda kind: np.add.reduceat(np.append(kinds == kind, False), edges, dtype=np.int64)[::2]
    size, digits, upper, lower = ends - starts, count(DIGIT), count(UPPER), count(LOWER)
    length = np.searchsorted(LENGTHS, size, side="right")
    share = np.where(digits == 0, 0, np.where(digits >= size - 2, 3, np.where(2 * digits >= size, 2, 1)))
    first = kinds[starts]
    signs = np.select([count(AT) > 0, count(QUOTE) > 1, first == PLUS, count(DOT) == 3, digits + upper + lower == size,
                       digits + upper + lower == size - 1], [1, 2, 3, 4, 0, 5], 6)
    case = np.where(upper + lower == 0, 0, np.where(upper == 0, 1, 2))
    features = np.stack((length * N_DIGITS + share, signs * N_DIGITS + share, case), axis=1)
    breaks = np.searchsorted(starts, np.flatnonzero(codes == 10))
    return Shapes(starts, ends, features, np.unique(np.concatenate(([0], breaks[breaks < len(starts)]))))


OFFSETS = np.array([0, N_LENGTH * N_DIGITS, (N_LENGTH + N_SIGNS) * N_DIGITS])
N_FEATURES = (N_LENGTH + N_SIGNS) * N_DIGITS + N_CASE


@dataclass
class Tagger:
    """Weights of a word's own shape and its neighbours' for each label, and of label pairs."""

    labels: list[str]
    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    steps: np.ndarray

    def scores(self, shapes: Shapes) -> np.ndarray:
        active = shapes.features + OFFSETS
        own, before, after = (table[active].sum(axis=1) for table in (self.own, self.before, self.after))
        inner = np.ones(len(active), bool)
        inner[shapes.lines] = False
        own[1:] += before[:-1] * inner[1:, None]
        own[:-1] += after[1:] * inner[1:, None]
        return own

    def decode(self, shapes: Shapes) -> np.ndarray:
        """The best labels of all lines by Viterbi, one word of every line at a time."""
        scores = self.scores(shapes)
        sizes = np.diff(np.append(shapes.lines, len(scores)))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = shapes.lines[order], sizes[order]
        came = np.zeros(scores.shape, np.int8)
        live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else np.zeros(0, int)
        best = scores[first]
        for k in range(1, len(live)):
            at = first[:live[k]] + k
            ways = best[:live[k], :, None] + self.steps
            came[at] = ways.argmax(axis=1)
            best[:live[k]] = ways.max(axis=1) + scores[at]
        labels = np.zeros(len(scores), np.int8)
        labels[first + sizes - 1] = best.argmax(axis=1)
        for k in range(len(live) - 1, 0, -1):
            at = first[:live[k]] + k
            labels[at - 1] = came[at, labels[at]]
        return labels


def read_example(line: str) -> tuple[str, list[tuple[int, int, str]]]:
    """The text of a line with marks like ``{kind:text}``, and where the marks were."""
    text, spans, at = "", [], 0
    for mark in MARKED.finditer(line):
        text += line[at:mark.start()]
        spans.append((len(text), len(text) + len(mark[2]), mark[1]))
        text += mark[2]
        at = mark.end()
    return text + line[at:], spans


def fit_tagger(examples: list[str], rounds: int = 300, rate: float = 0.1, decay: float = 0.003) -> Tagger:
    """Maximize the likelihood of marked example lines by Adam, on gradients from forward and backward sums."""
    read = [read_example(line) for line in examples]
    labels = ["", *sorted({kind for _, spans in read for _, _, kind in spans})]
    shaped = [word_shapes(np.frombuffer(text.encode("utf-32-le"), np.uint32)) for text, _ in read]
    n, longest, k = len(read), max(len(s.starts) for s in shaped), len(labels)
    active = np.zeros((n, longest + 2, 3), np.int64)
    real = np.zeros((n, longest + 2), bool)
    gold = np.zeros((n, longest), np.int64)
    for row, ((_, spans), shape) in enumerate(zip(read, shaped)):
        size = len(shape.starts)
        active[row, 1:size + 1], real[row, 1:size + 1] = shape.features + OFFSETS, True
        for low, high, kind in spans:
            gold[row, :size][(shape.starts < high) & (shape.ends > low)] = labels.index(kind)
    here = real[:, 1:-1]
    hot = np.eye(k)[gold] * here[..., None]
    sides = [(slice(1, -1), "own"), (slice(0, -2), "before"), (slice(2, None), "after")]
    weights = {name: np.zeros((N_FEATURES, k)) for _, name in sides} | {"steps": np.zeros((k, k))}
    mean, square = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    total = lambda x, axis: np.log(np.exp(x - (top := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + top.squeeze(axis)
    pairs = np.einsum("bti,btj->ij", hot[:, :-1], hot[:, 1:])
    for turn in range(1, rounds + 1):
        scores = sum(weights[name][active[:, side]].sum(axis=2) * real[:, side, None] for side, name in sides)
        steps = weights["steps"]
        forward, backward = np.zeros((n, longest, k)), np.zeros((n, longest, k))
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            moved = total(forward[:, t - 1, :, None] + steps, 1) + scores[:, t]
            forward[:, t] = np.where(here[:, t, None], moved, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = total(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(here[:, t + 1, None], moved, 0)
        whole = total(forward[:, -1], 1)
        chance = np.exp(forward + backward - whole[:, None, None]) * here[..., None]
        both = np.exp(forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None] - whole[:, None, None, None])
        slopes = {"steps": pairs - (both * here[:, 1:, None, None]).sum(axis=(0, 1))}
        for side, name in sides:
            slopes[name] = np.zeros((N_FEATURES, k))
            miss = (hot - chance) * real[:, side, None]
            for part in range(3):
                np.add.at(slopes[name], active[:, side, part], miss)
        for name, w in weights.items():
            slope = slopes[name] - decay * n * w
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope ** 2
            w += rate * (mean[name] / (1 - 0.9 ** turn)) / (np.sqrt(square[name] / (1 - 0.99 ** turn)) + 1e-8)
    return Tagger(labels, *(weights[name].astype(np.float32) for name in ("own", "before", "after", "steps")))
