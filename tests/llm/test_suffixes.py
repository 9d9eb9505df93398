"""Suffix sorting against Python's own sort, and repeated strings against a plain search."""

import numpy as np
import pytest

from thermocast.llm import suffixes


@pytest.mark.parametrize("short", [0, 1 << 19])
@pytest.mark.parametrize("in_memory", [0, 1 << 24])
def test_suffixes_come_in_order_with_what_they_share(monkeypatch, tmp_path, short, in_memory):
    monkeypatch.setattr(suffixes, "SHORT", short)
    monkeypatch.setattr(suffixes, "IN_MEMORY", in_memory)
    rng = np.random.default_rng(7)
    texts = [rng.integers(1, 2 + k % 5, 1 + 3 * k) for k in range(60)] + [np.ones(150, int), np.tile([3, 1, 2], 50), np.arange(90, 0, -1)]
    for k, text in enumerate(texts):
        text = np.append(text, 0).astype([np.uint8, np.uint16, np.int32][k % 3])
        plain = text.tolist()
        runs = list(suffixes.sorted_suffixes(text, 7, str(tmp_path)))
        order = np.concatenate([run for run, _ in runs]).tolist()
        assert order == sorted(range(len(plain) - 1), key=lambda i: plain[i:], reverse=True)
        shared = np.concatenate([same for _, same in runs]).tolist()
        for a, b, same in zip(order, order[1:], shared[1:]):
            assert same == next(k for k in range(8) if k == 7 or plain[a + k] != plain[b + k])
    assert not list(tmp_path.iterdir())


def test_repeated_strings_are_found_within_pieces_alone():
    rng = np.random.default_rng(8)
    pieces = [bytes(rng.choice(list(b"ab\x00\xff"), n).tolist()) for n in rng.integers(0, 60, 80)] + [bytes(range(256)), b"", bytes(range(100, 256))]
    seen, want = set(), []
    for piece in pieces:
        for k in range(len(piece) + 1):
            string = piece[k:k + 6]
            want.append(len(string) == 6 and string in seen)
            seen.add(string)
    assert suffixes.repeats(pieces, 6).tolist() == want
