"""A worker's memory of token counts stays small on texts without spaces."""

import os

from tokenizers import Tokenizer

from thermocast.llm import tokens


def test_long_pieces_are_counted_but_not_remembered():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = tokens.TokenCounts(tokenizer, tokens.whole_tokens(tokenizer))
    for text in ("漢字" * 500, "QUJD" * 300 + " short words", "a b  c\n\nd " * 20, "x" * 64, "x" * 65):
        for _ in range(2):
            assert counts.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert " short" in counts
    assert max(map(len, counts)) <= tokens.LONGEST_REMEMBERED
