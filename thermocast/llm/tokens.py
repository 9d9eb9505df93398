"""Counts the tokens that a byte-level tokenizer gives for each text."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermocast.llm.workspace import packed, read_table, unpacked

#: Pieces whose counts a worker remembers at a time.
REMEMBERED = 400_000
#: Longer pieces, as in texts without spaces, are counted anew each time, which bounds the memory.
LONGEST_REMEMBERED = 64
#: A space before anything but white space always begins a new pre-token.
BREAK = re.compile(r" (?=\S)")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that come out as one token when they are a whole pre-token."""
    return frozenset(word for word in tokenizer.get_vocab(with_added_tokens=False) if len(tokenizer.model.tokenize(word)) == 1)


class TokenCounts(dict):
    """Tokens of a piece of text, counted when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.whole = whole
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    def __missing__(self, piece: str) -> int:
        words = [word for word, _ in self.split(piece)]
        rest = [word for word in words if word not in self.whole]
        found = len(words) - len(rest) + sum(len(self.merge(word)) for word in rest)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = found
        return found

    def count(self, text: str) -> int:
        """Special strings inside a text count as one token each, as the tokenizer reads them."""
        parts = self.added.split(text) if self.added else [text]
        total = len(parts) - 1
        for part in parts:
            if part:
                first, *rest = BREAK.split(part)
                total += self[first] if first else 0
                total += sum(map(self.__getitem__, [" " + piece for piece in rest]))
        if len(self) > REMEMBERED:
            self.clear()
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the tokens of ``text`` without any that the tokenizer adds around it.

    Vocabulary strings that are one token on their own are found once, on the driver; pre-tokens
    among them are counted directly, and only the others are merged. ``tokenizer_file`` is the
    JSON file of a byte-level tokenizer without a normalizer; its content is sent to the workers.
    Null and empty texts have no tokens; rows are counted one by one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        described = file.read()
    tokenizer = Tokenizer.from_str(described)
    if tokenizer.normalizer is not None:
        raise ValueError("tokenizers that normalize texts aren't supported")
    shared = docs.sparkSession.sparkContext.broadcast((described, whole_tokens(tokenizer)))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        described, whole = shared.value
        counts = TokenCounts(Tokenizer.from_str(described), whole)
        for texts in batches:
            yield pa.array(np.fromiter((counts.count(text.as_py() or "") for text in texts), np.int64, len(texts)))

    rows = docs.select(packed(docs).alias("row"), count(F.coalesce("text", F.lit(""))).alias("found"))
    return rows.select(*unpacked("row", docs.columns, {"n_tokens": F.col("found")}))


def token_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: its bytes, its tokens, and whether they exceed ``limit``.

    Without ``tokenizer_file``, ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names is used.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, file).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                           "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
