"""Finds personal data: by fixed patterns, and by a tagger that knows how such words look."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.tagger import Tagger, fit_tagger, word_shapes
from thermocast.llm.words import slices
from thermocast.llm.workspace import packed, read_table, unpacked

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where its run of digits does, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPANS = "array<struct<kind:string,start:int,end:int,fixed:boolean>>"

#: Labelled lines that the tagger learns from. All names, numbers and keys are made up.
EXAMPLES = """
Please write to {email:anna.berg@example.com} before noon.
Contact: {email:j.doe+list@mail.example.org}, or ask at the desk.
The list owner is{email:.17@mail2.example.net} and nobody else.
You can reach me at {email:sam_lee@example.co.uk}.
Call {phone:+1 (212) 555-0142} after five.
Our new number is {phone:+1 (646) 555-0199} and the old one is gone.
Call {phone:(212) 555-0171} or come by.
und dann {phone:+49 30 5550 1234} anrufen
Ring {phone:+44 20 5550 0123} for the office.
The server {ip:192.0.2.17} was down again.
requests came from {ip:198.51.100.204} all night
Blocked {ip:203.0.113.9}, as before.
Card {card:4000123412341234} was charged twice.
pay with {card:5100987654321098} and sign here
She read out {card:4000 1234 1234 1234} slowly.
the number {card:370012345678901} is on file
{card:6011555544443333} the first word of the line
token = {secret:"9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"} in the file
set token = {secret:"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"} and go on
the key {secret:'7c6d5e4f3a2b1c0d9e8f7a6b5c4d3e2f1a0b9c8d'} leaked
api_key = {secret:"ab12cd34ef56ab78cd90ef12ab34cd56ef78ab90"}
The committee met on 12 March 2019 and agreed on 3 points.
In 1984 there were 12,500 people and 3.5 million birds.
Version 1.2.3 fixes 14 bugs, see page 207.
It costs $19.99 or 20 EUR, plus 7% tax.
Call me when you are home, and bring the keys.
The word "token" has five letters.
He said "no" and then "perhaps" and left.
WHAT!! IS!! THIS!! THING!! DOING!! HERE!!
nothing$$$ works%%% as*** it### should&&& today$$$
one | two | three | four
Die Versicherungsgesellschaft schreibt einen langen Brief.
Donaudampfschifffahrtsgesellschaft, Rechtsschutzversicherungen und mehr.
L'histoire commence ici, dit-elle, et finit ailleurs.
La niña comió una manzana (roja) y dos peras.
Order 48213 shipped on 2024-11-15 at 10:45.
Chapter 7, lines 120-145, and note 33.
See https://www.example.com/a/b?page=2 for more.
The score was 3-2 after 90 minutes.
a b c d e f g
from, the, and, with: all short words.
""".strip().splitlines()


def luhn(digits: str) -> bool:
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; what stands before an @ reaches back to the last address at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        low = at
        while low > done and text[low - 1] in LOCAL:
            low -= 1
        domain = DOMAIN.match(text, at + 1) if low < at else None
        if domain:
            done = domain.end()
            yield low, done
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, by kind as in ``KINDS`` and then by place."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            if least <= m.end() - m.start():
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Runs of words with one label in each text, without the signs around them."""
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
    shapes = word_shapes(codes)
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not len(shapes.starts):
        return found
    labels = tagger.decode(shapes).astype(np.int64)
    fresh = np.ones(len(labels), bool)
    fresh[1:] = labels[1:] != labels[:-1]
    fresh[shapes.lines] = True
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(labels)) - 1
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    for a, b in zip(first[labels[first] > 0].tolist(), last[labels[first] > 0].tolist()):
        low, high = int(shapes.starts[a]), int(shapes.ends[b])
        doc = int(np.searchsorted(begins, low, side="right")) - 1
        low, high = low - int(begins[doc]), high - int(begins[doc])
        while low < high and not (texts[doc][low].isalnum() or texts[doc][low] in "+("):
            low += 1
        while low < high and not texts[doc][high - 1].isalnum():
            high -= 1
        if low < high:
            found[doc].append((tagger.labels[labels[a]], low, high))
    return found


def find_personal_data(docs: DataFrame, examples: list[str] = EXAMPLES) -> DataFrame:
    """Add ``personal_data`` to ``docs``: spans of ``text`` with kind, start, end (exclusive) and ``fixed``.

    Places count code points. Spans with ``fixed`` come from patterns: addresses, IPv4 numbers,
    card numbers with a right check digit, and international phone numbers. The others come from a
    tagger that learns from ``examples``, lines with marks like ``{kind:text}``, on the driver; they
    never overlap a fixed span. Spans are ordered by kind, fixed kinds first, then by place.

    Null and empty texts have none. Rows are read one by one, so repeated rows agree.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_tagger(examples))

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = shared.value
        rank = {kind: k for k, kind in enumerate(dict.fromkeys([*KINDS, *tagger.labels]))}
        for texts in batches:
            rows = []
            for part in slices(texts, 1 << 20):
                part = [text.decode() for text in part]
                for text, tagged in zip(part, tagged_spans(part, tagger)):
                    fixed = fixed_spans(text)
                    spans = [(*span, True) for span in fixed]
                    if tagged:
                        taken = np.array([span[1:] for span in fixed] or [(0, 0)])
                        spans += [(*s, False) for s in tagged if not ((taken[:, 0] < s[2]) & (taken[:, 1] > s[1])).any()]
                        spans.sort(key=lambda s: (rank[s[0]], s[1]))
                    rows.append([dict(zip(("kind", "start", "end", "fixed"), s)) for s in spans])
            yield pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])))

    rows = docs.select(packed(docs).alias("row"), find(F.coalesce("text", F.lit(""))).alias("found"))
    return rows.select(*unpacked("row", docs.columns, {"personal_data": F.col("found")}))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: fixed spans by kind and as a digest, and all spans as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "personal_data", F.filter("personal_data", lambda s: s["fixed"]).alias("fixed"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("personal_data").alias("spans"))
