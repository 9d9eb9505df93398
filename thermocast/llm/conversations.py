"""Repairs the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns by
turns. Each turn is a symbol: its role's initial and whether it breaks off, or just that it has to
go. What a symbol costs between any two states of a conversation is a matrix over minimum and plus,
so a run of equal symbols is a power of its matrix, put together from cached squares.

Turns pass through a task twice, in the order of their conversation. The way back adds the costs of
what follows, run by run; the way forth takes the cheapest edits. Both keep one batch of turns in
memory, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Costs of edits; keeping or rerolling a turn that breaks off costs ``BROKEN`` more.
DELETE, INSERT, REROLE, BROKEN = 4, 3, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
FOLLOWS = {(EMPTY, "s"): OPENED, (EMPTY, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The state after a turn that is inserted or gets a new role, which the state before decides.
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
ROLES = {ASKED: "user", ANSWERED: "assistant"}
#: The symbol of a turn that has to go.
GONE = "-"
FAR = 1 << 40
#: Columns of a turn that stay beside its edits.
KEPT = ("conv_id", "turn", "fault", "copies")
SPACE = " \t\n\x0b\x0c\r"

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
#: What the repair adds to a turn, for Spark and for Arrow.
ADDED = ("edits string, repaired array<struct<role:string,text:string>>, "
         f"summary struct<{','.join(f'{c}:long' for c in COUNTS)},audit:string,repaired_sha256:string>")
ADDED_ARROW = [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
               pa.struct([*[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])]
Costs = tuple[int, int, int, int]


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cheapest way through ``a`` and then ``b``, between any two states."""
    return (a[:, :, None] + b[None]).min(axis=1)


def _insertions() -> np.ndarray:
    once = np.where(np.eye(4, dtype=bool), 0, FAR)
    once[range(4), NEXT] = INSERT
    return joined(joined(once, once), once)


INSERTIONS = _insertions()
#: The cheapest end of a conversation from each state.
CLOSING: Costs = tuple(INSERTIONS[:, [EMPTY, ANSWERED]].min(axis=1).tolist())


@lru_cache(maxsize=None)
def power(symbol: str, doublings: int) -> np.ndarray:
    """What 2**doublings turns with one symbol cost, with insertions before each."""
    if doublings:
        half = power(symbol, doublings - 1)
        return joined(half, half)
    once = np.where(np.eye(4, dtype=bool), DELETE, FAR)
    if symbol != GONE:
        extra = BROKEN * symbol.endswith("!")
        for state in range(4):
            once[state, NEXT[state]] = min(once[state, NEXT[state]], REROLE + extra)
            kept = FOLLOWS.get((state, symbol[0]))
            if kept is not None:
                once[state, kept] = min(once[state, kept], extra)
    return joined(INSERTIONS, once)


@lru_cache(maxsize=1 << 16)
def before(symbol: str, count: int, after: Costs) -> Costs:
    """Costs from each state on before ``count`` turns with one symbol, given those after them."""
    costs = np.array(after)
    for place in range(count.bit_length()):
        if count >> place & 1:
            costs = (power(symbol, place) + costs).min(axis=1)
    return tuple(costs.tolist())


@lru_cache(maxsize=1 << 16)
def chosen(symbol: str, left: int, end: Costs, state: int) -> tuple[str, tuple[int, ...], int]:
    """The edits for one turn in ``state``, the states after each turn that they leave, and their cost.

    ``left`` turns with the same symbol follow, then ``end``. Of equally cheap edits, the letter that
    comes first is taken: delete, insert, keep, rerole. This gives the first of the cheapest audits.
    """
    after = before(symbol, left, end)
    here, extra = before(symbol, 1, after), BROKEN * symbol.endswith("!")
    edits, left_behind, cost = "", [], 0
    while True:
        follow, kept = NEXT[state], FOLLOWS.get((state, symbol[0]))
        if DELETE + after[state] == here[state]:
            return edits + "D", tuple(left_behind), cost + DELETE
        if INSERT + here[follow] == here[state]:
            edits, cost, state = edits + "I", cost + INSERT, follow
            left_behind.append(state)
        elif kept is not None and extra + after[kept] == here[state]:
            return edits + "K", (*left_behind, kept), cost + extra
        else:
            return edits + "R", (*left_behind, follow), cost + REROLE + extra


def _add_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way back: for each turn, the turns left in its run, the costs after the run, and whether it is the last."""
    conversation, run, left, end = object(), None, 0, CLOSING
    for batch in batches:
        ends, lefts, lasts = [], [], []
        for key, symbol in zip(batch.column("conversation").to_pylist(), batch.column("symbol").to_pylist()):
            lasts.append(key != conversation)
            if key != conversation:
                conversation, run, left, end = key, symbol, 0, CLOSING
            elif symbol != run:
                # Turns that have to go cost the same from every state.
                costs = end if run == GONE else before(run, left, end)
                run, left, end = symbol, 0, tuple(c - min(costs) for c in costs)
            ends.append(end)
            lefts.append(left)
            left += 1
        added = [pa.array(lefts, pa.int64()), pa.array(ends, pa.list_(pa.int64())), pa.array(lasts, pa.bool_())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "left", "end", "last"])


class _Conversation:
    """What is known of a conversation up to a turn."""

    def __init__(self, key):
        self.key, self.state, self.initial = key, EMPTY, None
        self.counts = dict.fromkeys(COUNTS[1:], 0)
        self.first = self.turn = None
        self.turns = 0
        self.audit: list[str] = []
        self.digest, self.written = hashlib.sha256(), False

    def see(self, turn: int | None, role: str, fault: str, copies: int) -> None:
        """Count a turn as it stands."""
        if fault:
            self.counts[fault] += copies
        initial = role[:1]
        self.counts["illegal"] += (self.initial is not None and self.initial + initial not in ("su", "ua", "au")) + copies - 1
        self.initial = initial
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.turn
            self.turn = turn

    def write(self, role: str, text: str) -> dict[str, str]:
        self.digest.update((("\n" if self.written else "") + role + ":" + text).encode())
        self.written = True
        return {"role": role, "text": text}

    def summary(self) -> dict:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return {"gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way forth: take the cheapest edits of each turn."""
    now = None
    for batch in batches:
        edits, repaired, summaries = [], [], []
        names = ("conversation", "turn", "role", "text", "fault", "copies", "symbol", "left", "end", "last")
        for key, turn, role, text, fault, copies, symbol, left, end, last in zip(*[batch.column(n).to_pylist() for n in names]):
            if now is None or key != now.key:
                now = _Conversation(key)
            now.see(turn, role, fault, copies)
            written = []
            if symbol == GONE:
                letters, cost = "D" * copies, DELETE * copies
            else:
                letters, states, cost = chosen(symbol, left, tuple(end), now.state)
                for letter, state in zip(letters, states):
                    now.state = state
                    written.append(now.write(role if letter == "K" else ROLES[state], "" if letter == "I" else text))
            while last and now.state not in (EMPTY, ANSWERED):
                now.state = NEXT[now.state]
                letters, cost = letters + "I", cost + INSERT
                written.append(now.write(ROLES[now.state], ""))
            now.audit.append(letters)
            now.counts["cost"] += cost
            edits.append(letters)
            repaired.append(written)
            summaries.append(now.summary() if last else None)
        added = [pa.array(values, kind) for values, kind in zip((edits, repaired, summaries), ADDED_ARROW)]
        yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in KEPT], *added], names=[*KEPT, "edits", "repaired", "summary"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit ``turns`` (conv_id, turn, role, text) so that roles follow each other as they should.

    Turns are taken in order of ``turn``, nulls first, ties by role and text. A turn's first fault
    counts: ``blank`` without anything but white space, ``duplicate`` if role and text were there
    before, ``truncated`` unless it ends in a full stop, question or exclamation mark. Blank turns and
    duplicates have to go; others may be kept, get another role or go, and empty ones may be inserted.

    One row for each different turn, in which ``copies`` counts equal rows: ``fault`` (empty if none),
    ``edits`` (letters of delete, insert, keep, rerole), ``repaired`` (the turns with role and text
    that take its place), and in the last row of a conversation its ``summary``: ``gaps`` in the
    numbers, faults, neighbours whose roles don't fit, the cost and letters of all edits, and the SHA-256
    of the repaired turns as ``role:text`` lines. Null roles and texts count as one space; other
    columns are left out, and an empty table gives no rows.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    said = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256).alias("said")
    # Equal turns are counted before the shuffle; the first place of each text is a small table of its own.
    copies = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).select("*", said)
    first = rows.groupBy(said).agg(F.min(F.struct("turn")).alias("first"))
    ending = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = (F.when(ending == "", "blank").when(~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated").otherwise(""))
    # Of equal turns, the first may stay; the others are duplicates unless they are blank.
    more = F.when(F.col("fault").isin("blank", "duplicate"), F.array(F.struct("fault", "copies"))).otherwise(F.array(
        F.struct("fault", F.lit(1).cast("long").alias("copies")), F.struct(F.lit("duplicate").alias("fault"), (F.col("copies") - 1).alias("copies"))))
    found = copies.join(first, "said").withColumn("fault", fault).select("conv_id", "turn", "role", "text", F.posexplode(more).alias("again", "part"))
    initial = F.substring("role", 1, 1)
    symbol = (F.when(F.col("part.fault").isin("blank", "duplicate"), GONE)
              .otherwise(F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), F.when(F.col("part.fault") == "truncated", "!").otherwise(""))))
    # Python needs one comparable key whatever the type of the ids.
    found = found.where("part.copies > 0").select(F.to_json(F.struct("conv_id")).alias("conversation"), "conv_id", "turn", "role", "text", "again",
                                                  "part.fault", "part.copies", symbol.alias("symbol"))
    order = ["conversation", "turn", "role", "text", "again"]
    back = found.repartition("conversation").sortWithinPartitions(*[F.col(c).desc_nulls_last() for c in order])
    with_costs = found.schema.fields + T.StructType.fromDDL("left long, end array<long>, last boolean").fields
    forth = back.mapInArrow(_add_costs, T.StructType(with_costs)).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    return forth.mapInArrow(_edit, T.StructType([found.schema[c] for c in KEPT] + T.StructType.fromDDL(ADDED).fields))


def repair_summaries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of each ``conv_id`` in ``conversations``, with zeros and an empty audit where ``turns`` has no row."""
    found = repair_conversations(turns).where(F.col("summary").isNotNull()).select(F.col("conv_id").alias("id"), "summary.*")
    ids = conversations.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [name for name in found.columns if name != "id"]
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in columns])
