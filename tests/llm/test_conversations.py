"""Repaired conversations against a plain search for the cheapest edits. All turns are made up."""

import hashlib
import random
from functools import lru_cache

from thermocast.llm.conversations import repair_conversations, repair_summaries

TURNS = "conv_id long, turn long, role string, text string"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Faults, cost, audit and digest of one conversation, from all edits of all its turns."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(at, state, inserted):
        """The cheapest rest: cost, letters, and what it leaves."""
        ways = []
        if at == len(rows):
            if state in ("", "a"):
                ways.append((0, "", ()))
        else:
            _, role, text = rows[at]
            cost, letters, rest = best(at + 1, state, 0)
            ways.append((4 + cost, "D" + letters, rest))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                for to in "sua":
                    if STEPS.get((state, to)):
                        cost, letters, rest = best(at + 1, to, 0)
                        if role[:1] == to:
                            ways.append((extra + cost, "K" + letters, ((role, text), *rest)))
                        if to != "s":
                            ways.append((3 + extra + cost, "R" + letters, ((NAMES[to], text), *rest)))
        if inserted < 3:
            for to in "ua":
                if STEPS.get((state, to)):
                    cost, letters, rest = best(at, to, inserted + 1)
                    ways.append((3 + cost, "I" + letters, ((NAMES[to], ""), *rest)))
        return min(ways) if ways else (10 ** 9, "", ())

    cost, audit, left = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest())


def check(spark, conversations):
    rows = [(c, *row) for c, turns in conversations.items() for row in turns]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in repair_summaries(table, table).collect()}
    assert got == {c: plain_repair(turns) for c, turns in conversations.items() if turns}


def test_random_conversations_have_the_cheapest_edits(spark):
    draw = random.Random(11)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "I was cut", "so\n", "", " \t", None, "Well. ", "a.", "b.", "c.", "d.", "e", "f", "é?"]
    check(spark, {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 11))] for c in range(400)})


def test_sound_conversations_stay(spark):
    good = [(0, "system", "Be kind."), (1, "user", "Hello!"), (2, "assistant", "Hello.")]
    check(spark, {1: good, 2: good[1:], 3: good[:1]})
    table = spark.createDataFrame([(1, *row) for row in good], TURNS)
    assert [r.edits for r in repair_conversations(table).orderBy("turn").collect()] == ["K", "K", "K"]


def test_long_runs_and_many_copies(spark):
    run = [(k, "user", f"Question {k}?") for k in range(150)]
    copies = [(3, "user", "Again.")] * 200 + [(4, "assistant", "Again.")] * 3 + [(5, "user", "Again.")] * 50 + [(6, "user", "")] * 9
    check(spark, {1: run, 2: copies, 3: [(None, "assistant", f"{k}") for k in range(60)]})


def test_the_repaired_turns_are_what_the_digest_covers(spark):
    rows = [(1, 0, "assistant", "Hi."), (1, 1, "user", "Who is"), (1, 2, "user", "Who?"), (1, 3, "tool", "Me.")]
    found = repair_conversations(spark.createDataFrame(rows, TURNS)).orderBy("turn").collect()
    left = [f"{t.role}:{t.text}" for r in found for t in r.repaired]
    assert found[-1].summary.repaired_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()
    assert [line.split(":")[0] for line in left] == ["user", "assistant"] * (len(left) // 2)


def test_empty_tables_and_ids_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_conversations(none).count() == 0 and repair_summaries(none, none).count() == 0
    only, = repair_summaries(none, spark.createDataFrame([(7, 1, "user", "x")], TURNS)).collect()
    assert tuple(only) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
