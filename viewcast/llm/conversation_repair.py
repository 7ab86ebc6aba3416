"""Repairs the structure of conversations at the least cost.

A sound conversation has role initials ``(s?(ua)+)?``: perhaps a system turn, then user and
assistant in turns. Every row is kept, given another role or deleted, and empty turns may
be inserted. All choices are decided by one number per path: its high digits hold the cost,
and low digits of fixed width spell the edits, first letter highest and zeros after the last.
So the smallest number is the cheapest repair, and of equally cheap ones that whose
letters come first in the alphabet. The path's numbers are built from the last row back, where a
new first letter moves the others down by one digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
LETTERS = "\0DIKR"       # delete, insert, keep, rerole; a letter's place is its digit
_BITS = 3
# States: before the first turn, after the system's, the user's and the assistant's turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_FINAL = (0, 3)
_OUT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "messages array<struct<role: string, text: string>>")


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5       # for a turn that ends without a mark and is not deleted


def cheapest_edits(rows: list[tuple[str, str]], costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of rows ``(role initial, fault)``.

    Faults are ``blank`` and ``duplicate``, which must be deleted, ``truncated`` or none.
    """
    width = _BITS * (3 * len(rows) + 2)      # at most two inserted turns before each row and at the end
    low = (1 << width) - 1

    def first(letter: str, cost: int, rest: int) -> int:
        return (((rest >> width) + cost) << width) + (LETTERS.index(letter) << width - _BITS) + ((rest & low) >> _BITS)

    def with_inserts(plain: dict[int, int]) -> dict[int, int]:
        best = plain
        for _ in range(2):
            added = {s: first("I", costs.insert, best[t]) for (s, role), t in _NEXT.items() if role != "s" and t in best}
            best = {s: min(x[s] for x in (plain, added) if s in x) for s in {**plain, **added}}
        return best

    after = with_inserts(dict.fromkeys(_FINAL, 0))
    for initial, fault in reversed(rows):
        here = {s: first("D", costs.delete, rest) for s, rest in after.items()}
        if fault not in ("blank", "duplicate"):
            extra = costs.truncated if fault == "truncated" else 0
            for (s, role), t in _NEXT.items():
                if t in after:
                    paths = [here[s]] if s in here else []
                    if role != "s":
                        paths.append(first("R", costs.rerole + extra, after[t]))
                    if role == initial:
                        paths.append(first("K", extra, after[t]))
                    if paths:
                        here[s] = min(paths)
        after = with_inserts(here)
    digits, letters = after[0] & low, []
    for at in range(width - _BITS, -1, -_BITS):
        letters.append(LETTERS[digits >> at & 7])
    return after[0] >> width, "".join(letters).rstrip("\0")


def repaired(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """Apply the letters to rows ``(role, text)``."""
    out, left, state = [], iter(rows), 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if state == 2 else "user"
        out.append({"role": role, "text": text})
        state = _NEXT[state, role[0]]
    return out


def repair(turns: list[Any], rows: list[tuple[str, str]], costs: Costs = Costs()) -> tuple:
    """The report of one conversation and its repaired turns, in the order of the output's columns."""
    known = {t for t in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    seen, faults = set(), []
    for row in rows:
        text = row[1].rstrip(SPACE)
        faults.append("blank" if not text else "duplicate" if row in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(row)
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(list(zip(initials, faults)), costs)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            repaired(rows, audit))


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, the faults found (``gaps`` in the turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` rows, ``illegal`` neighbours), the ``cost`` and ``audit``
    letters of the cheapest repair, and the repaired ``messages``. Rows count by turn, nulls
    first, and ties by role and text. Null roles and texts are empty, rows with a null
    ``conv_id`` are one conversation, and other columns are ignored.

    Spark sorts the rows by conversation, and a task holds one conversation at a time.
    """
    def per_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        name, numbers, rows = None, [], []
        for batch in batches:
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and conv != name:
                    done.append((name, *repair(numbers, rows, costs)))
                    numbers, rows = [], []
                name = conv
                numbers.append(turn)
                rows.append((role, text))
            if done:
                yield report(done)
                done = []
        if rows:
            yield report([(name, *repair(numbers, rows, costs))])

    def report(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    kind = turns.schema["conv_id"].dataType
    whole = pa.int64()
    message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    types = [pa.string() if kind.simpleString() == "string" else whole, *[whole] * 6, pa.string(), message]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"]
    conv = F.col("conv_id") if kind.simpleString() == "string" else F.col("conv_id").cast("long")
    ordered = turns.select(conv.alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
                           ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(per_conversation, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {_OUT}")
