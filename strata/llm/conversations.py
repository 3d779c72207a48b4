"""Repair of chat transcripts, so that an optional system turn is followed by user
and assistant turns in alternation.

Each conversation is aligned with target strings of role initials, ``uaua..`` with or
without an ``s`` before it: the Wagner-Fischer edit distance, where an edit keeps a
turn, gives it another role, deletes it or inserts an empty one.  One table serves
targets of every length, as it is filled from their common end.  Ukkonen's bound
limits it: a first alignment close to the diagonal gives a cost, and cells that only
dearer alignments reach are left out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
WHITE_SPACE = " \t\n\v\f\r"
LEGAL_PAIRS = ("su", "ua", "au")
#: What the first, narrow band allows beyond the deletions that must be.
FIRST_SPARE = 10

REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
            "illegal bigint, cost bigint, audit string, repaired array<struct<role:string,text:string>>")


def _table(initials: str, faults: str, spare: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Costs of aligning the turns from ``i`` with the last ``low[i] + k`` characters of
    ``..uaua``, within the band in which an alignment costs at most ``spare`` more than
    the deletions that must be."""
    n = len(initials)
    kept = np.append(np.cumsum([f not in "bd" for f in reversed(faults)], dtype=np.int64)[::-1], 0)
    low = np.maximum(kept - spare // DELETE, 0)
    high = kept + spare // INSERT
    rows: list[np.ndarray] = [np.zeros(0)] * (n + 1)
    rows[n] = INSERT * np.arange(high[n] + 1.0)
    for i in range(n - 1, -1, -1):
        length = np.arange(low[i], high[i] + 1)
        after = np.full(len(length) + 1, np.inf)  # of one character less, up to the same length
        a, b = max(low[i] - 1, low[i + 1]), min(high[i], high[i + 1]) + 1
        after[a - low[i] + 1:b - low[i] + 1] = rows[i + 1][a - low[i + 1]:b - low[i + 1]]
        cost = after[1:] + DELETE
        if faults[i] not in "bd":
            fits = np.where(length % 2 == 1, initials[i] == "a", initials[i] == "u")
            taken = after[:-1] + np.where(fits, 0, REROLE) + (TRUNCATED if faults[i] == "t" else 0)
            cost = np.minimum(cost, np.where(length > 0, taken, np.inf))
        rows[i] = np.minimum.accumulate(cost - INSERT * length) + INSERT * length
    return rows, low


def align(initials: str, faults: str) -> tuple[int, str]:
    """Least cost and its edits, from one initial and one fault for each turn.

    A fault is ``b`` (blank) or ``d`` (duplicate), which must be deleted, ``t``
    (truncated) or ``-``.  Edits are D, I, K or R for delete, insert, keep or new role;
    of equally cheap ones the least in ASCII order is taken.
    """
    n, must = len(initials), DELETE * sum(f in "bd" for f in faults)
    # a leading system turn can be kept once all turns before it are deleted
    systems = [i for i in range(n) if initials[i] == "s" and faults[i] not in "bd"]
    spare = FIRST_SPARE
    while True:
        rows, low = _table(initials, faults, spare)

        def at(i: int, length: int) -> float:
            k = length - low[i]
            return rows[i][k] if 0 <= k < len(rows[i]) else np.inf

        ends = [(at(0, m), "", 0, m) for m in range(low[0] + low[0] % 2, low[0] + len(rows[0]), 2)]
        for i in systems:
            first = DELETE * i + (TRUNCATED if faults[i] == "t" else 0)
            ends += [(first + at(i + 1, m), "D" * i + "K", i + 1, m) for m in range(
                max(2, low[i + 1] + low[i + 1] % 2), low[i + 1] + len(rows[i + 1]), 2)]
        best = min(e[0] for e in ends)
        if best - must <= spare:
            break
        spare = int(best - must)

    def traced(edits: str, i: int, length: int) -> str:
        out = [edits]
        while i < n or length:
            cost = at(i, length)
            if i < n and at(i + 1, length) + DELETE == cost:
                out.append("D")
                i += 1
            elif length and at(i, length - 1) + INSERT == cost:
                out.append("I")
                length -= 1
            else:
                out.append("K" if initials[i] == "ua"[length % 2] else "R")
                i, length = i + 1, length - 1
        return "".join(out)

    return int(best), min(traced(*e[1:]) for e in ends if e[0] == best)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns (``role``, ``text``) after the edits."""
    out: list[dict[str, str]] = []
    rest = iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        out.append({"role": role, "text": text})
    return out


def _repair(rows: list[tuple], aligned: Callable[[str, str], tuple[int, str]]) -> dict:
    """One conversation's result from its rows ``conv_id, turn, role, text`` in order."""
    turns, seen, faults = [(r[2], r[3]) for r in rows], set(), []
    for turn in turns:
        said = turn[1].rstrip(WHITE_SPACE)
        faults.append("b" if not said else "d" if turn in seen else
                      "-" if said[-1] in ".!?" else "t")
        seen.add(turn)
    initials = [role[:1] or " " for role, _ in turns]
    numbers = {r[1] for r in rows if r[1] is not None}
    cost, audit = aligned("".join(initials), "".join(faults))
    return {"conv_id": rows[0][0], "gaps": max(numbers) - min(numbers) + 1 - len(numbers)
            if numbers else 0, "blank": faults.count("b"), "duplicate": faults.count("d"),
            "truncated": faults.count("t"), "illegal": sum(
                a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns``.

    Reads ``conv_id, turn, role, text`` and returns the columns of ``REPAIRED``: turn
    numbers left out (``gaps``), turns whose first fault is to be ``blank``, a
    ``duplicate`` of an earlier one or ``truncated`` (no sentence end), neighbours that
    are no ``LEGAL_PAIRS``, the cost, its edits and the repaired turns.

    Turns are taken by number, NULL first, and where numbers repeat by role and text.
    A NULL role or text counts as one space.  Rows with a NULL ``conv_id`` are one
    conversation.  Other columns are ignored.  Rows are sorted before they reach
    Python, so a task holds one conversation and one batch at a time.
    """
    kinds = to_arrow_schema(StructType.fromDDL(REPAIRED))

    def repair(batches):
        known: dict[tuple[str, str], tuple[int, str]] = {}

        def aligned(initials: str, faults: str) -> tuple[int, str]:
            if len(initials) > 12:
                return align(initials, faults)
            key = ("".join(c if c in "sua" else "-" for c in initials), faults)
            if key not in known:
                known[key] = align(*key)
            return known[key]

        held: list[tuple] = []
        for batch in batches:
            done = []
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and held[0][0] != row[0]:
                    done.append(_repair(held, aligned))
                    held = []
                held.append(row)
            yield pa.RecordBatch.from_pylist(done, kinds)
        if held:
            yield pa.RecordBatch.from_pylist([_repair(held, aligned)], kinds)

    rows = turns.selectExpr("conv_id", "turn", "coalesce(role, ' ') role", "coalesce(text, ' ') text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(repair, REPAIRED))
