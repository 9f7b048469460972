"""Cheapest repair of chat conversations, found as the lightest derivation of a well-formed one.

A well-formed conversation is empty, or has one system turn at most, first, and
then pairs of a user's and an assistant's turn.  Turns may be kept, given
another role or deleted, and empty turns inserted, each at a price.  An item
states that the turns up to some place can end in some role; edits deduce items
from others.  The agenda always finalises its lightest item, ordered by cost,
place and audit (the edits' initials).  No edit makes an item lighter, so the
first derivation of the goal to be finalised is the lightest of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ENDINGS = (b".", b"!", b"?")
#: The role that may follow what an item ends in: nothing yet, a system, a user's or an assistant's turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns that one agenda derives at a time; audits of longer conversations are joined from its results.
BLOCK_TURNS = 200
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURN = "struct<role:string,text:string>"


@lru_cache(maxsize=20_000)
def _derive(turns: tuple[tuple[str, str], ...], start: str) -> dict[str, tuple[int, str]]:
    """Lightest cost and audit for each role that ``turns`` can end in, behind a turn of role ``start``.

    Each turn is its role's initial and its fault: blank, duplicate, truncated or none.
    """
    agenda, final = [(0, 0, "", start)], {}
    while agenda and len(final) < 4 * (len(turns) + 1):
        cost, place, audit, role = heappop(agenda)
        if (place, role) in final:
            continue
        final[place, role] = cost, audit
        for new in NEXT[role]:
            if new in ROLES:
                heappush(agenda, (cost + INSERT, place, audit + "I", new))
        if place == len(turns):
            continue
        initial, fault = turns[place]
        heappush(agenda, (cost + DELETE, place + 1, audit + "D", role))
        if fault in ("blank", "duplicate"):
            continue
        kept = cost + TRUNCATED * (fault == "truncated")
        for new in NEXT[role]:
            if new == initial:
                heappush(agenda, (kept, place + 1, audit + "K", new))
            elif new in ROLES:
                heappush(agenda, (kept + REROLE, place + 1, audit + "R", new))
    return {role: weight for (place, role), weight in final.items() if place == len(turns)}


def lightest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost of making ``turns`` well-formed, and the first in ASCII order of the audits that reach it."""
    reached = {"": (0, "")}
    for first in range(0, len(turns), BLOCK_TURNS):
        block = tuple(turns[first : first + BLOCK_TURNS])
        ends: dict[str, tuple[int, str]] = {}
        for start, (cost, audit) in reached.items():
            for role, (more, edits) in _derive(block, start).items():
                ends[role] = min(ends.get(role, (1 << 62, "")), (cost + more, audit + edits))
        reached = ends
    return min(reached[role] for role in ("", "a") if role in reached) if turns else (0, "")


def _faults(turns: list[tuple[str, str]]) -> Iterator[str]:
    seen = set()
    for role, text in turns:
        said = text.encode("utf-8", "surrogatepass").rstrip()
        yield "blank" if not said else "duplicate" if (role, text) in seen else "" if said.endswith(ENDINGS) else "truncated"
        seen.add((role, text))


def _apply(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The repaired turns; how many there are tells whether the first is a system turn, so the audit is enough."""
    size = len(audit) - audit.count("D")
    wanted = iter(("s" if size % 2 else "") + "ua" * (size // 2))
    left, out = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            initial = next(wanted)
            out.append({"role": role if edit == "K" else ROLES[initial], "text": text})
    return out


def _repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    numbers = {n for n, _, _ in turns if n is not None}
    said = [(role, text) for _, role, text in turns]
    faults = list(_faults(said))
    initials = [role[:1] for role, _ in said]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = lightest_repair(list(zip(initials, faults, strict=True)))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, _apply(said, audit)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key``, gaps, blank, duplicate, truncated, illegal, cost, audit and repaired, one row per conversation.

    Turns count in order of ``turn``, nulls first, then of role and text; null
    roles and texts count as one space.  The counts describe the turns as they
    are: missing numbers, turns without a visible character, turns that repeat an
    earlier one of the same role, turns that do not end a sentence, and
    neighbours whose roles do not follow each other.  audit has one letter for
    each edit: K (keep), R (other role), D (delete), I (insert); of equally cheap
    repairs the first in ASCII order is taken.  ``repaired`` holds the resulting
    turns.  A conversation is one value of the result, so it has to fit into memory.
    An empty table gives an empty result.
    """
    long, string = T.LongType(), T.StringType()
    fields = [T.StructField(name, long) for name in COUNTS] + [T.StructField("audit", string), *T._parse_datatype_string(f"repaired array<{TURN}>").fields]
    schema = T.StructType([turns.schema[key], *fields])
    said = F.struct(F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    whole = turns.groupBy(F.col(key)).agg(F.sort_array(F.collect_list(said)).alias("said"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_repair([(t["turn"], t["role"], t["text"]) for t in said]) for said in batch["said"]]
            if found:
                yield pd.DataFrame({key: batch[key].array, **dict(zip(schema.names[1:], map(list, zip(*found, strict=True)), strict=True))})

    return whole.mapInPandas(repair, schema)


def repair_digests(repaired: DataFrame, keys: DataFrame, key: str = "conv_id") -> DataFrame:
    """The counts, cost and audit of each of ``keys``, with a hash of the repaired turns; zeros where no turn was left."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    hashed = repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
    empty = {name: 0 for name in COUNTS} | {"audit": "", "repaired_sha256": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"}
    named = hashed.withColumnRenamed(key, "named")
    return keys.join(named, keys[key].eqNullSafe(named["named"]), "left").drop("named").fillna(empty)
