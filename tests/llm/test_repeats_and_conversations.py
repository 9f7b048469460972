"""Periodic runs and conversation repair against brute force.  All texts and chat turns are made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from creditscope.llm import conversations, repeats

DOCS = "doc_id long, text string, runs int, n_words string"
TURNS = "conv_id long, turn long, role string, text string, audit int, cost string"


def runs_by_comparison(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch with at least six words and four smallest periods, by trying all periods."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            inside = any(q % p == 0 and s <= start and s + m >= start + length for s, m, p in found)
            if end > start and length >= max(6, 4 * q) and not inside:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_trying_all_periods(spark):
    draw = random.Random(1)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x " * 50_000]
    for _ in range(400):
        text = [draw.choice("ab") for _ in range(draw.randint(0, 30))]
        for _ in range(draw.randint(0, 3)):
            period = [draw.choice("abcdef") for _ in range(draw.randint(1, 12))]
            text += (period * 9)[: draw.randint(1, 9 * len(period))] + [draw.choice("abé") for _ in range(draw.randint(0, 5))]
        texts.append(draw.choice([" ", "\n\t"]).join(text))
    got = repeats.periodic_runs(spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        words = (text or "").split()
        want = [(0, 50_000, 1)] if len(words) == 50_000 else runs_by_comparison(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == want and row.n_words == len(words)
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_digest_names_the_strongest_run_and_handles_texts_without_one(spark):
    docs = spark.createDataFrame([(0, "a a a a a a b c b c b c b c b c b c b c", 1, ""), (1, "no run", 1, ""), (2, "a b a b a b a b x c d c d c d c d", 1, "")], DOCS)
    first, none, tie = repeats.run_digests(repeats.periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 6, 14, 2, 7000)
    assert first.runs_sha256 == sha256(b"0,6,1\n6,14,2\n").hexdigest() and first.collapsed_sha256 == sha256(b"a b c").hexdigest()
    assert tuple(none)[1:6] == (0, None, None, None, None) and none.collapsed_sha256 == sha256(b"no run").hexdigest()
    assert tuple(tie)[1:6] == (2, 0, 8, 2, 4000)
    assert repeats.periodic_runs(docs.limit(0)).count() == 0


def cheapest_by_trying_all(turns: list[tuple[str, str]], limit: int) -> tuple[int, str]:
    """Least (cost, audit) among all edits that cost at most ``limit``."""
    found = []

    def go(i: int, role: str, cost: int, audit: str) -> None:
        if cost > limit:
            return
        if i == len(turns) and role in ("", "a"):
            found.append((cost, audit))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[role]
        for new in follows.replace("s", ""):
            go(i, new, cost + 3, audit + "I")
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, role, cost + 4, audit + "D")
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                for new in follows:
                    if new == initial:
                        go(i + 1, new, cost + extra, audit + "K")
                    if new != "s":
                        go(i + 1, new, cost + extra + 3, audit + "R")

    go(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("block", [conversations.BLOCK_TURNS, 2])
def test_repair_is_the_cheapest_of_all(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    draw = random.Random(2)
    for _ in range(600):
        turns = [(draw.choice("suuaat "), draw.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 6))]
        got = conversations.lightest_repair(turns)
        assert got == cheapest_by_trying_all(turns, got[0])


def test_conversations_are_counted_and_repaired(spark):
    rows = [
        (1, 1, "user", "Hello there."), (1, 2, "assistant", "Good day!"), (1, 5, "assistant", "Good day!"), (1, 6, "user", " \t"),
        (2, None, "assistant", "Who is it?"), (2, 3, "system", "Be brief."), (2, 4, None, None),
        (None, 1, "user", "A question"), (None, 2, "assistant", "An answer."),
        *((3, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1000)),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    repaired = conversations.repair_conversations(turns)
    got = {r.conv_id: r for r in repaired.collect()}
    assert tuple(got[1])[1:8] == (2, 1, 1, 0, 1, 8, "KKDD")
    assert [(t.role, t.text) for t in got[1].repaired] == [("user", "Hello there."), ("assistant", "Good day!")]
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 2, 10, "RRD")
    assert tuple(got[None])[1:8] == (0, 0, 0, 1, 0, 3, "KK")
    assert got[3].audit == "K" * 1000 and len(got[3].repaired) == 1000
    assert repaired.limit(0).count() == 0 and conversations.repair_conversations(turns.limit(0)).count() == 0
    keys = spark.createDataFrame([(1,), (7,), (None,)], "conv_id long")
    digests = {r.conv_id: r for r in conversations.repair_digests(repaired, keys).collect()}
    assert digests[1].repaired_sha256 == sha256(b"user:Hello there.\nassistant:Good day!").hexdigest()
    assert tuple(digests[7])[1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert digests[None].cost == 3 and len(digests) == 3
