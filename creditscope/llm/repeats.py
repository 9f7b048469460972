"""Stretches of words that repeat periodically inside one text, found by seeds on diagonals.

A stretch with period q that repeats at least four times matches itself, moved
by q words, over three periods or more.  So k-grams with q <= k <= 3q occur in
it at every distance q, and never nearer: k = 4, 8, 16, ... serve all periods.
For every k, each k-gram is paired with its next occurrence in the same text;
pairs at one distance that follow one another are a single stretch.

k-grams are compared by number: equal k-grams of a text get one number, and a
k-gram twice as long is the pair of the numbers of its halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm.corpus import slices

LEAST_REPEATS = 4
LEAST_WORDS = 6
RUNS = "array<struct<start:long,length:long,period:long>>"


def _numbers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each distinct pair."""
    return pd.factorize(first * (second.max(initial=0) + 1) + second)[0]


def _next_occurrences(at: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order whose k-gram occurs again, and the distance to its next occurrence."""
    order = np.argsort(number, kind="stable")
    again = number[order[1:]] == number[order[:-1]]
    here, there = at[order[:-1][again]], at[order[1:][again]]
    return here, there - here


def _repeated(at: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keep = np.bincount(number)[number] > 1
    return at[keep], number[keep]


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of each maximal periodic stretch, as rows in order.

    ``words`` numbers the words of several texts one after another, ``text`` says
    which text each belongs to.  No stretch crosses from one text into the next.
    """
    at, number = _repeated(np.arange(len(words)), _numbers(text, words))
    found = [np.zeros((0, 3), np.int64)]
    size = 1
    while len(at):
        if size >= 4:
            here, lag = _next_occurrences(at, number)
            near = (lag <= size) & ((lag > size // 2) | (size == 4))
            here, lag = here[near], lag[near]
            order = np.lexsort((here, lag))
            here, lag = here[order], lag[order]
            fresh = np.flatnonzero(np.append(True, (np.diff(here) != 1) | (np.diff(lag) != 0))[: len(here)])
            last = np.append(fresh[1:], len(here))[: len(fresh)] - 1  # the furthest place that this distance covers
            length = here[last] - here[fresh] + size + lag[fresh]
            long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * lag[fresh])
            found.append(np.stack([here[fresh], length, lag[fresh]], 1)[long])
        whole = np.full(len(words) + size, -1)
        whole[at] = number
        second = whole[at + size]
        both = second >= 0
        at = at[both]
        at, number = _repeated(at, _numbers(number[both], second[both]))
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(texts: list[str]) -> tuple[list[int], list[list[dict]], list[str]]:
    """Word count, runs and collapsed text of each text."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.array([w for words in split for w in words] + [b""], object)[:-1]
    text = np.repeat(np.arange(len(texts)), sizes)
    runs = find_runs(pd.factorize(flat)[0], text)
    start, length, period = runs.T
    change = np.bincount(start + period, minlength=len(flat) + 1) - np.bincount(start + length, minlength=len(flat) + 1)
    kept = np.cumsum(change)[:-1] == 0
    begins = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(text[start], np.arange(len(texts) + 1)).tolist()
    inside = [{"start": s, "length": n, "period": q} for s, n, q in zip((start - begins[text[start]]).tolist(), length.tolist(), period.tolist(), strict=True)]
    collapsed = [b" ".join(flat[a : a + n][kept[a : a + n]]).decode("utf-8", "surrogatepass") for a, n in zip(begins.tolist(), sizes.tolist(), strict=True)]
    return sizes.tolist(), [inside[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], collapsed


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_words, runs and collapsed of every whole text of ``docs``.

    Words are separated by ASCII white space and compare exactly.  A run is a
    stretch of words with smallest period q that no neighbouring word extends, of
    at least six words and four periods: start (first word's number, from 0),
    length and period, in order.  ``collapsed`` keeps only the first period of
    each run, its words joined by one space.  Null and empty texts have no words,
    no runs and an empty ``collapsed``; repeated rows are treated alike.
    """
    schema = T.StructType([docs.schema[key], *T._parse_datatype_string(f"n_words long, runs {RUNS}, collapsed string").fields])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["whole_text"].tolist()
            for part in slices(texts):
                n_words, runs, collapsed = _describe(texts[part])
                yield pd.DataFrame({key: batch[key].iloc[part].array, "n_words": n_words, "runs": runs, "collapsed": collapsed})

    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("whole_text")).mapInPandas(search, schema)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One short row for each row of ``periodic_runs``: its strongest run, and hashes of all runs and of the collapsed text.

    The strongest run has the greatest length / period; of equal ones the first
    counts, then that with the smallest period.  Without runs its columns are null.
    """
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast(RUNS.removeprefix("array<").removesuffix(">"))
    best = F.aggregate("runs", none, lambda best, run: F.when(longer(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", best).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
