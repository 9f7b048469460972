"""Sets of word n-grams: building them from whole texts, and comparing two of them exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm.corpus import hashed_ngrams, hashed_words, slices
from creditscope.operators.sizing import join_small, materialize

#: Bits of an n-gram's fingerprint that select its counter; rare n-grams are told from frequent ones by it.
COUNTER_BITS = 18


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted 64-bit fingerprints of the distinct word n-grams of each text.

    Words are separated by ASCII white space, A-Z count as a-z.  A text with
    fewer words has one n-gram of all of them, a text without words has none.
    """
    hashed, sizes = hashed_words([t.encode("utf-8", "surrogatepass").lower().split() for t in texts])
    full = hashed_ngrams(hashed, words)
    sets = []
    for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
        first = end - size
        sets.append(np.unique(full[first : end - words + 1] if size >= words else hashed_ngrams(hashed[first:end], size) if size else full[:0]))
    return sets


def map_sets(docs: DataFrame, key: str, text: str, words: int, schema: str, make: Callable[[np.ndarray], tuple]) -> DataFrame:
    """One row per text: its key and what ``make`` returns for its set, as columns of ``schema``."""
    out = T.StructType([T.StructField("key", docs.schema[key].dataType), *T._parse_datatype_string(schema).fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                made = [make(s) for s in shingle_sets(texts[part], words)]
                columns = dict(zip(out.names[1:], map(list, zip(*made, strict=True)), strict=True))
                yield pd.DataFrame({"key": batch["key"].iloc[part].array, **columns})

    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(run, out)


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Shared n-grams that sets of sizes ``a`` and ``b`` need, to agree to ``percent`` per cent of their union."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent))


def sets_of_pairs(pairs: DataFrame, docs: DataFrame, key: str, text: str, words: int, schema: str, make: Callable[[np.ndarray], tuple]) -> DataFrame:
    """What ``make`` returns for the sets of all texts that ``pairs`` (a, b) name, one row for each key."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    texts = join_small(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), wanted, "key", "left_semi")
    return materialize(map_sets(texts, "key", "text", words, schema, make))


def shingle_counts(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How many n-grams of all texts fall on each of the 2**COUNTER_BITS counters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                found = np.concatenate(shingle_sets(texts[part], words))
                total += np.bincount((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    whole = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = whole.mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[rows["counter"]] = rows["n"]
    return counts


def rarest_shingles(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """key, n (size of its set) and prefix, the rarest n-grams of the set, rarest first.

    Two sets that agree to ``percent`` per cent of their union have one of these in common.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text, words))  # 2 MB at every size

    def rarest(s: np.ndarray) -> tuple:
        places = (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
        longest = len(s) + 1 - -(-percent * len(s) // 100) if len(s) else 0
        first = np.lexsort((s, counts.value[places]))[:longest]
        return len(s), s[first].view(np.int64)

    return map_sets(docs, key, text, words, "n int, prefix array<long>", rarest)


def confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) of keys whose whole sets agree to ``percent`` per cent of their union."""
    sets = sets_of_pairs(pairs, docs, key, text, words, "shingles array<long>", lambda s: (s.view(np.int64),))
    both = pairs.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return both.where(shared * 100 >= percent * (F.size("in_a") + F.size("in_b") - shared)).select("a", "b")
