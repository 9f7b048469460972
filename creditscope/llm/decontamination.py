"""Benchmark passages in training text: shared word pairs, the rarest first, seed an alignment that tolerates edits.

The benchmark is taken in blocks of bounded size, each sent to all tasks, so
documents are read in place and never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm.corpus import hashed_words, read_table, slices

#: Characters of benchmark text in one block.
BLOCK_CHARS = 8_000_000
#: Pairs of a seed in a text with a place in an item, and cells of an alignment table, that a task holds at a time.
PAIRS, CELLS = 1_000_000, 2_000_000
#: Words of a text are counted by class, for each stretch of so many, to rule out items before they are aligned.
CLASSES, STRETCH = 1024, 128
#: Words of an item that are looked up before all others.
FIRST_WORDS = 8
#: What a replaced, missing or added word costs; an equal word earns 1.
EDIT_COST = 0.5
PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: str) -> list[bytes]:
    """Lower-case words of a text; ASCII punctuation separates like white space."""
    return text.lower().encode("utf-8", "surrogatepass").translate(PUNCTUATION).split()


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``items`` within the same row of ``texts``, and the position behind its last word."""
    steps = (EDIT_COST * np.arange(texts.shape[1] + 1)).astype(np.float32)
    row = np.zeros((len(texts), texts.shape[1] + 1), np.float32)
    best, end = np.zeros(len(texts), np.float32), np.zeros(len(texts), np.int64)
    for word in items.T:
        new = np.maximum(row - np.float32(EDIT_COST), 0)
        replaced = row[:, :-1] + np.where(texts == word[:, None], np.float32(1), np.float32(-EDIT_COST))
        np.maximum(new[:, 1:], replaced, out=new[:, 1:])
        row = np.maximum.accumulate(new + steps, axis=1) - steps  # words that only the text has
        better = np.flatnonzero(row.max(1) > best)
        end[better] = row[better].argmax(1)
        best[better] = row[better, end[better]]
    return best, end


def most(inside: np.ndarray) -> np.ndarray:
    """What no alignment exceeds if ``inside`` tells which words of an item (row) the text has: each other word costs an edit."""
    total = np.zeros((len(inside), inside.shape[1] + 1), np.float32)
    np.cumsum(np.where(inside, np.float32(1), np.float32(-EDIT_COST)), axis=1, out=total[:, 1:])
    return (total - np.minimum.accumulate(total, axis=1)).max(1)


def class_counts(words: np.ndarray) -> np.ndarray:
    """How many words of each class (number modulo CLASSES) stand before each stretch of a text; the last row counts all."""
    stretches = -(-len(words) // STRETCH)
    known = np.flatnonzero(words >= 0)
    counts = np.bincount((known // STRETCH + 1) * CLASSES + words[known] % CLASSES, minlength=(stretches + 1) * CLASSES)
    return np.cumsum(counts.astype(np.int32).reshape(-1, CLASSES), axis=0, dtype=np.int32)


def enough(score: np.ndarray, length: np.ndarray, least: float) -> np.ndarray:
    """Whether alignments of items with ``length`` words count as finds.

    More than half of ``length`` + 1 means that two equal words stand side by
    side, as each gap between equal words costs an edit.  So no find lacks a seed.
    """
    return (score >= least * length) & ((2 * score > length + 1) | (score == length))


def spare(seeds: np.ndarray, length: np.ndarray, least: float) -> np.ndarray:
    """How many words of an item may be absent from a find with at most ``seeds`` pairs of equal neighbours.

    An alignment of m equal words and e edits earns m - e / 2 and has at least
    m - 1 - e such pairs, so few pairs demand many equal words.
    """
    twice = np.minimum(np.maximum(np.ceil(2 * least * length), length + 2), 2 * length)
    return length + 1 + seeds - twice


@dataclass
class Items:
    """One block of benchmark items; words are numbered, ``seeds`` holds each pair of neighbours, sorted."""

    ids: list
    vocabulary: np.ndarray
    words: np.ndarray
    first: np.ndarray
    length: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Items:
        hashed, length = hashed_words([plain_words(t) for t in texts])
        vocabulary, words = np.unique(hashed, return_inverse=True)
        first = np.cumsum(length) - length
        item = np.repeat(np.arange(len(ids)), length)
        place = np.arange(len(words)) - first[item]
        at = np.flatnonzero((place + 1 < length[item]) | (length[item] == 1))
        seeds = np.where(length[item[at]] == 1, words[at] - len(vocabulary), words[at] * len(vocabulary) + np.append(words, 0)[at + 1])
        order = np.argsort(seeds, kind="stable")
        at = at[order]
        return cls(ids, vocabulary, words, first, length, seeds[order], item[at], place[at])

    def numbered(self, hashed: np.ndarray) -> np.ndarray:
        """Numbers of words by their fingerprints; -1: in no item."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashed), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashed, at, -1)

    def hits(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions where a seed begins, its first place in ``seeds`` and how many places hold it; rare seeds come first."""
        pair = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0) & (owner[:-1] == owner[1:]))
        single = np.flatnonzero(words >= 0) if self.seeds[0] < 0 else pair[:0]  # items of one word
        at = np.append(pair, single)
        seed = np.append(words[pair] * len(self.vocabulary) + words[pair + 1], words[single] - len(self.vocabulary))
        first = np.searchsorted(self.seeds, seed)
        holders = np.searchsorted(self.seeds, seed, side="right") - first
        order = np.argsort(holders, kind="stable")
        order = order[np.searchsorted(holders[order], 1) :]
        return at[order], first[order], holders[order]

    def matches(self, hashed: np.ndarray, sizes: np.ndarray, least: float) -> pd.DataFrame:
        """row, item, score and end_word of each find in texts of ``sizes`` words, given one after another.

        Every seed counts, however common.  Rare ones are tried first, and an
        item that they show to be in a text as a whole is not tried there again.
        """
        words, owner = self.numbered(hashed), np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        at, first, holders = self.hits(words, owner)
        counts = class_counts(words)
        found = [pd.DataFrame({"row": at[:0], "item": at[:0], "score": np.zeros(0), "end_word": at[:0]})]
        whole = at[:0]
        load = np.cumsum(holders)
        cuts = np.flatnonzero(np.diff(load // PAIRS)) + 1
        per_text = np.bincount(owner[at], minlength=len(sizes))
        for part, f, n in zip(np.split(at, cuts), np.split(first, cuts), np.split(holders, cuts), strict=True):
            seed = np.repeat(f - (np.cumsum(n) - n), n) + np.arange(n.sum())
            a, item = np.repeat(part, n), self.item[seed]
            start, row = a - self.place[seed], owner[a]
            name = row * len(self.ids) + item
            # alignments whose diagonals start within one length of the item are judged together
            area = pd.DataFrame({"name": name, "cell": start // self.length[item], "start": start})
            if len(whole):
                area = area[~np.isin(name, whole)]
            name, seeds = np.unique(name, return_counts=True)
            area = area.groupby(["name", "cell"], sort=False)["start"].agg(["min", "max"]).reset_index()
            row, item = np.divmod(area["name"].to_numpy(), len(self.ids))
            length = self.length[item]
            seeds = seeds[np.searchsorted(name, area["name"])] + (per_text - np.bincount(owner[part], minlength=len(sizes)))[row]
            reach = np.minimum(length, (length * max(0.0, 1 - least) / EDIT_COST).astype(np.int64) + 1)
            low = np.maximum(area["min"].to_numpy() - reach, ends[row] - sizes[row])
            high = np.minimum(area["max"].to_numpy() + length + reach, ends[row])
            which, score, end = self._judged(words, counts, item, low, high, spare(seeds, length, least), least)
            row, item = row[which], item[which]
            found.append(pd.DataFrame({"row": row, "item": item, "score": score / self.length[item], "end_word": end - (ends[row] - sizes[row])}))
            whole = np.append(whole, (row * len(self.ids) + item)[score == self.length[item]])
        return pd.concat(found).sort_values(["row", "item", "score", "end_word"], ascending=[True, True, False, True]).drop_duplicates(["row", "item"])

    def _judged(self, words: np.ndarray, counts: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray, absent: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
        """Number, score and end of each stretch of ``words`` (from ``low`` to ``high``) that holds its item but for ``absent`` words at most."""

        def inside(part: np.ndarray, columns: int | None = None) -> np.ndarray:
            classes = self._words_of(item[part], columns) % CLASSES
            before, behind = (low[part] // STRETCH)[:, None], ((high[part] - 1) // STRETCH + 1)[:, None]
            return counts[behind, classes] > counts[before, classes]

        out = [(item[:0], np.zeros(0, np.float32), item[:0])]
        for part in self._batches(item, 1):
            first = np.minimum(self.length[item[part]], FIRST_WORDS)
            part = part[((np.arange(FIRST_WORDS) < first[:, None]) & ~inside(part, FIRST_WORDS)).sum(1) <= absent[part]]
            if not len(part):
                continue
            length, present = self.length[item[part]], inside(part)
            near = part[enough(most(present & (np.arange(present.shape[1]) < length[:, None])), length, least)]
            for some in self._batches(item[near], 4):  # a stretch is at most four times as long as its item
                some = near[some]
                place = low[some][:, None] + np.arange((high - low)[some].max())
                texts = np.where(place < high[some][:, None], words[np.minimum(place, len(words) - 1)], -1)
                score, end = align(self._words_of(item[some]), texts)
                good = enough(score, self.length[item[some]], least)
                out.append((some[good], score[good], (low[some] + end)[good]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def _batches(self, item: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Places in ``item`` by the length of the items, in batches of about CELLS cells, ``width`` for each word."""
        order = np.argsort(self.length[item], kind="stable")
        return iter(np.split(order, np.flatnonzero(np.diff(np.cumsum(self.length[item[order]] * width) // CELLS)) + 1) if len(order) else [])

    def _words_of(self, item: np.ndarray, columns: int | None = None) -> np.ndarray:
        """The words of each item in a row, or the first ``columns`` of them, filled up with -2."""
        column, length = np.arange(columns or self.length[item].max()), self.length[item][:, None]
        return np.where(column < length, self.words[np.minimum(self.first[item][:, None] + column, len(self.words) - 1)], -2)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Items]:
    """The benchmark's items with at least one word, in blocks of about BLOCK_CHARS characters."""
    rows = benchmark.select(F.col(item).alias("id"), F.col(text).alias("text")).dropna().persist()
    blocks = 1 + (rows.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas()
        part = part[[bool(plain_words(t)) for t in part["text"]]]
        if len(part):
            yield Items.of(part["id"].tolist(), part["text"].tolist())
    rows.unpersist()


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``key``, ``item``, score and end_word for each document that holds a benchmark item.

    The score is the best local alignment over the item's words: 1 for a whole
    copy, less for edits; pairs below ``least`` are left out, and so are edited items of
    n words that earn no more than (n + 1) / 2.  Case and ASCII punctuation do
    not count.  Null texts and items, and items without a word, match nothing;
    items of one or two words are found only as a whole.  Rows that repeat a key,
    or an item, give a row each.  Documents are read once for each BLOCK_CHARS
    characters of benchmark.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([docs.schema[key], T.StructField("item", T.IntegerType()), T.StructField("score", T.DoubleType()), T.StructField("end_word", T.LongType())])
    spark = docs.sparkSession

    def search(items: Items) -> DataFrame:
        block = spark.sparkContext.broadcast(items)  # bounded by BLOCK_CHARS

        def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys, texts = batch[key], batch["text"].tolist()
                for part in slices(texts):
                    hashed, sizes = hashed_words([plain_words(t) for t in texts[part]])
                    found = block.value.matches(hashed, sizes, least)
                    if len(found):
                        yield pd.DataFrame({key: keys.iloc[part.start + found["row"]].array, **found[["item", "score", "end_word"]].to_dict("series")})

        names = spark.createDataFrame(list(enumerate(items.ids)), T.StructType([T.StructField("item", T.IntegerType()), T.StructField("named", benchmark.schema[item].dataType)]))
        return rows.mapInPandas(match, schema).join(F.broadcast(names), "item").select(key, F.col("named").alias(item), "score", "end_word")

    none = spark.createDataFrame([], schema).select(key, F.lit(None).cast(benchmark.schema[item].dataType).alias(item), "score", "end_word")
    return reduce(DataFrame.union, [search(items) for items in _blocks(benchmark, item, text)] or [none])


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited, with the alignment's score."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
