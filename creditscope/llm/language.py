"""Language of documents by cross-parsing: how few known pieces of a language make up the text.

For each language a suffix automaton accepts exactly the substrings of a
labelled sample.  A text is read greedily into the longest pieces that occur in
the sample; fewer pieces mean a closer language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm.corpus import key_fold, read_table, slices

#: Texts per language, and characters of each, that the automata are built from, at most.
SAMPLE_TEXTS, SAMPLE_CHARS = 80, 500
#: Places of a longer text that these characters come from.
SAMPLE_PLACES = 5
#: Characters of one lane; lanes are read side by side, and again from their beginning where a piece reaches across the cut.
LANE = 256
#: Letters, the most frequent ones, whose moves are kept in a table; those of all others are searched.
TABLE_LETTERS = 250
UNKNOWN = "und"


@dataclass
class Automaton:
    """Moves between states by symbol; 0: none, 1: the start.  ``table`` (states x symbols) has the first symbols and a last column without moves."""

    table: np.ndarray
    keys: np.ndarray  # of the moves by other symbols: state and symbol in one number, sorted
    targets: np.ndarray

    def moved(self, state: np.ndarray, symbol: np.ndarray, others: bool = True) -> np.ndarray:
        """Where each state moves by its symbol; ``others`` may be false if the table has all of these symbols."""
        width = self.table.shape[1]
        if not others:
            return self.table.ravel()[state * width + symbol]
        after = self.table.ravel()[state * width + np.minimum(symbol, width - 1)]
        rare = np.flatnonzero(symbol >= width - 1)
        if len(rare) and len(self.keys):
            key = (state[rare].astype(np.int64) << 32) + symbol[rare]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            after[rare] = np.where(self.keys[at] == key, self.targets[at], 0)
        return after


def suffix_automaton(symbols: list[int], width: int) -> Automaton:
    """The automaton of all substrings; symbols below ``width`` go into its table."""
    link, length, moves = [0, 0], [0, 0], [{}, {}]
    last = 1
    for s in symbols:
        new = len(length)
        length.append(length[last] + 1)
        link.append(1)
        moves.append({})
        p = last
        while p and s not in moves[p]:
            moves[p][s] = new
            p = link[p]
        if p:
            q = moves[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(length)
                length.append(length[p] + 1)
                link.append(link[q])
                moves.append(dict(moves[q]))
                while p and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    found = np.array([(state, symbol, to) for state, by in enumerate(moves) for symbol, to in by.items()], np.int64).reshape(-1, 3)
    state, symbol, to = found[np.lexsort((found[:, 1], found[:, 0]))].T
    table, common = np.zeros((len(length), width + 1), np.int32), symbol < width
    table[state[common], symbol[common]] = to[common]
    return Automaton(table, ((state << 32) + symbol)[~common], to[~common].astype(np.int32))


def _begun(automaton: Automaton, grid: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Where a piece begins when each lane (column of ``grid``) is read on from the lane before it, if it ``follows`` that one."""
    others = (grid >= automaton.table.shape[1] - 1).any(1)
    states, begun = np.empty_like(grid), np.empty(grid.shape, bool)

    def step(state: np.ndarray, row: int, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = automaton.moved(state, symbol, others[row])
        stuck = after == 0
        begins = stuck | (state == 1)  # a letter that the sample lacks is a piece by itself
        again = np.flatnonzero(stuck)
        after[again] = np.maximum(automaton.moved(np.ones(len(again), np.int32), symbol[again], others[row]), 1)
        return after, begins

    state = np.ones(grid.shape[1], np.int32)
    for row in range(len(grid)):
        state, begun[row] = step(state, row, grid[row])
        states[row] = state
    lane = np.flatnonzero(follows)
    while len(lane):  # read again from the true state, until it is the one that was reached before
        state = states[-1, lane - 1]
        for row in range(len(grid)):
            state, begun[row, lane] = step(state, row, grid[row, lane])
            differs = state != states[row, lane]
            lane, state = lane[differs], state[differs]
            if not len(lane):
                break
            states[row, lane] = state
        lane = lane[lane + 1 < len(follows)] + 1
        lane = lane[follows[lane]]
    return begun


@dataclass
class LanguageModel:
    """Suffix automata by language over one alphabet; symbol 0 stands for anything but letters."""

    languages: list[str]
    alphabet: str
    automata: list[Automaton]
    bits: np.ndarray  # of one piece: the logarithm of the sample's length

    def symbols_of(self) -> np.ndarray:
        """Symbol of each code point; letters that no sample has share the last one."""
        table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.int32, 0x110000) * np.int32(len(self.alphabet) + 1)
        table[[ord(c) for c in self.alphabet]] = np.arange(1, len(self.alphabet) + 1)
        return table

    def pieces(self, texts: list[str], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and the pieces that it falls into for each language."""
        joined = "\n".join([*(t.lower() for t in texts), ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(t.lower()) + 1 for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        read = symbols[codes]
        keep = (read > 0) | (np.append(1, read[:-1]) > 0)
        read, owner = read[keep], owner[keep]
        letters = np.bincount(owner[read > 0], minlength=len(texts))
        per_text = np.bincount(owner, minlength=len(texts))
        lanes = -(-per_text // LANE)
        first = np.cumsum(lanes) - lanes
        place = np.arange(len(read)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        grid = np.zeros((LANE, lanes.sum()), np.int32)
        used = np.zeros((LANE, lanes.sum()), bool)
        at = place % LANE, first[owner] + place // LANE
        grid[at], used[at] = read, True
        lane_owner = np.repeat(np.arange(len(texts)), lanes)
        follows = np.append(False, lane_owner[1:] == lane_owner[:-1])[: len(lane_owner)]
        found = np.zeros((len(self.automata), len(texts)))
        for k, automaton in enumerate(self.automata):
            begun = _begun(automaton, grid, follows) & used
            found[k] = np.bincount(lane_owner, begun.sum(0), len(texts))
        return letters, found

    def predict(self, texts: list[str], symbols: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share among all languages by description length."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        letters, found = self.pieces(texts, symbols)
        cost = found * self.bits[:, None]
        best = cost.argmin(0)
        share = 1 / np.exp2(np.minimum(0, cost.min(0) - cost)).sum(0)
        named = [self.languages[k] if n else UNKNOWN for k, n in zip(best, letters, strict=True)]
        return named, np.where(letters > 0, share, 0.0)


def _spread(text: Column, chars: int) -> Column:
    """At most ``chars`` characters of a text, in equal parts from its beginning to its end."""
    size = max(1, chars // SAMPLE_PLACES - 1)  # a space joins the parts
    rest = F.length(text) - size
    parts = [F.substring(text, (F.floor(rest * k / (SAMPLE_PLACES - 1)) + 1).cast("int"), F.lit(size)) for k in range(SAMPLE_PLACES)]
    return F.when(F.length(text) <= chars, text).otherwise(F.concat_ws(" ", *parts))


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Automata from the labelled rows of ``docs``.

    Each language gives at most ``sample_texts`` texts, chosen by a hash of the
    key, and of each at most ``sample_chars`` characters spread over the whole text,
    so the model's size does not depend on the table.  Rows with a null text or language are left out.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(language).alias("lang"), F.col(text).alias("text")).dropna().withColumn("text", _spread(F.col("text"), sample_chars))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key", "text")
    rows = labelled.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample_texts).orderBy("lang", "n").collect()
    samples: dict[str, str] = {}
    for row in rows:
        samples[row["lang"]] = samples.get(row["lang"], "") + " " + " ".join("".join(c if c.isalpha() else " " for c in row["text"].lower()).split())
    samples = {k: v + " " for k, v in samples.items() if v.strip()}
    letters = pd.Series(list("".join(samples.values()).replace(" ", "")), dtype=object).value_counts()
    alphabet = "".join(letters.index)
    number = {c: i for i, c in enumerate(alphabet, 1)} | {" ": 0}
    width = min(len(alphabet), TABLE_LETTERS) + 1
    automata = [suffix_automaton([number[c] for c in v], width) for v in samples.values()]
    return LanguageModel(list(samples), alphabet, automata, np.log2([len(v) + 1 for v in samples.values()]))


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang_pred and score (0 to 1) of every whole text.

    Of languages that need equally few pieces the first in the order of their names is taken.
    ``und`` with score 0 marks null texts, texts without a letter, and every
    text when the model has seen no labelled row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: see learn()

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = shared.value.symbols_of()
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                named, share = shared.value.predict(texts[part], symbols)
                yield batch[part].assign(lang_pred=named, score=share)

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([docs.schema[key], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInPandas(name, schema)


def held_out(key: Column) -> Column:
    """Whether a document's language is kept from the model, to measure it."""
    return key_fold(key, 4) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; held_out marks the rest."""
    docs = read_table(spark, folder, "documents")
    named = predict(docs, learn(docs.where(~held_out(F.col("doc_id")))))
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
