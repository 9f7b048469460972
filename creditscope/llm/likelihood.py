"""Pseudo-likelihood of documents under a small network that guesses each token from both sides.

Tokens are those of the byte-level vocabulary; an id is written as three digits of
37 values.  The network reads the two tokens before and the two after the hidden
one and predicts the digits one after another.  Every partition trains its
own copy from the same start; the copies are averaged, weighted by their tokens,
so what is learnt grows with the corpus while each task holds one small model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm import bpe
from creditscope.llm.corpus import read_table, slices
from creditscope.llm.token_counts import vocabulary_path
from creditscope.session import run_folder

BASE, DIGITS = 37, 3
CLASSES = BASE**DIGITS
EDGE = CLASSES  # stands before the first and behind the last token of a text
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
#: ``bias`` has a row for every beginning of an id: none, one digit, two digits.
SHAPES = {"seen": (len(OFFSETS), CLASSES + 1, WIDTH), "out": (WIDTH, DIGITS * BASE), "bias": (1 + BASE + BASE**2, BASE)}
BATCH = 2048
ROUNDS = 2
OUTPUTS = DIGITS * BASE
#: Row of ``seen``, taken as one table, where the tokens of each neighbour start.
STARTS = np.arange(len(OFFSETS))[:, None] * (CLASSES + 1)
#: The outputs that stand for the digits of each id.
PLACES = np.stack([np.arange(CLASSES) // BASE**2, np.arange(CLASSES) // BASE % BASE + BASE, np.arange(CLASSES) % BASE + 2 * BASE], 1)


def _split(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def fresh_weights() -> np.ndarray:
    """The common start of all copies, filled up to whole rows of WIDTH."""
    size = sum(int(np.prod(s)) for s in SHAPES.values())
    weights = np.random.default_rng(1).normal(0, 0.1, size + -size % WIDTH).astype(np.float32)
    _split(weights)["bias"][:] = 0
    return weights


def in_line(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all texts with two edge marks around each, positions of the tokens, and tokens per text."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.concatenate(ids)
    at = np.arange(len(flat)) + 2 * (np.repeat(np.arange(len(ids)), sizes) + 1)
    line = np.full(len(flat) + 2 * len(ids) + 2, EDGE, np.int64)
    line[at] = flat
    return line, at, sizes


def tokens(encoder: bpe.ByteBpe, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What in_line() makes of the token ids of ``texts``."""
    if encoder.width > CLASSES:
        raise ValueError(f"the vocabulary has more than {CLASSES} ids")
    return in_line(encoder.encode(texts))


def _runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``rows`` and where each begins."""
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[first], first


def _by_id(line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Order of the tokens at ``at`` by id, so that those with the same beginning stand together."""
    return np.argsort(line[at].astype(np.uint16), kind="stable")  # 16 bits are sorted in linear time


def _room() -> np.ndarray:
    """Memory for the outputs of one batch and for their biases, used again for every batch."""
    return np.empty((2, BATCH, OUTPUTS), np.float32)


def _guess(w: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the network makes of the tokens at ``at``, sorted by id.

    Returns the rows of the neighbours in ``seen``, the hidden layer, the distinct beginnings (all digits but the last)
    and where each starts, what is proportional to the probability of all digits, its sums, and the places of the true digits.
    """
    near = line[at + np.array(OFFSETS)[:, None]] + STARTS
    seen = w["seen"].reshape(-1, WIDTH)
    hidden = seen.take(near[0], 0)
    for rows in near[1:]:
        hidden += seen.take(rows, 0)
    np.tanh(hidden, out=hidden)
    ids = line[at]
    begun, first = _runs(ids // BASE)
    bias = w["bias"].take(np.stack([0 * begun, 1 + begun // BASE, 1 + BASE + begun], 1), 0).reshape(-1, OUTPUTS)
    owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(ids)))
    p = np.matmul(hidden, w["out"], out=room[0, : len(at)])
    p += bias.take(owner, 0, out=room[1, : len(at)], mode="clip")
    if np.abs(w["out"]).sum(0).max() + w["bias"].max() > 80:
        np.minimum(p, 80, out=p)  # within the range of 32-bit numbers
    np.exp(p, out=p)
    total = (p.reshape(-1, BASE) @ np.ones(BASE, np.float32)).reshape(-1, DIGITS) + np.float32(1e-30)
    return near, hidden, begun, first, p, total, PLACES.take(ids, 0) + np.arange(0, p.size, OUTPUTS)[:, None]


def log_likelihood(weights: np.ndarray, line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each token given its neighbours on both sides."""
    w, out, room = _split(weights), np.zeros(len(at)), _room()
    for start in range(0, len(at), BATCH):
        part = at[start : start + BATCH]
        order = _by_id(line, part)
        *_, p, total, true = _guess(w, line, part[order], room)
        out[start + order] = np.log(p.take(true) / total + 1e-30).sum(1)
    return out


def train(weights: np.ndarray, squares: np.ndarray, line: np.ndarray, at: np.ndarray, rate: float = 0.2) -> None:
    """Adagrad steps on the tokens at ``at``, in place; only rows of tokens that occur are touched."""
    w, sums, room = _split(weights), _split(squares), _room()
    for start in range(0, len(at), BATCH):
        part = at[start : start + BATCH]
        n = len(part)
        near, hidden, begun, first, slope, total, true = _guess(w, line, part[_by_id(line, part)], room)
        by_digit = slope.reshape(-1, BASE)
        by_digit *= 1 / (total.reshape(-1, 1) * np.float32(n))
        slope.reshape(-1)[true] -= np.float32(1 / n)
        back = (slope @ w["out"].T) * (1 - hidden**2)
        upper, second = _runs(begun // BASE)
        middle = np.add.reduceat(slope[:, BASE : 2 * BASE], first[second], axis=0)
        bias = np.concatenate([slope[:, :BASE].sum(0, keepdims=True), middle, np.add.reduceat(slope[:, 2 * BASE :], first, axis=0)])
        order = np.argsort(near.ravel().astype(np.int32))
        rows, begins = _runs(near.ravel()[order])
        pairs = np.concatenate([back] * len(OFFSETS)).take(order, 0).view(np.complex64)  # two numbers are added at a time
        steps = [("out", np.arange(WIDTH), hidden.T @ slope), ("bias", np.concatenate([[0], 1 + upper, 1 + BASE + begun]), bias)]
        steps.append(("seen", rows, np.add.reduceat(pairs, begins, axis=0).view(np.float32)))
        for name, place, change in steps:
            values, squared = (x[name].reshape(-1, change.shape[1]) for x in (w, sums))
            grown = squared.take(place, 0) + change * change
            squared[place] = grown
            values[place] -= np.float32(rate) * change / np.sqrt(grown + np.float32(1e-10))


def encoded(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """key, n_words and ids (two bytes each) of every whole text, written to the shared folder so that texts are encoded once."""
    vocabulary = vocabulary or vocabulary_path()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = bpe.load(vocabulary)
        if encoder.width > CLASSES:
            raise ValueError(f"the vocabulary has more than {CLASSES} ids")
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                ids = [i.astype("<u2").tobytes() for i in encoder.encode(texts[part])]
                yield batch[part].assign(n_words=[len(t.encode("utf-8", "surrogatepass").split()) for t in texts[part]], ids=ids)

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_words", T.LongType()), T.StructField("ids", T.BinaryType())])
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(encode, schema)
    path = run_folder(docs.sparkSession, "tokens")
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _lines(batch: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the encoded rows with what in_line() makes of each."""
    for part in slices(batch["ids"].tolist()):
        yield part, *in_line([np.frombuffer(i, "<u2") for i in batch["ids"].iloc[part]])


def learn(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> np.ndarray:
    """Weights learnt from all texts, every token hidden once."""
    return learn_encoded(encoded(docs, text, text, vocabulary))


def learn_encoded(rows: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights learnt from the ids that encoded() wrote.

    Each round takes its share of the rows, trains by partition and averages
    each row of weights over the copies that changed it.
    """
    weights = fresh_weights()
    columns = [f"w{i}" for i in range(WIDTH)]
    for round_ in range(rounds):
        start = rows.sparkSession.sparkContext.broadcast(weights)  # 13 MB at every size

        def fit(batches: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            own, squares, hidden = start.value.copy(), np.zeros_like(start.value), 0
            for batch in batches:
                for _, line, at, _ in _lines(batch):
                    train(own, squares, line, np.random.default_rng(len(at)).permutation(at))
                    hidden += len(at)
            own = own.reshape(-1, WIDTH)
            changed = np.flatnonzero((own != start.value.reshape(-1, WIDTH)).any(1))
            for first in range(0, len(changed), 20_000):
                place = changed[first : first + 20_000]
                yield pd.DataFrame(own[place], columns=columns).assign(place=place, tokens=float(hidden))

        share = rows.select("ids").where(F.pmod(F.xxhash64("ids"), F.lit(rounds)) == round_)
        copies = share.mapInPandas(fit, ", ".join(f"{c} float" for c in columns) + ", place int, tokens double")
        mean = copies.groupBy("place").agg(*((F.sum(F.col(c) * F.col("tokens")) / F.sum("tokens")).cast("float").alias(c) for c in columns)).toPandas()
        weights = weights.copy()
        weights.reshape(-1, WIDTH)[mean["place"]] = mean[columns]
    return weights


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``key``, n_words, log_likelihood (summed over all tokens) and per_word of every whole text.

    Empty texts, null included, have the likelihood 0; those without words have a null per_word.
    Repeated rows are scored alike and each keep their own row.
    """
    return score_encoded(encoded(docs, key, text, vocabulary), weights).withColumnRenamed("key", key)


def score_encoded(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """What score() returns, from the ids that encoded() wrote."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, line, at, sizes in _lines(batch):
                owner = np.repeat(np.arange(len(sizes)), sizes)
                total = np.bincount(owner, log_likelihood(shared.value, line, at), len(sizes))
                yield batch[["key", "n_words"]].iloc[part].assign(log_likelihood=total)

    schema = T.StructType([*rows.schema.fields[:2], T.StructField("log_likelihood", T.DoubleType())])
    return rows.mapInPandas(rate, schema).withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    rows = encoded(read_table(spark, folder, "documents"))
    return score_encoded(rows, learn_encoded(rows)).withColumnRenamed("key", "doc_id")
