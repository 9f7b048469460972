"""Quality scores of documents from boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm import boosting
from creditscope.llm.corpus import key_fold, read_table

#: Labelled documents that the trees learn from, at most: those with the smallest key hashes.
SAMPLE_ROWS = 20_000


def _bytes_in(*ranges: tuple[str, str]) -> list[int]:
    return [b for a, z in ranges for b in range(ord(a), ord(z) + 1)]


#: Bytes whose shares of a text are features: upper case, lower case, digits, sentence marks, space, line ends, other ASCII marks, other alphabets.
BYTE_GROUPS = [_bytes_in(("A", "Z")), _bytes_in(("a", "z")), _bytes_in(("0", "9")), [ord(c) for c in ".,;:?'"], [32], [10, 13], [ord(c) for c in "!#$%&*|<>=+~^{}[]\\_/@"], [*range(128, 256)]]


def statistics(text: str) -> list[float]:
    """Length, variety, repetition and character shares of one whole text; all zero if it is empty."""
    data = text.encode("utf-8", "surrogatepass")
    words = text.split()
    if not words:
        return [0.0] * (10 + len(BYTE_GROUPS))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts / len(data)
    seen = shares[shares > 0]
    lines = [x for x in text.split("\n") if x]
    distinct = set(words)
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        len(text) / len(words),
        len(distinct) / len(words),
        len(distinct) / len(words) ** 0.7,
        sum(map(len, distinct)) / len(distinct),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        -float(seen @ np.log2(seen)),
        float(shares.max()),
        *(float(shares[group].sum()) for group in BYTE_GROUPS),
    ]


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts]).reshape(len(texts), -1)


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, key: str = "doc_id", text: str = "text", label: str = "quality") -> boosting.BoostedTrees:
    """Fit the trees on at most ``sample_rows`` labelled documents, chosen by a hash of their key.

    Rows without a key or label are left out; null texts count as empty.  The
    sample is fixed in size, so the driver holds a few megabytes of statistics.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    chosen = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(known), "key")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"].astype(str), "label": batch["label"], "x": list(_matrix(batch["text"]))})

    rows = chosen.mapInPandas(measure, "key string, label int, x array<double>").toPandas().sort_values("key", kind="stable")
    x = np.stack(rows["x"].tolist()) if len(rows) else np.zeros((0, len(statistics(""))))
    return boosting.fit(x, rows["label"].to_numpy(np.float64))


def score(docs: DataFrame, model: boosting.BoostedTrees, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with a column ``column``: the probability that the text is good.

    Every text is read whole; null counts as empty.  A column of that name is
    replaced; all others stay.
    """
    docs = docs.drop(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{column: model.probability(_matrix(batch[text].fillna("").astype(object)))})

    return docs.mapInPandas(rate, schema)


def learnable(key: Column) -> Column:
    """Whether labels of this document may be learnt; the others measure the classifier."""
    return key_fold(key, 3) != 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; held_out marks the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = learn(docs, labels.where(learnable(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id",
        (~learnable(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
