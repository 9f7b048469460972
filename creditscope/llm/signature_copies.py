"""Near-identical texts by MinHash signatures and a multi-index Hamming join.

A signature holds one 16-bit minimum for each of many hash functions; two texts
differ in a place with the probability that their sets of n-grams differ by.
Signatures are cut into chunks of equal width.  By the pigeonhole principle, two
signatures within the allowed distance have a chunk with at most one difference,
so every chunk is indexed once without each of its places.  That finds all
pairs within the distance; whole sets confirm them.  Edited copies of one text
that are not near enough share many chunks all the same: such sets are compared
only if they also share one of their rarest n-grams, as all linked sets do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm.components import placed, spanning_links
from creditscope.llm.corpus import read_table
from creditscope.llm.shingles import confirmed, map_sets, rarest_shingles
from creditscope.operators.sizing import join_small, materialize

CHUNKS = 18
#: N-grams that are hashed at a time, so that the products stay in the processor's cache.
HASHED_ROWS = 256


@dataclass
class Index:
    """Chunks of ``width`` places, each allowed one difference."""

    width: int

    @classmethod
    def of(cls, percent: int) -> Index:
        """Chunks so wide that sets which agree to ``percent`` per cent differ in one place of each on average, or less.

        Such sets stay within ``distance`` but for about one pair in 100,000.
        """
        return cls(max(2, 100 // max(1, 100 - percent)))

    @property
    def places(self) -> int:
        return CHUNKS * self.width

    @property
    def distance(self) -> int:
        """The largest distance at which some chunk must have at most one difference."""
        return 2 * CHUNKS - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """An odd factor and a summand for each hash function."""
        return np.random.default_rng(11).integers(0, 2**63, (2, self.places), np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, s: np.ndarray) -> np.ndarray:
        """Sixteen bits of the least value that each hash function gives a set of fingerprints."""
        factor, shift = self.hashes
        least = np.full(self.places, np.iinfo(np.uint64).max)
        for i in range(0, len(s), HASHED_ROWS):
            hashed = s[i : i + HASHED_ROWS, None] * factor
            hashed += shift
            least = np.minimum(least, hashed.min(0))
        return (least >> np.uint64(16)).astype(np.uint16)

    def read(self, signatures: pd.Series) -> np.ndarray:
        """Signatures that were stored as bytes, one in each row."""
        return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, self.places)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """For each signature (row), one fingerprint per chunk and place left out of it."""
        chunks = signatures.reshape(len(signatures), CHUNKS, self.width).astype(np.uint64)
        found = np.empty((len(signatures), CHUNKS, self.width), np.uint64)
        for left_out in range(self.width):
            total = np.tile(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(self.width) + np.uint64(left_out + 1), (len(signatures), 1))
            for place in range(self.width):
                if place != left_out:
                    total = (total ^ chunks[:, :, place]) * np.uint64(0x9E3779B97F4A7C15)
                    total ^= total >> np.uint64(31)
            found[:, :, left_out] = total
        return found.reshape(len(signatures), -1).view(np.int64)


def signature_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles, component_id and linked_to of each row of ``docs``.

    Two texts are linked if their sets of ``words``-word n-grams share at least
    ``percent`` per cent of their union; component_id is the smallest key that
    links reach, linked_to one row that this row is linked with, or null.  Equal
    texts and repeated rows are always linked.  Texts without words (null, empty,
    white space) are linked with nothing and keep their own key.  An empty table
    gives an empty result.  ``key`` should be unique.
    """
    index = Index.of(percent)

    def described(s: np.ndarray) -> tuple:
        return len(s), md5(s.tobytes()).digest(), index.signature(s).tobytes() if len(s) else None

    sets = materialize(map_sets(docs, key, text, words, "n int, same binary, signature binary", described))
    equal = F.min("key").alias("node"), F.max("key").alias("last"), F.first("n").alias("n"), F.first("signature").alias("signature")
    nodes = materialize(sets.where("n > 0").groupBy("same").agg(*equal))

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = index.buckets(index.read(batch["signature"]))
            rows = np.repeat(np.arange(len(batch)), buckets.shape[1])
            yield pd.DataFrame({"bucket": buckets.ravel(), "key": batch["node"].iloc[rows].array, "n": batch["n"].to_numpy()[rows], "at": 0})

    schema = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("key", docs.schema[key].dataType), *T._parse_datatype_string("n int, at int").fields])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = nodes.select("node", "n", "signature").repartition(parts, "node").mapInPandas(post, schema)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[(index.read(batch["in_a"]) != index.read(batch["in_b"])).sum(1) <= index.distance, ["a", "b"]]

    def verified(pairs: DataFrame) -> DataFrame:
        signature = lambda end: nodes.select(F.col("node").alias(end), F.col("signature").alias(f"in_{end}"))
        both = pairs.join(signature("a"), "a").join(signature("b"), "b")
        return confirmed(materialize(both.mapInPandas(near, pairs.schema)), docs, key, text, words, percent)

    def rarest(keys: DataFrame) -> DataFrame:
        texts = join_small(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), keys, "key", "left_semi")
        return rarest_shingles(texts, "key", "text", words, percent).select(F.posexplode("prefix").alias("at", "bucket"), "key", "n")

    links, labels = spanning_links(postings, percent, verified, rarest)
    return placed(sets.drop("signature"), nodes.select("same", "node", "last"), links, labels, key)


def document_signature_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word n-grams agree to at least 80 per cent; kept marks one document of each."""
    groups = signature_groups(read_table(spark, folder, "documents"), words=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
