"""Groups of near-identical texts by an exact Jaccard join on word n-grams.

Two sets that overlap enough share an n-gram among their rarest ones, so only
these prefixes are joined.  Before any pair is verified, the sizes of both
sets, the places of the shared n-gram, and n-gram counts in hash ranges of the
whole sets bound the overlap from above.

Equal sets are one node, so copies are counted and never paired, and groups are
found without listing all their pairs.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.components import placed, spanning_links
from creditscope.llm.corpus import read_table
from creditscope.llm.shingles import confirmed, least_overlap, map_sets, rarest_shingles, sets_of_pairs
from creditscope.operators.sizing import materialize

#: Ranges of fingerprints whose n-grams are counted for each set.
RANGES = 256


def _range_counts(s: np.ndarray) -> tuple:
    return len(s), np.bincount((s & np.uint64(RANGES - 1)).astype(np.int64), minlength=RANGES)


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose whole sets overlap enough.

    N-gram counts in ranges of fingerprints rule out most false pairs before
    the sets themselves meet.
    """
    pairs = materialize(pairs)
    counts = sets_of_pairs(pairs, docs, key, text, words, "n int, ranges array<int>", _range_counts)
    both = pairs.join(counts.toDF("a", "n_a", "in_a"), "a").join(counts.toDF("b", "n_b", "in_b"), "b")
    common = F.aggregate(F.zip_with("in_a", "in_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, v: s + v)
    pairs = materialize(both.where(common >= least_overlap(F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))
    return confirmed(pairs, docs, key, text, words, percent)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles, component_id and linked_to of each row of ``docs``.

    Two texts are linked if their sets of ``words``-word n-grams share at least
    ``percent`` per cent of their union; component_id is the smallest key that
    links reach, linked_to one row that this row is linked with, or null.  Texts
    without words (null, empty, white space) are linked with nothing and keep
    their own key.  ``key`` should be unique.
    """
    sets = materialize(map_sets(docs, key, text, words, "n int, same binary", lambda s: (len(s), md5(s.tobytes()).digest())))
    nodes = materialize(sets.where("n > 0").groupBy("same").agg(F.min("key").alias("node"), F.max("key").alias("last")))
    prefixes = rarest_shingles(docs, key, text, words, percent)
    prefixes = materialize(prefixes.join(nodes.select(F.col("node").alias("key")), "key", "left_semi"))
    postings = prefixes.select(F.posexplode("prefix").alias("at", "bucket"), "key", "n")
    links, labels = spanning_links(postings, percent, lambda pairs: _verified(pairs, docs, key, text, words, percent))
    return placed(sets, nodes, links, labels, key)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to at least 90 per cent."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=90)
