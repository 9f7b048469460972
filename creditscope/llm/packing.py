"""Packing of tokenised documents into training sequences of one fixed length.

Documents are cut into pieces of at most one sequence and dealt at random into
groups; each group is packed on its own by first-fit decreasing.  Groups have a
bounded size, so more text means more groups, not larger tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm import bpe
from creditscope.llm.corpus import read_table, slices
from creditscope.llm.token_counts import vocabulary_path

#: Bytes of text whose pieces are packed together.
GROUP_BYTES = 8 * 1024 * 1024


class FirstFit:
    """Bins of equal capacity in a tournament tree: each node holds the most room below it."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it and return that bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack_sizes(sizes: list[int], capacity: int, smallest_cut: int) -> list[tuple[int, int, int, int, int]]:
    """Pack pieces of the given sizes; returns (piece, start in it, length, bin, offset in the bin).

    After first-fit decreasing, the emptiest bins are taken apart to fill gaps
    of at least ``smallest_cut`` in the others, so that at most one bin of the
    group stays clearly unfilled.
    """
    tree = FirstFit(len(sizes), capacity)
    bins: dict[int, list[tuple[int, int, int]]] = {}
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins.setdefault(tree.place(sizes[piece]), []).append((piece, 0, sizes[piece]))
    order = sorted(bins.values(), key=lambda parts: -sum(p[2] for p in parts))
    gaps = [capacity - sum(p[2] for p in parts) for parts in order]
    target, source = 0, len(order) - 1
    while target < source:
        if gaps[target] < smallest_cut:
            target += 1
            continue
        piece, start, length = order[source].pop()
        moved = min(length, gaps[target])
        order[target].append((piece, start, moved))
        gaps[target] -= moved
        gaps[source] += moved
        if moved < length:
            order[source].append((piece, start + moved, length - moved))
        if not order[source]:
            source -= 1
    out = []
    for number, parts in enumerate(p for p in order if p):
        offset = 0
        for piece, start, length in parts:
            out.append((piece, start, length, number, offset))
            offset += length
    return out


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """Ids of each document and ``end_id``, in pieces of at most ``capacity`` ids (little-endian, 4 bytes each)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = bpe.load(vocabulary)
        for batch in batches:
            keys, texts = batch["key"], batch["text"].tolist()
            for part in slices(texts):
                rows, starts, sizes, pieces = [], [], [], []
                for i, ids in enumerate(encoder.encode(texts[part]), part.start):
                    data = np.append(ids, end_id).astype("<u4").tobytes()
                    for at in range(0, len(data), 4 * capacity):
                        rows.append(i)
                        starts.append(at // 4)
                        sizes.append(len(data) // 4)
                        pieces.append(data[at : at + 4 * capacity])
                yield pd.DataFrame({key: keys.iloc[rows].array, "start": starts, "doc_tokens": sizes, "ids": pieces})

    long = T.LongType()
    schema = T.StructType([docs.schema[key], T.StructField("start", long), T.StructField("doc_tokens", long), T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(cut, schema)


def pack(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 0,
    smallest_cut: int = 8,
    group_bytes: int = GROUP_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``capacity`` ids.

    Returns ``key``, start (ids of the document before the piece), doc_tokens
    (ids of the document with its end id), ids (binary, 4 bytes each), and the
    place: sequence_id and offset.  Null and empty texts consist of the end id
    alone.  Every id lies in exactly one piece; repeated rows are packed again.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    pieces = tokenized_pieces(docs, vocabulary, capacity, end_id, key, text)
    pieces = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.col(key), F.col("start")), F.lit(groups)))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, "start"], kind="stable")
        data = rows["ids"].tolist()
        piece, start, length, number, offset = np.array(pack_sizes([len(x) // 4 for x in data], capacity, smallest_cut)).T
        taken = rows.iloc[piece]
        return pd.DataFrame({
            key: taken[key].array,
            "start": taken["start"].to_numpy() + start,
            "doc_tokens": taken["doc_tokens"].array,
            "ids": [data[p][4 * s : 4 * (s + n)] for p, s, n in zip(piece, start, length, strict=True)],
            "sequence_id": (taken["pack_group"].to_numpy() << 32) + number,
            "offset": offset,
        })

    long = T.LongType()
    schema = T.StructType([*pieces.schema.fields[:4], T.StructField("sequence_id", long), T.StructField("offset", long)])
    return pieces.groupBy("pack_group").applyInPandas(pack_group, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    packed = pack(read_table(spark, folder, "documents"), vocabulary_path())
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
