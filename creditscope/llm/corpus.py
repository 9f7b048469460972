"""What the text operators share: reading a table and walking Arrow batches in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that a task turns into numpy arrays at a time, unless one text alone is longer.
SLICE_CHARS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` that hold about ``limit`` characters each."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > limit:
            yield slice(first, i)
            first, chars = i, 0
        chars += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def key_fold(key: Column, folds: int) -> Column:
    """Fold of a row, fixed by its key alone: CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def hashed_words(split: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit fingerprints of all words of several texts one after another, and the word count of each text."""
    flat = np.array([w for words in split for w in words] + [b""], object)[:-1]
    return pd.util.hash_array(flat, categorize=False).astype(np.uint64), np.fromiter(map(len, split), np.int64, len(split))


def hashed_ngrams(hashed: np.ndarray, words: int) -> np.ndarray:
    """Fingerprint of the n-gram that begins at each word but the last ``words`` - 1."""
    size = max(0, len(hashed) - words + 1)
    total = np.full(size, words, np.uint64)
    for k in range(words if size else 0):
        total = (total ^ hashed[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total
