"""Token counts of whole texts, for budgets and for finding texts beyond a model's window."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm import bpe
from creditscope.llm.corpus import read_table, slices

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of each row.

    A null text counts as empty: no bytes, no tokens.  Repeated rows each get
    their own row; other columns of ``docs`` are not read.  ``vocabulary`` is a
    file that every executor can open at the same path.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = bpe.load(vocabulary)
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                yield batch[part].assign(n_tokens=encoder.count(texts[part]))

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    schema = T.StructType([docs.schema[key], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInPandas(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_path())
