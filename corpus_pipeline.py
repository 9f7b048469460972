"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm import decontamination, near_duplicates, packing, personal_data, quality
from creditscope.llm.corpus import read_table
from creditscope.llm.token_counts import vocabulary_path
from creditscope.operators.sizing import join_small, materialize
from creditscope.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels table, does not reject."""
    model = quality.learn(docs, read_table(spark, folder, "labels"))
    column = "score"
    while column in docs.columns:
        column += "_"
    return quality.score(docs, model, column=column).where(F.col(column) >= 0.5).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word n-grams agree to 80 per cent: that with the smallest id.

    Rows that repeat both id and text are kept once.  Rows without an id cannot
    be named as copies of others; they stay, once for each text.
    """
    groups = near_duplicates.near_duplicate_groups(docs, words=5, percent=80)
    copies = materialize(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    kept = join_small(docs, copies, "doc_id", "left_anti")
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    nameless = docs.where("doc_id is null")
    if repeated.isEmpty() and nameless.isEmpty():
        return kept.select(docs.columns)
    once = join_small(kept.where("doc_id is not null"), repeated, "doc_id", "left_anti")
    again = join_small(kept, repeated, "doc_id", "left_semi").union(nameless.select(kept.columns))
    return once.union(again.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, whole or edited."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return join_small(docs, materialize(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data replaced by its kind; n_chars follows the new text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs, target = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
