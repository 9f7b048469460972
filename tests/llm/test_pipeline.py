"""The corpus pipeline on the small tables: every stage's decision holds in what it returns."""

from __future__ import annotations

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from creditscope.llm import decontamination, near_duplicates, personal_data


def test_stages_keep_clean_documents_and_remove_the_rest(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < 4:
            assert docs.columns == columns
            assert 0.8 * before < docs.count() <= before
        if number == 1:
            groups = near_duplicates.near_duplicate_groups(docs)
            assert groups.where("doc_id <> component_id").count() == 0
        if number == 2:
            assert decontamination.find_leaks(docs, spark.read.parquet(f"{sf001}/benchmark.parquet")).count() == 0
        if number == 3:
            assert personal_data.find_spans(docs).where("size(spans) > 0").count() == 0
            kept = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == kept


def test_repeated_and_nameless_rows_stay_once(spark):
    long = " ".join(f"word{i}" for i in range(30))
    rows = [(1, long), (1, long), (2, long), (3, "other words"), (None, long), (None, long), (None, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(1, long), (3, "other words"), (None, long), (None, None), (4, None), (5, "")]))


def test_the_classifier_leaves_a_column_called_score_as_it_is(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300).withColumn("score", F.concat(F.lit("own "), "doc_id"))
    kept = pipeline.keep_good_quality(spark, docs, sf001)
    assert kept.columns == docs.columns and kept.count() > 200
    assert kept.where(F.col("score") == F.concat(F.lit("own "), "doc_id")).count() == kept.count()
