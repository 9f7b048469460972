"""Sources, sinks, versioned tables and the streaming jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from creditscope.operators.duplicates import dedupe
from creditscope.operators.profile import quality_audit
from creditscope.sources.extracts import EXTRACT_SCHEMA, NON_KEY_COLUMNS, extract_path, load_tables, read_extract
from creditscope.sources.sinks import snapshot_table, write_csv
from creditscope.sources.versions import current_version, read_current, write_version
from creditscope.streaming.jobs import streaming_audit, streaming_bin_rates, streaming_dedupe
from tests.compare import assert_same_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def v2(spark, sf001):
    return read_extract(spark, extract_path(sf001, "bank_marketing_v2"))


@pytest.fixture(scope="module")
def split_copy(spark, v2):
    """The second extract shuffled into five files, so a stream sees several batches in another order."""
    folder = f"{fresh()}/bank_marketing_v2.parquet"
    v2.orderBy(F.xxhash64("id", "balance", "job")).repartition(5).write.parquet(folder)
    return folder


def test_versions_commit_in_order_and_keep_old(spark):
    root = fresh()
    df1 = spark.range(3).withColumnRenamed("id", "x")
    df2 = spark.range(5).withColumnRenamed("id", "x")
    assert write_version(df1, root, "t")[0] == 1
    assert write_version(df2, root, "t")[0] == 2
    assert read_current(spark, root, "t").count() == 5
    assert current_version(spark, root, "t")[0] == 2


def test_failed_check_keeps_previous_version(spark):
    root = fresh()
    write_version(spark.range(3), root, "t")
    assert write_version(spark.range(9), root, "t", before_commit=lambda path: False) is None
    assert current_version(spark, root, "t")[0] == 1
    assert read_current(spark, root, "t").count() == 3
    # A stopped run leaves no version: the next run commits the same number.
    assert write_version(spark.range(4), root, "t")[0] == 2


def test_backup_refuses_existing_target(spark, v2):
    target = f"{fresh()}/backup"
    back = snapshot_table(v2, target)
    assert back.schema == v2.schema and back.exceptAll(v2).count() == 0 and v2.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        snapshot_table(v2.limit(1), target)
    assert spark.read.parquet(target).count() == v2.count()


def test_csv_round_trip_keeps_blanks_spaces_and_nulls(spark):
    # Made-up text values with padding, blanks and nulls.
    df = spark.createDataFrame([(1, " a ", None), (2, "", "x,y"), (3, None, 'q"t')], "id int, s string, t string")
    back = write_csv(df, f"{fresh()}/csv")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


def test_catalog_reports_a_broken_source_and_goes_on(spark, sf001):
    frames, report = load_tables(
        spark,
        {
            "good": lambda: read_extract(spark, extract_path(sf001, "bank_marketing")),
            "missing": lambda: read_extract(spark, extract_path(fresh(), "nothing_here")),
        },
    )
    rows = {r.source_name: r for r in report.collect()}
    assert rows["good"].status == "loaded" and rows["good"].column_count == 18
    assert rows["missing"].status == "failed" and rows["missing"].row_count is None
    assert list(frames) == ["good"]


def test_streaming_dedupe_equals_batch(spark, v2, split_copy):
    out = streaming_dedupe(spark, split_copy, fresh(), files_per_batch=1)
    want = dedupe(v2, NON_KEY_COLUMNS, "id")
    assert out.columns == EXTRACT_SCHEMA.names
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_streaming_audit_equals_batch_and_survives_restart(spark, v2, split_copy):
    folder = fresh()
    first = streaming_audit(spark, split_copy, folder, files_per_batch=2)
    again = streaming_audit(spark, split_copy, folder, files_per_batch=2)
    want = quality_audit(v2)
    for got in (first, again):
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_streaming_bin_rates_equal_batch(spark, v2, split_copy):
    out = streaming_bin_rates(spark, split_copy, fresh(), files_per_batch=1)
    b = F.floor(F.col("balance") / 100).cast("long")
    want = (
        v2.where(F.col("balance").isNotNull())
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("clients"), F.sum((F.lower(F.trim("default")) == "yes").cast("long")).alias("d"))
    )
    got = {r.bin: (r.clients, r.defaulters) for r in out.collect()}
    assert got == {r.bin: (r.clients, r.d) for r in want.collect()}


def test_small_files_share_a_batch(spark, split_copy, tmp_path):
    rates = streaming_bin_rates(spark, split_copy, str(tmp_path))
    assert rates.agg(F.sum("clients")).first()[0] == spark.read.parquet(split_copy).where("balance is not null").count()
    assert spark.read.parquet(f"{tmp_path}/attempts").count() == 1


def test_small_files_share_an_audit_batch(spark, v2, split_copy, tmp_path):
    audit = streaming_audit(spark, split_copy, str(tmp_path))
    assert_same_rows([tuple(r) for r in audit.collect()], [tuple(r) for r in quality_audit(v2).collect()])
    assert spark.read.parquet(f"{tmp_path}/attempts").count() == 1


def test_dedupe_keeps_no_record_in_memory_between_batches(spark, v2, split_copy, tmp_path):
    out = streaming_dedupe(spark, split_copy, str(tmp_path))
    assert out.count() == v2.select(NON_KEY_COLUMNS).distinct().count()
    assert (tmp_path / "checkpoint" / "commits").exists() and not (tmp_path / "checkpoint" / "state").exists()


def test_a_run_stopped_while_committing_can_be_repeated(spark, tmp_path):
    root = str(tmp_path)
    (tmp_path / "t" / "_log" / "v00001" / "_temporary").mkdir(parents=True)
    assert current_version(spark, root, "t") is None
    assert write_version(spark.range(3), root, "t")[0] == 1
    assert read_current(spark, root, "t").count() == 3
    assert write_version(spark.range(4), root, "t")[0] == 2


def test_recipe_is_published_only_if_no_fillable_null_is_left(spark):
    from creditscope.operators.impute import FillStep
    from creditscope.plans.cleaning import fillable_nulls

    step = FillStep("marital", ("job",), "mode")
    raw = spark.createDataFrame([("a", "single"), ("a", None), ("b", None), (None, None)], "job string, marital string")
    assert fillable_nulls(raw, raw, step) == 1
    assert fillable_nulls(raw.where("job is distinct from 'a' or marital is not null"), raw, step) == 0


def test_a_replayed_batch_is_written_once(spark, v2, split_copy, tmp_path):
    streaming_dedupe(spark, split_copy, str(tmp_path), files_per_batch=2)
    written = spark.read.parquet(f"{tmp_path}/sink").count()
    commits = tmp_path / "checkpoint" / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    again = streaming_dedupe(spark, split_copy, str(tmp_path), files_per_batch=2)
    assert spark.read.parquet(f"{tmp_path}/sink").count() == written
    assert again.exceptAll(dedupe(v2, NON_KEY_COLUMNS, "id")).count() == 0
