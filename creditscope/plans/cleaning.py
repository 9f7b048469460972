"""Cleaning jobs: audits, copies, group-wise fills and the three cleaning recipes.

A recipe reads a raw extract with its declared schema, applies its fills in
order (each seeing the previous result), converts the yes/no flags to 0/1 and
publishes the result as a new version of a table; the input is never changed.
Fill counts are observed during the write itself, so reporting them costs no
extra pass over the data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from creditscope.functions.flags import flag
from creditscope.operators.distributions import column_histograms
from creditscope.operators.duplicates import dedupe, duplicate_groups, duplicate_rows, remove_matching
from creditscope.operators.impute import FillStep, donors, fill, fill_chain, group_mode, impute_preview, rank_in_group
from creditscope.operators.profile import (
    key_check,
    missing_rows,
    null_counts,
    preview,
    quality_audit,
    table_info,
    untrimmed_rows,
    value_combinations,
    value_counts,
    describe,
)
from creditscope.operators.sizing import join_small, materialize
from creditscope.plans.common import FIRST, SECOND, THIRD, load
from creditscope.session import new_run_id, run_folder, tables_root
from creditscope.sources.extracts import (
    EXTRACT_SCHEMA,
    FINANCE_COLUMNS,
    FLAG_COLUMNS,
    NON_KEY_COLUMNS,
    NUMERIC_PROFILE_COLUMNS,
    TEXT_COLUMNS,
    extract_path,
    load_tables,
    read_extract,
)
from creditscope.sources.sinks import snapshot_table
from creditscope.sources.versions import write_version

# First recipe: marital by job, then age (floored median) and education by job and marital.
FIRST_RECIPE = [
    FillStep("marital", ("job",), "mode"),
    FillStep("age", ("job", "marital"), "median_floor"),
    FillStep("education", ("job", "marital"), "mode"),
]
# Second recipe, after removing copies: age first, then marital, education and housing.
SECOND_RECIPE = [
    FillStep("age", ("job", "marital"), "median_floor"),
    FillStep("marital", ("job",), "mode"),
    FillStep("education", ("job", "marital"), "mode"),
    FillStep("housing", ("age", "job", "education", "marital"), "mode", normalize=True),
]
# Third recipe: rounded mean age, then the mode fills; housing retries on coarser keys.
THIRD_RECIPE = [
    FillStep("age", ("job", "marital"), "mean_round"),
    FillStep("marital", ("job",), "mode"),
    FillStep("education", ("job", "marital"), "mode"),
    FillStep("housing", ("age", "job", "education", "marital"), "mode", normalize=True),
    FillStep("housing", ("age", "job", "marital"), "mode", normalize=True, name="housing_fallback"),
    FillStep("default", ("job", "marital", "housing", "loan"), "mode", normalize=True),
]


def to_flags(df: DataFrame, cols: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Yes/no columns as tinyint 0/1 ('yes' trimmed and case-blind is 1; null and blank are 0)."""
    return df.select(*[flag(c).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns])


def _write_report(spark: SparkSession, folder: str, name: str, df: DataFrame) -> None:
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def fillable_nulls(filled: DataFrame, raw: DataFrame, step: FillStep) -> int:
    """Rows of ``filled`` that still lack the value of ``step`` although ``raw`` has a donor for their group."""
    groups = materialize(donors(raw, step).select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(step.by)]))
    missing = filled.where(F.col(step.column).isNull()).select(*step.by)
    return join_small(missing, groups, on=list(step.by), how="left_semi").count()


def run_recipe(
    spark: SparkSession,
    raw: DataFrame,
    steps: list[FillStep],
    table: str,
    remove_copies: bool = False,
    complete: FillStep | None = None,
    run_id: str | None = None,
) -> tuple[DataFrame, dict]:
    """Fill, convert flags and publish ``table`` as a new version; returns (published rows, report).

    ``complete`` names a fill that must leave no fillable null: the version is
    committed only if no row still lacks the value although its group has a
    donor.  Rows without a group, such as a null job, do not hold it back.
    """
    run_id = run_id or new_run_id()
    folder = run_folder(spark, table, run_id)
    base = raw
    if remove_copies:
        _write_report(spark, folder, "removed_copies", duplicate_rows(raw, NON_KEY_COLUMNS, "id"))
        base = materialize(dedupe(raw, NON_KEY_COLUMNS, "id"))
    else:
        _write_report(spark, folder, "listed_copies", duplicate_rows(raw, NON_KEY_COLUMNS, "id"))
    _write_report(spark, folder, "nulls_before", null_counts(base))
    filled, markers = fill_chain(base, steps)
    obs = Observation(f"fills_{run_id}")
    metrics = [F.count_if(F.col(m)).alias(m.removeprefix("_filled__")) for m in markers]
    metrics += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_after__{c}") for c in raw.columns]
    final = to_flags(filled.observe(obs, *metrics).drop(*markers))
    report: dict = {"run_id": run_id, "folder": folder}

    def commit_ok(path: str) -> bool:
        values = obs.get
        report["fills"] = {k: v for k, v in values.items() if not k.startswith("nulls_after__")}
        report["nulls_after"] = {k.removeprefix("nulls_after__"): v for k, v in values.items() if k.startswith("nulls_after__")}
        report["fillable_left"] = 0 if complete is None else fillable_nulls(spark.read.parquet(path), raw, complete)
        spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{folder}/report")
        return report["fillable_left"] == 0

    written = write_version(final, tables_root(spark), table, run_id, before_commit=commit_ok)
    if written is None:
        raise RuntimeError(f"checks failed; {table} was not published: {report}")
    report["version"] = written[0]
    return spark.read.schema(final.schema).parquet(written[1]), report


def clean_first_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """First recipe on the first extract: copies listed (kept), three fills, flags, new version."""
    out, _ = run_recipe(spark, load(spark, data_dir, FIRST), FIRST_RECIPE, "bank_marketing_clean")
    return out


def clean_second_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second recipe: copies removed (lowest id kept), four fills, flags, new version."""
    out, _ = run_recipe(
        spark, load(spark, data_dir, SECOND), SECOND_RECIPE, "bank_marketing_v2_clean", remove_copies=True
    )
    return out


def clean_third_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third recipe: backup, key audit, six fills with a housing fallback, flags, new version."""
    run_id = new_run_id()
    raw = load(spark, data_dir, THIRD)
    folder = run_folder(spark, "bank_marketing_v3_clean", run_id)
    snapshot_table(raw, f"{folder}/backup")
    key_check(raw, "id").write.mode("errorifexists").parquet(f"{folder}/key_check")
    out, _ = run_recipe(spark, raw, THIRD_RECIPE, "bank_marketing_v3_clean", complete=THIRD_RECIPE[1], run_id=run_id)
    return out


def extract_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, blanks and untrimmed values per column of all three extracts, one pass per table."""
    parts = [quality_audit(load(spark, data_dir, t), t) for t in (FIRST, SECOND, THIRD)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backup_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Exact backup of the third extract at ``target`` (a fresh run folder by default); fails if it exists."""
    target = target or f"{run_folder(spark, 'bank_marketing_v3_backup')}/backup"
    return snapshot_table(load(spark, data_dir, THIRD), target)


def publish_marital_fill_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill marital by job on the third extract and publish it only if no fillable null remains."""
    raw = load(spark, data_dir, THIRD)
    step = FillStep("marital", ("job",), "mode")
    table = materialize(donors(raw, step))
    filled = fill(raw, step, table)
    keyed = join_small(
        filled, table.select(F.col("_k0").alias("job"), F.lit(True).alias("_has_donor")), on="job", how="left"
    )
    obs = Observation(f"marital_{new_run_id()}")
    marker = "_filled__marital_by_job"
    observed = keyed.observe(
        obs,
        F.count_if(F.col(marker)).alias("filled"),
        F.count_if(F.col("marital").isNull()).alias("nulls_after"),
        F.count_if(F.col("marital").isNull() & F.coalesce(F.col("_has_donor"), F.lit(False))).alias("fillable_left"),
    ).select(*raw.columns)
    values: dict = {}

    def passes(path: str) -> bool:
        values.update(obs.get)
        return values["fillable_left"] == 0

    written = write_version(observed, tables_root(spark), "bank_marketing_v3_marital", before_commit=passes)
    row = (
        values["filled"] + values["nulls_after"],
        values["filled"],
        values["nulls_after"],
        values["fillable_left"],
        written is not None,
    )
    schema = "nulls_before bigint, filled bigint, nulls_after bigint, fillable_left bigint, published boolean"
    return spark.createDataFrame([row], schema)


def load_extract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three extracts and the finance view by name; report status, rows and columns."""
    def extract(table: str):
        return lambda: read_extract(spark, extract_path(data_dir, table))

    loaders = {t: extract(t) for t in (FIRST, SECOND, THIRD)}
    loaders["finance_view"] = lambda: read_extract(spark, extract_path(data_dir, FIRST)).select(*FINANCE_COLUMNS)
    _, report = load_tables(spark, loaders)
    return report


def finance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finance columns of the first extract with default, housing, loan and deposit as 0/1."""
    return to_flags(load(spark, data_dir, FIRST).select(*FINANCE_COLUMNS), FLAG_COLUMNS)


def deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second extract without copied records (lowest id kept), published as a new version."""
    kept = dedupe(load(spark, data_dir, SECOND), NON_KEY_COLUMNS, "id")
    _, path = write_version(kept, tables_root(spark), "bank_marketing_v2_deduplicated")
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def marital_mode_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor table of the marital fill: top marital per job, its votes and the job's donors."""
    m = group_mode(load(spark, data_dir, FIRST), "marital", ["job"])
    return m.select(F.col("_k0").alias("job"), F.col("top").alias("top_marital"), "votes", "donors")


def marital_rank_within_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital counts ranked within each job, with the number of marital values in the job."""
    r = rank_in_group(load(spark, data_dir, FIRST), "marital", ["job"])
    return r.select("job", "marital", "rows", "position", F.col("values_in_group").alias("values_in_job"))


def age_median_by_job_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored median age per job and marital group of the second extract."""
    d = donors(load(spark, data_dir, SECOND), FillStep("age", ("job", "marital"), "median_floor"))
    return d.select(F.col("_k0").alias("job"), F.col("_k1").alias("marital"), "donors", F.col("_fill").cast("int").alias("median_age"))


def age_mean_by_job_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age per job and marital group of the third extract, and its half-up rounding."""
    raw = load(spark, data_dir, THIRD)
    present = F.col("job").isNotNull() & F.col("marital").isNotNull() & F.col("age").isNotNull()
    return (
        raw.where(present)
        .groupBy("job", "marital")
        .agg(F.count(F.lit(1)).alias("donors"), F.avg("age").alias("mean_age"))
        .withColumn("fill_age", F.round("mean_age", 0).cast("int"))
    )


def marital_fill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each third-extract row with null marital and the marital the fill would give it."""
    prev = impute_preview(load(spark, data_dir, THIRD), FillStep("marital", ("job",), "mode"), "id", ["job"])
    return prev.select("id", "job", "proposed_marital")


def housing_fill_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing filled on normalised (age, job, education, marital), then retried on (age, job, marital)."""
    raw = load(spark, data_dir, THIRD)
    steps = [THIRD_RECIPE[3], THIRD_RECIPE[4]]
    filled, markers = fill_chain(raw.select("id", "age", "job", "education", "marital", "housing"), steps)
    level = F.when(F.col(markers[0]), F.lit(1)).when(F.col(markers[1]), F.lit(2)).otherwise(F.lit(None).cast("int"))
    return filled.select("id", "housing", level.alias("fill_level"))


def duplicate_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of the 17 non-key columns on two or more rows of the second extract."""
    return duplicate_groups(load(spark, data_dir, SECOND), NON_KEY_COLUMNS, "id")


def duplicate_record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each copied row of the second extract a dedupe would delete, with the id it keeps."""
    return duplicate_rows(load(spark, data_dir, SECOND), NON_KEY_COLUMNS, "id")


def delete_listed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second extract minus every row whose id is in the list of copies (delete by subquery)."""
    raw = load(spark, data_dir, SECOND)
    copies = duplicate_rows(raw, NON_KEY_COLUMNS, "id")
    return remove_matching(raw, copies, "id").select(*raw.columns)


def id_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the third extract seen more than once, and the null ids, with counts."""
    return key_check(load(spark, data_dir, THIRD), "id")


def flag_value_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw (default, housing, loan, deposit) combinations of the third extract with counts."""
    return value_combinations(load(spark, data_dir, THIRD), FLAG_COLUMNS)


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every null, and every blank text value, of the second extract, one row each."""
    return missing_rows(load(spark, data_dir, SECOND), "id")


def untrimmed_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values of the third extract with leading or trailing spaces, row by row."""
    return untrimmed_rows(load(spark, data_dir, THIRD), "id", TEXT_COLUMNS)


def table_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of each column of the first extract."""
    return table_info(load(spark, data_dir, FIRST))


def job_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per raw job value of the first extract, nulls as a group."""
    return value_counts(load(spark, data_dir, FIRST), "job")


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric column of the first extract."""
    return describe(load(spark, data_dir, FIRST), NUMERIC_PROFILE_COLUMNS)


def first_records(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` records of the first extract with the lowest ids, all columns as they are."""
    raw = load(spark, data_dir, FIRST)
    order = [F.col(f"`{c}`") for c in raw.columns]
    return preview(raw, raw.columns, n).select(F.row_number().over(Window.orderBy(*order)).alias("position"), *order)


def numeric_column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """A histogram of every numeric column of the first extract, with as many bars as its values suggest."""
    return column_histograms(load(spark, data_dir, FIRST), ["age", "balance", "day", "duration", "campaign", "pdays", "previous"])
