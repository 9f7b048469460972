"""Streaming jobs: state is kept by Spark, progress in a checkpoint, results in a batch-stamped sink.

Counts and rates are stateful streaming aggregations.  The dedupe would need one
state entry per distinct record, as much as the table itself, so its batches are
reduced one by one and the sink is its state.  After every micro-batch,
``foreachBatch`` writes the rows that changed to a Parquet sink, stamped with the
batch id and the attempt, and then records the attempt: that publishes the
batch.  A batch that is replayed after a restart is not written again once it is
recorded, and rows of an attempt that was stopped before are not read.  So "latest
row per key" counts every input row once, whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.functions.flags import flag
from creditscope.operators.sizing import join_small
from creditscope.session import new_run_id, run_folder
from creditscope.sources.extracts import EXTRACT_SCHEMA, NON_KEY_COLUMNS, extract_path


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source then accepts a single file as well as a folder."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


# Every batch has fixed costs, so batches are cut by size: their number does not grow with the number of files.
BATCH_BYTES = 512 * 1024 * 1024


def file_stream(spark: SparkSession, path: str, schema: T.StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet file or folder at ``path`` as a stream.

    A batch takes files of about ``BATCH_BYTES`` together, or ``files_per_batch`` files if given.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_as_glob(path))


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet file or folder at ``path`` as a stream with the declared extract schema."""
    return file_stream(spark, path, EXTRACT_SCHEMA, files_per_batch)


ATTEMPTS = "batch_id long, attempt string"


def _stamped_sink(folder: str, reduce: Callable[[DataFrame], DataFrame] | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recorded = spark.read.schema(ATTEMPTS).parquet(f"{folder}/attempts")
        if not recorded.where(F.col("batch_id") == batch_id).isEmpty():
            if reduce is None:
                batch.write.format("noop").mode("overwrite").save()  # brings the state up to this batch
            return
        batch = batch if reduce is None else reduce(batch)
        attempt = new_run_id()
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
        stamped.write.mode("append").parquet(f"{folder}/sink")
        spark.createDataFrame([(batch_id, attempt)], ATTEMPTS).coalesce(1).write.mode("append").parquet(f"{folder}/attempts")

    return write


def published(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of all recorded batches, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
    attempts = spark.read.schema(ATTEMPTS).parquet(f"{folder}/attempts")
    return join_small(spark.read.schema(full).parquet(f"{folder}/sink"), attempts, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_to_end(agg: DataFrame, mode: str, folder: str, reduce: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run ``agg`` over everything available, batch by batch, into the sink below ``folder``.

    A stream without state may give ``reduce``, which is applied to each batch before it is written.
    """
    agg.sparkSession.createDataFrame([], ATTEMPTS).write.mode("ignore").parquet(f"{folder}/attempts")
    query = (
        agg.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(_stamped_sink(folder, reduce))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest published row per key of a batch-stamped sink."""
    rows = published(spark, folder, schema)
    if not keys:
        last = rows.agg(F.max("batch_id").alias("b")).select("b").scalar()
        return rows.where(F.col("batch_id") == last).drop("batch_id").distinct()
    values = [c for c in schema.names if c not in keys]
    cols = [F.col(f"`{k}`") for k in keys]
    picked = rows.groupBy(*cols).agg(F.max_by(F.struct(*[F.col(f"`{v}`") for v in values]), F.col("batch_id")).alias("_v"))
    return picked.select(*cols, *[F.col(f"_v.`{v}`").alias(v) for v in values])


def _audit_columns(schema: T.StructType) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"_blank{i}"))
            aggs.append(F.count_if(c != F.trim(c)).alias(f"_untrim{i}"))
    return aggs


def streaming_audit(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Null, blank and untrimmed counts per column, maintained as rows arrive; returns the final totals."""
    stream = read_stream(spark, source, files_per_batch)
    wide = stream.agg(*_audit_columns(EXTRACT_SCHEMA))
    run_to_end(wide, "complete", folder)
    out_schema = T.StructType([T.StructField(n, T.LongType()) for n in wide.columns])
    totals = latest(spark, folder, out_schema, [])
    structs = []
    for i, f in enumerate(EXTRACT_SCHEMA.fields):
        text = isinstance(f.dataType, T.StringType)
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("total_rows"),
                F.col(f"_null{i}").alias("null_count"),
                (F.col(f"_blank{i}") if text else F.lit(0).cast("long")).alias("blank_count"),
                (F.col(f"_untrim{i}") if text else F.lit(0).cast("long")).alias("untrimmed_count"),
            )
        )
    return totals.select(F.inline(F.array(*structs)))


def streaming_bin_rates(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Running default rate per floor(balance / 100) bin; returns the final table."""
    stream = read_stream(spark, source, files_per_batch).where(F.col("balance").isNotNull())
    agg = stream.groupBy(F.floor(F.col("balance") / F.lit(100)).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum(flag("default").cast("long")).alias("defaulters")
    )
    run_to_end(agg, "update", folder)
    schema = T.StructType(
        [T.StructField("bin", T.LongType()), T.StructField("clients", T.LongType()), T.StructField("defaulters", T.LongType())]
    )
    out = latest(spark, folder, schema, ["bin"])
    return out.withColumn("default_rate", F.lit(100.0) * F.col("defaulters") / F.col("clients"))


def streaming_dedupe(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Copies removed as rows arrive: per group of equal non-key columns, the lowest id.

    Each batch leaves the lowest id of its own groups in the sink; the lowest of all
    batches are written as a table of their own below ``folder`` and returned.
    """
    cols = [F.col(f"`{c}`") for c in NON_KEY_COLUMNS]

    def lowest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*cols).agg(F.min("id").alias("id"))

    run_to_end(read_stream(spark, source, files_per_batch), "append", folder, lowest)
    schema = T.StructType([EXTRACT_SCHEMA[c] for c in NON_KEY_COLUMNS] + [EXTRACT_SCHEMA["id"]])
    kept = lowest(published(spark, folder, schema))
    table = f"{folder}/kept/{new_run_id()}"
    kept.select(*[F.col(f"`{c}`") for c in EXTRACT_SCHEMA.names]).write.parquet(table)
    return spark.read.schema(EXTRACT_SCHEMA).parquet(table)


def streaming_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming data-quality counts of the third extract."""
    folder = run_folder(spark, "streaming_extract_audit")
    return streaming_audit(spark, extract_path(data_dir, "bank_marketing_v3"), folder)


def streaming_default_rate_by_balance_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming default rate per 100-wide balance bin of the third extract."""
    folder = run_folder(spark, "streaming_default_rate_by_balance_bin")
    return streaming_bin_rates(spark, extract_path(data_dir, "bank_marketing_v3"), folder)


def streaming_copy_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming removal of copied records from the second extract."""
    folder = run_folder(spark, "streaming_copy_removal")
    return streaming_dedupe(spark, extract_path(data_dir, "bank_marketing_v2"), folder)
