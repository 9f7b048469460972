"""Event streams whose late rows still count: hourly counts, and clicks matched with what followed.

Spark's own event-time operators drop rows that arrive behind the watermark.
Here every micro-batch is an ordinary job over its rows and what earlier batches
left in tables: the hours that are still open, and the events near its own.  The
watermark only decides what is read again.  A batch counts once its attempt is
recorded; a batch replayed after a stop is skipped if it was recorded, and what
an unrecorded attempt wrote is never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditscope.operators.timeseries import HOUR, SECOND, within_interval
from creditscope.session import new_run_id, run_folder
from creditscope.streaming.jobs import file_stream

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
ATTEMPTS = "batch_id long, attempt string, mark timestamp_ntz"
HOURS = "hour timestamp_ntz, event_type string, events long, total_value double, state string"
KEPT = "event_id long, ts timestamp_ntz, user_id long, event_type string, attempt string, day date"
PAIRS = "click_id long, outcome_id long, user_id long, outcome_type string, seconds_after double, attempt string"


def event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the events file or folder at ``path`` as a stream."""
    return file_stream(spark, path, EVENTS, files_per_batch)


def _run_recorded(stream: DataFrame, folder: str, step: Callable[[DataFrame, str, Row | None], object]) -> None:
    """Run ``step(batch, attempt, last)`` once for each batch that is available.

    ``last`` is the record of the batch before; ``step`` returns the new mark: the
    event time up to which hours are closed, or null.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], ATTEMPTS).write.mode("ignore").parquet(f"{folder}/attempts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = recorded(spark, folder).orderBy(F.col("batch_id").desc()).first()
        if last is not None and last["batch_id"] >= batch_id:
            return
        attempt = new_run_id()
        batch.persist()
        mark = step(batch, attempt, last)
        batch.unpersist()
        spark.createDataFrame([(batch_id, attempt, mark)], ATTEMPTS).coalesce(1).write.mode("append").parquet(f"{folder}/attempts")

    query = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(handle).trigger(availableNow=True).start()
    query.awaitTermination()


def recorded(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each finished batch: its number, attempt and mark."""
    return spark.read.schema(ATTEMPTS).parquet(f"{folder}/attempts")


def count_hours(stream: DataFrame, folder: str, delay: str = "1 hour") -> DataFrame:
    """Count the events of ``stream`` by hour and type until no more are available; returns the counts so far.

    An hour is open until event time, less ``delay``, has passed its end.  Only
    open hours are read and rewritten by the next batch.  A row that arrives after its
    hour was closed is written as a late correction, which the result adds up.
    Rows without a time are left out; a null type counts as a type.
    """
    spark = stream.sparkSession
    over = lambda mark: F.lit(False) if mark is None else F.col("hour") + F.expr("interval 1 hour") <= F.lit(mark).cast("timestamp_ntz")
    sums = F.sum("events").alias("events"), F.sum("total_value").alias("total_value")

    def step(batch: DataFrame, attempt: str, last: Row | None) -> object:
        old = last["mark"] if last else None
        newest = batch.agg(F.max(F.col("ts") - F.expr(f"interval {delay}"))).first()[0]
        mark = max((m for m in (old, newest) if m is not None), default=None)
        timed = batch.where("ts is not null").withColumn("hour", F.window("ts", "1 hour")["start"])
        counts = timed.groupBy("hour", "event_type").agg(F.count("*").alias("events"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"))
        late = counts.where(over(old)).withColumn("state", F.lit("late"))
        open_ = counts.where(~over(old))
        if last:
            before = spark.read.schema(HOURS).parquet(f"{folder}/hours/{last['attempt']}").where("state = 'open'").drop("state")
            open_ = open_.unionByName(before).groupBy("hour", "event_type").agg(*sums)
        open_.withColumn("state", F.when(over(mark), "closed").otherwise("open")).unionByName(late).write.parquet(f"{folder}/hours/{attempt}")
        return mark

    _run_recorded(stream, folder, step)
    return hour_parts(spark, folder).groupBy("hour", "event_type").agg(*sums)


def hour_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Closed hours, late corrections and the hours still open, as far as batches are recorded."""
    attempts = [r["attempt"] for r in recorded(spark, folder).orderBy("batch_id").collect()]
    if not attempts:
        return spark.createDataFrame([], HOURS)
    parts = spark.read.schema(HOURS).parquet(*[f"{folder}/hours/{a}" for a in attempts])
    is_last = F.contains(F.input_file_name(), F.lit(attempts[-1]))
    return parts.where((F.col("state") != "open") | is_last)


def match_outcomes(clicks: DataFrame, outcomes: DataFrame, folder: str) -> DataFrame:
    """Pairs of a click and an outcome of the same user within the hour after it, from two streams read to their ends.

    Each batch matches its new rows with each other and with stored events of
    either side.  Stored events lie in one folder a day, and a batch reads the days within an hour
    of its own rows only: once event time has moved on, older events are not touched,
    unless a late row asks for its own day.
    """
    spark = clicks.sparkSession
    spark.createDataFrame([], KEPT).write.mode("ignore").partitionBy("day").parquet(f"{folder}/events")
    spark.createDataFrame([], PAIRS).write.mode("ignore").parquet(f"{folder}/pairs")

    def pairs(outcomes: DataFrame, clicks: DataFrame) -> DataFrame:
        met = within_interval(outcomes, clicks, "user_id", "ts", HOUR)
        return met.select(
            F.col("earlier.event_id").alias("click_id"), F.col("row.event_id").alias("outcome_id"), "row.user_id",
            F.col("row.event_type").alias("outcome_type"), (F.col("micros") / SECOND).alias("seconds_after"),
        )

    def step(batch: DataFrame, attempt: str, last: Row | None) -> None:
        new = batch.where("user_id is not null and ts is not null").withColumn("day", F.to_date("ts"))
        near = new.select(F.explode(F.expr("array(to_date(ts - interval 1 hour), day, to_date(ts + interval 1 hour))")).alias("day")).distinct()
        days = [r["day"] for r in near.collect()]
        old = spark.read.schema(KEPT).parquet(f"{folder}/events").where(F.col("day").isin(days)) if days else spark.createDataFrame([], KEPT)
        old = old.join(recorded(spark, folder).select("attempt"), "attempt", "left_semi").select(new.columns)
        is_click = F.col("event_type") == "click"
        found = pairs(new.where(~is_click), new.unionByName(old).where(is_click)).unionByName(pairs(old.where(~is_click), new.where(is_click)))
        found.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{folder}/pairs")
        new.withColumn("attempt", F.lit(attempt)).repartition("day").write.mode("append").partitionBy("day").parquet(f"{folder}/events")

    columns = ["event_id", "ts", "user_id", "event_type"]
    _run_recorded(clicks.select(columns).unionByName(outcomes.select(columns)), folder, step)
    return spark.read.schema(PAIRS).parquet(f"{folder}/pairs").join(recorded(spark, folder).select("attempt"), "attempt", "left_semi").drop("attempt")


def streaming_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event counts and values by type, from the events as a stream."""
    return count_hours(event_stream(spark, f"{data_dir.rstrip('/')}/events.parquet"), run_folder(spark, "streaming_hourly_event_counts"))


def streaming_click_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and errors within the hour after each click of the same user, from two streams."""
    path = f"{data_dir.rstrip('/')}/events.parquet"
    clicks = event_stream(spark, path).where("event_type = 'click'")
    outcomes = event_stream(spark, path).where("event_type in ('purchase', 'error')")
    return match_outcomes(clicks, outcomes, run_folder(spark, "streaming_click_outcomes"))
