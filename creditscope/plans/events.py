"""What users did around errors, how active they are, and what their events carry."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.operators.timeseries import DAY, SECOND, latest_before, rolling_sums, within_interval
from creditscope.session import run_folder

#: Logarithm of the number of registers of a stored user summary; the estimates' standard error is below 1%.
SUMMARY_BITS = 14
SUMMARIES = "day date, users binary"
PROPERTY = "kind string, name string, events long, nulls long, numbers long, min double, max double, sum double"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/events.parquet")


def last_click_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every error with the same user's latest earlier click."""
    events = read_events(spark, data_dir).select("event_id", "user_id", "ts", "event_type")
    of = lambda kind: events.where(F.col("event_type") == kind).drop("event_type")
    found = latest_before(of("error"), of("click"), "user_id", "ts", "event_id")
    return found.select("event_id", "user_id", "ts", F.col("latest.event_id").alias("click_id"), F.col("latest.ts").alias("click_ts"))


def events_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of a user in the ten minutes before one of the user's errors, beside that error."""
    events = read_events(spark, data_dir).select("event_id", "user_id", "ts", "event_type")
    pairs = within_interval(events.where("event_type = 'error'"), events, "user_id", "ts", 600 * SECOND)
    columns = [F.col("row.event_id").alias("error_id"), "row.user_id", "earlier.event_id", "earlier.event_type"]
    return pairs.select(*columns, (F.col("micros") / SECOND).alias("seconds_before"))


def user_value_last_seven_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of each user's events in the seven days up to every event."""
    events = read_events(spark, data_dir).select("event_id", "user_id", "ts", "value")
    sums = {"events_7d": F.lit(1).cast("long"), "value_7d": F.col("value")}
    return rolling_sums(events, "user_id", "ts", sums, 7 * DAY).drop("value")


def store_user_summaries(events: DataFrame, folder: str) -> DataFrame:
    """Add one mergeable summary of its users for each day of ``events`` behind the last one in ``folder``; returns all summaries.

    Add a day when it is complete: days up to the last stored one are closed, and
    their events are not read again.  A day without a known user has a null summary.
    """
    spark = events.sparkSession
    spark.createDataFrame([], SUMMARIES).write.mode("ignore").parquet(folder)
    stored = spark.read.schema(SUMMARIES).parquet(folder)
    last = stored.agg(F.max("day")).first()[0]
    days = events.withColumn("day", F.to_date("ts")).where("day is not null")
    if last is not None:
        days = days.where(F.col("ts") >= F.lit(last + timedelta(days=1)))
    summary = F.hll_sketch_agg("user_id", F.lit(SUMMARY_BITS))
    days.groupBy("day").agg(F.when(F.count("user_id") > 0, summary).alias("users")).write.mode("append").parquet(folder)
    return spark.read.schema(SUMMARIES).parquet(folder)


def active_users(summaries: DataFrame, ranges: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``day`` and the estimated users of the last 1, 7 and 30 days, for each summarised day, from the summaries alone."""
    ahead = summaries.select(F.explode(F.expr(f"sequence(0, {max(ranges) - 1})")).alias("age"), "day", "users").withColumn("day", F.date_add("day", F.col("age")))
    merged = [F.hll_union_agg(F.when(F.col("age") < n, F.col("users"))).alias(f"users_{n}d") for n in ranges]
    counts = [F.coalesce(F.hll_sketch_estimate(f"users_{n}d"), F.lit(0)).cast("long").alias(f"users_{n}d") for n in ranges]
    return ahead.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(*merged).select("day", *counts)


def active_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users, from one stored summary of each day."""
    return active_users(store_user_summaries(read_events(spark, data_dir), f"{run_folder(spark, 'active_users')}/summaries"))


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _as_double(number: str) -> float:
    return float(number)


def property_statistics(events: DataFrame, props: str = "props") -> DataFrame:
    """Statistics of every top-level key of a column of JSON objects; broken and missing ones are counted apart.

    Each task sums up its own rows by key, and only these sums are shuffled.
    Objects nested deeper than the parser reaches count as broken.
    """

    def parse(text: str) -> dict | None:
        try:
            found = json.loads(text, parse_constant=_no_constant, parse_int=_as_double)
        except (ValueError, RecursionError):
            return None
        return found if isinstance(found, dict) else None

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            broken, found = 0, {}
            for text, times in zip(batch["props"], batch["times"], strict=True):
                held = parse(text)
                broken += times * (held is None)
                for name, value in (held or {}).items():
                    row = found.setdefault(name, [0, 0, 0, None, None, 0.0])
                    row[0] += times
                    row[1] += times * (value is None)
                    if isinstance(value, float):
                        row[2] += times
                        row[3] = value if row[3] is None else min(row[3], value)
                        row[4] = value if row[4] is None else max(row[4], value)
                        row[5] += times * value
            rows = [("key", name, *row) for name, row in found.items()] + [("broken", None, broken, None, None, None, None, None)]
            yield pd.DataFrame(rows, columns=["kind", "name", "events", "nulls", "numbers", "min", "max", "sum"]).astype({"nulls": "Int64", "numbers": "Int64"})

    texts = events.where(F.col(props).isNotNull()).groupBy(F.col(props).alias("props")).agg(F.count("*").alias("times"))
    missing = events.agg(F.count_if(F.col(props).isNull()).alias("events")).select(F.lit("missing").alias("kind"), "events")
    always = events.sparkSession.createDataFrame([("broken", 0)], "kind string, events long")
    parts = texts.mapInPandas(summarise, PROPERTY).unionByName(missing, allowMissingColumns=True).unionByName(always, allowMissingColumns=True)
    sums = parts.groupBy("kind", "name").agg(*[F.sum(c).alias(c) for c in ("events", "nulls", "numbers")], F.min("min").alias("min"), F.max("max").alias("max"), F.sum("sum").alias("sum"))
    return sums.withColumn("mean", F.when(F.col("numbers") > 0, F.col("sum") / F.col("numbers"))).drop("sum")


def event_property_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every key found in the events' properties."""
    return property_statistics(read_events(spark, data_dir))
