"""The raw bank-marketing extract: declared schema, readers and catalog loading."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of a raw extract, in table order.
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("age", T.IntegerType()),
    ("job", T.StringType()),
    ("marital", T.StringType()),
    ("education", T.StringType()),
    ("default", T.StringType()),
    ("balance", T.IntegerType()),
    ("housing", T.StringType()),
    ("loan", T.StringType()),
    ("contact", T.StringType()),
    ("day", T.IntegerType()),
    ("month", T.StringType()),
    ("duration", T.IntegerType()),
    ("campaign", T.IntegerType()),
    ("pdays", T.IntegerType()),
    ("previous", T.IntegerType()),
    ("poutcome", T.StringType()),
    ("deposit", T.StringType()),
]

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_COLUMNS])
TEXT_COLUMNS = [n for n, t in EXTRACT_COLUMNS if isinstance(t, T.StringType)]
INT_COLUMNS = [n for n, t in EXTRACT_COLUMNS if not isinstance(t, T.StringType)]
NON_KEY_COLUMNS = [n for n, _ in EXTRACT_COLUMNS if n != "id"]
FLAG_COLUMNS = ["default", "housing", "loan", "deposit"]
NUMERIC_PROFILE_COLUMNS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
FINANCE_COLUMNS = ["id", "age", "job", "marital", "education", "default", "balance", "housing", "loan", "deposit"]


def extract_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table named ``table`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of a raw extract with its declared schema (no inference).

    Filters and projections applied later are pushed into the Parquet scan.
    """
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def read_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Full scan of a table given by path (any Spark file format) or by JDBC options.

    For ``fmt='jdbc'`` the options carry ``url``, ``dbtable`` and, to read in
    parallel, ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``; connection settings always come from the caller.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None and fmt != "jdbc":
        reader = reader.schema(schema)
    return reader.load() if fmt == "jdbc" else reader.load(source)


def load_tables(
    spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every named source; a failing source is reported and skipped.

    Returns the loaded frames by name and a report with ``source_name``,
    ``status`` ('loaded' or 'failed'), ``row_count`` and ``column_count``.
    Counting a Parquet table reads only its footers.
    """
    frames: dict[str, DataFrame] = {}
    report = []
    for name, load in loaders.items():
        try:
            df = load()
            rows = df.count()
            frames[name] = df
            report.append((name, "loaded", rows, len(df.columns)))
        except Exception:  # a broken source must not stop the others
            report.append((name, "failed", None, None))
    schema = "source_name string, status string, row_count bigint, column_count int"
    return frames, spark.createDataFrame(report, schema)
