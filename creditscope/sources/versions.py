"""Versioned tables: each write adds a new immutable version, the input is never touched.

Layout under ``root/name``::

    data/v00001-<run id>/   Parquet files of version 1 as one run wrote them
    _log/v00001/            one-line JSON commit record pointing at that folder

A version exists once its commit record is complete.  The record is written with
``errorifexists``, so a second writer of the same number stops.  A run stopped
before or while it commits leaves no version: rerunning it commits the same
number again, beside the incomplete record (``_log/v00001-2/``).
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from creditscope.session import new_run_id


def _log(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.schema("version int, path string, rows bigint, run_id string").json(
            f"{root}/{name}/_log/*"
        )
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str, name: str) -> tuple[int, str] | None:
    """Latest committed (version, data path), or None when the table has no version."""
    log = _log(spark, root, name)
    if log is None:
        return None
    row = log.orderBy(F.col("version").desc()).select("version", "path").first()
    return None if row is None else (int(row["version"]), row["path"])


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest committed version of a table."""
    found = current_version(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return spark.read.parquet(found[1])


def write_version(
    df: DataFrame,
    root: str,
    name: str,
    run_id: str | None = None,
    before_commit: Callable[[str], bool] | None = None,
) -> tuple[int, str] | None:
    """Write ``df`` as the next version of ``root/name`` and commit it.

    Returns (version, data path).  The data is written before the commit
    record, so readers never see a partial version.  ``before_commit`` gets
    the path of the written data (for example to read metrics observed during the
    write); when it returns False nothing is committed, the previous version
    stays current and None is returned.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    found = current_version(spark, root, name)
    version = 1 if found is None else found[0] + 1
    path = f"{root}/{name}/data/v{version:05d}-{run_id}"
    df.write.mode("errorifexists").parquet(path)
    if before_commit is not None and not before_commit(path):
        return None
    rows = spark.read.parquet(path).count()
    record = spark.createDataFrame(
        [(version, path, rows, run_id)], "version int, path string, rows bigint, run_id string"
    )
    for attempt in count(1):
        place = f"{root}/{name}/_log/v{version:05d}" + (f"-{attempt}" if attempt > 1 else "")
        try:
            record.coalesce(1).write.mode("errorifexists").json(place)
            break
        except AnalysisException:
            now = current_version(spark, root, name)
            if now is not None and now[0] >= version:
                raise
    return version, path
