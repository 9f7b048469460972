"""Sinks: backups and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_table(df: DataFrame, target: str) -> DataFrame:
    """Exact backup copy of ``df`` at ``target``; fails if the target exists.

    ``errorifexists`` checks before writing anything, so an existing backup is
    left as it was.  Returns the backup as written.
    """
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal multisets of rows, in one pass and without a shuffle of rows."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    row_hash = F.xxhash64(*cols, *[c.isNull() for c in cols]).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def write_csv(df: DataFrame, path: str, verify: bool = True) -> DataFrame:
    """Export ``df`` to a CSV folder with a header line per file and no index column.

    Spaces are kept, an empty string is written as ``""`` and a null as ``\\N``,
    so text survives the round trip exactly.

    Returns the folder read back with the same schema.  With ``verify`` the
    read-back rows are compared with ``df`` by row count and row hashes, and a
    difference raises.  Other readers need the same ``nullValue`` and
    ``emptyValue`` to tell a null from an empty string.
    """
    opts = {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "nullValue": "\\N",
        "emptyValue": '""',
    }
    df.write.mode("errorifexists").options(**opts).csv(path)
    back = (
        df.sparkSession.read.options(**opts)
        .options(multiLine="true", emptyValue="")
        .schema(df.schema)
        .csv(path)
    )
    if verify and _fingerprint(back) != _fingerprint(df):
        raise ValueError(f"CSV round trip of {path} does not reproduce the rows")
    return back
