"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor, taken from the session.

    ``spark.checkpoint.dir`` names it; a directory set with
    ``SparkContext.setCheckpointDir`` is used when the setting is absent.  The
    library never invents a machine-local folder: without either, it stops.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path every executor can reach"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def new_run_id() -> str:
    """Unique, sortable name for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/creditscope/runs/{job}/{run_id or new_run_id()}"


def tables_root(spark: SparkSession) -> str:
    """Root of the versioned tables the jobs publish."""
    configured = spark.conf.get("spark.creditscope.tables.dir", None)
    return (configured or f"{shared_dir(spark)}/creditscope/tables").rstrip("/")
