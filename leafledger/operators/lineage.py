"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Config key for the current run's scratch directory, set while ``leafledger.scratch`` manages one.
RUN_FOLDER_SETTING = "leafledger.run.folder"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leafledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    parent = (
        spark.conf.get(RUN_FOLDER_SETTING, None)
        or f"{get_checkpoint_dir(spark)}/leafledger"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, folders_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    Parquet gives Spark accurate size statistics for join planning and enables column pruning.
    ``folders_by`` names a partition column, which also enables partition pruning. Row order is not
    preserved. ``compression`` overrides the session's codec, which is useful for text-heavy tables.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=folders_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def freeze_partitions(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of ``rows``, preserving partition assignment and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
