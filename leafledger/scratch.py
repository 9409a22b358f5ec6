"""Cleanup of the shared scratch storage that a run uses for intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from leafledger.operators.lineage import RUN_FOLDER_SETTING, get_checkpoint_dir
from leafledger.session import settings
from leafledger.sources.filesystem import FileSystem


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Redirect all intermediate results to a temporary directory that is deleted on exit.

    DataFrames are evaluated lazily from these files, so write or collect them inside the block.
    Databases and streams without an explicit location are stored there too. The session must not
    be used for other work while the context is active.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    with (
        FileSystem(spark, checkpoint_dir).temporary_folder(
            f"{checkpoint_dir}/leafledger"
        ) as run_dir,
        settings(spark, {RUN_FOLDER_SETTING: run_dir}),
    ):
        spark.sparkContext.setCheckpointDir(run_dir)
        try:
            yield run_dir
        finally:
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
