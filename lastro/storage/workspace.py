"""Shared storage for checkpoints, temporary tables and default output directories."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lastro.storage.files import FolderAllocator

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.lastro.outputDir"
# A scratch row may contain an entire file. By default, Parquet buffers 100 rows before checking the page size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 32 * 2**20,
}

logger = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lastro-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir`, falling back to `<spark.lastro.outputDir>/<job_name>`, then to a new path in shared storage."""
    if output_dir:
        return str(output_dir)
    if output_root := spark.conf.get(OUTPUT_SETTING, None):
        return f"{output_root.rstrip('/')}/{job_name}"
    output_path = f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    logger.warning(
        "Writing to the new folder %s, as neither output_dir nor %s is set",
        output_path,
        OUTPUT_SETTING,
    )
    return output_path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def scratch_table(frame: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary Parquet table in shared storage, and delete it on exit.

    Unlike a checkpoint, the table supports partition and column pruning.
    """
    spark = frame.sparkSession
    allocator = FolderAllocator(spark, get_shared_folder(spark))
    path = f"{get_shared_folder(spark)}/{allocator.new('scratch')}"
    try:
        frame.write.options(**_LARGE_ROW_PARQUET_OPTIONS).partitionBy(
            partition_by
        ).parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        allocator.remove_own()
