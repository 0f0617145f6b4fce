"""Bucketed Parquet tables. Two tables with the same bucket count can be joined on the bucket key without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lastro.functions import quoted

# Sized so that a task joining two buckets should be able to sort both without spilling.
_BUCKET_BYTES = 160 * 2**20
_MAX_FILES_PER_TASK = 128


def compute_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return the bucket count for a table of the given size, with at least one bucket per core.

    The count is rounded up to a power of two so that it rarely changes.
    """
    min_buckets = max(
        table_bytes // _BUCKET_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return 1 << (min_buckets - 1).bit_length()


def write_bucketed(df: DataFrame, location: str, key: str, num_buckets: int) -> None:
    """Write `df`, bucketed by `key`, to a new folder at the fully qualified URI `location`.

    Up to `num_buckets` tasks each write one file per bucket, which avoids a shuffle. The data is repartitioned
    by key first only if that would produce too many small files.
    """
    df = (
        df.coalesce(num_buckets)
        if num_buckets <= _MAX_FILES_PER_TASK
        else df.repartition(num_buckets, quoted(key))
    )
    with _temporary_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, key).saveAsTable(name, "parquet", path=location)


def read_bucketed(
    spark: SparkSession, location: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by `write_bucketed`, exposing its bucketing to the query planner."""
    bucket_spec = f"CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path",
            {"path": location},
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the data files.
    """
    name = f"lastro_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
