"""Spark helpers for corpus operators: Arrow batch sizing, model broadcasting and avoiding column name collisions."""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode

from lastro.functions import quoted
from lastro.operators.joins import estimate_size_bytes
from lastro.session import configure, get_shuffle_partitions
from lastro.storage.workspace import get_shared_folder

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# A Python worker needs about 20x a text batch's size in memory, so Spark's default of 64 MB is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_LEAST_TASK_BYTES, _FULL_TASK_BYTES = 2**19, 2**23

Batch = TypeVar("Batch")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the operators' default runtime settings without overriding values set by the user."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return configure(spark)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the input is too small and has too few files for its splits to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _LEAST_TASK_BYTES)
    needs_repartition = (
        size_bytes < num_cores * _FULL_TASK_BYTES
        and len(df.inputFiles()) < num_partitions
    )
    return df.repartition(num_partitions, key) if needs_repartition else df


def repartition_by_index(df: DataFrame, index_col: str, num_indices: int) -> DataFrame:
    """Repartition by an int column of `num_indices` consecutive values, avoiding the skew of hash partitioning."""
    return df.repartitionById(
        min(num_indices, get_shuffle_partitions(df.sparkSession)), index_col
    )


def count_partitions(total_size: float, partition_size: float) -> int:
    """Return the number of partitions of at most `partition_size` needed for `total_size` (at least one)."""
    return max(1, math.ceil(total_size / partition_size))


def stored(frame: DataFrame, name: str, **options: object) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back, so that it survives executor loss."""
    path = f"{get_shared_folder(frame.sparkSession)}/{name}-{uuid4().hex}"
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with an operator's own columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(frame: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the struct from `pack_row` and add `extra_cols`, replacing columns of the same name (ignoring case)."""
    names = frame.schema["row"].dataType.names
    new_cols = {name.lower(): column.alias(name) for name, column in extra_cols.items()}
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name].alias(name)) for name in names
    ]
    return frame.select(*row_cols, *new_cols.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating it once per row despite downstream filters."""
    packed_df = df.select(pack_row(df), explode(array(struct)).alias("new"))
    return unpack_row(
        packed_df,
        {name: col("new")[name] for name in packed_df.schema["new"].dataType.names},
    )


def release_memory_between_batches(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield batches, releasing unused memory to the OS after each. Arrow otherwise retains it, even in idle workers."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def make_arrow_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `function` to one batch of values at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, release_memory_between_batches(batches))

    return arrow_udf(apply, return_type)


class _PickleByValue:
    """A wrapper that unpickles to the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters. Workers reuse it and its caches across tasks."""
    return configure_session(spark).sparkContext.broadcast(_PickleByValue(model))
