"""Stream raw tables into a store with exactly-once micro-batch commits."""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lastro.schemas import MissingInputError, get_table_ddl
from lastro.session import configure, settings
from lastro.storage.files import Folder
from lastro.storage.store import Change, Snapshot, Store

FILES_PER_BATCH = 1_000
# Partition width, in days, of the streaming jobs' log tables.
PARTITION_DAYS = 32
_CHECKPOINT_DIR = "_stream"
# Stateful aggregations hold one row per day or month. Every state partition writes files in every batch,
# and rows are partially aggregated before the shuffle, so a few partitions are enough at any volume.
_AGGREGATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}
# Prevents queries that start concurrently from inheriting or restoring each other's settings.
_QUERY_START_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, Snapshot], Change]


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a file stream using its declared schema."""
    if not Folder(spark, str(data_dir)).exists(f"{table}.parquet"):
        raise MissingInputError(f"Missing table {table}")
    # The file source rejects a single-file path, but accepts a glob that matches only that path.
    path_glob = (
        re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir)) + f"/{{{table}.parquet}}"
    )
    return (
        configure(spark)
        .readStream.schema(get_table_ddl(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path_glob)
    )


def run_available_now(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: BatchHandler,
    is_aggregate: bool = False,
) -> Snapshot:
    """Process all available data with `batch_handler`, commit each resulting change and return the final snapshot.

    Each commit records its query ID and batch ID. If a run stops between that commit and Spark's own, Spark replays
    the batch on restart and the batch ID prevents a duplicate commit. Aggregations must group by calendar period and
    run in complete output mode, so `batch_handler` receives all periods after every batch.
    """
    spark = stream_df.sparkSession
    store = Store(spark, output_dir)
    checkpoint_dir = Folder(spark, f"{output_dir}/{_CHECKPOINT_DIR}")
    _require_matching_checkpoint(store.current, checkpoint_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.current.notes.get("batch", -1):
            store.commit(
                batch_handler(batch_df, store.current),
                batch=batch_id,
                query=_read_query_id(checkpoint_dir),
            )
        elif is_aggregate:
            # Spark updates its state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(
        "complete" if is_aggregate else "append"
    )
    # A query copies the session settings when it starts.
    with _QUERY_START_LOCK, settings(
        spark, _AGGREGATE_SETTINGS if is_aggregate else {}
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{output_dir}/{_CHECKPOINT_DIR}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if store.current.version == 0:
        store.commit(
            batch_handler(spark.createDataFrame([], stream_df.schema), store.current)
        )
    return store.current


def _read_query_id(checkpoint_dir: Folder) -> str | None:
    return (
        json.loads(checkpoint_dir.read_text("metadata"))["id"]
        if checkpoint_dir.exists("metadata")
        else None
    )


def _require_matching_checkpoint(snapshot: Snapshot, checkpoint_dir: Folder) -> None:
    """Raise if the snapshot does not match the streaming checkpoint.

    Batch IDs are scoped to a checkpoint, so using a different one would skip or duplicate rows.
    """
    last_started_id, last_committed_id = (
        max(
            (int(name) for name in checkpoint_dir.names(log_dir) if name.isdigit()),
            default=-1,
        )
        for log_dir in ("offsets", "commits")
    )
    query_id = _read_query_id(checkpoint_dir)
    if (
        not last_committed_id <= snapshot.notes.get("batch", -1) <= last_started_id
        or snapshot.notes.get("query", query_id) != query_id
    ):
        raise RuntimeError(
            f"The tables in {snapshot.root} and their checkpoint {_CHECKPOINT_DIR} do not belong together. "
            "Restore whichever was lost, or start anew in another folder."
        )
