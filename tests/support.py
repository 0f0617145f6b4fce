"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lastro.operators.joins import BROADCAST_BYTES_SETTING
from lastro.operators.timeline import MIN_SLICE_ROWS_SETTING
from lastro.schemas import COLUMN_TYPES

# Force small datasets through the large-data code paths: disable broadcasts, split skewed partitions and slice timelines.
# Use a non-UTC session time zone, since no result may depend on that setting.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    BROADCAST_BYTES_SETTING: "0",
    MIN_SLICE_ROWS_SETTING: "4",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the raw table's schema. Omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in COLUMN_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def rows_to_dicts(columns, *rows):
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def create_raw_table(spark, table_name, columns, *rows):
    """Create a raw table DataFrame from tuples (see `rows_to_dicts`). Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows_to_dicts(columns, *rows))
    )


def count_scans(spark, action, table, column):
    """Count the scans of a raw table that read `column`, across all queries run by `action`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    previous_id = (
        status_store.executionsList().last().executionId()
        if status_store.executionsCount()
        else -1
    )
    action()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(previous_id + 1, status_store.executionsList().last().executionId() + 1),
    )
    # Deduplicate nodes: an adaptive plan lists each one twice, under different IDs.
    plans = (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    nodes = [
        node
        for plan in plans
        for node in {section.partition(") ")[2] for section in plan.split("\n\n")}
    ]
    return sum(
        node.startswith("Scan") and f"/{table}.parquet" in node and f"{column}:" in node
        for node in nodes
    )


def _collect_stage_metrics(spark, action):
    """Return Spark metrics for each stage of the jobs run by `action`."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages first. They wrote nothing, so they are safe to ignore.
    stage_ids = [stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)]
    assert stage_ids
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_bytes(spark, action):
    """Return the total shuffle write bytes of the jobs run by `action`."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_rows_per_task(spark, action):
    """Return the highest average number of shuffle rows read or written per task in any stage of `action`."""
    stages = _collect_stage_metrics(spark, action)
    return max(
        max(stage.shuffleWriteRecords(), stage.shuffleReadRecords()) / stage.numTasks()
        for stage in stages
    )


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in COLUMN_TYPES:
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_arrow(result):
    """Normalize a DataFrame or Arrow table to an Arrow table with naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return pa.table(
        [column.cast(dtype) for column, dtype in zip(table.columns, types)],
        table.column_names,
    )


def rows_of(result):
    """Return rows as tuples, sorted by non-float columns and then by float columns, nulls first."""
    table = _to_arrow(result)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def column_by_key(result, column):
    """Return a dict of the values in `column`, keyed by the first column."""
    table = _to_arrow(result)
    return dict(zip(table.column(0).to_pylist(), table.column(column).to_pylist()))


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-6)
    return actual == expected


def assert_rows_equal(result, expected):
    actual = rows_of(result)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_tables_equal(result, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    result = _to_arrow(result)
    expected = _to_arrow(expected)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, rows_of(expected))


def assert_rows_equal_unordered(result, expected):
    """Assert that `result` contains exactly the `expected` tuples, in any order. `expected` must not be empty."""
    assert expected and Counter(rows_of(result)) == Counter(expected)
