"""Extract stage: parse the delivered files into one typed table per file name."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    col,
    collect_set,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    sort_array,
    substring_index,
    when,
)

from lastro.schemas import BANK_TABLES, DELIVERED_FILES, get_delivered_columns
from lastro.sources.deliveries import Deliveries, FileFilter
from lastro.sources.grids import parse_records
from lastro.sources.tables import read_table
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import resolve_output_folder, scratch_table

EXTRACTED_STAGE_PATH = "stages/extracted"
FILE_REPORT_TABLE = "file_report"
# Holds the values of all unknown columns as a JSON object, so source files cannot change or bloat a table's schema.
OTHER_COLUMNS = "outras_colunas"

_STATUS_COUNT_EXPRS = [
    f"count_if(status = '{status}') AS {status}"
    for status in ("loaded", "unreadable", "missing")
]

logger = logging.getLogger(__name__)


def extract(spark: SparkSession, deliveries: Deliveries, output_dir: str) -> Snapshot:
    """Overwrite the extracted stage with the rows of all readable files and a `file_report` on each expected file.

    Known columns are typed. Any extra columns are appended as text in `outras_colunas`, where missing-value tokens
    also become null and duplicate names get a suffix. The snapshot notes record the input fingerprint as `files`
    and, as `delivered`, the columns found in at least one file for each table with a readable file.
    """
    store = Store(spark, f"{output_dir}/{EXTRACTED_STAGE_PATH}")
    status_counts = Observation()
    with scratch_by_file_name() as materialize:
        grids = deliveries.grids(keep=materialize)
        headers = _collect_delivered_columns(grids)
        tables = {
            table: _build_stage_table(grids, table, headers.get(table, ()))
            for table in BANK_TABLES
        }
        tables[FILE_REPORT_TABLE] = build_file_report(
            deliveries.folders(), grids
        ).observe(status_counts, *map(expr, _STATUS_COUNT_EXPRS))
        snapshot = store.commit(
            Change(replace=tables), delivered=headers, files=deliveries.fingerprint()
        )
    level = (
        logging.WARNING
        if status_counts.get["unreadable"] or status_counts.get["missing"]
        else logging.INFO
    )
    logger.log(
        level,
        "Expected files by outcome: %s. See %s in %s",
        status_counts.get,
        FILE_REPORT_TABLE,
        snapshot.root,
    )
    return snapshot


@contextmanager
def scratch_by_file_name() -> Iterator[FileFilter]:
    """Yield a function that materializes grids in scratch tables for the duration of the `with` block.

    The grids are partitioned by file name, so each output table reads only its own partition.
    """
    with ExitStack() as stack:
        yield lambda grids: stack.enter_context(
            scratch_table(grids, partition_by="nome_arquivo")
        )


def build_file_report(folders: DataFrame, grids: DataFrame) -> DataFrame:
    """Report each delivery's expected files as `missing`, `unreadable` (with the error) or `loaded` (with the shape)."""
    expected_files = folders.withColumn("table_name", explode(lit(list(BANK_TABLES))))
    file_stats = grids.groupBy(
        "cod_remessa", _table_name(), "cod_arquivo", "encoding", "problem"
    ).agg(
        F.sum(array_size("records")).alias("row_count"),
        F.max(array_size("header")).cast("long").alias("column_count"),
    )
    return expected_files.join(
        file_stats, ["cod_remessa", "table_name"], "left"
    ).selectExpr(
        *folders.columns,
        "table_name",
        """CASE WHEN problem IS NOT NULL THEN 'unreadable'
                WHEN cod_arquivo IS NOT NULL THEN 'loaded'
                ELSE 'missing' END AS status""",
        "encoding",
        "row_count",
        "column_count",
        "cod_arquivo",
        "problem",
    )


def _table_name() -> Column:
    return substring_index("nome_arquivo", ".", 1).alias("table_name")


def expected_columns() -> Column:
    """Return the array of expected column names for a grid's file."""
    columns = array(
        *(lit(list(get_delivered_columns(table))) for table in DELIVERED_FILES)
    )
    return map_from_arrays(lit(list(DELIVERED_FILES.values())), columns)[
        col("nome_arquivo")
    ]


def _collect_delivered_columns(grids: DataFrame) -> dict[str, list[str]]:
    """Map each table with a readable file to the known columns found, plus `OTHER_COLUMNS` if any are unknown."""
    known_columns = array_intersect("header", expected_columns())
    names = when(
        size("header") > size(known_columns), array_append(known_columns, OTHER_COLUMNS)
    ).otherwise(known_columns)
    table_columns = grids.select(_table_name(), explode(names).alias("name"))
    return dict(
        table_columns.groupBy("table_name")
        .agg(sort_array(collect_set("name")))
        .collect()
    )


def _build_stage_table(
    grids: DataFrame, table: str, delivered_columns: Sequence[str]
) -> DataFrame:
    table_grids = grids.where(col("nome_arquivo") == DELIVERED_FILES[table])
    return parse_records(
        table_grids,
        get_delivered_columns(table),
        rest=OTHER_COLUMNS if OTHER_COLUMNS in delivered_columns else None,
    )


def extract_stage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files into typed staging tables and report each file's status and shape."""
    deliveries = Deliveries(read_table(spark, data_dir, "arquivos"))
    stage = extract(spark, deliveries, resolve_output_folder(spark, output_dir, "etl"))
    return stage.table(FILE_REPORT_TABLE).drop("cod_arquivo", "problem")
