"""Read the delivered files for individual tables and compare their schemas."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from lastro.functions import text
from lastro.schemas import DELIVERED_FILES, get_delivered_columns
from lastro.sources.deliveries import Deliveries
from lastro.sources.grids import SKIPPED_FILES, get_skipped_files, parse_records
from lastro.sources.tables import read_table
from lastro.storage.store import Change, Store
from lastro.storage.workspace import resolve_output_folder

# Ordered from narrowest to widest; a column takes the widest type among its values.
_INFERRED_TYPES = ("empty", "long", "double", "string")

logger = logging.getLogger(__name__)


def scan_table(
    deliveries: Deliveries,
    table: str,
    output_dir: str | None,
    metadata_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the records of all readable files for `table`, with `cod_arquivo` and `metadata_columns` first.

    Unreadable files and their errors are written to the `skipped_files` table of the store at `output_dir`.
    """
    grids = deliveries.grids([table])
    report_skipped_files(
        grids, resolve_output_folder(grids.sparkSession, output_dir, f"scan-{table}")
    )
    return parse_records(
        grids, get_delivered_columns(table), ["cod_arquivo", *metadata_columns]
    )


def report_skipped_files(grids: DataFrame, output_dir: str) -> None:
    """Overwrite the `skipped_files` table of the store at `output_dir` and log a warning if it is not empty."""
    observation = Observation()
    skipped_files = get_skipped_files(grids).observe(
        observation, F.count("*").alias("files")
    )
    Store(grids.sparkSession, output_dir).commit(
        Change(replace={SKIPPED_FILES: skipped_files})
    )
    if count := observation.get["files"]:
        logger.warning(
            "Skipped %d unreadable files. See %s in %s",
            count,
            SKIPPED_FILES,
            output_dir,
        )


def infer_column_types(grids: DataFrame, *keys: str) -> DataFrame:
    """Return the `inferred_type`, non-null count and first `position` of each header column, grouped by `keys`."""
    # Append an empty record so that header-only files still report their columns.
    records = grids.withColumn(
        "record", explode(array_append("records", array().cast("array<string>")))
    )
    cells = records.select("*", posexplode("header").alias("position", "column_name"))
    value = col("value")
    type_rank = (
        when(value.isNull(), 0)
        .when(text.is_long(value), 1)
        .when(text.is_decimal(value), 2)
        .otherwise(3)
    )
    return (
        cells.withColumn(
            "value", text.null_if_missing_token_sql("get(record, position)")
        )
        .groupBy(*keys, "column_name")
        .agg(
            get(lit(list(_INFERRED_TYPES)), F.max(type_rank)).alias("inferred_type"),
            F.count(value).alias("value_count"),
            F.min("position").alias("position"),
        )
    )


def compare_schemas(deliveries: Deliveries) -> DataFrame:
    """Return the file count, value count and first file for each CSV file name, column and inferred type."""
    csv_tables = [
        table for table, name in DELIVERED_FILES.items() if name.endswith(".csv")
    ]
    return (
        infer_column_types(deliveries.grids(csv_tables), "cod_arquivo", "nome_arquivo")
        .groupBy("nome_arquivo", "column_name", "inferred_type")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("value_count").alias("value_count"),
            F.min("cod_arquivo").alias("first_file"),
        )
    )


def csv_scan_transactions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read all delivered transaction files into one typed table, regardless of column order and quoting."""
    return scan_table(
        Deliveries(read_table(spark, data_dir, "arquivos")), "transacoes", output_dir
    )


def csv_encoding_fallback(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read all delivered employee files, including each file's encoding (UTF-8 or the ISO-8859-1 fallback)."""
    return scan_table(
        Deliveries(read_table(spark, data_dir, "arquivos")),
        "colaboradores",
        output_dir,
        ["encoding"],
    )


def xlsx_scan_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of all delivered customer workbooks into one typed table."""
    return scan_table(
        Deliveries(read_table(spark, data_dir, "arquivos")), "clientes", output_dir
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to detect schema drift across deliveries."""
    return compare_schemas(Deliveries(read_table(spark, data_dir, "arquivos")))
