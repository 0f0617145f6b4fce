"""Pre-run validation of all delivered files, with record-level errors so that the sender can fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from lastro.functions import text
from lastro.operators.columns import evaluate_once
from lastro.operators.joins import lookup, measured
from lastro.operators.summaries import union_all
from lastro.plans.etl.extract import expected_columns, scratch_by_file_name
from lastro.plans.etl.transform import JOINED_TABLES
from lastro.plans.quality.structure import FOREIGN_KEYS
from lastro.schemas import (
    BANK_TABLES,
    DELIVERED_FILES,
    get_delivered_columns,
    get_key_column,
)
from lastro.sources.deliveries import Deliveries
from lastro.sources.grids import parse_records
from lastro.sources.tables import read_table
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

VALIDATION_ERRORS = "delivery_faults"
ERROR_COUNTS = "delivery_fault_counts"

_LOCATION_COLUMNS = ("cod_remessa", "nome_arquivo", "record_number")
_ERROR_COLUMNS = (*_LOCATION_COLUMNS, "column_name", "fault", "raw_value")
_REFERENCED_TABLES = sorted(
    {
        ref_table
        for foreign_keys in FOREIGN_KEYS.values()
        for ref_table in foreign_keys.values()
    }
)


def find_file_errors(folders: DataFrame, grids: DataFrame) -> DataFrame:
    """Find missing or unreadable files and missing columns in readable files. All are reported as record 0."""
    expected_files = folders.select(
        "cod_remessa",
        explode(lit(list(DELIVERED_FILES.values()))).alias("nome_arquivo"),
    )
    missing_columns = array_except(expected_columns(), "header").alias("absent")
    received_files = grids.select(
        "cod_remessa", "nome_arquivo", "problem", missing_columns
    ).distinct()
    return expected_files.join(
        received_files, ["cod_remessa", "nome_arquivo"], "left"
    ).selectExpr(
        "cod_remessa",
        "nome_arquivo",
        "0L AS record_number",
        "explode(coalesce(absent, array('(file)'))) AS column_name",
        """CASE WHEN absent IS NOT NULL THEN 'absent_column'
                WHEN problem IS NOT NULL THEN 'unreadable_file'
                ELSE 'missing_file' END AS fault""",
        "string(NULL) AS raw_value",
    )


def find_record_errors(grids: DataFrame) -> DataFrame:
    """Find invalid numeric values, null or duplicate primary keys, and foreign keys with no match in any delivery."""
    key_counts = (
        union_all(_unpivot_numeric_fields(grids, table) for table in _REFERENCED_TABLES)
        .where("is_key AND code IS NOT NULL")
        .groupBy("target", "code")
        .agg(count("*").alias("holders"))
    )
    must_be_unique = col("is_key") & col("target").isin(*JOINED_TABLES)
    error_types = array(
        when(col("is_bad_number"), "bad_number"),
        when(must_be_unique & ~col("holders").eqNullSafe(1), "bad_key"),
        when(expr("code IS NOT NULL AND holders IS NULL"), "orphan"),
    )
    fields = union_all(_unpivot_numeric_fields(grids, table) for table in BANK_TABLES)
    fields_to_check = fields.where(
        expr("is_bad_number OR code IS NOT NULL") | must_be_unique
    )
    checked_fields = lookup(
        fields_to_check, measured(key_counts), "target", "code"
    ).withColumn("fault", explode(error_types))
    return checked_fields.where("fault IS NOT NULL").select(*_ERROR_COLUMNS)


def _unpivot_numeric_fields(grids: DataFrame, table: str) -> DataFrame:
    """Unpivot to one row per record and numeric column present in its file.

    For primary and foreign keys, `target` is the table the key identifies and `code` is the parsed key value.
    """
    numeric_types = {
        name: dtype
        for name, dtype in get_delivered_columns(table).items()
        if dtype != "string"
    }
    ref_tables = FOREIGN_KEYS.get(table, {}) | (
        {get_key_column(table): table} if table in _REFERENCED_TABLES else {}
    )
    table_grids = grids.where(col("nome_arquivo") == DELIVERED_FILES[table])
    records = parse_records(
        table_grids,
        dict.fromkeys(numeric_types, "string"),
        [*_LOCATION_COLUMNS, "header"],
    )

    stack_args = ", ".join(
        f"'{name}', '{dtype}', '{ref_tables.get(name, '')}', {name}"
        for name, dtype in numeric_types.items()
    )
    stack_expr = f"stack({len(numeric_types)}, {stack_args}) AS (column_name, kind, target, raw_value)"
    fields = records.selectExpr(*_LOCATION_COLUMNS, "header", stack_expr).where(
        "array_contains(header, column_name)"
    )
    raw_value = col("raw_value")
    is_number = when(col("kind") == "bigint", text.is_long(raw_value)).otherwise(
        text.is_decimal(raw_value)
    )
    return evaluate_once(fields, "is_number", is_number).selectExpr(
        *_LOCATION_COLUMNS,
        "column_name",
        "raw_value",
        "target",
        f"target = '{table}' AS is_key",
        "raw_value IS NOT NULL AND NOT is_number AS is_bad_number",
        "IF(target <> '' AND is_number, try_cast(raw_value AS bigint), NULL) AS code",
    )


def validate_deliveries(
    spark: SparkSession, deliveries: Deliveries, output_dir: str
) -> Snapshot:
    """Validate the deliveries and overwrite the stored errors and per-delivery error counts, including zero counts."""
    with scratch_by_file_name() as materialize:
        grids = deliveries.grids(keep=materialize)
        errors = checkpoint(
            find_file_errors(deliveries.folders(), grids).unionByName(
                find_record_errors(grids)
            )
        )
    error_counts = errors.groupBy("cod_remessa").agg(count("*").alias("fault_count"))
    error_counts = (
        deliveries.folders()
        .join(error_counts, "cod_remessa", "left")
        .fillna({"fault_count": 0})
    )
    return Store(spark, output_dir).commit(
        Change(replace={VALIDATION_ERRORS: errors, ERROR_COUNTS: error_counts})
    )


def delivery_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the files, columns, numeric values, and primary and foreign keys of all deliveries; list errors by record."""
    deliveries = Deliveries(read_table(spark, data_dir, "arquivos"))
    return validate_deliveries(
        spark, deliveries, resolve_output_folder(spark, output_dir, "validation")
    ).table(VALIDATION_ERRORS)
