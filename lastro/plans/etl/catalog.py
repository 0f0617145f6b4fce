"""Load arbitrary CSV files by name into a catalog of tables with inferred schemas."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lastro.functions import money
from lastro.plans.etl.extract import scratch_by_file_name
from lastro.plans.etl.scans import infer_column_types, report_skipped_files
from lastro.plans.quality.structure import count_values
from lastro.schemas import DELIVERED_FILES
from lastro.session import create_small_dataframe
from lastro.sources.deliveries import Deliveries
from lastro.sources.grids import parse_positional_records, with_unique_headers
from lastro.sources.tables import read_table
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import resolve_output_folder

FILE_NAMES = (
    *(name for name in DELIVERED_FILES.values() if name.endswith(".csv")),
    "copia de colaboradores.csv",
    "cartoes.csv",
)
# Column metadata key for the original header text.
HEADER = "header"

_STORED_TYPES = {
    "empty": "double",
    "long": "bigint",
    "double": "double",
    "string": "string",
}
_STATS_DDL = """table_name string, column_name string, stored_type string,
                  row_count bigint, null_count bigint, distinct_count bigint, abs_total double"""

logger = logging.getLogger(__name__)


def load_catalog(
    spark: SparkSession,
    deliveries: Deliveries,
    file_names: Sequence[str],
    output_dir: str,
) -> Snapshot:
    """Overwrite the store at `<output_dir>/tables` with one table per file name, named after its stem.

    Each table merges the schemas of all readable files with that name, using the narrowest type that fits each column.
    Names without a readable file are logged and recorded as `missing`; unreadable files are listed in `output_dir`.
    Spark column names are case-insensitive, so colliding or empty names get trailing underscores. The original
    header is preserved in the column metadata.
    """
    stems = {name: posixpath.splitext(name)[0] for name in file_names}
    if len(set(stems.values())) < len(stems):
        raise ValueError(
            f"Two of the file names would give the same table: {', '.join(stems)}"
        )

    store = Store(spark, f"{output_dir}/tables")
    schemas = {}
    with scratch_by_file_name() as materialize:
        grids = with_unique_headers(deliveries.csv_grids(list(stems), materialize))
        report_skipped_files(grids, output_dir)
        # Only the catalog's schema is collected: one row per column.
        inferred_types = infer_column_types(grids, "nome_arquivo").collect()
        for row in sorted(
            inferred_types, key=lambda column: (column.position, column.column_name)
        ):
            schemas.setdefault(row.nome_arquivo, {})[row.column_name] = _STORED_TYPES[
                row.inferred_type
            ]
        if missing := [name for name in stems if name not in schemas]:
            logger.warning("No readable file is called %s", " or ".join(missing))
        tables = {
            stems[name]: _to_typed_table(
                grids.where(col("nome_arquivo") == name), schemas[name]
            )
            for name in schemas
        }
        return store.commit(
            Change(replace=tables, drop=store.current.folders), missing=missing
        )


def _to_typed_table(grids: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    records = parse_positional_records(grids, column_types, keep=())
    aliased_columns = []
    used_names = {""}
    for field, header in zip(records.columns, column_types):
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        aliased_columns.append(col(field).alias(name, metadata={HEADER: header}))
    return records.select(*aliased_columns)


def compute_catalog_stats(catalog: Snapshot) -> DataFrame:
    """Profile each stored column: type, row, null and distinct counts, and sum of absolute values or string lengths."""
    tables = catalog.tables(*catalog.folders)
    if not tables:
        return catalog.spark.createDataFrame([], _STATS_DDL)
    columns = [
        {
            "table_name": name,
            "position": position,
            "column_name": field.metadata[HEADER],
            "stored_type": field.dataType.typeName(),
        }
        for name, table in tables.items()
        for position, field in enumerate(table.schema)
    ]
    integer_total = expr(
        "double(zeroifnull(sum(abs(CAST(coalesce(whole, length(text)) AS decimal(19))) * count)))"
    )
    fractional_total = money.cents_to_reais(
        F.sum(money.to_cents(F.abs("fractional")) * col("count"))
    )
    stats = (
        count_values(tables)
        .groupBy("table_name", "position")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(is_missing, count, 0)) AS null_count"),
            expr("count_if(NOT is_missing) AS distinct_count"),
            (integer_total + fractional_total).alias("abs_total"),
        )
    )
    column_metadata = create_small_dataframe(catalog.spark, columns)
    return (
        column_metadata.join(stats, ["table_name", "position"], "left")
        .drop("position")
        .fillna(0)
    )


def csv_catalog_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    file_names: Sequence[str] = FILE_NAMES,
) -> DataFrame:
    """Load the named CSV files into tables with inferred types and return per-column statistics."""
    deliveries = Deliveries(read_table(spark, data_dir, "arquivos"))
    return compute_catalog_stats(
        load_catalog(
            spark,
            deliveries,
            file_names,
            resolve_output_folder(spark, output_dir, "catalog"),
        )
    )
