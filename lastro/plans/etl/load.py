"""Load stage: export the transformed tables as CSV for analysts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastro.functions import times
from lastro.operators.summaries import labelled, profile_columns, union_all
from lastro.plans.etl.transform import TRANSFORMED_STAGE_PATH, write_transformed_stage
from lastro.schemas import BANK_TABLES
from lastro.session import run_concurrently
from lastro.storage.csv_export import export_csv, get_export_name, read_export
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import resolve_output_folder

LOADED_STAGE_PATH = "stages/loaded"


def load(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Export the transformed stage under `output_dir` and return each export read back as a DataFrame.

    If the stage or any of its tables is missing, nothing is exported.
    """
    transformed = Store(spark, f"{output_dir}/{TRANSFORMED_STAGE_PATH}").current
    tables = transformed.tables(*BANK_TABLES)

    def export_table(name: str) -> DataFrame:
        return read_export(
            spark, export_csv(tables[name], name, output_dir), tables[name].schema
        )

    exports = dict(zip(tables, run_concurrently(spark, export_table, tables)))
    Store(spark, f"{output_dir}/{LOADED_STAGE_PATH}").commit(
        Change(), treated_folders=transformed.folders
    )
    return exports


def is_loaded(transformed: Snapshot, output_dir: str) -> bool:
    """Return whether all exports of this transformed snapshot have completed."""
    return (
        Store(transformed.spark, f"{output_dir}/{LOADED_STAGE_PATH}").current.notes.get(
            "treated_folders"
        )
        == transformed.folders
    )


def compute_export_stats(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, empty fields and, for strings, characters in each exported column."""

    def get_metrics(_: str, dtype: str) -> dict[str, str]:
        return {
            "empty_count": "count(*) - count({0})",
            "char_count": (
                "coalesce(sum(length({0})), 0)" if dtype == "string" else "bigint(NULL)"
            ),
        }

    reports = (
        labelled(profile_columns(df, get_metrics), table_name=get_export_name(name))
        for name, df in exports.items()
    )
    return union_all(reports).drop("column_position")


def load_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = times.AS_OF,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Write the seven transformed tables, export them as CSV, and return column statistics for the exported files."""
    resolved_dir = resolve_output_folder(spark, output_dir, "etl")
    write_transformed_stage(spark, data_dir, resolved_dir, as_of, time_formats)
    return compute_export_stats(load(spark, resolved_dir))
