"""Employee cleaning and export of the employee-branch bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.operators.columns import merge_name_columns
from lastro.sources.tables import read_table
from lastro.storage.csv_export import export_csv, read_export

REQUIRED = {"colaboradores": (), "colaborador_agencia": ()}


def treat_employees(employees: DataFrame) -> DataFrame:
    """Merge first and last names. Dates, tax IDs and postal codes remain unparsed strings."""
    return merge_name_columns(employees)


def employee_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean the employee records and export them as `colaboradores_tratado`."""
    treated = treat_employees(read_table(spark, data_dir, "colaboradores"))
    export_csv(treated, "colaboradores", output_dir)
    return treated


def employee_branch_passthrough(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the employee-branch table unchanged as `colaborador_agencia_tratado`, then read it back."""
    employee_branches = read_table(spark, data_dir, "colaborador_agencia")
    return read_export(
        spark,
        export_csv(employee_branches, "colaborador_agencia", output_dir),
        employee_branches.schema,
    )
