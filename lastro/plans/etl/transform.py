"""Transform stage: transform all seven tables and write them in a single commit."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lastro.functions import times
from lastro.operators.joins import lookup, measured
from lastro.operators.summaries import labelled, profile_columns, union_all
from lastro.plans.etl.extract import EXTRACTED_STAGE_PATH
from lastro.plans.treated import (
    accounts,
    branches,
    customers,
    employees,
    proposals,
    transactions,
)
from lastro.schemas import BANK_TABLES, get_key_column, require
from lastro.session import run_concurrently
from lastro.sources.tables import read_existing_tables
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import resolve_output_folder

TRANSFORMED_STAGE_PATH = "stages/treated"

# Dimension tables: a duplicate join key in these would fan out rows and inflate every metric.
JOINED_TABLES = ("agencias", "contas")
# Integer columns that are measures rather than identifiers.
_COUNT_COLUMNS = (
    "idade",
    "tempo_como_cliente_meses",
    "num_contas",
    "freq_transacoes",
    "total_propostas_cliente",
)


def require_inputs(columns_by_table: Mapping[str, Collection[str]]) -> None:
    """Raise a single error listing every required table and column missing from `columns_by_table`."""
    require(
        columns_by_table,
        *(
            step.REQUIRED
            for step in (
                branches,
                customers,
                employees,
                accounts,
                proposals,
                transactions,
            )
        ),
    )


def transform_all(
    tables: Mapping[str, DataFrame],
    as_of: datetime = times.AS_OF,
    time_formats: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Transform the seven raw tables. Branch and account keys must be unique."""
    require_inputs({name: df.columns for name, df in tables.items()})
    activity_df = transactions.compute_account_activity(
        tables["transacoes"], tables["contas"]
    )
    transforms = {
        "agencias": lambda df: branches.treat_branches(
            df, tables["contas"], tables["transacoes"], activity=activity_df
        ),
        "clientes": lambda df: customers.treat_customers(df, as_of, time_formats),
        "colaborador_agencia": lambda df: df,
        "colaboradores": employees.treat_employees,
        "contas": accounts.treat_accounts,
        "propostas_credito": proposals.treat_proposals,
        "transacoes": lambda df: transactions.treat_transactions(
            df, tables["contas"], time_formats=time_formats, activity=activity_df
        ),
    }
    # Run concurrently because some transforms compute their aggregates eagerly.
    transformed_dfs = run_concurrently(
        tables["contas"].sparkSession,
        lambda name: transforms[name](tables[name]),
        transforms,
    )
    return dict(zip(transforms, transformed_dfs))


def split_by_key_validity(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (valid, invalid) rows, where a valid row has a unique, non-null key."""
    duplicate_keys_df = (
        df.groupBy(key).agg(count("*").alias("_rows")).where("_rows > 1")
    )
    flagged_df = lookup(df, measured(duplicate_keys_df), key)
    is_valid = col(key).isNotNull() & col("_rows").isNull()
    return flagged_df.where(is_valid).drop("_rows"), flagged_df.where(~is_valid).drop(
        "_rows"
    )


def transform(
    spark: SparkSession,
    output_dir: str,
    as_of: datetime | None = None,
    time_formats: Sequence[str] = (),
) -> Snapshot:
    """Transform the extracted stage under `output_dir` and overwrite the transformed stage.

    Source keys are unreliable, so branches and accounts with null or duplicate keys are quarantined in
    `agencias_quarentena` and `contas_quarentena`. Ages and tenures are computed at `as_of`, which defaults to now.
    """
    as_of = as_of or times.now()
    extracted = Store(spark, f"{output_dir}/{EXTRACTED_STAGE_PATH}").current
    tables = extracted.tables(*BANK_TABLES)
    quarantine_tables = {}
    require_inputs(extracted.notes["delivered"])
    for name in JOINED_TABLES:
        tables[name], quarantine_tables[f"{name}_quarentena"] = split_by_key_validity(
            tables[name], get_key_column(name)
        )
    change = Change(
        replace={**transform_all(tables, as_of, time_formats), **quarantine_tables}
    )
    return Store(spark, f"{output_dir}/{TRANSFORMED_STAGE_PATH}").commit(
        change, **build_stage_lineage(extracted, as_of, time_formats)
    )


def build_stage_lineage(
    extracted: Snapshot, as_of: datetime, time_formats: Sequence[str]
) -> dict[str, object]:
    """Build the commit metadata that records every input the transformed stage depends on."""
    return {
        "extracted_folders": dict(extracted.folders),
        "as_of": as_of.isoformat(),
        "time_formats": list(time_formats),
    }


def write_transformed_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    time_formats: Sequence[str] = (),
) -> Snapshot:
    """Transform the raw tables in `data_dir` and overwrite the transformed stage under `output_dir`."""
    transformed_tables = transform_all(
        read_existing_tables(spark, data_dir, *BANK_TABLES), as_of, time_formats
    )
    return Store(spark, f"{output_dir}/{TRANSFORMED_STAGE_PATH}").commit(
        Change(replace=transformed_tables), as_of=as_of.isoformat()
    )


def compute_control_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: position, row count, null count and, for measures, sum of absolute values."""

    def build_stat_exprs(column_name: str, data_type: str) -> dict[str, str]:
        is_measure = data_type == "double" or column_name in _COUNT_COLUMNS
        return {
            "null_count": "count(*) - count({0})",
            "abs_total": (
                "coalesce(sum(abs(double({0}))), 0)" if is_measure else "double(NULL)"
            ),
        }

    return union_all(
        labelled(profile_columns(df, build_stat_exprs), table_name=name)
        for name, df in tables.items()
    )


def transform_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = times.AS_OF,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Transform all seven tables, write them as a typed stage, and return control statistics for the output."""
    stage = write_transformed_stage(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "etl"),
        as_of,
        time_formats,
    )
    return compute_control_stats(stage.tables(*BANK_TABLES))
