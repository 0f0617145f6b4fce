"""Account cleaning and enrichment with branch attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.codes import PARTY_TYPES, STATE_NAMES
from lastro.operators.columns import nan_to_null, recode
from lastro.operators.joins import lookup
from lastro.sources.tables import read_table, read_tables
from lastro.storage.csv_export import export_csv

REQUIRED = {"contas": ()}


def treat_accounts(accounts: DataFrame) -> DataFrame:
    """Map account type codes to labels, if present, and replace NaN with null. Idempotent."""
    return recode(nan_to_null(accounts), "tipo_conta", PARTY_TYPES)


def prepare_account_columns(accounts: DataFrame) -> DataFrame:
    """Prepare account columns for the branch join, renaming `data_abertura` because both tables have it."""
    return nan_to_null(accounts).selectExpr(
        "num_conta",
        "cod_cliente",
        "cod_agencia",
        "tipo_conta",
        "saldo_disponivel",
        "data_abertura AS account_opened",
    )


def with_branch(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Left join branch name, city, state, type and opening date on `cod_agencia`; unmatched rows get nulls."""
    branch_attributes = recode(branches, "uf", STATE_NAMES).selectExpr(
        "cod_agencia",
        "nome",
        "cidade",
        "uf",
        "tipo_agencia",
        "data_abertura AS branch_opened",
    )
    return lookup(df, branch_attributes, "cod_agencia")


def account_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean the accounts and export them as `contas_tratado`."""
    treated = treat_accounts(read_table(spark, data_dir, "contas"))
    export_csv(treated, "contas", output_dir)
    return treated


def accounts_with_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accounts to branches, keeping accounts whose branch is missing or unknown."""
    accounts, branches = read_tables(spark, data_dir, "contas", "agencias")
    return with_branch(prepare_account_columns(accounts), branches)
