"""Branch cleaning and enrichment with account and transaction metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lastro.codes import STATE_NAMES
from lastro.functions import money
from lastro.operators.columns import recode
from lastro.operators.joins import lookup
from lastro.schemas import require
from lastro.sources.tables import read_tables
from lastro.storage.csv_export import export_csv
from lastro.storage.workspace import checkpoint

REQUIRED = {
    "agencias": ("cod_agencia",),
    "contas": ("num_conta", "cod_agencia", "saldo_disponivel"),
    "transacoes": ("num_conta", "valor_transacao"),
}


def aggregate_branch_totals(
    accounts: DataFrame, transactions: DataFrame, *, activity: DataFrame | None = None
) -> DataFrame:
    """Compute additive counts and sums in cents for each `cod_agencia` in `accounts`.

    Transactions are pre-aggregated by account, so high-volume accounts do not skew the join.
    `volume_cents` is null without transactions, and 0 if all their amounts are missing.

    Pass the result of `compute_account_activity` as `activity` to avoid rescanning either table.
    """
    if activity is None:
        volumes = transactions.groupBy("num_conta").agg(
            coalesce(F.sum(money.to_cents("valor_transacao")), lit(0.0)).alias(
                "volume_cents"
            )
        )
        activity = accounts.select("num_conta", "cod_agencia", "saldo_disponivel").join(
            volumes, "num_conta", "left"
        )
    return (
        activity.withColumn("balance_cents", money.to_cents("saldo_disponivel"))
        .groupBy("cod_agencia")
        .agg(
            count("num_conta").alias("num_contas"),
            count("balance_cents").alias("balance_count"),
            F.sum("balance_cents").alias("balance_cents"),
            F.sum("volume_cents").alias("volume_cents"),
        )
    )


def treat_branches(
    branches: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    *,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Map state codes to names and add mean balance, account count and net volume (null if there are no accounts).

    Pass raw transactions, as volume uses unclipped amounts. See `aggregate_branch_totals` for `activity`.
    """
    require(
        {
            "agencias": branches.columns,
            "contas": accounts.columns,
            "transacoes": transactions.columns,
        },
        REQUIRED,
    )
    metrics = aggregate_branch_totals(
        accounts, transactions, activity=activity
    ).selectExpr(
        "cod_agencia",
        "try_divide(balance_cents, balance_count) / 100 AS saldo_medio",
        "num_contas",
        "volume_cents / 100 AS volume_transacoes",
    )
    return lookup(recode(branches, "uf", STATE_NAMES), metrics, "cod_agencia")


def branch_scorecard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the branches and export them as `agencias_tratado`."""
    # The result has only one row per branch. Checkpoint it so downstream actions do not rescan the ledger.
    treated = checkpoint(
        treat_branches(
            *read_tables(spark, data_dir, "agencias", "contas", "transacoes")
        )
    )
    export_csv(treated, "agencias", output_dir)
    return treated
