"""Branch reports: monthly trends, regional rollups, inter-branch transfers and point-in-time volumes.

The monthly and regional metrics include duplicate rows, consistent with the branch scorecard. Transfer flows and
point-in-time attribution use deduplicated transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    when,
)

from lastro.codes import ALL_VALUES, NO_VALUE, STATE_NAMES
from lastro.functions import money, times
from lastro.operators.columns import recode
from lastro.operators.joins import lookup
from lastro.plans import ledger
from lastro.plans.treated.branches import aggregate_branch_totals
from lastro.sources.tables import read_tables

# Indexed by the grouping ID of a cube over state and branch type.
_GRAINS = ("state_type", "state", "type", "bank")


def aggregate_branch_months(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Aggregate row count, active accounts, and clipped inflow and outflow in cents per branch and UTC `month`.

    Months without transactions are omitted.
    """
    clipped_cents = money.to_cents(money.clip("valor_transacao"))
    account_months = (
        ledger.filter_valid_transactions(transactions)
        .select(
            "num_conta",
            times.utc_month("data_transacao").alias("month"),
            clipped_cents.alias("cents"),
        )
        .groupBy("num_conta", "month")
        .agg(
            count("*").alias("row_count"),
            F.sum(money.inflow("cents")).alias("inflow_cents"),
            F.sum(money.outflow("cents")).alias("outflow_cents"),
        )
    )
    return (
        lookup(
            account_months,
            ledger.get_account_branches(accounts, branches),
            "num_conta",
            how="inner",
        )
        .groupBy("cod_agencia", "month")
        .agg(
            count("*").alias("active_accounts"),
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "inflow_cents", "outflow_cents")
            ),
        )
    )


def compute_monthly_trends(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compute monthly metrics per branch, with the month-over-month change and running total of the net amount.

    Months without activity between a branch's first and last transaction are zero-filled.
    """
    # After aggregation each branch has one row per month, so window partition size is bounded by the number of months.
    branch_window = Window.partitionBy("cod_agencia").orderBy("month")
    fill_end_month = coalesce(
        add_months(lead("month").over(branch_window), -1), "month"
    )
    metric_columns = ("row_count", "active_accounts", "inflow_cents", "outflow_cents")
    filled_months = (
        aggregate_branch_months(transactions, accounts, branches)
        .withColumn("last_covered", fill_end_month)
        .selectExpr(
            "*", "explode(sequence(month, last_covered, INTERVAL 1 MONTH)) AS shown"
        )
        .selectExpr(
            "cod_agencia",
            "shown AS month",
            *(f"IF(shown = month, {name}, 0) AS {name}" for name in metric_columns),
        )
    )
    net_cents = col("inflow_cents") - col("outflow_cents")
    return filled_months.select(
        "cod_agencia",
        times.month_label("month").alias("mes_ano"),
        "row_count",
        "active_accounts",
        money.cents_to_reais("inflow_cents").alias("inflow"),
        money.cents_to_reais("outflow_cents").alias("outflow"),
        money.cents_to_reais(net_cents).alias("net_amount"),
        ((net_cents - lag(net_cents).over(branch_window)) / 100).alias("net_change"),
        money.cents_to_reais(F.sum(net_cents).over(branch_window)).alias("running_net"),
    )


def build_state_rollup(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate branch count, account count, mean balance and volume by state and branch type.

    The result includes subtotals for each dimension and a bank-wide total.
    """
    branch_dimensions = recode(
        branches.select("cod_agencia", "uf", "tipo_agencia"), "uf", STATE_NAMES
    ).fillna(NO_VALUE)
    return (
        lookup(
            branch_dimensions,
            aggregate_branch_totals(accounts, transactions),
            "cod_agencia",
        )
        .cube("uf", "tipo_agencia")
        .agg(
            get(lit(list(_GRAINS)), grouping_id().cast("int")).alias("grain"),
            count("*").alias("branch_count"),
            expr("coalesce(sum(num_contas), 0) AS num_contas"),
            expr(
                "try_divide(sum(balance_cents), sum(balance_count)) / 100 AS saldo_medio"
            ),
            money.cents_to_reais(F.sum("volume_cents")).alias("volume_transacoes"),
        )
        .fillna(ALL_VALUES, ["uf", "tipo_agencia"])
        .select(
            "grain",
            "uf",
            "tipo_agencia",
            "branch_count",
            "num_contas",
            "saldo_medio",
            "volume_transacoes",
        )
    )


def aggregate_transfer_flows(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Aggregate transfers by source and destination branch, with amounts both gross and net of the reverse flow."""
    transfers = transactions.where("valor_transacao < 0 AND num_conta <> conta_destino")
    transfers = ledger.without_copies(
        transfers, "cod_transacao", "num_conta", "conta_destino", "valor_transacao"
    )
    account_branches = ledger.get_account_branches(accounts, branches)
    payer_totals = (
        lookup(
            transfers,
            account_branches.toDF("conta_destino", "to_branch"),
            "conta_destino",
            how="inner",
        )
        .groupBy("num_conta", "to_branch")
        .agg(
            count("*").alias("transfers"),
            F.sum(-money.to_cents("valor_transacao")).alias("cents"),
        )
    )
    flows = (
        lookup(
            payer_totals,
            account_branches.toDF("num_conta", "from_branch"),
            "num_conta",
            how="inner",
        )
        .groupBy("from_branch", "to_branch")
        .agg(
            F.sum("transfers").alias("transfer_count"),
            count("*").alias("payer_count"),
            F.sum("cents").alias("cents"),
        )
    )
    branch_pair_window = Window.partitionBy(
        least("from_branch", "to_branch"), greatest("from_branch", "to_branch")
    )
    reverse_flow_cents = F.sum("cents").over(branch_pair_window) - col("cents")
    net_cents = when(
        col("from_branch") != col("to_branch"), col("cents") - reverse_flow_cents
    )
    return flows.withColumns(
        {
            "sent_amount": money.cents_to_reais("cents"),
            "net_amount": money.cents_to_reais(net_cents),
        }
    ).drop("cents")


def compute_volumes_as_of(
    transactions: DataFrame,
    accounts: DataFrame,
    changes: DataFrame,
    branches: DataFrame,
) -> DataFrame:
    """Aggregate deduplicated, dated transactions by the branch that held the account at transaction time.

    `reattributed_amount` is this point-in-time volume minus the branch's volume when account changes are ignored.
    """
    account_branch_totals = (
        ledger.join_account_as_of(transactions, accounts, changes, "cod_agencia")
        .groupBy("num_conta", "cod_agencia")
        .agg(
            count("*").alias("entries"),
            F.sum(money.to_cents("valor_transacao")).alias("cents"),
        )
    )
    attributions = lookup(
        account_branch_totals,
        accounts.selectExpr("num_conta", "cod_agencia AS listed_at"),
        "num_conta",
    ).selectExpr(
        "entries",
        "cents",
        "stack(2, true, cod_agencia, false, listed_at) AS (was_holder, cod_agencia)",
    )
    volumes = attributions.groupBy("cod_agencia").agg(
        expr("sum(IF(was_holder, entries, 0)) AS transaction_count"),
        expr("sum(IF(was_holder, cents, 0)) / 100 AS volume_transacoes"),
        expr("sum(IF(was_holder, cents, -cents)) / 100 AS reattributed_amount"),
    )
    return lookup(branches.select("cod_agencia"), volumes, "cod_agencia").fillna(0)


def branch_monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's monthly net volume, month-over-month change and running total."""
    return compute_monthly_trends(
        *read_tables(spark, data_dir, "transacoes", "contas", "agencias")
    )


def branch_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report branch metrics by state and branch type, with subtotals and a bank-wide total."""
    return build_state_rollup(
        *read_tables(spark, data_dir, "agencias", "contas", "transacoes")
    )


def branch_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report internal transfer volumes between branches."""
    return aggregate_transfer_flows(
        *read_tables(spark, data_dir, "transacoes", "contas", "agencias")
    )


def branch_volume_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transaction to its account's branch at transaction time and report the reattributed volume."""
    return compute_volumes_as_of(
        *read_tables(
            spark, data_dir, "transacoes", "contas", "contas_alteracoes", "agencias"
        )
    )
