"""Liquidity risk metrics comparing transaction amounts with the account's available balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    row_number,
    when,
)

from lastro.functions import money, times
from lastro.operators.joins import lookup, measured
from lastro.plans import ledger
from lastro.sources.tables import read_tables

# A transaction is risky when its amount reaches this multiple of the balance.
RISK_RATIO_THRESHOLD = 1.0


def with_liquidity_ratio(transactions: DataFrame, balances: DataFrame) -> DataFrame:
    """Inner join transactions to `balances` by account and add the amount-to-balance ratio `valor_vs_saldo`."""
    ratio = money.balance_ratio("valor_transacao", "saldo_disponivel")
    return lookup(transactions, balances, "num_conta", how="inner").withColumn(
        "valor_vs_saldo", ratio
    )


def find_risky_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts with risky transactions, with the count, maximum ratio and latest time of those transactions."""
    solvent_accounts = ledger.get_account_balances(accounts, "cod_agencia").where(
        "saldo_disponivel >= 0"
    )
    is_risky = col("valor_vs_saldo") >= RISK_RATIO_THRESHOLD
    # Timestamp parsing is the most expensive per-row step, and only risky rows need it.
    risky_at = when(is_risky, times.utc_instant("data_transacao")).alias("risky_at")
    return (
        with_liquidity_ratio(transactions, solvent_accounts)
        .transform(
            ledger.without_copies,
            "cod_transacao",
            *solvent_accounts.columns,
            "valor_vs_saldo",
            risky_at,
        )
        .groupBy(*solvent_accounts.columns)
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_risky).alias("risky_count"),
            (count_if(is_risky) / count("*")).alias("risky_share"),
            F.max("valor_vs_saldo").alias("max_ratio"),
            F.max("risky_at").alias("last_risky_at"),
        )
        .where("risky_count > 0")
    )


def build_review_lists(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame, length: int = 10
) -> DataFrame:
    """Return the top `length` transactions per branch by liquidity ratio, breaking ties by lowest transaction ID."""
    amounts = transactions.select(
        "cod_transacao", "num_conta", "valor_transacao"
    ).dropna()
    candidates = _find_candidate_accounts(
        amounts,
        ledger.get_account_branches(accounts, branches, "saldo_disponivel"),
        length,
    )
    rank_window = Window.partitionBy("cod_agencia").orderBy(
        desc("valor_vs_saldo"), "cod_transacao"
    )
    # Spark optimizes the row_number filter into a per-task top-k, so no branch is shuffled in full to one task.
    return (
        with_liquidity_ratio(amounts, measured(candidates))
        .where("valor_vs_saldo >= entry_ratio")
        .distinct()
        .withColumn("risk_rank", row_number().over(rank_window))
        .where(col("risk_rank") <= length)
        .select(
            "cod_agencia",
            col("risk_rank").cast("long"),
            *amounts.columns,
            "saldo_disponivel",
            "valor_vs_saldo",
        )
    )


def _find_candidate_accounts(
    amounts: DataFrame, accounts: DataFrame, length: int
) -> DataFrame:
    """Return candidate accounts for each branch's top-k, with the minimum qualifying ratio as `entry_ratio`.

    If `length` accounts each reach a given ratio, anything below it can be pruned. Finding that cutoff needs only a
    per-account aggregate and avoids deduplicating and joining the whole ledger.
    """
    abs_amount = F.abs("valor_transacao")
    # The smallest amount has the highest ratio on an overdrawn account.
    max_ratio = greatest(
        *(
            money.balance_ratio(col_name, "saldo_disponivel")
            for col_name in ("smallest", "largest")
        )
    )
    account_max_ratios = (
        amounts.groupBy("num_conta")
        .agg(F.min(abs_amount).alias("smallest"), F.max(abs_amount).alias("largest"))
        .join(accounts.dropna(), "num_conta")
        .select(*accounts.columns, max_ratio.alias("peak"))
    )
    cutoffs = (
        account_max_ratios.withColumn(
            "place",
            row_number().over(Window.partitionBy("cod_agencia").orderBy(desc("peak"))),
        )
        .where(col("place") <= length)
        .groupBy("cod_agencia")
        .agg(expr(f"IF(count(*) = {length}, min(peak), double('-inf')) AS entry_ratio"))
    )
    return (
        lookup(account_max_ratios, cutoffs, "cod_agencia", how="inner")
        .where("peak >= entry_ratio")
        .drop("peak")
    )


def compute_ratios_as_of(
    transactions: DataFrame, accounts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute each dated transaction's liquidity ratio using an as-of join to its account balance."""
    return (
        ledger.join_account_as_of(transactions, accounts, changes, "saldo_disponivel")
        .withColumn("saldo_disponivel", money.null_if_nan("saldo_disponivel"))
        .withColumn(
            "valor_vs_saldo", money.balance_ratio("valor_transacao", "saldo_disponivel")
        )
        .drop("valor_transacao")
    )


def liquidity_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts whose transactions reach or exceed their available balance."""
    return find_risky_accounts(*read_tables(spark, data_dir, "transacoes", "contas"))


def top_risk_transactions_per_branch(
    spark: SparkSession, data_dir: str, *, length: int = 10
) -> DataFrame:
    """List each branch's transactions with the highest amount-to-balance ratios for review."""
    return build_review_lists(
        *read_tables(spark, data_dir, "transacoes", "contas", "agencias"), length
    )


def transaction_ratio_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidity ratio using the account balance at the time of each transaction."""
    return compute_ratios_as_of(
        *read_tables(spark, data_dir, "transacoes", "contas", "contas_alteracoes")
    )
