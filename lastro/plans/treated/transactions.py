"""Treated transactions, with the underlying monthly and per-branch views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from lastro.functions import money, times
from lastro.operators.columns import (
    CodeMapping,
    in_order,
    nan_to_null,
    recode,
    with_instant,
)
from lastro.operators.joins import lookup, measured
from lastro.plans import ledger
from lastro.plans.treated.accounts import prepare_account_columns, with_branch
from lastro.schemas import require
from lastro.session import run_concurrently
from lastro.sources.tables import read_table, read_tables
from lastro.storage.csv_export import store_and_export
from lastro.storage.workspace import checkpoint

REQUIRED = {
    "transacoes": ("num_conta", "data_transacao", "valor_transacao"),
    "contas": ("num_conta", "saldo_disponivel"),
}

# Maps transfer types to payment rails, regardless of direction. Fees have no rail and keep their original name.
PAYMENT_RAILS = {
    "Pix enviado": "Pix",
    "Pix recebido": "Pix",
    "TED enviada": "TED",
    "TED recebida": "TED",
    "Tarifa": None,
}


def compute_account_stats(
    transactions: DataFrame, amount: str = "valor_transacao"
) -> DataFrame:
    """Compute the mean amount, row count and total in cents per non-null `num_conta`, including unknown accounts."""
    return (
        transactions.where("num_conta IS NOT NULL")
        .groupBy("num_conta")
        .agg(
            money.mean(amount).alias("valor_medio_conta"),
            count("*").alias("freq_transacoes"),
            coalesce(F.sum(money.to_cents(amount)), lit(0.0)).alias("volume_cents"),
        )
    )


def compute_account_activity(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Full outer join `compute_account_stats` with each account's branch and balance, and checkpoint eagerly.

    The branch and transaction treatments can share the result, so the ledger is aggregated and joined only once.
    """
    account_details = accounts.select("num_conta", "cod_agencia", "saldo_disponivel")
    return checkpoint(
        compute_account_stats(transactions).join(account_details, "num_conta", "full")
    )


def monthly_totals(
    transactions: DataFrame, limit: float = money.CLIP_LIMIT, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, clipped row count and total after clipping per UTC month, including `NaT`.

    `by` lists additional grouping columns.
    """
    return (
        ledger.with_month(transactions, "data_transacao")
        .groupBy(*by, "month")
        .agg(
            times.month_label("month").alias("mes_ano"),
            count("*").alias("row_count"),
            count_if(money.exceeds_limit("valor_transacao", limit)).alias(
                "clipped_count"
            ),
            money.total(money.clip("valor_transacao", limit)).alias(
                "valor_transacao_evolucao"
            ),
        )
        .drop("month")
    )


def treat_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    limit: float = money.CLIP_LIMIT,
    time_formats: Sequence[str] = (),
    *,
    distinct: bool = False,
    activity: DataFrame | None = None,
    months: DataFrame | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Parse the timestamp, clip the amount, and add the month, account stats, liquidity ratio and monthly total.

    The account mean and the ratio use the original amounts; only the monthly total uses the clipped ones.
    Account and monthly stats are aggregated and joined back, because a window would put a whole account or month
    into one task. `time_formats` lists additional formats for `data_transacao`; see `times.utc_instant`.

    With `distinct`, the output is deduplicated, but duplicates still count towards the aggregates. Only rows with a
    duplicate `cod_transacao` are shuffled for deduplication.

    Pass precomputed results of `compute_account_activity`, `monthly_totals` or `find_duplicate_transaction_ids` as
    `activity`, `months` or `repeated` to save one scan each. Extra IDs in `repeated` do not affect the result.
    """
    require({"transacoes": transactions.columns, "contas": accounts.columns}, REQUIRED)
    if activity is None:
        balances = accounts.select("num_conta", "saldo_disponivel")
        activity = compute_account_stats(transactions).join(
            balances, "num_conta", "left"
        )
    per_account = activity.where("freq_transacoes IS NOT NULL").selectExpr(
        "num_conta",
        "valor_medio_conta",
        "freq_transacoes",
        "saldo_disponivel AS _balance",
    )
    parsed = with_instant(transactions, "data_transacao", time_formats)
    if months is None:
        months = monthly_totals(parsed, limit)
    per_month = months.select("mes_ano", "valor_transacao_evolucao")
    per_account, per_month = run_concurrently(
        parsed.sparkSession, measured, (per_account, per_month)
    )

    def enrich(df: DataFrame) -> DataFrame:
        df = with_instant(df, "data_transacao", time_formats)
        with_month_df = df.withColumn(
            "mes_ano", times.month_label(times.utc_date("data_transacao"))
        )
        feature_columns = (
            "valor_medio_conta",
            "valor_vs_saldo",
            "freq_transacoes",
            "valor_transacao_evolucao",
        )
        return (
            lookup(
                lookup(with_month_df, per_account, "num_conta"), per_month, "mes_ano"
            )
            .withColumn(
                "valor_vs_saldo", money.balance_ratio("valor_transacao", "_balance")
            )
            .withColumn("valor_transacao", money.clip("valor_transacao", limit))
            .transform(in_order, *with_month_df.columns, *feature_columns)
        )

    if not distinct:
        return enrich(parsed)
    if repeated is None:
        repeated = find_duplicate_transaction_ids(transactions, accounts)
    unique_df = lookup(
        transactions, repeated, "cod_transacao", how="left_anti", match_nulls=True
    )
    duplicates_df = lookup(
        transactions, repeated, "cod_transacao", how="left_semi", match_nulls=True
    )
    return enrich(unique_df).unionByName(enrich(duplicates_df).distinct())


def find_duplicate_transaction_ids(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Eagerly compute the `cod_transacao` values that would occur more than once in the treated transactions."""
    # A duplicate account row fans out that account's transactions in the join.
    fanned_out = lookup(
        transactions,
        _find_duplicate_keys(accounts, "num_conta"),
        "num_conta",
        how="left_semi",
    )
    return _find_duplicate_keys(transactions.unionByName(fanned_out), "cod_transacao")


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return measured(df.groupBy(key).count().where("count > 1").select(key))


def join_accounts_and_branches(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Left join each transaction to its account and that account's branch, leaving nulls where there is no match."""
    entries = nan_to_null(
        transactions.select("cod_transacao", "num_conta", "valor_transacao")
    )
    # Join branches last to keep their string columns out of the shuffle by account.
    return with_branch(
        lookup(entries, prepare_account_columns(accounts), "num_conta"), branches
    )


def transaction_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    limit: float = money.CLIP_LIMIT,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Treat the transactions and export them as `transacoes_tratado`."""
    treated = treat_transactions(
        *read_tables(spark, data_dir, "transacoes", "contas"), limit, time_formats
    )
    return store_and_export(treated, "transacoes", output_dir)


def monthly_transaction_total(
    spark: SparkSession, data_dir: str, *, limit: float = money.CLIP_LIMIT
) -> DataFrame:
    """Report the bank-wide net amount per month, with outliers clipped."""
    return monthly_totals(read_table(spark, data_dir, "transacoes"), limit)


def transactions_with_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its branch via its account."""
    return join_accounts_and_branches(
        *read_tables(spark, data_dir, "transacoes", "contas", "agencias")
    )


def recode_transaction_types(
    spark: SparkSession, data_dir: str, *, mapping: CodeMapping = PAYMENT_RAILS
) -> DataFrame:
    """Recode transaction types using `mapping`, which by default maps them to their payment rail."""
    types = read_table(spark, data_dir, "transacoes").select(
        "cod_transacao", "nome_transacao"
    )
    return recode(types, "nome_transacao", mapping)
