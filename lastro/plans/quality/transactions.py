"""Transaction validation, duplicate charge detection and volume reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, isnull, lit

from lastro.functions import money, quoted, times
from lastro.operators.columns import with_instant
from lastro.operators.joins import lookup
from lastro.operators.timeline import Timeline
from lastro.plans import ledger
from lastro.sources.tables import read_table, read_tables
from lastro.storage.store import Change, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

ACCEPTED = "transacoes_aceitas"
QUARANTINE = "transacoes_quarentena"

_ERROR_FLAGS = ("bad_account", "bad_time", "bad_amount")


def validate_transactions(
    transactions: DataFrame, accounts: DataFrame, limit: float = money.CLIP_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate transactions and split them into accepted and quarantined DataFrames.

    Accepted rows have parsed timestamps. Quarantined rows keep their raw timestamps and include error flags.
    """
    deduplicated = transactions.groupBy(*map(quoted, transactions.columns)).agg(
        count("*").alias("copy_count")
    )
    known_accounts = accounts.selectExpr("num_conta", "true AS _is_known")
    flagged = checkpoint(
        lookup(deduplicated, known_accounts, "num_conta")
        .withColumn("_instant", col("data_transacao"))
        .transform(with_instant, "_instant")
        .withColumns(
            {
                "valor_transacao": money.null_if_nan("valor_transacao"),
                "bad_account": isnull("_is_known"),
                "bad_time": isnull("_instant"),
                "bad_amount": coalesce(
                    money.exceeds_limit("valor_transacao", limit), lit(True)
                ),
            }
        )
        .drop("_is_known")
    )
    has_errors = greatest(*_ERROR_FLAGS)
    accepted = flagged.where(~has_errors).withColumn("data_transacao", col("_instant"))
    return accepted.drop("_instant", "copy_count", *_ERROR_FLAGS), flagged.where(
        has_errors
    ).drop("_instant")


def reconcile_volumes(
    transactions: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    limit: float = money.CLIP_LIMIT,
) -> DataFrame:
    """Sum the monthly amounts matched to a branch, left unmatched, removed by clipping and added by duplicates."""
    raw_cents = money.to_cents("valor_transacao")
    clipped_cents = money.to_cents(money.clip("valor_transacao", limit))
    account_months = (
        ledger.with_month(transactions, "data_transacao")
        .groupBy(
            "cod_transacao",
            "num_conta",
            "month",
            raw_cents.alias("booked"),
            clipped_cents.alias("clipped"),
        )
        .agg(count("*").alias("copies"))
        .groupBy("num_conta", "month")
        .agg(
            expr("sum(booked * copies) AS booked"),
            expr("sum(clipped * copies) AS clipped"),
            expr("sum(clipped * (copies - 1)) AS copied"),
        )
    )
    account_branch_flags = lookup(
        accounts, branches.selectExpr("cod_agencia", "true AS is_known"), "cod_agencia"
    ).selectExpr("num_conta", "is_known IS NOT NULL AS has_branch")

    def sum_in_reais(cents_expr: str) -> Column:
        return money.cents_to_reais(F.sum(expr(cents_expr)))

    return (
        lookup(account_months, account_branch_flags, "num_conta")
        .groupBy("month")
        .agg(
            times.month_label("month").alias("mes_ano"),
            sum_in_reais("IF(has_branch, booked, 0)").alias("branch_total"),
            sum_in_reais("IF(NOT has_branch, booked, 0)").alias("no_branch_total"),
            sum_in_reais("IF(has_branch IS NULL, booked, 0)").alias("no_account_total"),
            sum_in_reais("booked - clipped").alias("clipped_away"),
            sum_in_reais("clipped").alias("monthly_total"),
            sum_in_reais("copied").alias("copy_total"),
        )
        .drop("month")
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Find debits made at most `within_seconds` after another with the same account, amount and type."""
    partition_keys = ["num_conta", "valor_transacao", "nome_transacao"]
    debits = ledger.deduplicate_transactions(
        transactions.where("valor_transacao < 0"), "valor_transacao", "nome_transacao"
    )
    gap_micros = times.micros_between("before.data_transacao", "data_transacao")
    return (
        Timeline.of(
            debits, partition_keys, ["data_transacao", "cod_transacao"], "cod_transacao"
        )
        .previous("before", "cod_transacao", "data_transacao")
        .frame()
        .where(gap_micros <= within_seconds * times.MICROS_PER_SECOND)
        .select(
            "cod_transacao",
            "num_conta",
            "data_transacao",
            "valor_transacao",
            col("before.cod_transacao").alias("previous_id"),
            (gap_micros / times.MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def transaction_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    limit: float = money.CLIP_LIMIT,
) -> DataFrame:
    """Overwrite the accepted and quarantine tables in a single commit and return the quarantined transactions."""
    accepted, quarantined = validate_transactions(
        *read_tables(spark, data_dir, "transacoes", "contas"), limit
    )
    store = Store(spark, resolve_output_folder(spark, output_dir, "quarantine"))
    quarantine_table = store.commit(
        Change(replace={ACCEPTED: accepted, QUARANTINE: quarantined})
    ).table(QUARANTINE)
    return quarantine_table.select(
        "cod_transacao",
        "num_conta",
        "data_transacao",
        "valor_transacao",
        *_ERROR_FLAGS,
        "copy_count",
    )


def volume_reconciliation(
    spark: SparkSession, data_dir: str, *, limit: float = money.CLIP_LIMIT
) -> DataFrame:
    """Reconcile branch volumes against the bank-wide total for each month."""
    return reconcile_volumes(
        *read_tables(spark, data_dir, "transacoes", "contas", "agencias"), limit
    )


def suspected_double_charges(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 120
) -> DataFrame:
    """Find debits that were probably posted twice under different transaction IDs."""
    return find_duplicate_charges(
        read_table(spark, data_dir, "transacoes"), within_seconds
    )
