"""Streaming totals by month, branch and day, and sliding week. Duplicate rows are counted, as in the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from lastro.functions import money, times
from lastro.operators.columns import with_instant
from lastro.operators.joins import lookup
from lastro.plans import ledger
from lastro.sources.tables import read_tables
from lastro.storage.store import Change, Snapshot
from lastro.storage.workspace import checkpoint, resolve_output_folder
from lastro.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
)

MONTHLY_TOTALS = "monthly_totals"
BRANCH_DAYS = "branch_days"
QUARANTINE = "set_aside"
APPROVAL_WINDOWS = "approval_windows"


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update bank-wide monthly totals, including the count and amount booked after month end."""
    transactions = ledger.with_month(
        read_table_stream(spark, data_dir, "transacoes", files_per_batch),
        "data_transacao",
    )
    is_late = times.utc_month("data_registro") > col("month")
    clipped_cents = money.to_cents(money.clip("valor_transacao"))
    totals = (
        transactions.select(
            "month", is_late.alias("is_late"), clipped_cents.alias("cents")
        )
        .groupBy("month")
        .agg(
            times.month_label("month").alias("mes_ano"),
            count("*").alias("row_count"),
            money.cents_to_reais(F.sum("cents")).alias("valor_transacao_evolucao"),
            count_if("is_late").alias("late_count"),
            money.cents_to_reais(expr("sum(IF(is_late, cents, 0))")).alias(
                "late_amount"
            ),
        )
        .drop("month")
    )
    folder = resolve_output_folder(spark, output_dir, "monthly-totals")
    snapshot = run_available_now(
        totals,
        folder,
        lambda batch, _: Change(replace={MONTHLY_TOTALS: batch}),
        is_aggregate=True,
    )
    return snapshot.table(MONTHLY_TOTALS)


def add_to_branch_days(
    transactions: DataFrame, account_branches: DataFrame, snapshot: Snapshot
) -> Change:
    """Merge a micro-batch into the daily branch totals. Rejected rows are quarantined with a `reason`."""
    reason = (
        when(isnull("happened_at"), "undated")
        .when(~ledger.is_on_time("happened_at"), "late")
        .when(isnull("cod_agencia"), "unrouted")
    )
    enriched = checkpoint(
        with_instant(
            transactions.withColumn("happened_at", col("data_transacao")), "happened_at"
        )
        .transform(lookup, account_branches, "num_conta")
        .withColumn("reason", reason)
    )
    increments = enriched.where("reason IS NULL").select(
        "cod_agencia",
        times.utc_date("happened_at").alias("transaction_day"),
        lit(1).alias("row_count"),
        col("valor_transacao").alias("volume_transacoes"),
    )
    # The table has one row per branch and day regardless of input volume, so it is fully overwritten.
    daily_totals = (
        (
            snapshot.table(BRANCH_DAYS).unionByName(increments)
            if BRANCH_DAYS in snapshot
            else increments
        )
        .groupBy("cod_agencia", "transaction_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            money.total("volume_transacoes").alias("volume_transacoes"),
        )
    )
    quarantined = enriched.where("reason IS NOT NULL").select(
        *transactions.columns, "reason"
    )
    return Change(replace={BRANCH_DAYS: daily_totals}, append={QUARANTINE: quarantined})


def stream_branch_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each branch's daily count and net volume, quarantining rows that are late, undated or match no branch."""
    account_branches = ledger.get_account_branches(
        *read_tables(spark, data_dir, "contas", "agencias")
    )
    transactions = read_table_stream(spark, data_dir, "transacoes", files_per_batch)
    folder = resolve_output_folder(spark, output_dir, "branch-volume")
    snapshot = run_available_now(
        transactions,
        folder,
        lambda batch, previous: add_to_branch_days(batch, account_branches, previous),
    )
    return snapshot.table(BRANCH_DAYS)


def _replace_windows(days: DataFrame, _: Snapshot) -> Change:
    """Aggregate daily proposal metrics into seven-day windows that slide by one day."""
    windows = (
        days.withColumn("window_start", explode(sequence(date_sub("day", 6), "day")))
        .groupBy("window_start")
        .agg(
            F.sum("proposals").alias("row_count"),
            F.sum("approvals").alias("approved_count"),
            ledger.percentage(F.sum("approvals"), F.sum("proposals")).alias(
                "approval_rate"
            ),
            money.cents_to_reais(F.sum("cents")).alias("approved_amount"),
        )
    )
    return Change(replace={APPROVAL_WINDOWS: windows})


def stream_approval_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the bank-wide approval rate over sliding seven-day windows."""
    # State is keyed by day, so each proposal updates one state row instead of seven overlapping windows.
    daily_totals = (
        with_instant(
            read_table_stream(spark, data_dir, "propostas_credito", files_per_batch),
            "data_proposta",
        )
        .where("data_proposta IS NOT NULL")
        .groupBy(times.utc_date("data_proposta").alias("day"))
        .agg(
            count("*").alias("proposals"),
            count_if(ledger.is_approved()).alias("approvals"),
            F.sum(money.to_cents(ledger.approved_amount())).alias("cents"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "approval-windows")
    return run_available_now(
        daily_totals, folder, _replace_windows, is_aggregate=True
    ).table(APPROVAL_WINDOWS)
