"""Streaming liquidity alerts for incoming transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lastro.functions import times
from lastro.operators.columns import with_instant
from lastro.operators.ranges import within_ranges
from lastro.plans import ledger
from lastro.plans.risk.liquidity import RISK_RATIO_THRESHOLD, with_liquidity_ratio
from lastro.sources.tables import read_table
from lastro.storage.store import Change, Snapshot
from lastro.storage.workspace import checkpoint, resolve_output_folder
from lastro.streaming.runner import (
    FILES_PER_BATCH,
    PARTITION_DAYS,
    run_available_now,
    read_table_stream,
)

ALERTS = "liquidity_alerts"

_EPOCH_DAY_EXPR = f"unix_micros(data_transacao) DIV {times.MICROS_PER_DAY}"
_PARTITION_EXPR = f"coalesce(string({_EPOCH_DAY_EXPR} DIV {PARTITION_DAYS}), 'undated')"


def append_new_alerts(
    transactions: DataFrame, accounts: DataFrame, snapshot: Snapshot
) -> Change:
    """Append an alert for each risky transaction in the batch that does not already have one.

    Deduplicating against the stored alerts catches arbitrarily late duplicates without unbounded Spark state.
    A duplicate has the same timestamp as its original, so the scan is pruned to the partitions covering the
    batch's dates and the row groups near its transaction IDs.
    """
    alerts = (
        with_liquidity_ratio(
            transactions, ledger.get_account_balances(accounts, "cod_agencia")
        )
        .where(col("valor_vs_saldo") >= RISK_RATIO_THRESHOLD)
        .transform(with_instant, "data_transacao")
        .select(
            "cod_transacao",
            "num_conta",
            "cod_agencia",
            "data_transacao",
            "valor_transacao",
            "saldo_disponivel",
            "valor_vs_saldo",
        )
        .distinct()
    )
    if ALERTS in snapshot:
        alerts = checkpoint(alerts)
        id_bounds = (
            F.min("cod_transacao").alias("first"),
            F.max("cod_transacao").alias("last"),
        )
        daily_ranges = (
            alerts.groupBy(
                expr(_PARTITION_EXPR).alias("partition"), expr(_EPOCH_DAY_EXPR)
            )
            .agg(*id_bounds)
            .collect()
        )
        existing_alerts = snapshot.table(
            ALERTS, (row.partition for row in daily_ranges)
        )
        existing_alerts = existing_alerts.where(
            within_ranges(
                "cod_transacao", ((row.first, row.last) for row in daily_ranges)
            )
        )
        alerts = alerts.join(existing_alerts, "cod_transacao", "left_anti")
    return Change(append={ALERTS: alerts}, partition_by={ALERTS: _PARTITION_EXPR})


def stream_liquidity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per transaction whose amount reaches the account balance, ignoring duplicate deliveries."""
    accounts = read_table(spark, data_dir, "contas")
    transactions = read_table_stream(
        spark, data_dir, "transacoes", files_per_batch
    ).select("cod_transacao", "num_conta", "data_transacao", "valor_transacao")
    output_path = resolve_output_folder(spark, output_dir, "liquidity-alerts")
    return run_available_now(
        transactions,
        output_path,
        lambda batch_df, snapshot: append_new_alerts(batch_df, accounts, snapshot),
    ).table(ALERTS)
