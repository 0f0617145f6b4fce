"""Incrementally update the transformed transactions with new and late-arriving records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from lastro.functions import money, times
from lastro.operators.joins import SizedCheckpoint, lookup
from lastro.operators.ranges import build_key_range_filter
from lastro.plans import ledger
from lastro.sources.tables import read_table
from lastro.storage.store import Change, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

TRANSACTIONS_TABLE = "transacoes"
REPLACED_ENTRIES_TABLE = "replaced_entries"
ACCOUNT_SUMS_TABLE = "account_sums"
MONTH_SUMS_TABLE = "month_sums"
LAST_MERGE_COLUMN = "last_merged"
CUTOFF_DATE = datetime(2024, 12, 31)

# Row-level columns. The amount is stored unclipped because the account mean is computed before clipping.
_FACT_COLUMNS = ("cod_transacao", "num_conta", "mes_ano", "booked_amount")


class TransactionTable:
    """Merge-on-read table of transformed transactions, with one row per `cod_transacao`.

    A new transaction changes the aggregates for every row of its account and month, so they are stored separately.
    Transactions, account sums and monthly sums are three append-only logs. A merge appends to each in proportion
    to the batch size, and `read` joins them. `refresh_action` shows how the last merge affected a row: `inserted`,
    `restated` or `kept`.
    """

    def __init__(self, store: Store):
        self._store = store

    def create(self, transactions_df: DataFrame) -> None:
        """Transform and write the initial load."""
        facts_df = checkpoint(_build_facts(transactions_df))
        self._store.commit(
            Change(replace=_build_log_deltas(facts_df.withColumn("sign", lit(1)), 0)),
            merges=0,
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert raw transactions, reading only the stored row groups that overlap the incoming key ranges."""
        incoming = SizedCheckpoint.of(_build_facts(batch_df))
        merge_number = self._store.current.notes["merges"] + 1
        candidates_df = self._standing().where(
            build_key_range_filter(incoming.frame, "cod_transacao")
        )
        matched_df = lookup(
            candidates_df, incoming.for_join(), "cod_transacao", how="left_semi"
        )
        # A row redelivered unchanged nets to zero, but still marks its account and month as affected.
        deltas_df = incoming.frame.withColumn("sign", lit(1)).unionByName(
            matched_df.withColumn("sign", lit(-1))
        )
        deltas_df = checkpoint(
            deltas_df.groupBy(*_FACT_COLUMNS).agg(
                F.sum("sign").cast("int").alias("sign")
            )
        )

        replaced_df = deltas_df.where("sign < 0").select(
            "cod_transacao", lit(merge_number).alias("replaced_in")
        )
        log_deltas = {
            **_build_log_deltas(deltas_df, merge_number),
            REPLACED_ENTRIES_TABLE: replaced_df,
        }
        self._store.commit(
            Change(
                {LAST_MERGE_COLUMN: incoming.frame.select("cod_transacao")}, log_deltas
            ),
            merges=merge_number,
        )

    def read(self) -> DataFrame:
        """Return the table as of the last merge."""
        snapshot = self._store.current
        is_affected = F.max("merge") == lit(snapshot.notes["merges"] or None)
        overflow_total = when(F.sum("huge_count") > 0, F.sum("huge_total")).otherwise(0)
        account_stats_df = (
            snapshot.table(ACCOUNT_SUMS_TABLE)
            .groupBy("num_conta")
            .agg(
                try_divide(
                    F.sum("total").cast("double") + overflow_total, F.sum("amounts")
                ).alias("valor_medio_conta"),
                F.sum("entries").alias("freq_transacoes"),
                is_affected.alias("account_is_touched"),
            )
        )
        monthly_stats_df = (
            snapshot.table(MONTH_SUMS_TABLE)
            .groupBy("mes_ano")
            .agg(
                money.cents_to_reais(F.sum("cents")).alias("valor_transacao_evolucao"),
                is_affected.alias("month_is_touched"),
            )
        )
        facts_df = self._standing()
        last_merged_df = (
            snapshot.table(LAST_MERGE_COLUMN)
            if LAST_MERGE_COLUMN in snapshot
            else facts_df.limit(0)
        )
        action = """CASE WHEN is_merged THEN 'inserted'
                         WHEN account_is_touched OR month_is_touched THEN 'restated'
                         ELSE 'kept' END AS refresh_action"""
        return (
            lookup(
                facts_df,
                last_merged_df.selectExpr("cod_transacao", "true AS is_merged"),
                "cod_transacao",
            )
            .transform(lookup, monthly_stats_df, "mes_ano")
            .transform(lookup, account_stats_df, "num_conta")
            .select(
                *_FACT_COLUMNS[:-1],
                money.clip("booked_amount").alias("valor_transacao"),
                "valor_medio_conta",
                "freq_transacoes",
                "valor_transacao_evolucao",
                expr(action),
            )
        )

    def _standing(self) -> DataFrame:
        """Return the stored transactions that have not been superseded by a later merge."""
        snapshot = self._store.current
        facts_df = snapshot.table(TRANSACTIONS_TABLE)
        if REPLACED_ENTRIES_TABLE in snapshot:
            replaced_df = snapshot.table(REPLACED_ENTRIES_TABLE).withColumnRenamed(
                "cod_transacao", "replaced"
            )
            facts_df = facts_df.join(
                replaced_df,
                expr("cod_transacao = replaced AND merge < replaced_in"),
                "left_anti",
            )
        return facts_df.select(*_FACT_COLUMNS)


def _build_facts(transactions_df: DataFrame) -> DataFrame:
    return (
        ledger.with_month(transactions_df, "data_transacao")
        .transform(
            ledger.without_copies,
            "cod_transacao",
            "num_conta",
            "month",
            "valor_transacao",
        )
        .withColumns(
            {
                "mes_ano": times.month_label("month"),
                "booked_amount": col("valor_transacao"),
            }
        )
        .select(*_FACT_COLUMNS)
    )


def _build_log_deltas(deltas_df: DataFrame, merge_number: int) -> dict[str, DataFrame]:
    """Build the rows to append to each log from inserted (`sign` 1) and retracted (`sign` -1) facts."""
    sign = col("sign")
    amount = col("booked_amount")
    # Decimals let an outlier be retracted without rounding error. Amounts that overflow them are summed separately.
    is_overflow = money.exceeds_limit(amount, money.DECIMAL_LIMIT)
    log_deltas = {
        TRANSACTIONS_TABLE: deltas_df.where(sign > 0)
        .drop("sign")
        .sortWithinPartitions("cod_transacao"),
        ACCOUNT_SUMS_TABLE: deltas_df.where("num_conta IS NOT NULL")
        .groupBy("num_conta")
        .agg(
            F.sum(sign).alias("entries"),
            F.sum(when(amount.isNotNull(), sign)).alias("amounts"),
            F.sum(
                sign * money.to_decimal(when(is_overflow, 0.0).otherwise(amount))
            ).alias("total"),
            F.sum(when(is_overflow, sign)).alias("huge_count"),
            F.sum(when(is_overflow & (sign != 0), sign * amount)).alias("huge_total"),
        ),
        MONTH_SUMS_TABLE: deltas_df.groupBy("mes_ano").agg(
            F.sum(sign * money.to_cents(money.clip(amount))).alias("cents")
        ),
    }
    return {
        name: df.withColumn("merge", lit(merge_number))
        for name, df in log_deltas.items()
    }


def transaction_features_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cut_off: datetime = CUTOFF_DATE,
) -> DataFrame:
    """Upsert transactions registered at or after `cut_off` into the transformed table.

    If the table does not exist, it is first created from the transactions registered before `cut_off`.
    """
    transactions_df = read_table(spark, data_dir, "transacoes")
    is_new = col("data_registro") >= times.instant_literal(cut_off)
    store = Store(spark, resolve_output_folder(spark, output_dir, "transactions"))
    table = TransactionTable(store)
    if ACCOUNT_SUMS_TABLE not in store.current:
        table.create(transactions_df.where(~is_new))
    table.merge(transactions_df.where(is_new))
    return table.read()
