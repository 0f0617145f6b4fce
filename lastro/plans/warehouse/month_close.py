"""Month-end close of every account, computed from the validity periods of its state. Dates are in UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    struct,
)

from lastro.codes import CLOSED
from lastro.functions import money, times
from lastro.plans import ledger
from lastro.sources.tables import read_tables
from lastro.storage.store import Change, Store
from lastro.storage.workspace import resolve_output_folder

MONTHLY_CLOSES = "account_months"
MONTHS = tuple(f"2024-{month:02d}" for month in range(1, 13))


def build_validity_periods(
    accounts: DataFrame, changes: DataFrame, start_date: date
) -> DataFrame:
    """Return each account's branch and balance per period [`first_day`, `end_day`). A null `end_day` is open-ended.

    Each day takes its end-of-day state. The row in `accounts` is valid from the opening date until the first change.
    Changes up to `start_date` collapse onto that date, and even a high-volume account has at most one row per later day.
    """
    state = struct(
        (col("operacao") == CLOSED).alias("is_closed"),
        "cod_agencia",
        "saldo_disponivel",
    )
    changed_on = greatest(
        times.utc_date("data_alteracao"), lit(start_date.isoformat()).cast("date")
    )
    daily_states = (
        changes.groupBy("num_conta", changed_on.alias("changed_on"))
        .agg(max_by(state, struct("data_alteracao", "cod_alteracao")).alias("state"))
        .selectExpr("num_conta", "changed_on", "changed_on AS first_day", "state.*")
    )
    opened_on = times.calendar_day("data_abertura").alias("first_day")
    initial_states = accounts.select(
        "num_conta",
        opened_on,
        lit(False).alias("is_closed"),
        "cod_agencia",
        "saldo_disponivel",
    )
    end_day = lead("changed_on").over(
        Window.partitionBy("num_conta").orderBy("changed_on")
    )
    periods = daily_states.unionByName(
        initial_states, allowMissingColumns=True
    ).withColumn("end_day", end_day)
    return periods.where("NOT is_closed").drop("changed_on", "is_closed")


def close_months(
    accounts: DataFrame,
    changes: DataFrame,
    transactions: DataFrame,
    months: Sequence[str],
) -> DataFrame:
    """Compute balances, overdrawn days and transaction totals for each month (`yyyy-MM`) an account was open."""
    if not months:
        raise ValueError("Name at least one month to close")
    month_starts = sorted({date.fromisoformat(f"{month}-01") for month in months})
    target_months = lit([month_start.isoformat() for month_start in month_starts]).cast(
        "array<date>"
    )
    overlap_days = expr(
        "datediff(least(end_day, add_months(month, 1)), greatest(first_day, month))"
    )
    balances = (
        build_validity_periods(accounts, changes, month_starts[0])
        .withColumns(
            {
                "balance": money.null_if_nan("saldo_disponivel"),
                "cents": money.to_cents("saldo_disponivel"),
            }
        )
        .withColumn("month", explode(target_months))
        .withColumns({"days": overlap_days, "since": greatest("first_day", "month")})
        .where("days > 0")
        .groupBy("num_conta", "month")
        .agg(
            times.month_label("month").alias("mes_ano"),
            expr("max_by(cod_agencia, since) AS cod_agencia"),
            expr("sum(days) AS open_days"),
            expr("max_by(balance, since) AS closing_balance"),
            expr(
                "sum(cents * days) / sum(days) FILTER (WHERE cents IS NOT NULL) / 100 AS mean_balance"
            ),
            expr("sum(IF(balance < 0, days, 0)) AS overdrawn_days"),
        )
    )
    activity = (
        ledger.with_month(transactions.where("num_conta IS NOT NULL"), "data_transacao")
        .where(array_contains(target_months, col("month")))
        .transform(
            ledger.without_copies,
            "cod_transacao",
            "num_conta",
            "month",
            "valor_transacao",
        )
        .groupBy("num_conta", "month")
        .agg(
            count("*").alias("transaction_count"),
            money.total("valor_transacao").alias("net_amount"),
        )
    )
    closes = balances.join(activity, ["num_conta", "month"], "left")
    return closes.fillna(0, ["transaction_count", "net_amount"]).drop("month")


def account_month_close(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    months: Sequence[str] = MONTHS,
) -> DataFrame:
    """Close the given months for every account, overwriting only those months' partitions."""
    closes = close_months(
        *read_tables(spark, data_dir, "contas", "contas_alteracoes", "transacoes"),
        months,
    )
    change = Change(
        append={MONTHLY_CLOSES: closes},
        partition_by={MONTHLY_CLOSES: "mes_ano"},
        clear={MONTHLY_CLOSES: months},
    )
    return (
        Store(spark, resolve_output_folder(spark, output_dir, "month-close"))
        .commit(change)
        .table(MONTHLY_CLOSES, months)
    )
