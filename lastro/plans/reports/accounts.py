"""Account statement and dormant account reports. Duplicate rows are counted once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, zeroifnull

from lastro.functions import money, times
from lastro.operators.timeline import Timeline, min_aggregate, sum_aggregate
from lastro.plans import ledger
from lastro.sources.tables import read_table, read_tables


def build_statement_lines(transactions: DataFrame) -> DataFrame:
    """Number each account's dated transactions chronologically and add the running net amount and its running minimum."""
    deduplicated = ledger.deduplicate_transactions(transactions, "valor_transacao")
    return (
        Timeline.of(
            deduplicated,
            ["num_conta"],
            ["data_transacao", "cod_transacao"],
            "cod_transacao",
        )
        .running(
            line_number=sum_aggregate(lit(1)),
            net=sum_aggregate(zeroifnull(money.to_cents("valor_transacao"))),
        )
        .running(low=min_aggregate("net"))
        .frame()
        .select(
            "cod_transacao",
            "num_conta",
            "data_transacao",
            "line_number",
            "valor_transacao",
            money.cents_to_reais("net").alias("running_net"),
            money.cents_to_reais("low").alias("lowest_net"),
        )
    )


def find_dormant_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime = times.AS_OF,
    idle_days: int = 180,
) -> DataFrame:
    """Find accounts that, at `as_of`, have no transactions or have been inactive for at least `idle_days` days."""
    as_of_ts = times.instant_literal(as_of)
    last_activity = (
        ledger.filter_valid_transactions(transactions)
        .where(col("data_transacao") <= as_of_ts)
        .groupBy("num_conta")
        .agg(F.max("data_transacao").alias("last_activity"))
    )
    return (
        ledger.get_account_balances(accounts, "cod_cliente", "cod_agencia")
        .join(last_activity, "num_conta", "left")
        .withColumn(
            "idle_days",
            floor(
                times.micros_between("last_activity", as_of_ts) / times.MICROS_PER_DAY
            ),
        )
        .where(isnull("idle_days") | (col("idle_days") >= idle_days))
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account's transactions chronologically, with the running net amount and its running minimum."""
    return build_statement_lines(read_table(spark, data_dir, "transacoes"))


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = times.AS_OF,
    idle_days: int = 180,
) -> DataFrame:
    """List accounts with no recent transactions, along with their balances."""
    return find_dormant_accounts(
        *read_tables(spark, data_dir, "contas", "transacoes"), as_of, idle_days
    )
