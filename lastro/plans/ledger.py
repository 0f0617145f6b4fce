"""Views of the raw tables shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from lastro.codes import APPROVED, CLOSED
from lastro.functions import ColumnOrName, money, times
from lastro.operators.columns import nan_to_null, with_instant
from lastro.operators.joins import lookup
from lastro.operators.timeline import Timeline, max_aggregate

# Transactions that arrive later than this are handled by the batch jobs.
MAX_LATENESS_HOURS = 72


def filter_valid_transactions(transactions_df: DataFrame) -> DataFrame:
    """Parse `data_transacao` and keep the transactions with an account number and a valid timestamp."""
    with_account_df = transactions_df.where("num_conta IS NOT NULL")
    return with_instant(with_account_df, "data_transacao").where(
        "data_transacao IS NOT NULL"
    )


def without_copies(frame: DataFrame, key: str, *columns: ColumnOrName) -> DataFrame:
    """Select `key` and the given columns, replace NaN with null, and deduplicate.

    Overlapping exports produce exact duplicates, so this leaves one row per `key`. Projecting first keeps long
    free-text notes out of the shuffle, and `distinct` deduplicates within each task before shuffling.
    """
    return nan_to_null(frame.select(key, *columns)).distinct()


def deduplicate_transactions(
    transactions_df: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate valid transactions, selecting `cod_transacao`, `num_conta`, `data_transacao` and `columns`."""
    return without_copies(
        filter_valid_transactions(transactions_df),
        "cod_transacao",
        "num_conta",
        "data_transacao",
        *columns,
    )


def join_account_as_of(
    transactions_df: DataFrame,
    accounts_df: DataFrame,
    changes_df: DataFrame,
    column: str,
) -> DataFrame:
    """Return deduplicated valid transactions with their amount and the account's `column` as of transaction time.

    `cod_alteracao` identifies the change in effect, with ties broken by the highest ID. The value comes from
    `accounts_df` before the first change, and is null while the account is closed. Account states and transactions
    are unioned into one timeline per account to avoid a range join.
    """
    updates_df = changes_df.selectExpr(
        "num_conta",
        "data_alteracao AS data_transacao",
        "cod_alteracao",
        f"IF(operacao = '{CLOSED}', NULL, {column}) AS {column}",
    )
    # The row from `accounts_df` has no timestamp, so it sorts first.
    states_df = updates_df.distinct().unionByName(
        accounts_df.select("num_conta", column), allowMissingColumns=True
    )
    states_df = states_df.selectExpr(
        "coalesce(cod_alteracao, num_conta) AS id",
        "num_conta",
        "data_transacao",
        f"struct(data_transacao, cod_alteracao, {column}) AS state",
    )
    deduplicated_df = deduplicate_transactions(
        transactions_df, "valor_transacao"
    ).withColumnRenamed("cod_transacao", "id")
    return (
        Timeline.of(
            deduplicated_df.unionByName(states_df, allowMissingColumns=True),
            ["num_conta"],
            ["data_transacao"],
            "id",
        )
        .running(in_force=max_aggregate("state"))
        .frame()
        .where("state IS NULL")
        .selectExpr(
            "id AS cod_transacao",
            *deduplicated_df.columns[1:],
            "in_force.cod_alteracao",
            f"in_force.{column}",
        )
    )


def deduplicate_dated_proposals(
    proposals_df: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate proposals with a valid timestamp, selecting `cod_proposta`, `data_proposta` and `columns`."""
    valid_df = with_instant(proposals_df, "data_proposta").where(
        "data_proposta IS NOT NULL"
    )
    return without_copies(valid_df, "cod_proposta", "data_proposta", *columns)


def with_month(frame: DataFrame, time_column: str) -> DataFrame:
    """Parse a timestamp column and add `month`, the first day of its UTC month."""
    return with_instant(frame, time_column).withColumn(
        "month", times.utc_month(time_column)
    )


def get_account_branches(
    accounts_df: DataFrame, branches_df: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return `num_conta`, `cod_agencia` and the given columns for accounts whose branch exists."""
    selected_df = accounts_df.select("num_conta", "cod_agencia", *columns)
    return lookup(selected_df, branches_df, "cod_agencia", how="left_semi")


def get_account_balances(accounts_df: DataFrame, *columns: str) -> DataFrame:
    """Return `num_conta`, the given columns and `saldo_disponivel`, replacing NaN balances with null."""
    return accounts_df.select(
        "num_conta",
        *columns,
        money.null_if_nan("saldo_disponivel").alias("saldo_disponivel"),
    )


def get_account_owners(accounts_df: DataFrame) -> DataFrame:
    """Return `num_conta` and `cod_cliente` for accounts with a non-null owner."""
    return accounts_df.select("num_conta", "cod_cliente").where(
        "cod_cliente IS NOT NULL"
    )


def is_on_time(event_time: ColumnOrName) -> Column:
    """Return whether a transaction was registered within `MAX_LATENESS_HOURS` of its event time."""
    return (
        times.micros_between(event_time, "data_registro")
        <= MAX_LATENESS_HOURS * times.MICROS_PER_HOUR
    )


def is_approved() -> Column:
    """Return whether a proposal was approved. The result is never null."""
    return col("status_proposta").eqNullSafe(APPROVED)


def approved_amount() -> Column:
    """Return the proposal amount if approved, otherwise null."""
    return when(is_approved(), col("valor_proposta"))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part, total) * 100
