"""Build the account table and its history from the change log of account openings, updates and closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from lastro.codes import CLOSED
from lastro.operators.joins import lookup
from lastro.operators.summaries import checksum
from lastro.operators.timeline import Timeline, sum_aggregate
from lastro.plans.treated.accounts import treat_accounts
from lastro.schemas import COLUMN_TYPES
from lastro.sources.tables import read_tables
from lastro.storage.store import Change, Store
from lastro.storage.workspace import resolve_output_folder

ACCOUNTS_TABLE = "contas"
CHANGES_TABLE = "winning_changes"
HISTORY_TABLE = "contas_historico"

_STATE_COLUMNS = tuple(COLUMN_TYPES["contas"])[1:]
_TRACKED_COLUMNS = ("cod_cliente", "cod_agencia", "tipo_conta")
_FIRST_COMPACTION_THRESHOLD = 16


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per account, by timestamp and then change ID, with account cleaning applied."""
    state = struct("data_alteracao", "cod_alteracao", "operacao", *_STATE_COLUMNS)
    latest = max_by(state, struct("data_alteracao", "cod_alteracao")).alias("latest")
    return treat_accounts(
        changes_df.groupBy("num_conta").agg(latest).select("num_conta", "latest.*")
    )


def apply_latest_changes(
    accounts_df: DataFrame, latest_changes_df: DataFrame
) -> DataFrame:
    """Apply the output of `get_latest_changes` and return the open accounts with their latest change IDs."""
    unchanged_df = lookup(
        accounts_df, latest_changes_df, "num_conta", how="left_anti"
    ).select("num_conta", *_STATE_COLUMNS)
    changed_df = latest_changes_df.where(col("operacao") != CLOSED).select(
        "num_conta", *_STATE_COLUMNS, "cod_alteracao"
    )
    return changed_df.unionByName(unchanged_df, allowMissingColumns=True)


class AccountTable:
    """Merge-on-read table of cleaned accounts: a base snapshot plus a log of each batch's latest changes.

    Merges append to the log, and reads resolve the latest state. Closures stay in the log as tombstones, so a
    late-arriving older change never overrides a newer one. This makes merges idempotent and independent of batching
    and order. Each time the merge count doubles, the log is compacted to drop superseded changes.
    """

    def __init__(self, store: Store):
        self._store = store

    def create(self, accounts_df: DataFrame) -> None:
        """Write the base snapshot of accounts, before any changes."""
        self._store.commit(
            Change(
                replace={ACCOUNTS_TABLE: treat_accounts(accounts_df)},
                drop=[CHANGES_TABLE],
            ),
            merges=0,
        )

    def merge(self, changes_df: DataFrame, **metadata: object) -> None:
        """Add the batch's latest change per account to the log, and record `metadata` in the commit."""
        snapshot = self._store.current
        latest_changes_df = get_latest_changes(changes_df)
        merge_number = snapshot.notes["merges"] + 1
        if (
            merge_number >= _FIRST_COMPACTION_THRESHOLD
            and merge_number.bit_count() == 1
        ):
            change = Change(
                replace={
                    CHANGES_TABLE: get_latest_changes(
                        snapshot.table(CHANGES_TABLE).unionByName(latest_changes_df)
                    )
                }
            )
        else:
            change = Change(append={CHANGES_TABLE: latest_changes_df})
        self._store.commit(
            change, **{**snapshot.notes, **metadata, "merges": merge_number}
        )

    def merge_log(self, changes_df: DataFrame, batches: int) -> None:
        """Merge unprocessed changes from the full change log, split into `batches` consecutive ID ranges.

        The table records the last merged change ID as a high-water mark, with a checksum of the IDs up to it. If a
        change later appears below that mark, the checksum no longer matches and the full log is replayed.
        """
        last_merged_id, stored_checksum = self._store.current.notes.get(
            "log", (None, None)
        )
        change_id = col("cod_alteracao")
        aggregates = (
            F.min(change_id),
            F.max(change_id),
            checksum(change_id),
            checksum(change_id, among=change_id <= lit(last_merged_id)),
        )
        start_id, max_id, full_checksum, prefix_checksum = changes_df.agg(
            *aggregates
        ).first()
        start_id = (
            last_merged_id + 1 if prefix_checksum == stored_checksum else start_id
        )
        if start_id is None or start_id > max_id:
            return
        boundaries = [
            start_id + (max_id + 1 - start_id) * index // batches
            for index in range(batches + 1)
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            progress = (
                (max_id, full_checksum)
                if end > max_id
                else (last_merged_id, stored_checksum)
            )
            self.merge(
                changes_df.where(change_id.between(start, end - 1)), log=progress
            )

    def read(self) -> DataFrame:
        """Return the open accounts with their latest change IDs."""
        snapshot = self._store.current
        if CHANGES_TABLE not in snapshot:
            return snapshot.table(ACCOUNTS_TABLE).selectExpr(
                "num_conta", *_STATE_COLUMNS, "bigint(NULL) AS cod_alteracao"
            )
        return apply_latest_changes(
            snapshot.table(ACCOUNTS_TABLE),
            get_latest_changes(snapshot.table(CHANGES_TABLE)),
        )


def build_account_history(accounts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of account owner, branch and type. Balance changes do not create a version."""
    state = struct(*_TRACKED_COLUMNS)
    # `state` is null while an account is closed. The row from `accounts_df` has no timestamp, so it sorts first.
    initial_df = accounts_df.select(
        "num_conta", col("num_conta").alias("id"), state.alias("state")
    )
    updates_df = changes_df.groupBy(
        "num_conta", col("data_alteracao").alias("valid_from")
    ).agg(
        F.max("cod_alteracao").alias("id"),
        max_by(when(col("operacao") != CLOSED, state), "cod_alteracao").alias("state"),
    )
    return (
        Timeline.of(
            updates_df.unionByName(initial_df, allowMissingColumns=True),
            ["num_conta"],
            ["valid_from"],
            "id",
        )
        .previous("before", "state")
        .where(~col("state").eqNullSafe(col("before.state")))
        .following("after", "valid_from")
        .where(isnotnull("state"))
        .running(version_number=sum_aggregate(lit(1)))
        .frame()
        .selectExpr(
            "num_conta",
            "version_number",
            "state.*",
            "valid_from",
            "after.valid_from AS valid_to",
        )
    )


def account_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert new changes into the cleaned account table in batches, creating the table if needed."""
    accounts_df, changes_df = read_tables(
        spark, data_dir, "contas", "contas_alteracoes"
    )
    store = Store(spark, resolve_output_folder(spark, output_dir, "accounts"))
    table = AccountTable(store)
    if "merges" not in store.current.notes:
        table.create(accounts_df)
    table.merge_log(changes_df, batches)
    return table.read()


def account_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each account's branch, type and owner, for point-in-time attribution of metrics."""
    history_df = build_account_history(
        *read_tables(spark, data_dir, "contas", "contas_alteracoes")
    )
    store = Store(spark, resolve_output_folder(spark, output_dir, "account-history"))
    return store.commit(Change(replace={HISTORY_TABLE: history_df})).table(
        HISTORY_TABLE
    )
