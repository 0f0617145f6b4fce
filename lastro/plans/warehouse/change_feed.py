"""Change feed of the treated tables between two runs, so that consumers can avoid a full reload."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    expr,
    posexplode,
    struct,
    when,
)

from lastro.functions import quoted, times
from lastro.operators.columns import with_instant
from lastro.operators.joins import total_bytes
from lastro.operators.summaries import labelled, union_all
from lastro.plans.incremental.accounts import get_latest_changes, apply_latest_changes
from lastro.plans.treated.accounts import treat_accounts
from lastro.plans.treated.branches import treat_branches
from lastro.plans.treated.customers import treat_customers
from lastro.plans.treated.transactions import (
    compute_account_activity,
    monthly_totals,
    find_duplicate_transaction_ids,
    treat_transactions,
)
from lastro.schemas import COLUMN_TYPES, get_key_column
from lastro.session import run_concurrently
from lastro.sources.tables import read_catalog
from lastro.storage.buckets import compute_bucket_count
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

COMPARED_TABLES = ("agencias", "clientes", "contas", "transacoes")
# Absolute tolerance (inclusive) for comparing doubles.
TOLERANCE = 0.000001


@dataclass(frozen=True)
class SharedRunState:
    """State shared by runs over the same raw tables: bucket specs, duplicate IDs and monthly totals per cutoff."""

    bucket_by: Mapping[str, tuple[str, int]]
    repeated: DataFrame
    months: Mapping[datetime, DataFrame]

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], cutoffs: Collection[datetime]
    ) -> SharedRunState:
        """Compute each field in a single scan, regardless of the number of runs."""
        cutoff_array = array(*map(times.instant_literal, cutoffs))
        booked = tables["transacoes"].where(
            col("data_registro") <= array_max(cutoff_array)
        )
        # Parse the timestamp first, then explode to one row per run whose cutoff includes the transaction.
        by_run = (
            with_instant(booked, "data_transacao")
            .select(
                "data_transacao",
                "valor_transacao",
                "data_registro",
                posexplode(cutoff_array).alias("run", "as_of"),
            )
            .where("data_registro <= as_of")
        )
        steps = (
            lambda: _compute_bucket_specs(tables),
            # Applying changes leaves one row per account, so no run adds duplicates beyond those in the raw table.
            lambda: find_duplicate_transaction_ids(booked, tables["contas"]),
            lambda: checkpoint(monthly_totals(by_run, by=["run"])),
        )
        bucket_by, duplicate_ids, totals = run_concurrently(
            booked.sparkSession, lambda step: step(), steps
        )
        return cls(
            bucket_by,
            duplicate_ids,
            {ts: totals.where(col("run") == run) for run, ts in enumerate(cutoffs)},
        )


def _compute_bucket_specs(
    tables: Mapping[str, DataFrame],
) -> dict[str, tuple[str, int]]:
    def compute_table_bytes(name: str) -> int:
        return (
            tables[name]
            .agg(total_bytes(tables[name].select(*COLUMN_TYPES[name])))
            .first()[0]
        )

    spark = tables["transacoes"].sparkSession
    sizes = run_concurrently(spark, compute_table_bytes, COMPARED_TABLES)
    return {
        name: (get_key_column(name), compute_bucket_count(spark, size))
        for name, size in zip(COMPARED_TABLES, sizes)
    }


def store_run(
    tables: Mapping[str, DataFrame],
    run_dir: str,
    as_of: datetime | None = None,
    state: SharedRunState | None = None,
) -> Snapshot:
    """Treat the raw tables as of `as_of` (default: now) and store a snapshot with one row per key.

    Each table is bucketed by its key, so that two runs can be compared with a bucketed join. The bucket count depends
    on the size of the full raw table, regardless of `as_of`. Comparing runs with different counts requires a shuffle.

    Runs can share a `state` built from the same tables, provided that its cutoffs include `as_of`.
    """
    as_of = as_of or times.now()
    raw = {name: df.select(*COLUMN_TYPES[name]) for name, df in tables.items()}
    booked = raw["transacoes"].where(
        col("data_registro") <= times.instant_literal(as_of)
    )
    changes = raw["contas_alteracoes"].where(
        col("data_alteracao") <= times.instant_literal(as_of)
    )
    accounts = checkpoint(
        apply_latest_changes(
            treat_accounts(raw["contas"]), get_latest_changes(changes)
        ).drop("cod_alteracao")
    )
    state = state or SharedRunState.of(raw, [as_of])
    activity = compute_account_activity(booked, accounts)
    treated = {
        "agencias": treat_branches(
            raw["agencias"], accounts, booked, activity=activity
        ),
        "clientes": treat_customers(raw["clientes"], as_of),
        "contas": accounts,
        "transacoes": treat_transactions(
            booked,
            accounts,
            distinct=True,
            activity=activity,
            months=state.months[as_of],
            repeated=state.repeated,
        ),
    }
    spark = booked.sparkSession
    return Store(spark, run_dir).commit(
        Change(replace=treated, bucket_by=state.bucket_by), as_of=as_of.isoformat()
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the `added` and `changed` rows of `new_df` and the `removed` keys, along with `changed_columns`."""
    value_columns = [name for name in new_df.columns if name != key]
    values = struct(*map(quoted, value_columns))
    old = old_df.select(key, values.alias("old"))
    new = new_df.select(key, values.alias("new"))

    def get_name_if_changed(name: str) -> Column:
        old_value = col("old")[name]
        new_value = col("new")[name]
        is_equal = old_value.eqNullSafe(new_value)
        if dict(new_df.dtypes)[name] == "double":
            is_equal |= F.abs(old_value - new_value) <= TOLERANCE
        return when(is_equal, None).otherwise(name)

    changed_columns = concat_ws(",", *map(get_name_if_changed, sorted(value_columns)))
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    change_metadata = {
        "change_type": change_type,
        "changed_columns": when(change_type == "changed", changed_columns),
    }
    diff_df = old.join(new, key, "full").withColumns(change_metadata)
    return diff_df.where("changed_columns IS DISTINCT FROM ''").select(
        key, "new.*", *change_metadata
    )


def publish_changes(
    old_snapshot: Snapshot, new_snapshot: Snapshot, feed_dir: str
) -> DataFrame:
    """Overwrite the store at `feed_dir` with the `diff_tables` output for any two snapshots, and return all changes."""
    old = old_snapshot.tables(*COMPARED_TABLES)
    new = new_snapshot.tables(*COMPARED_TABLES)
    changes = {
        name: diff_tables(old[name], new[name], get_key_column(name))
        for name in COMPARED_TABLES
    }
    period = {
        "since": old_snapshot.notes["as_of"],
        "until": new_snapshot.notes["as_of"],
    }
    feed = Store(new_snapshot.spark, feed_dir).commit(Change(replace=changes), **period)
    return union_all(
        labelled(
            df.selectExpr(
                f"{get_key_column(name)} AS record_id", "change_type", "changed_columns"
            ),
            table_name=name,
        )
        for name, df in feed.tables(*COMPARED_TABLES).items()
    )


def treated_change_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime | None = times.AS_OF,
    since: datetime | None = None,
) -> DataFrame:
    """Snapshot the treated tables at two cutoffs, one day apart by default, and publish the rows that differ."""
    tables = read_catalog(spark, data_dir, *COMPARED_TABLES, "contas_alteracoes")
    folder = resolve_output_folder(spark, output_dir, "change-feed")
    until = as_of or times.now()
    cutoffs = dict.fromkeys((since or until - timedelta(days=1), until))
    state = SharedRunState.of(tables, cutoffs)
    snapshots = run_concurrently(
        spark,
        lambda ts: store_run(
            tables, f"{folder}/runs/{ts:%Y%m%dT%H%M%S.%f%z}", ts, state
        ),
        cutoffs,
    )
    return publish_changes(snapshots[0], snapshots[-1], f"{folder}/changes")
