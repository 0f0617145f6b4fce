"""Streaming detection of transaction bursts per account.

Spark's session windows need a watermark to evict state, and a watermark drops rows depending on arrival order.
State is instead kept in two append-only tables: the transactions seen so far, and a burst changelog that records
each update as a retraction plus an insert. Both are partitioned by time, and a batch reads only the partitions near
its own rows, so its cost scales with the days it touches rather than the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from lastro.functions import money, times
from lastro.operators.ranges import within_ranges
from lastro.operators.summaries import labelled, union_all
from lastro.plans import ledger
from lastro.storage.store import Change, Snapshot
from lastro.storage.workspace import checkpoint, resolve_output_folder
from lastro.streaming.runner import (
    FILES_PER_BATCH,
    PARTITION_DAYS,
    run_available_now,
    read_table_stream,
)

SEEN_TRANSACTIONS = "seen_transactions"
BURST_LOG = "burst_log"

# A burst is a session of at least MIN_TRANSACTIONS transactions, each within MAX_GAP of the previous one.
MIN_TRANSACTIONS = 5
MAX_GAP = 600 * times.MICROS_PER_SECOND

_BURST_COLUMNS = ("num_conta", "first", "last", "transaction_count", "cents")

_PARTITION_MICROS = PARTITION_DAYS * times.MICROS_PER_DAY
# A burst on a busy account may last for years, so the partition width doubles at each scale. A burst is partitioned by
# start time at the smallest scale whose width exceeds its duration, so it extends at most into the next period.
_SCALES = range(18)
_SCALE_EXPR = f"length(ltrim('0', bin((last - first) DIV {_PARTITION_MICROS})))"
_PARTITION_EXPRS = {
    SEEN_TRANSACTIONS: f"(micros - pmod(micros, {_PARTITION_MICROS})) DIV {_PARTITION_MICROS}",
    BURST_LOG: f"concat({_SCALE_EXPR}, 'x', shiftright((first - pmod(first, {_PARTITION_MICROS})) DIV {_PARTITION_MICROS}, {_SCALE_EXPR}))",
}


def get_on_time_transactions(transactions: DataFrame) -> DataFrame:
    """Return the ID, account, event time (`micros`) and outflow (`cents`) of valid, on-time transactions."""
    return (
        ledger.filter_valid_transactions(transactions)
        .where(ledger.is_on_time("data_transacao"))
        .select(
            "cod_transacao",
            "num_conta",
            unix_micros("data_transacao").alias("micros"),
            money.to_cents(money.outflow("valor_transacao")).alias("cents"),
        )
    )


def extend_bursts(entries: DataFrame, stored: Snapshot) -> Change:
    """Append a batch from `get_on_time_transactions` and log the bursts it creates, extends or merges."""
    new_entries = checkpoint(entries.distinct())
    if SEEN_TRANSACTIONS not in stored:
        bursts = _sessionize_bursts(
            labelled(_aggregate_tumbling_windows(new_entries), source="fresh")
        )
        return Change(
            append={
                SEEN_TRANSACTIONS: new_entries,
                BURST_LOG: bursts.withColumn("sign", lit(1)),
            },
            partition_by=_PARTITION_EXPRS,
        )

    # A session too short to be stored as a burst lies entirely within this margin of any row that extends it.
    margin = (MIN_TRANSACTIONS - 1) * MAX_GAP
    daily_bounds = new_entries.groupBy(expr(f"micros DIV {times.MICROS_PER_DAY}")).agg(
        F.min("micros") - margin, F.max("micros") + margin
    )
    time_ranges = [(start, end) for _, start, end in daily_bounds.collect()]
    periods = {
        bound // _PARTITION_MICROS for time_range in time_ranges for bound in time_range
    }
    seen_entries = stored.table(SEEN_TRANSACTIONS, periods).where(
        within_ranges("micros", time_ranges)
    )
    # The filter may also match rows outside the time ranges, so load every burst that overlaps their periods.
    burst_partitions = {
        f"{scale}x{(period >> scale) - lookback}"
        for period in periods
        for scale in _SCALES
        for lookback in (0, 1)
    }
    existing_bursts = _standing(stored.table(BURST_LOG, burst_partitions))
    new_entries = checkpoint(
        new_entries.join(seen_entries, "cod_transacao", "left_anti")
    )

    intervals = {
        "burst": existing_bursts,
        "seen": _aggregate_tumbling_windows(seen_entries),
        "fresh": _aggregate_tumbling_windows(new_entries),
    }
    bursts = _sessionize_bursts(
        union_all(labelled(df, source=source) for source, df in intervals.items())
    )
    deltas = bursts.withColumn("sign", lit(1)).unionByName(
        existing_bursts.withColumn("sign", lit(-1))
    )
    net_deltas = (
        deltas.groupBy(*_BURST_COLUMNS)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .where("sign <> 0")
    )
    return Change(
        append={SEEN_TRANSACTIONS: new_entries, BURST_LOG: net_deltas},
        partition_by=_PARTITION_EXPRS,
    )


def get_current_bursts(stored: Snapshot) -> DataFrame:
    """Return all bursts detected so far, including those still open."""
    return _standing(stored.table(BURST_LOG)).select(
        "num_conta",
        timestamp_micros("first").alias("started_at"),
        timestamp_micros("last").alias("ended_at"),
        "transaction_count",
        money.cents_to_reais("cents").alias("outflow"),
    )


def _standing(changelog: DataFrame) -> DataFrame:
    return (
        changelog.groupBy(*_BURST_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .where("sign > 0")
        .drop("sign")
    )


def _aggregate_tumbling_windows(entries: DataFrame) -> DataFrame:
    """Aggregate each account's entries into tumbling windows of `MAX_GAP`. Rows in a window always share a session."""
    return (
        entries.groupBy("num_conta", floor(col("micros") / MAX_GAP))
        .agg(
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            count("*").alias("transaction_count"),
            F.sum("cents").alias("cents"),
        )
        .select(*_BURST_COLUMNS)
    )


def _sessionize_bursts(intervals: DataFrame) -> DataFrame:
    """Merge tumbling windows and stored bursts into sessions, keeping those with at least `MIN_TRANSACTIONS`."""
    # Even the busiest account has one row per tumbling window and source, so the time span bounds the partition size.
    account_window = Window.partitionBy("num_conta").orderBy("first", "source")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    is_same_session = col("first") - F.max("last").over(preceding_window) <= MAX_GAP
    # "burst" sorts before "seen", so a "seen" row always follows the stored burst that already counts it.
    covered_until = F.max(when(col("source") == "burst", col("last"))).over(
        preceding_window
    )
    is_counted = (col("source") == "seen") & (col("first") <= covered_until)
    return (
        intervals.withColumns(
            {
                "starts": when(is_same_session, 0).otherwise(1),
                "weight": when(is_counted, 0).otherwise(1),
            }
        )
        .withColumn("run", F.sum("starts").over(account_window))
        .groupBy("num_conta", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            expr("sum(weight * transaction_count) AS transaction_count"),
            expr("sum(weight * cents) AS cents"),
        )
        .where(col("transaction_count") >= MIN_TRANSACTIONS)
        .select(*_BURST_COLUMNS)
    )


def stream_account_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect bursts of rapid transactions per account, which may indicate fraud or errors."""
    entries = get_on_time_transactions(
        read_table_stream(spark, data_dir, "transacoes", files_per_batch)
    )
    return get_current_bursts(
        run_available_now(
            entries,
            resolve_output_folder(spark, output_dir, "account-bursts"),
            extend_bursts,
        )
    )
