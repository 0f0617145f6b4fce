"""Join helpers that tolerate key skew and broadcast only tables known to be small."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr, greatest

from lastro.functions import quoted
from lastro.storage.workspace import checkpoint

BROADCAST_BYTES_SETTING = "spark.lastro.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be arbitrarily skewed, to a lookup `table` with few rows per key.

    The columns of `rows` keep their order; columns of `table` are appended and replace any with the same name.

    No join strategy is forced: Spark broadcasts `table` if it is small enough, and otherwise adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE can only do that when both sides come directly from
    a shuffle exchange, which Spark would skip for a table just aggregated by `keys`. Wrapping its keys in
    `greatest(key, key)`, an identity expression that is opaque to the planner, preserves that exchange.
    """
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    table = table.withColumns(
        {alias: greatest(key, key) for key, alias in key_aliases.items()}
    ).drop(*keys)
    key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
    condition = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    return (
        rows.drop(*table.columns)
        .join(table, condition, how)
        .drop(*key_aliases.values())
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions, without running a job.

    The estimate is very large when Spark cannot determine the size.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def total_bytes(table: DataFrame) -> Column:
    """Build an aggregate expression that approximates the table's in-memory size in bytes."""
    variable_width_columns = [
        quoted(name)
        for name, dtype in table.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    widths = (
        f"zeroifnull(octet_length(string({name})))" for name in variable_width_columns
    )
    row_bytes = " + ".join([str(8 + 8 * len(table.columns)), *widths])
    return expr(f"coalesce(sum({row_bytes}), 0)")


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its measured row count and size.

    Spark estimates an aggregate's size from its input. Joining directly to a summary of the ledger would shuffle
    the whole ledger before AQE detected that the summary could have been broadcast.
    """

    frame: DataFrame
    rows: int
    bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> SizedCheckpoint:
        """Checkpoint a table and measure its size in a single pass."""
        observation = Observation()
        metrics = (expr("count(*) AS rows"), total_bytes(table).alias("bytes"))
        return cls(checkpoint(table.observe(observation, *metrics)), **observation.get)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it fits within `spark.lastro.broadcastBytes`."""
        threshold = int(
            self.frame.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        return broadcast(self.frame) if self.bytes <= threshold else self.frame


def measured(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a table and add a broadcast hint if it is small enough."""
    return SizedCheckpoint.of(table).for_join()
