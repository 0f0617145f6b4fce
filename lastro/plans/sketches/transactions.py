"""Approximate amount quantiles, active account counts and heavy hitters. Duplicate rows are included."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from lastro.functions import times
from lastro.operators.joins import lookup
from lastro.plans import ledger
from lastro.sources.tables import read_table, read_tables
from lastro.storage.store import Change, Store
from lastro.storage.workspace import resolve_output_folder

MONTHLY_SKETCHES = "active_account_summaries"

_QUANTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2_000
# 2^14 registers take about 8 KB per month and give a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_amount_quantiles(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compute the count and approximate p50, p95 and p99 of absolute transaction amounts per branch."""
    abs_amounts = transactions.select(
        "num_conta", F.abs("valor_transacao").alias("size")
    ).dropna()
    quantiles = percentile_approx("size", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        lookup(
            abs_amounts,
            ledger.get_account_branches(accounts, branches),
            "num_conta",
            how="inner",
        )
        .groupBy("cod_agencia")
        .agg(
            count("*").alias("amount_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_monthly_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of accounts for each UTC month."""
    return (
        ledger.filter_valid_transactions(transactions)
        .groupBy(times.utc_month("data_transacao").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("num_conta", _HLL_PRECISION).alias("accounts"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into row counts and approximate distinct account counts per month, per year and overall."""
    periods = array(
        times.month_label("month"), date_format("month", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def find_heavy_hitter_accounts(
    transactions: DataFrame, share: float = 0.01
) -> DataFrame:
    """Return every account with at least `share` of a month's rows, and none with less than `share / 2`.

    The frequent-items sketch has a count error below 3.5 / (items tracked) of the month's rows. It is sized to
    keep this error within `share / 4`, and the reporting threshold is `0.75 * share`.
    """
    threshold = 0.75 * share
    top_accounts = expr(
        f"approx_top_k(num_conta, {math.ceil(2 / share)}, {math.ceil(3.5 * 4 / share)})"
    )
    return (
        ledger.with_month(transactions.where("num_conta IS NOT NULL"), "data_transacao")
        .groupBy("month")
        .agg(count("*").alias("month_rows"), top_accounts.alias("top"))
        .select(
            "month", "month_rows", inline("top").alias("num_conta", "estimated_rows")
        )
        .where(col("estimated_rows") >= col("month_rows") * threshold)
        .select(
            times.month_label("month").alias("mes_ano"),
            "num_conta",
            "month_rows",
            "estimated_rows",
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of absolute transaction amounts per branch, to check the clip bounds."""
    return estimate_amount_quantiles(
        *read_tables(spark, data_dir, "transacoes", "contas", "agencias")
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store monthly account sketches and use them to estimate active accounts per period."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "transacoes"))
    store = Store(spark, resolve_output_folder(spark, output_dir, "active-accounts"))
    return estimate_active_accounts(
        store.commit(Change(replace={MONTHLY_SKETCHES: sketches})).table(
            MONTHLY_SKETCHES
        )
    )


def approx_busiest_accounts(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find each month's heavy-hitter accounts by transaction count."""
    return find_heavy_hitter_accounts(read_table(spark, data_dir, "transacoes"), share)
