"""Outlier detection, transaction velocity and transfer tracing from anomalous accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, lit, stddev_samp

from lastro.functions import money, times
from lastro.operators.graph import find_nearest_origins
from lastro.operators.joins import lookup, measured
from lastro.operators.timeline import with_rolling_sums
from lastro.plans import ledger
from lastro.sources.tables import read_table, read_tables


def find_amount_outliers(transactions: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return transactions more than `deviations` sample standard deviations from their account's mean amount."""
    amounts = transactions.select(
        "cod_transacao", "num_conta", "valor_transacao"
    ).dropna()
    z_score_sql = "try_divide({} - account_mean, account_stddev)".format
    outlier_account_stats = (
        amounts.distinct()
        .groupBy("num_conta")
        .agg(
            money.mean("valor_transacao").alias("account_mean"),
            stddev_samp("valor_transacao").alias("account_stddev"),
            F.min("valor_transacao").alias("lowest"),
            F.max("valor_transacao").alias("highest"),
        )
        .where(
            f"lowest < highest AND greatest({z_score_sql('highest')}, -{z_score_sql('lowest')}) > {deviations}"
        )
        .drop("lowest", "highest")
    )
    return (
        lookup(amounts, measured(outlier_account_stats), "num_conta", how="inner")
        .withColumn("z_score", expr(z_score_sql("valor_transacao")))
        .where(F.abs("z_score") > deviations)
        .distinct()
    )


def compute_rolling_24h_activity(transactions: DataFrame) -> DataFrame:
    """Compute the account's rolling 24-hour count and outflow (summed as decimals) as of each dated transaction."""
    unique_transactions = ledger.deduplicate_transactions(
        transactions, money.outflow("valor_transacao").alias("debit")
    )
    sum_inputs = {"count_24h": lit(1), "spent": money.to_decimal("debit")}
    totals = with_rolling_sums(
        unique_transactions,
        "num_conta",
        "data_transacao",
        "cod_transacao",
        times.MICROS_PER_DAY,
        **sum_inputs,
    )
    return totals.withColumn("outflow_24h", money.decimal_to_double("spent")).drop(
        "debit", "spent"
    )


def sigma_clip(
    transactions: DataFrame, passes: int = 5, deviations: float = 3.0
) -> DataFrame:
    """Compute bounds (mean +/- `deviations` * stddev) per transaction type after `passes` rounds of sigma clipping.

    Duplicate rows are included. The retained amounts always form an interval, so only its endpoints are carried
    between passes. Each pass scans and aggregates two columns; no amounts are persisted in between.
    """
    amounts = transactions.selectExpr(
        "nome_transacao", "valor_transacao AS amount"
    ).dropna()
    half_width = (
        expr("IF(min(amount) < max(amount), stddev_samp(amount), 0)") * deviations
    )
    mean = expr("IF(min(amount) < max(amount), avg(amount), min(amount))")
    agg_exprs = (
        count("*").alias("kept_count"),
        mean.alias("kept_mean"),
        (mean - half_width).alias("lower_bound"),
        (mean + half_width).alias("upper_bound"),
        greatest(F.min("amount"), mean - half_width).alias("keep_from"),
        least(F.max("amount"), mean + half_width).alias("keep_to"),
    )

    def aggregate_by_type(df: DataFrame, amount_count_sql: str) -> DataFrame:
        return df.groupBy("nome_transacao").agg(
            expr(f"{amount_count_sql} AS amount_count"), *agg_exprs
        )

    summary = aggregate_by_type(amounts, "count(*)")
    for _ in range(passes):
        with_bounds = lookup(amounts, measured(summary), "nome_transacao", how="inner")
        summary = aggregate_by_type(
            with_bounds.where("amount BETWEEN keep_from AND keep_to"),
            "max(amount_count)",
        )
    return summary.drop("keep_from", "keep_to")


def find_reachable_accounts(
    transactions: DataFrame,
    accounts: DataFrame,
    max_hops: int = 6,
    limit: float = money.CLIP_LIMIT,
) -> DataFrame:
    """Find accounts within `max_hops` transfers of one with an amount beyond +/-`limit`, and the nearest such origin."""
    known_accounts = accounts.select("num_conta")
    anomalous_accounts = (
        transactions.where(money.exceeds_limit("valor_transacao", limit))
        .select("num_conta")
        .distinct()
    )
    origins = anomalous_accounts.join(known_accounts, "num_conta", "left_semi").toDF(
        "node"
    )
    transfers = transactions.where("valor_transacao < 0 AND num_conta <> conta_destino")
    # Only payees need validation: an unknown payer is unreachable, so its edges are never traversed.
    edges = transfers.selectExpr(
        "num_conta AS node", "conta_destino AS target"
    ).distinct()
    edges = lookup(edges, known_accounts.toDF("target"), "target", how="left_semi")
    reachable = find_nearest_origins(edges, origins, max_hops)
    return reachable.selectExpr(
        "node AS num_conta", "hops AS hop_count", "origin AS origin_account"
    )


def account_amount_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Find per-account amount outliers, which the fixed clip bounds can miss."""
    return find_amount_outliers(read_table(spark, data_dir, "transacoes"), deviations)


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transaction with its account's trailing 24-hour transaction count and outflow."""
    return compute_rolling_24h_activity(read_table(spark, data_dir, "transacoes"))


def adaptive_clip_bounds(
    spark: SparkSession, data_dir: str, *, passes: int = 5, deviations: float = 3.0
) -> DataFrame:
    """Derive clip bounds for each transaction type from the data, in place of one fixed limit."""
    return sigma_clip(read_table(spark, data_dir, "transacoes"), passes, deviations)


def anomaly_transfer_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    max_hops: int = 6,
    limit: float = money.CLIP_LIMIT,
) -> DataFrame:
    """Trace outgoing internal transfers from accounts with anomalous amounts to scope a fraud review."""
    return find_reachable_accounts(
        *read_tables(spark, data_dir, "transacoes", "contas"), max_hops, limit
    )
