"""Credit proposal enrichment and the underlying approval metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from lastro.functions import money
from lastro.operators.columns import in_order, nan_to_null
from lastro.operators.joins import lookup, measured
from lastro.plans import ledger
from lastro.schemas import require
from lastro.session import run_concurrently
from lastro.sources.tables import read_table
from lastro.storage.csv_export import store_and_export

REQUIRED = {
    "propostas_credito": (
        "cod_cliente",
        "cod_colaborador",
        "status_proposta",
        "valor_proposta",
    )
}

_RATE_COLUMNS = ("taxa_aprovacao_colab", "taxa_aprovacao_cliente")


def compute_employee_approval_rates(proposals: DataFrame) -> DataFrame:
    """Compute approved count, proposal count and approval percentage per non-null `cod_colaborador`."""
    return (
        proposals.where("cod_colaborador IS NOT NULL")
        .groupBy("cod_colaborador")
        .agg(
            count_if(ledger.is_approved()).alias("num_aprovadas"),
            count("*").alias("total_propostas"),
        )
        .withColumn(
            "taxa_aprovacao_colab",
            ledger.percentage("num_aprovadas", "total_propostas"),
        )
    )


def compute_customer_status_stats(proposals: DataFrame) -> DataFrame:
    """Compute proposal count and mean amount per non-null customer and status, plus customer-level totals.

    A null status gets a row with a null mean, so its proposals can still be joined to the customer totals.
    """
    mean_amount = when(col("status_proposta").isNotNull(), money.mean("valor_proposta"))
    by_status = (
        proposals.where("cod_cliente IS NOT NULL")
        .groupBy("cod_cliente", "status_proposta")
        .agg(
            count("*").alias("status_count"), mean_amount.alias("media_status_cliente")
        )
    )
    # Window partitions stay small: each customer has one row per status, regardless of proposal count.
    customer_window = Window.partitionBy("cod_cliente")
    total_count = F.sum("status_count").over(customer_window)
    approved_count = F.sum(col("status_count") * ledger.is_approved().cast("int")).over(
        customer_window
    )
    totals = {
        "total_propostas_cliente": total_count,
        "taxa_aprovacao_cliente": ledger.percentage(approved_count, total_count),
    }
    return by_status.withColumns(totals)


def treat_proposals(proposals: DataFrame) -> DataFrame:
    """Add employee and customer approval rates and each amount's deviation from the mean.

    Both rates are 0 for proposals that were not approved. The mean is computed over proposals with
    the same customer and status.
    """
    require({"propostas_credito": proposals.columns}, REQUIRED)
    by_employee = compute_employee_approval_rates(proposals).select(
        "cod_colaborador", "taxa_aprovacao_colab"
    )
    by_customer = compute_customer_status_stats(proposals).drop("status_count")
    by_employee, by_customer = run_concurrently(
        proposals.sparkSession, measured, (by_employee, by_customer)
    )
    added_columns = (
        *_RATE_COLUMNS,
        "media_status_cliente",
        "total_propostas_cliente",
        "diferenca_media_cliente",
    )
    return (
        lookup(nan_to_null(proposals), by_employee, "cod_colaborador")
        .transform(
            lookup, by_customer, "cod_cliente", "status_proposta", match_nulls=True
        )
        .withColumns(
            {
                col_name: when(ledger.is_approved(), col(col_name)).otherwise(0.0)
                for col_name in _RATE_COLUMNS
            }
        )
        .withColumn(
            "diferenca_media_cliente", expr("valor_proposta - media_status_cliente")
        )
        .transform(in_order, *proposals.columns, *added_columns)
    )


def proposal_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the credit proposals and export them as `propostas_credito_tratado`."""
    treated = treat_proposals(read_table(spark, data_dir, "propostas_credito"))
    return store_and_export(treated, "propostas_credito", output_dir)


def employee_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's approval rate, which the treated proposals show on approved rows only."""
    return compute_employee_approval_rates(
        read_table(spark, data_dir, "propostas_credito")
    )


def customer_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean requested amount per customer and status, with the customer's approval rate."""
    status_stats = compute_customer_status_stats(
        read_table(spark, data_dir, "propostas_credito")
    )
    return status_stats.where("status_proposta IS NOT NULL")
