"""Forecast each branch's net volume from its linear trend."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, explode, expr, lit, sequence

from lastro.functions import times
from lastro.plans.reports.branches import aggregate_branch_months
from lastro.sources.tables import read_tables


def forecast_volumes(
    transactions_df: DataFrame,
    accounts_df: DataFrame,
    branches_df: DataFrame,
    as_of: datetime = times.AS_OF,
    months: int = 3,
) -> DataFrame:
    """Fit a least-squares line to each branch's completed months and forecast from the month of `as_of` onward.

    History starts at the branch's first month, and inactive months count as 0. The month indices -n to -1 have
    mean -(n + 1) / 2 and sum of squared deviations (n^3 - n) / 12, so inactive months need no gap filling.
    """
    current_month = lit(as_of.date().replace(day=1).isoformat()).cast("date")
    return (
        aggregate_branch_months(transactions_df, accounts_df, branches_df)
        .withColumn(
            "number", times.month_index("month") - times.month_index(current_month)
        )
        .where("number < 0")
        .groupBy("cod_agencia")
        .agg(
            expr("-min(number) AS n"),
            expr("sum(inflow_cents - outflow_cents) AS total"),
            expr("sum((inflow_cents - outflow_cents) * number) AS moment"),
        )
        .withColumn(
            "slope",
            expr(
                "coalesce(try_divide(moment + total * (n + 1) / 2, (n * n * n - n) / 12), 0)"
            ),
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(months - 1), lit(1))))
        .select(
            "cod_agencia",
            times.month_label(add_months(current_month, "ahead")).alias("mes_ano"),
            expr("n AS history_months"),
            expr("slope / 100 AS monthly_slope"),
            expr(
                "(total / n + slope * (ahead + (n + 1) / 2)) / 100 AS forecast_amount"
            ),
        )
    )


def branch_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = times.AS_OF,
    months: int = 3,
) -> DataFrame:
    """Forecast each branch's monthly net volume for the given number of months from its linear trend."""
    return forecast_volumes(
        *read_tables(spark, data_dir, "transacoes", "contas", "agencias"), as_of, months
    )
