"""Amortisation schedules for approved proposals, assuming equal instalments and no defaults or prepayments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expm1,
    expr,
    lit,
    log1p,
    sequence,
    when,
)

from lastro.functions import times
from lastro.operators.columns import nan_to_null
from lastro.plans import ledger
from lastro.session import get_shuffle_partitions
from lastro.sources.tables import read_table
from lastro.storage.store import Change, Store
from lastro.storage.workspace import resolve_output_folder

SCHEDULES = "instalments"
REJECTED_PROPOSALS = "unusable_proposals"
MAX_INSTALMENTS = 1200


def split_loans(proposals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct approved proposals into valid loans with a start `month` and rejected rows with a `problem`."""
    valid_terms = f"""valor_proposta > 0 AND valor_proposta < double('inf')
                    AND quantidade_parcelas BETWEEN 1 AND {MAX_INSTALMENTS} AND taxa_juros_mensal BETWEEN 0 AND 1"""
    error_sql = f"CASE WHEN month IS NULL THEN 'unreadable date' WHEN {valid_terms} THEN NULL ELSE 'invalid terms' END"
    approved = nan_to_null(proposals.where(ledger.is_approved())).withColumn(
        "_filed", col("data_proposta")
    )
    validated = (
        ledger.with_month(approved, "_filed")
        .drop("_filed")
        .withColumn("problem", expr(error_sql))
    )
    # Each loan explodes into dozens of rows, so partitions must not be coalesced based on their current size.
    loans = validated.where("problem IS NULL").drop("problem").distinct()
    loans = loans.repartition(
        get_shuffle_partitions(proposals.sparkSession), "cod_proposta"
    )
    return loans, validated.where("problem IS NOT NULL").drop("month").distinct()


def build_instalment_schedules(loans: DataFrame) -> DataFrame:
    """Explode each loan into one row per instalment, with its `interest`, `principal` and `outstanding` balance."""
    term = col("quantidade_parcelas")
    rate = col("taxa_juros_mensal")
    instalment = col("instalment_number")

    def compute_balance(num_paid: Column) -> Column:
        # Present value of the remaining instalments. This form avoids overflow and precision loss at very low rates.
        unpaid_ratio = expm1((num_paid - term) * log1p(rate)) / expm1(
            -term * log1p(rate)
        )
        return col("valor_proposta") * when(rate > 0, F.abs(unpaid_ratio)).otherwise(
            (term - num_paid) / term
        )

    return loans.withColumn(
        "instalment_number", explode(sequence(lit(1), term))
    ).select(
        "cod_proposta",
        "instalment_number",
        col("month").alias("origin_month"),
        add_months("month", instalment.cast("int")).alias("due_month"),
        (rate * compute_balance(instalment - 1)).alias("interest"),
        (compute_balance(instalment - 1) - compute_balance(instalment)).alias(
            "principal"
        ),
        compute_balance(instalment).alias("outstanding"),
    )


def project_repayments(schedules: DataFrame) -> DataFrame:
    """Aggregate instalment count, interest, principal and outstanding balance by origination month and due month."""
    return (
        schedules.groupBy("origin_month", "due_month")
        .agg(
            count("*").alias("loan_count"),
            F.sum("interest").alias("interest_due"),
            F.sum("principal").alias("principal_due"),
            F.sum("outstanding").alias("outstanding"),
        )
        .withColumns(
            {name: times.month_label(name) for name in ("origin_month", "due_month")}
        )
    )


def credit_repayment_projection(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store each approved loan's schedule, and project interest, repayments and balances by origination month."""
    loans, rejected = split_loans(read_table(spark, data_dir, "propostas_credito"))
    change = Change(
        replace={
            SCHEDULES: build_instalment_schedules(loans),
            REJECTED_PROPOSALS: rejected,
        }
    )
    snapshot = Store(
        spark, resolve_output_folder(spark, output_dir, "repayments")
    ).commit(change)
    return project_repayments(snapshot.table(SCHEDULES))
