"""Customer reports covering accounts, transactions and credit. Duplicate rows are counted once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    median,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from lastro.codes import NO_VALUE
from lastro.functions import money, text, times
from lastro.operators.columns import evaluate_once, with_instant
from lastro.operators.joins import lookup
from lastro.operators.ranking import with_quantile_bands
from lastro.plans import ledger
from lastro.plans.reports.credit import aggregate_credit_by_customer
from lastro.plans.treated.customers import treat_customers
from lastro.sources.tables import read_tables
from lastro.storage.workspace import checkpoint

# Age band labels keyed by minimum age, in descending order.
AGE_BANDS = {60: "60+", 40: "40-59", 25: "25-39", 0: "0-24"}


def build_customer_overview(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    proposals: DataFrame,
) -> DataFrame:
    """Build one summary row per customer. Inputs are pre-aggregated by customer before the final joins."""
    account_activity = (
        with_instant(transactions.where("num_conta IS NOT NULL"), "data_transacao")
        .transform(
            ledger.without_copies,
            "cod_transacao",
            "num_conta",
            "data_transacao",
            "valor_transacao",
        )
        .groupBy("num_conta")
        .agg(
            count("*").alias("transactions"),
            F.sum(money.to_cents("valor_transacao")).alias("cents"),
            F.max("data_transacao").alias("latest"),
        )
    )
    customer_totals = (
        ledger.get_account_balances(accounts, "cod_cliente")
        .join(account_activity, "num_conta", "left")
        .groupBy("cod_cliente")
        .agg(
            count("*").alias("account_count"),
            money.total("saldo_disponivel").alias("total_balance"),
            F.sum("transactions").alias("transaction_count"),
            money.cents_to_reais(F.sum("cents")).alias("net_amount"),
            F.max("latest").alias("last_transaction_at"),
        )
    )
    return (
        customers.select("cod_cliente", text.full_name().alias("nome_completo"))
        .join(customer_totals, "cod_cliente", "left")
        .join(aggregate_credit_by_customer(proposals), "cod_cliente", "left")
        .fillna(0)
        .withColumn(
            "credit_to_balance",
            expr("IF(total_balance > 0, approved_amount / total_balance, NULL)"),
        )
    )


def aggregate_demographics(
    customers: DataFrame, accounts: DataFrame, as_of: datetime = times.AS_OF
) -> DataFrame:
    """Aggregate customer count, median tenure, account count and balance by state, customer type and age band."""
    age_band = coalesce(
        *(when(col("idade") >= min_age, label) for min_age, label in AGE_BANDS.items())
    )
    demographics = treat_customers(customers, as_of).select(
        "cod_cliente",
        "uf",
        "tipo_cliente",
        age_band.alias("age_band"),
        "tempo_como_cliente_meses",
    )
    customer_totals = accounts.groupBy("cod_cliente").agg(
        count("*").alias("accounts"),
        F.sum(money.to_cents("saldo_disponivel")).alias("cents"),
    )
    return (
        demographics.fillna(NO_VALUE)
        .join(customer_totals, "cod_cliente", "left")
        .groupBy("uf", "tipo_cliente", "age_band")
        .agg(
            count("*").alias("customer_count"),
            # The exact median stores one counter per distinct value, and tenure in months has low cardinality.
            median("tempo_como_cliente_meses").alias("median_tenure_months"),
            zeroifnull(F.sum("accounts")).alias("account_count"),
            money.cents_to_reais(F.sum("cents")).alias("total_balance"),
        )
    )


def compute_cohort_retention(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the count and share of transacting customers by signup month and months since signup."""
    customer_cohorts = (
        evaluate_once(
            customers, "cohort", trunc(times.wall_clock("data_inclusao"), "month")
        )
        .where("cohort IS NOT NULL")
        .select("cod_cliente", "cohort")
    )
    account_months = ledger.filter_valid_transactions(transactions).select(
        "num_conta", times.utc_month("data_transacao").alias("month")
    )
    customer_months = (
        lookup(
            account_months.distinct(),
            ledger.get_account_owners(accounts),
            "num_conta",
            how="inner",
        )
        .select("cod_cliente", "month")
        .distinct()
    )
    active_counts = (
        lookup(customer_months, customer_cohorts, "cod_cliente", how="inner")
        .where("month >= cohort")
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    return lookup(active_counts, cohort_sizes, "cohort").select(
        times.month_label("cohort").alias("cohort_month"),
        (times.month_index("month") - times.month_index("cohort")).alias(
            "months_since"
        ),
        "cohort_size",
        "active_customers",
        expr("active_customers / cohort_size AS retention"),
    )


def compute_rfm_scores(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: datetime = times.AS_OF,
) -> DataFrame:
    """Score each transacting customer from 1 to 5 on recency, frequency and monetary value using exact quintiles."""
    abs_cents = money.to_cents(F.abs(money.clip("valor_transacao"))).alias("cents")
    account_activity = (
        ledger.deduplicate_transactions(transactions, abs_cents)
        .where(col("data_transacao") <= times.instant_literal(as_of))
        .groupBy("num_conta")
        .agg(
            F.max("data_transacao").alias("latest"),
            count("*").alias("transactions"),
            F.sum("cents").alias("cents"),
        )
    )
    customer_metrics = checkpoint(
        account_activity.join(ledger.get_account_owners(accounts), "num_conta")
        .groupBy("cod_cliente")
        .agg(
            F.max("latest").alias("last_transaction_at"),
            F.sum("transactions").alias("transaction_count"),
            money.cents_to_reais(F.sum("cents")).alias("moved_amount"),
        )
        .join(customers, "cod_cliente", "left_semi")
    )
    score_inputs = {
        "recency_score": unix_micros("last_transaction_at"),
        "frequency_score": col("transaction_count"),
        "amount_score": money.to_cents("moved_amount"),
    }
    return with_quantile_bands(customer_metrics, score_inputs, bands=5)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account, transaction and credit metrics with one row per customer."""
    return build_customer_overview(
        *read_tables(
            spark, data_dir, "clientes", "contas", "transacoes", "propostas_credito"
        )
    )


def customer_demographics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = times.AS_OF
) -> DataFrame:
    """Report customer counts, tenure and balances by state, customer type and age band."""
    return aggregate_demographics(
        *read_tables(spark, data_dir, "clientes", "contas"), as_of
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each signup cohort, based on transaction activity."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "clientes", "contas", "transacoes")
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = times.AS_OF
) -> DataFrame:
    """Report bank-wide recency, frequency and monetary value (RFM) scores for each transacting customer."""
    return compute_rfm_scores(
        *read_tables(spark, data_dir, "clientes", "contas", "transacoes"), as_of
    )
