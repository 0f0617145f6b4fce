"""Credit proposal reports by branch, employee and month. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from lastro.codes import OPEN_STATUSES, REFUSED
from lastro.functions import money, text, times
from lastro.operators.joins import lookup
from lastro.operators.timeline import Timeline, sum_aggregate
from lastro.plans import ledger
from lastro.plans.quality.customers import resolve_identities
from lastro.sources.tables import read_table, read_tables
from lastro.storage.workspace import checkpoint


def _get_branch_assignments(
    employee_branches: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return distinct (branch, employee) pairs, excluding null keys and unknown branches."""
    pairs = employee_branches.select("cod_agencia", "cod_colaborador").dropna()
    return lookup(pairs, branches, "cod_agencia", how="left_semi").distinct()


def aggregate_credit_by_branch(
    branches: DataFrame, employee_branches: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Aggregate headcount and proposals by branch. Employees assigned to several branches count in full for each."""
    assignments = _get_branch_assignments(employee_branches, branches)
    unique_proposals = ledger.without_copies(
        proposals,
        "cod_proposta",
        "cod_colaborador",
        "cod_cliente",
        ledger.is_approved().alias("is_approved"),
        ledger.approved_amount().alias("amount"),
    )
    branch_credit = (
        lookup(unique_proposals, assignments, "cod_colaborador", how="inner")
        .groupBy("cod_agencia")
        .agg(
            count("*").alias("proposal_count"),
            count_distinct("cod_cliente").alias("customer_count"),
            count_if("is_approved").alias("approved_count"),
            money.total("amount").alias("approved_amount"),
        )
    )
    return (
        branches.select("cod_agencia")
        .join(
            assignments.groupBy("cod_agencia").agg(count("*").alias("employee_count")),
            "cod_agencia",
            "left",
        )
        .join(branch_credit, "cod_agencia", "left")
        .fillna(0)
        .withColumn(
            "approval_rate", ledger.percentage("approved_count", "proposal_count")
        )
    )


def rank_employees(
    branches: DataFrame,
    employee_branches: DataFrame,
    employees: DataFrame,
    proposals: DataFrame,
) -> DataFrame:
    """Rank employees within each branch by approved amount and compute their share of the branch total."""
    approved_totals = (
        proposals.where(ledger.is_approved())
        .transform(
            ledger.without_copies, "cod_proposta", "cod_colaborador", "valor_proposta"
        )
        .groupBy("cod_colaborador")
        .agg(F.sum(money.to_cents("valor_proposta")).alias("cents"))
    )
    employee_totals = (
        employees.select("cod_colaborador", text.full_name().alias("nome_completo"))
        .join(approved_totals, "cod_colaborador", "left")
        .fillna(0, ["cents"])
    )
    staff = checkpoint(
        lookup(
            _get_branch_assignments(employee_branches, branches),
            employee_totals,
            "cod_colaborador",
            how="inner",
        )
    )
    branch_totals = staff.groupBy("cod_agencia").agg(
        count("*").alias("headcount"), F.sum("cents").alias("branch_cents")
    )
    running_counts = Timeline.of(
        staff, ["cod_agencia"], ["cents"], "cod_colaborador"
    ).running(not_ahead=sum_aggregate(lit(1)))
    return lookup(running_counts.frame(), branch_totals, "cod_agencia").selectExpr(
        "cod_agencia",
        "cod_colaborador",
        "nome_completo",
        "cents / 100 AS approved_amount",
        "headcount - not_ahead + 1 AS branch_rank",
        "try_divide(cents, branch_cents) AS branch_share",
    )


def aggregate_status_by_month(proposals: DataFrame) -> DataFrame:
    """Compute status counts, approval rate, approved amount and its amount-weighted interest rate per UTC month."""
    status = col("status_proposta")
    amount = col("valor_proposta")
    rate = col("taxa_juros_mensal")
    weight = when(ledger.is_approved() & rate.isNotNull() & (amount > 0), amount)
    return (
        ledger.with_month(proposals, "data_proposta")
        .transform(ledger.without_copies, "cod_proposta", "month", status, amount, rate)
        .groupBy("month")
        .agg(
            count("*").alias("proposal_count"),
            count_if(ledger.is_approved()).alias("approved_count"),
            count_if(status == REFUSED).alias("refused_count"),
            count_if(status.isin(*OPEN_STATUSES)).alias("open_count"),
            money.total(ledger.approved_amount()).alias("approved_amount"),
            (F.sum(rate * weight) / F.sum(weight)).alias("weighted_interest"),
        )
        .select(
            times.month_label("month").alias("mes_ano"),
            "proposal_count",
            "approved_count",
            "refused_count",
            "open_count",
            expr(
                "proposal_count - approved_count - refused_count - open_count AS other_count"
            ),
            ledger.percentage("approved_count", "proposal_count").alias(
                "approval_rate"
            ),
            "approved_amount",
            "weighted_interest",
        )
    )


def aggregate_credit_by_customer(proposals: DataFrame) -> DataFrame:
    """Compute proposal count, approved count and approved amount per customer ID."""
    return (
        ledger.without_copies(
            proposals,
            "cod_proposta",
            "cod_cliente",
            "status_proposta",
            "valor_proposta",
        )
        .groupBy("cod_cliente")
        .agg(
            count("*").alias("proposal_count"),
            count_if(ledger.is_approved()).alias("approved_count"),
            money.total(ledger.approved_amount()).alias("approved_amount"),
        )
    )


def aggregate_credit_by_identity(
    customers: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Return group size, applicant ID count and combined credit metrics for each identity group with proposals."""
    return (
        resolve_identities(customers)
        .join(aggregate_credit_by_customer(proposals), "cod_cliente")
        .groupBy("group_id", "group_size")
        .agg(
            count("*").alias("applying_codes"),
            F.sum("proposal_count").alias("proposal_count"),
            F.sum("approved_count").alias("approved_count"),
            ledger.percentage(F.sum("approved_count"), F.sum("proposal_count")).alias(
                "approval_rate"
            ),
            money.total("approved_amount").alias("approved_amount"),
            F.max("approved_amount").alias("largest_code_amount"),
        )
    )


def branch_credit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, proposal count, approval rate and approved amount for each branch."""
    return aggregate_credit_by_branch(
        *read_tables(
            spark, data_dir, "agencias", "colaborador_agencia", "propostas_credito"
        )
    )


def employee_ranking_in_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each branch's employees by approved credit amount; ties share a rank."""
    table_names = (
        "agencias",
        "colaborador_agencia",
        "colaboradores",
        "propostas_credito",
    )
    return rank_employees(*read_tables(spark, data_dir, *table_names))


def proposal_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly proposal counts by status, with approval rate, approved amount and weighted interest rate."""
    return aggregate_status_by_month(read_table(spark, data_dir, "propostas_credito"))


def identity_group_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval rate and approved amount across customer IDs that resolve to the same identity."""
    return aggregate_credit_by_identity(
        *read_tables(spark, data_dir, "clientes", "propostas_credito")
    )
