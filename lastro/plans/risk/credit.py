"""Point-in-time applicant features for credit proposals. No data from after a proposal is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from lastro.functions import money, times
from lastro.operators.joins import lookup
from lastro.operators.timeline import Timeline, sum_aggregate
from lastro.plans import ledger
from lastro.sources.tables import read_table, read_tables


def compute_prior_cash_flow(
    proposals: DataFrame, accounts: DataFrame, transactions: DataFrame, days: int = 90
) -> DataFrame:
    """Compute cash flow across the customer's accounts in the `days` before each dated proposal.

    Window totals are the difference between the customer's running totals at the two window boundaries. A range
    join would instead pair every proposal of a high-volume customer with all their transactions. Totals use exact
    decimals (`money.to_decimal`), so even very large amounts outside the window cannot affect the result.
    """
    unique_transactions = ledger.deduplicate_transactions(
        transactions, "valor_transacao"
    )
    cash_flows = lookup(
        unique_transactions,
        ledger.get_account_owners(accounts),
        "num_conta",
        how="inner",
    ).selectExpr(
        "cod_transacao AS id",
        "cod_cliente",
        "unix_micros(data_transacao) AS micros",
        "valor_transacao",
    )
    window_boundaries = (
        ledger.deduplicate_dated_proposals(
            proposals.where("cod_cliente IS NOT NULL"), "cod_cliente", "valor_proposta"
        )
        .selectExpr(
            "*",
            f"stack(2, 1, 0L, -1, {days * times.MICROS_PER_DAY}L) AS (sign, lead_time)",
        )
        .selectExpr(
            "cod_proposta AS id",
            "cod_cliente",
            "unix_micros(data_proposta) - lead_time AS micros",
            "valor_proposta",
            "sign",
        )
    )
    events = cash_flows.unionByName(window_boundaries, allowMissingColumns=True)
    running_totals = Timeline.of(
        events, ["cod_cliente"], ["micros"], "id", joined_keys=True
    ).earlier(
        entries=sum_aggregate(isnull("sign").cast("int")),
        credits=sum_aggregate(money.to_decimal(money.inflow("valor_transacao"))),
        debits=sum_aggregate(money.to_decimal(money.outflow("valor_transacao"))),
    )
    return (
        running_totals.frame()
        .where("sign IS NOT NULL")
        .groupBy(col("id").alias("cod_proposta"), "cod_cliente")
        .agg(
            timestamp_micros(F.max("micros")).alias("data_proposta"),
            F.max("valor_proposta").alias("valor_proposta"),
            expr("coalesce(sum(sign * entries), 0) AS transaction_count"),
            money.decimal_to_double(expr("sum(sign * credits)")).alias("inflow"),
            money.decimal_to_double(expr("sum(sign * debits)")).alias("outflow"),
        )
        .withColumn("amount_to_inflow", try_divide("valor_proposta", "inflow"))
    )


def compute_prior_proposal_stats(proposals: DataFrame) -> DataFrame:
    """Compute the count, approval rate and mean amount of strictly earlier proposals for each dated proposal.

    Each proposal is unpivoted into a customer row and an employee row, so both histories are computed in one pass.
    """
    dated_proposals = ledger.deduplicate_dated_proposals(
        proposals,
        "cod_cliente",
        "cod_colaborador",
        ledger.is_approved().cast("int").alias("is_approved"),
        money.to_cents("valor_proposta").alias("cents"),
    )
    proposals_by_role = dated_proposals.selectExpr(
        "cod_proposta",
        "unix_micros(data_proposta) AS micros",
        "is_approved",
        "stack(2, true, cod_cliente, cents, false, cod_colaborador, NULL) AS (is_customer, party, cents)",
    )
    history = Timeline.of(
        proposals_by_role, ["is_customer", "party"], ["micros"], "cod_proposta"
    ).earlier(
        proposals=sum_aggregate(lit(1)),
        approvals=sum_aggregate("is_approved"),
        amounts=sum_aggregate(isnotnull("cents").cast("int")),
        asked_cents=sum_aggregate("cents"),
    )
    prior_count = zeroifnull("proposals")
    approval_rate = ledger.percentage("approvals", "proposals")

    def get_role_metric(is_customer: bool, metric: Column) -> Column:
        return F.max(
            when((col("is_customer") == is_customer) & isnotnull("party"), metric)
        )

    return (
        history.frame()
        .groupBy("cod_proposta", timestamp_micros("micros").alias("data_proposta"))
        .agg(
            get_role_metric(True, prior_count).alias("customer_prior_count"),
            get_role_metric(True, approval_rate).alias("customer_prior_rate"),
            get_role_metric(True, try_divide("asked_cents", "amounts") / 100).alias(
                "customer_prior_mean"
            ),
            get_role_metric(False, prior_count).alias("employee_prior_count"),
            get_role_metric(False, approval_rate).alias("employee_prior_rate"),
        )
    )


def proposal_prior_activity(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Compare each credit proposal with the applicant's cash flow over the preceding `days`."""
    return compute_prior_cash_flow(
        *read_tables(spark, data_dir, "propostas_credito", "contas", "transacoes"), days
    )


def proposal_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rates and mean amount from earlier proposals only."""
    return compute_prior_proposal_stats(
        read_table(spark, data_dir, "propostas_credito")
    )
