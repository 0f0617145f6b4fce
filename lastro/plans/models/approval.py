"""Predict the probability that a credit proposal is approved."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, unix_date, when, zeroifnull

from lastro.codes import APPROVED, PLACEHOLDER_BIRTH_DATE, PARTY_TYPES, REFUSED
from lastro.functions import times
from lastro.operators.columns import with_day, with_instant, with_wall_clock
from lastro.operators.joins import lookup
from lastro.operators.learning import LogisticModel, evaluate_classifier
from lastro.plans import ledger
from lastro.schemas import COLUMN_TYPES
from lastro.session import create_small_dataframe
from lastro.sources.tables import read_tables
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

TRAINING_END = datetime(2024, 1, 1)
WEIGHTS = "approval_weights"
EMPLOYEE_STATS = "approval_employee_records"
METRICS = "approval_quality"

_PROPOSAL_FEATURES = {
    "log_amount": "log1p(valor_proposta)",
    "down_payment_share": "IF(valor_entrada > valor_proposta, 1, try_divide(valor_entrada, valor_proposta))",
    "log_instalments": "ln(quantidade_parcelas)",
    "interest_rate": "taxa_juros_mensal",
    "is_company": f"int(tipo_cliente IN ('PJ', '{PARTY_TYPES['PJ']}'))",
    "years_as_customer": "(proposal_day - unix_date(date(data_inclusao))) / 365",
    "age": f"(proposal_day - unix_date(nullif(data_nascimento, DATE '{PLACEHOLDER_BIRTH_DATE}'))) / 365",
}
# Smoothing weight: an employee's approval rate outweighs the bank-wide prior after this many decisions.
_EMPLOYEE_PRIOR = 20

logger = logging.getLogger(__name__)


def build_proposal_features(
    proposals_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return deduplicated proposals with timestamp, employee, features and `label` (1 approved, 0 refused, else null)."""
    deduplicated_df = ledger.without_copies(
        with_instant(proposals_df, "data_proposta"), *COLUMN_TYPES["propostas_credito"]
    )
    applicants_df = customers_df.select(
        "cod_cliente", "tipo_cliente", "data_inclusao", "data_nascimento"
    )
    applicants_df = with_day(
        with_wall_clock(applicants_df, "data_inclusao"), "data_nascimento"
    )
    return (
        lookup(deduplicated_df, applicants_df, "cod_cliente")
        .withColumn("proposal_day", unix_date(times.utc_date("data_proposta")))
        .selectExpr(
            "cod_proposta",
            "cod_colaborador",
            "data_proposta",
            f"CASE status_proposta WHEN '{APPROVED}' THEN 1L WHEN '{REFUSED}' THEN 0L END AS label",
            *(f"{sql} AS {name}" for name, sql in _PROPOSAL_FEATURES.items()),
        )
    )


@dataclass(frozen=True)
class ApprovalModel:
    """Logistic regression on loan terms, applicant attributes and the handling employee's historical approval rate."""

    regression: LogisticModel
    employee_records: DataFrame
    bank_rate: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> ApprovalModel:
        """Fit the model on labelled rows from `build_proposal_features`."""
        bank_rate = train_df.agg(avg("label")).first()[0] or 0.0
        employee_stats_df = train_df.groupBy("cod_colaborador").agg(
            count("*").alias("decided"), F.sum("label").alias("approved")
        )
        # Leave-one-out encoding: exclude each proposal's own label from the employee rate to avoid target leakage.
        employee_rate = _smoothed_rate(
            col("approved") - col("label"), col("decided") - 1, bank_rate
        )
        encoded_df = checkpoint(
            lookup(train_df, employee_stats_df, "cod_colaborador").withColumn(
                "employee_rate", employee_rate
            )
        )
        return cls(
            LogisticModel.fit(
                encoded_df, [*_PROPOSAL_FEATURES, "employee_rate"], "label"
            ),
            employee_stats_df,
            bank_rate,
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> ApprovalModel:
        """Load the model saved by `proposal_approval_model`."""
        regression = LogisticModel.from_table(snapshot.table(WEIGHTS))
        return cls(
            regression, snapshot.table(EMPLOYEE_STATS), snapshot.notes["bank_rate"]
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `approval_probability` to the output of `build_proposal_features`."""
        return (
            lookup(features_df, self.employee_records, "cod_colaborador")
            .withColumn(
                "employee_rate",
                _smoothed_rate(col("approved"), col("decided"), self.bank_rate),
            )
            .select(
                *features_df.columns,
                self.regression.probability().alias("approval_probability"),
            )
        )


def _smoothed_rate(
    approved_count: Column, decided_count: Column, bank_rate: float
) -> Column:
    return (zeroifnull(approved_count) + bank_rate * _EMPLOYEE_PRIOR) / (
        zeroifnull(decided_count) + _EMPLOYEE_PRIOR
    )


def proposal_approval_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on decided proposals dated before `training_end` and score all proposals, including open ones.

    The remaining decided proposals form a held-out test set, whose evaluation metrics are saved with the model.
    """
    data_split = (
        when(isnull("label"), "open")
        .when(col("data_proposta") < times.instant_literal(training_end), "train")
        .otherwise("test")
    )
    features_df = build_proposal_features(
        *read_tables(spark, data_dir, "propostas_credito", "clientes")
    )
    features_df = checkpoint(features_df.withColumn("data_split", data_split))
    model = ApprovalModel.fit(features_df.where("data_split = 'train'"))
    scored_df = model.score(features_df)

    metrics = evaluate_classifier(
        scored_df.where("data_split = 'test'"), "approval_probability", "label"
    )
    logger.info("Approval model on held-out decisions: %s", metrics)
    tables = {
        WEIGHTS: model.regression.to_table(spark),
        EMPLOYEE_STATS: model.employee_records,
        METRICS: create_small_dataframe(spark, [metrics]),
    }
    store = Store(spark, resolve_output_folder(spark, output_dir, "approval-model"))
    store.commit(
        Change(replace=tables),
        bank_rate=model.bank_rate,
        training_end=training_end.isoformat(),
    )
    return scored_df.select(
        "cod_proposta", "data_split", "label", "approval_probability"
    )
