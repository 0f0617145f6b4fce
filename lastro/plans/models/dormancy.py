"""Predict which accounts will become dormant.

Dormancy labels are not yet available at the prediction cut-off. The model is therefore trained on features as of
one horizon earlier, with an account labelled dormant if it had no transactions between then and the cut-off.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr

from lastro.functions import times
from lastro.operators.learning import LogisticModel
from lastro.plans import ledger
from lastro.sources.tables import read_tables
from lastro.storage.store import Change, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

CUTOFF_DATE = datetime(2024, 7, 1)
# The number of days from July through December.
HORIZON_DAYS = 184
WEIGHTS = "dormancy_weights"

# Aggregates over `age`: days from a transaction to the cut-off, or null for transactions at or after it.
_FEATURES = {
    "log_count": "log1p(count(age))",
    "log_idle_days": "log1p(min(age))",
    "log_known_days": "log1p(max(age))",
    **{
        f"log_count_{days}d": f"log1p(count_if(age <= {days}))"
        for days in (30, 90, 180, 365)
    },
    # Expected number of transactions during the idle period, at the account's historical rate.
    "log_missed": "log1p(min(age) * count(age) / (max(age) - min(age) + 30))",
}


def build_activity_features(
    transactions_df: DataFrame,
    accounts_df: DataFrame,
    cut_offs: Sequence[datetime],
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build features and the `went_silent` label per `cut_off` for each known account with prior transactions."""
    return (
        ledger.deduplicate_transactions(transactions_df)
        .withColumn("cut_off", explode(array(*map(times.instant_literal, cut_offs))))
        .withColumn(
            "days_before",
            times.micros_between("data_transacao", "cut_off") / times.MICROS_PER_DAY,
        )
        .withColumn("age", expr("IF(days_before > 0, days_before, NULL)"))
        .groupBy("num_conta", "cut_off")
        .agg(
            count("age").alias("prior_count"),
            expr(
                f"count_if(days_before <= 0 AND days_before > -{horizon_days}) = 0 AS went_silent"
            ),
            *(expr(f"{sql} AS {name}") for name, sql in _FEATURES.items()),
        )
        .where("prior_count > 0")
        .join(accounts_df.select("num_conta"), "num_conta")
    )


def fit_dormancy(features_df: DataFrame) -> LogisticModel:
    """Fit the model on the output of `build_activity_features` for a cut-off whose horizon has elapsed."""
    return LogisticModel.fit(
        features_df.withColumn("label", col("went_silent").cast("int")),
        list(_FEATURES),
        "label",
    )


def score_dormancy(model: LogisticModel, features_df: DataFrame) -> DataFrame:
    """Return each account's probability of having no transactions within the horizon, with the observed outcome."""
    return features_df.select(
        "num_conta",
        "prior_count",
        "went_silent",
        model.probability().alias("silence_probability"),
    )


def account_dormancy_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cut_off: datetime = CUTOFF_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict which accounts will become dormant after the cut-off, and save the model for later cut-offs."""
    cut_offs = (cut_off - timedelta(days=horizon_days), cut_off)
    transactions_df, accounts_df = read_tables(spark, data_dir, "transacoes", "contas")
    features_df = checkpoint(
        build_activity_features(transactions_df, accounts_df, cut_offs, horizon_days)
    )
    train_df, scoring_df = (
        features_df.where(col("cut_off") == times.instant_literal(timestamp))
        for timestamp in cut_offs
    )

    model = fit_dormancy(train_df)
    store = Store(spark, resolve_output_folder(spark, output_dir, "dormancy-model"))
    store.commit(
        Change(replace={WEIGHTS: model.to_table(spark)}), horizon_days=horizon_days
    )
    return score_dormancy(model, scoring_df)
