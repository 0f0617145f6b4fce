"""Score how anomalous a transaction is for its account.

The score is the sum of four components, each approximately a negative log-likelihood ratio:

- amount: the log-scaled amount, compared with the account's other debits or credits;
- ratio: the amount relative to the available balance (zero if overdrawn), compared with the bank-wide distribution,
  upper tail only;
- frequency: the account's other transactions in the preceding hour, under a Poisson distribution at its usual rate;
- time: the time-of-day bucket, compared with the account's most active bucket.

Account profiles are smoothed with a bank-wide prior, so an account with little or no history is scored like the
average account. Training transactions are scored against leave-one-out profiles, since an outlier would otherwise
mask itself by shifting its own baseline. The model is unsupervised and needs no fraud labels.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    when,
    zeroifnull,
)

from lastro.functions import times
from lastro.operators.columns import with_instant
from lastro.operators.joins import lookup
from lastro.operators.timeline import with_rolling_sums
from lastro.plans import ledger
from lastro.sources.tables import read_tables
from lastro.storage.store import Change, Snapshot, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

PROFILES = "account_habits"
FALSE_ALARM_RATE = 0.001

_OUTPUT_COLUMNS = ("cod_transacao", "num_conta", "data_transacao", "valor_transacao")
_DAY_PARTS = 6
# Weight of the prior, as an equivalent number of transactions or days of account history.
_PRIOR_TRANSACTIONS = 5
_PRIOR_DAYS = 30
# Keeps deviations of up to about 10% from scoring as anomalous when an account always uses the same amount.
_MIN_VARIANCE = 0.01

# Used for both the per-account and the bank-wide profiles.
_PROFILE_AGGREGATES = (
    *(
        f"coalesce({agg_function}(size) FILTER (WHERE {condition}), 0) AS {side}_{name}"
        for side, condition in (("debit", "is_debit"), ("credit", "NOT is_debit"))
        for name, agg_function in (
            ("count", "count"),
            ("mean", "avg"),
            ("variance", "var_pop"),
        )
    ),
    f"array({', '.join(f'count_if(day_part = {bucket})' for bucket in range(_DAY_PARTS))}) AS day_parts",
    "coalesce(max(unix_seconds(data_transacao)) - min(unix_seconds(data_transacao)), 0) / 3600 AS active_hours",
    "count(data_transacao) AS dated_count",
)


def observe(transactions_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Deduplicate transactions and build the model features. Features that cannot be computed are null."""
    deduplicated_df = ledger.without_copies(
        with_instant(transactions_df, "data_transacao"), *_OUTPUT_COLUMNS
    )
    rolling_counts_df = with_rolling_sums(
        deduplicated_df,
        "num_conta",
        "data_transacao",
        "cod_transacao",
        times.MICROS_PER_HOUR,
        in_hour=lit(1),
    )
    return lookup(
        rolling_counts_df, ledger.get_account_balances(accounts_df), "num_conta"
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "valor_transacao < 0 AS is_debit",
        "log1p(abs(valor_transacao)) AS size",
        "log1p(abs(valor_transacao)) - log1p(IF(saldo_disponivel < 0, 0, saldo_disponivel)) AS strain",
        "IF(num_conta IS NULL OR data_transacao IS NULL, NULL, in_hour - 1) AS others_in_hour",
        f"int(pmod(unix_seconds(data_transacao), 86400) * {_DAY_PARTS} DIV 86400) AS day_part",
    )


def compute_alarm_threshold(false_alarm_rate: float) -> float:
    """Return the score threshold that normal transactions exceed at approximately `false_alarm_rate`.

    For normal transactions, twice the score is roughly chi-squared with four degrees of freedom, so P(score > s) is
    (1 + s) / e^s. A top-N cutoff would instead let a wave of transaction bursts displace all other anomalies.
    """
    threshold = 0.0
    for _ in range(20):
        threshold = math.log((1 + threshold) / false_alarm_rate)
    return threshold


@dataclass(frozen=True)
class AnomalyModel:
    """Anomaly detector based on per-account and bank-wide behaviour profiles."""

    profiles: DataFrame
    bank: Mapping[str, Any]

    @classmethod
    def fit(cls, features_df: DataFrame) -> AnomalyModel:
        """Fit the model on the output of `observe`."""
        profiles_df = (
            features_df.where("num_conta IS NOT NULL")
            .groupBy("num_conta")
            .agg(*map(expr, _PROFILE_AGGREGATES))
        )
        ratio_aggregates = (
            "coalesce(avg(strain), 0) AS strain_mean",
            "coalesce(var_pop(strain), 0) AS strain_variance",
        )
        return cls(
            profiles_df,
            features_df.selectExpr(*_PROFILE_AGGREGATES, *ratio_aggregates)
            .first()
            .asDict(),
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> AnomalyModel:
        """Load the model saved by `transaction_anomaly_model`."""
        return cls(snapshot.table(PROFILES), snapshot.notes["bank"])

    def score(
        self,
        features_df: DataFrame,
        false_alarm_rate: float = FALSE_ALARM_RATE,
        were_learned: bool = False,
    ) -> DataFrame:
        """Score the output of `observe`, returning the four components, their sum, `main_reason` and `is_anomaly`.

        Set `were_learned` when scoring the training data to use leave-one-out account profiles.
        """
        self_count = int(were_learned)
        components = {
            "amount": self._amount(self_count),
            "ratio": self._ratio(),
            "frequency": _frequency_score(self_count),
            "time": self._time(self_count),
        }
        score_structs = ", ".join(
            f"struct({reason}_score AS score, '{reason}' AS reason)"
            for reason in components
        )
        return (
            lookup(features_df, self.profiles, "num_conta")
            .select(
                *_OUTPUT_COLUMNS,
                *(
                    zeroifnull(value).alias(f"{reason}_score")
                    for reason, value in components.items()
                ),
            )
            .withColumn(
                "anomaly_score", sum(col(f"{reason}_score") for reason in components)
            )
            .withColumn("main_reason", expr(f"greatest({score_structs}).reason"))
            .withColumn(
                "is_anomaly",
                col("anomaly_score") > compute_alarm_threshold(false_alarm_rate),
            )
        )

    def _amount(self, self_count: int) -> Column:
        def score_side(side: str) -> Column:
            count, mean, variance = (
                zeroifnull(f"{side}_{name}") for name in ("count", "mean", "variance")
            )
            other_count = count - self_count
            deviation = col("size") - mean
            total = count * mean - self_count * col("size")
            sum_of_squares = count * (
                variance - self_count * deviation**2 / greatest(other_count, lit(1))
            )
            smoothed_mean, smoothed_variance = (
                (value + _PRIOR_TRANSACTIONS * self.bank[f"{side}_{name}"])
                / (other_count + _PRIOR_TRANSACTIONS)
                for name, value in (("mean", total), ("variance", sum_of_squares))
            )
            return _gaussian_score(col("size") - smoothed_mean, smoothed_variance)

        return when(col("is_debit"), score_side("debit")).otherwise(
            score_side("credit")
        )

    def _ratio(self) -> Column:
        excess = greatest(col("strain") - self.bank["strain_mean"], lit(0.0))
        return _gaussian_score(excess, self.bank["strain_variance"])

    def _time(self, self_count: int) -> Column:
        bank_counts = self.bank["day_parts"]
        priors = (
            _PRIOR_TRANSACTIONS * (count + 1) / (sum(bank_counts) + _DAY_PARTS)
            for count in bank_counts
        )
        other_count_sql = "zeroifnull(day_parts[{0}]) - IF(day_part = {0}, {1}, 0)"
        weights = array(
            *(
                expr(other_count_sql.format(bucket, self_count)) + prior
                for bucket, prior in enumerate(priors)
            )
        )
        return log(array_max(weights) / get(weights, "day_part"))


def _gaussian_score(deviation: Column, variance: Column | float) -> Column:
    return deviation**2 / (2 * (variance + _MIN_VARIANCE))


def _frequency_score(self_count: int) -> Column:
    observed = col("others_in_hour")
    expected = (zeroifnull("dated_count") - self_count + 1) / (
        zeroifnull("active_hours") + _PRIOR_DAYS * 24
    )
    return when(
        observed > expected, observed * log(observed / expected) - (observed - expected)
    )


def transaction_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    false_alarm_rate: float = FALSE_ALARM_RATE,
) -> DataFrame:
    """Fit and save the account behaviour profiles, then score every transaction for possible fraud or error."""
    features_df = checkpoint(
        observe(*read_tables(spark, data_dir, "transacoes", "contas"))
    )
    model = AnomalyModel.fit(features_df)
    store = Store(spark, resolve_output_folder(spark, output_dir, "anomaly-model"))
    snapshot = store.commit(Change(replace={PROFILES: model.profiles}), bank=model.bank)
    return AnomalyModel.load(snapshot).score(
        features_df, false_alarm_rate, were_learned=True
    )
