"""Cluster accounts into behavioural segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lastro.functions import money
from lastro.operators.learning import ScaledKMeansModel
from lastro.plans import ledger
from lastro.sources.tables import read_tables
from lastro.storage.store import Change, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

SEGMENTS = "segment_centres"
FEATURES = ("log_frequency", "log_amount", "log_balance")


def build_behaviour_features(
    accounts_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Build log-scaled features per account: transaction count, mean absolute amount and signed balance."""
    activity_df = (
        ledger.without_copies(
            transactions_df, "cod_transacao", "num_conta", "valor_transacao"
        )
        .groupBy("num_conta")
        .agg(
            count("*").alias("transactions"),
            money.mean(F.abs(money.clip("valor_transacao"))).alias("mean_size"),
        )
    )
    return (
        ledger.get_account_balances(accounts_df)
        .join(activity_df, "num_conta", "left")
        .fillna(0)
        .selectExpr(
            "num_conta",
            "log1p(transactions) AS log_frequency",
            "log1p(mean_size) AS log_amount",
            "signum(saldo_disponivel) * log1p(abs(saldo_disponivel)) AS log_balance",
        )
    )


def account_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster accounts by frequency, mean amount and balance, numbering segments from least to most active."""
    features_df = checkpoint(
        build_behaviour_features(*read_tables(spark, data_dir, "contas", "transacoes"))
    )
    model = ScaledKMeansModel.fit(features_df, FEATURES, segments)
    store = Store(spark, resolve_output_folder(spark, output_dir, "segments"))
    store.commit(Change(replace={SEGMENTS: model.to_table(spark)}))
    return features_df.withColumn("segment", model.nearest())
