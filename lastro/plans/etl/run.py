"""Run the end-to-end ETL pipeline in one Spark application."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, length

from lastro.functions import money, times
from lastro.operators.summaries import labelled, union_all
from lastro.plans.etl.extract import EXTRACTED_STAGE_PATH, extract
from lastro.plans.etl.load import is_loaded, load
from lastro.plans.etl.transform import (
    TRANSFORMED_STAGE_PATH,
    build_stage_lineage,
    transform,
)
from lastro.sources.deliveries import Deliveries
from lastro.sources.tables import read_table
from lastro.storage.store import Snapshot, Store
from lastro.storage.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    deliveries: Deliveries,
    output_dir: str,
    as_of: datetime | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Run extract, transform and load, then read back the seven exports and return their control totals.

    Each stage records its lineage. An existing stage under `output_dir` is reused if it was built from the same
    files and options, so an interrupted run resumes and changed input never produces stale output.
    Without `as_of`, a resumed run keeps its original timestamp and any other run uses the current time.
    Exceptions in a stage propagate, and downstream stages do not start.
    """
    extracted, transformed = (
        Store(spark, f"{output_dir}/{stage}").current
        for stage in (EXTRACTED_STAGE_PATH, TRANSFORMED_STAGE_PATH)
    )
    # The first run computes the fingerprint while decoding the files, which avoids a separate scan.
    if extracted.version == 0 or not _is_stage_complete(
        extracted, {"files": deliveries.fingerprint()}
    ):
        extracted = extract(spark, deliveries, output_dir)
    expected_lineage = build_stage_lineage(
        extracted, as_of or times.now(), time_formats
    )
    if as_of is None and not is_loaded(transformed, output_dir):
        del expected_lineage["as_of"]
    if not _is_stage_complete(transformed, expected_lineage):
        transform(spark, output_dir, as_of, time_formats)
    return compute_control_totals(load(spark, output_dir))


def _is_stage_complete(stage: Snapshot, expected_lineage: Mapping[str, object]) -> bool:
    is_complete = all(
        stage.notes.get(key) == value for key, value in expected_lineage.items()
    )
    logger.info("%s %s", "Keeping" if is_complete else "Building", stage.root)
    return is_complete


def _control_values() -> dict[str, Column]:
    return {
        "agencias": col("volume_transacoes"),
        "clientes": col("idade"),
        "colaborador_agencia": expr(
            "int(cod_colaborador IS NOT NULL AND cod_agencia IS NOT NULL)"
        ),
        "colaboradores": length("nome_completo"),
        "contas": col("saldo_disponivel"),
        "propostas_credito": col("taxa_aprovacao_colab"),
        "transacoes": col("valor_transacao"),
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and a control total for each transformed table, for reconciliation between runs."""
    return union_all(
        labelled(
            tables[name]
            .select(value.cast("double").alias("value"))
            .agg(
                count("*").alias("row_count"),
                money.total("value").alias("control_total"),
            ),
            table_name=name,
        )
        for name, value in _control_values().items()
    )


def bank_etl_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime | None = times.AS_OF,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Process the delivered files in the `arquivos` table into the seven transformed CSV tables."""
    deliveries = Deliveries(read_table(spark, data_dir, "arquivos"))
    return run_etl(
        spark,
        deliveries,
        resolve_output_folder(spark, output_dir, "etl"),
        as_of,
        time_formats,
    )
