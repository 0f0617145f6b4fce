"""Streaming ingestion of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.operators.columns import with_instant
from lastro.schemas import DELIVERED_FILES, get_delivered_columns
from lastro.sources.deliveries import Deliveries
from lastro.sources.grids import SKIPPED_FILES, get_skipped_files, parse_records
from lastro.storage.store import Change, Snapshot
from lastro.storage.workspace import resolve_output_folder
from lastro.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
)

PROPOSALS = "propostas_credito"


def _append_proposals(files: DataFrame, _: Snapshot) -> Change:
    grids = Deliveries(files).grids([PROPOSALS])
    records = parse_records(
        grids, get_delivered_columns(PROPOSALS), ["cod_arquivo", "recebido_em"]
    )
    return Change(
        append={
            PROPOSALS: with_instant(records, "data_proposta"),
            SKIPPED_FILES: get_skipped_files(grids),
        }
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each new credit proposal file into a typed table exactly once, and record unreadable files."""
    files = read_table_stream(spark, data_dir, "arquivos", files_per_batch)
    proposal_files = files.where(files["nome_arquivo"] == DELIVERED_FILES[PROPOSALS])
    return run_available_now(
        proposal_files,
        resolve_output_folder(spark, output_dir, "file-ingest"),
        _append_proposals,
    ).table(PROPOSALS)
