"""Streaming results must match the batch SQL when files arrive incrementally, out of order and across restarts."""

import random
import shutil
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from lastro.jobs import JOBS
from lastro.schemas import MissingInputError
from lastro.sources.grids import SKIPPED_FILES
from lastro.statements import build_statement
from lastro.storage.files import Folder
from lastro.storage.store import Change, Snapshot, Store
from lastro.streaming.alerts import ALERTS, stream_liquidity_alerts
from lastro.streaming.bursts import stream_account_bursts
from lastro.streaming.files import stream_file_ingest
from lastro.streaming.runner import PARTITION_DAYS
from lastro.streaming.totals import (
    QUARANTINE,
    stream_branch_volume,
    stream_monthly_totals,
)
from tests.files import make_file_rows, parse_csv, make_typed_rows
from tests.odd_bank import make_edge_case_bank
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    assert_rows_equal_unordered,
    read_rows,
    rows_of,
    run_sql,
    utc_datetime,
    write_tables,
)

STREAMED_TABLES = {
    "stream_monthly_totals": "transacoes",
    "stream_branch_volume": "transacoes",
    "stream_liquidity_alerts": "transacoes",
    "stream_account_bursts": "transacoes",
    "stream_approval_windows": "propostas_credito",
}


def write_stream_files(data_dir, table, *files):
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    for rows in files:
        pq.write_table(
            make_arrow_table(table, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    bank = make_edge_case_bank()
    table = STREAMED_TABLES[name]
    data_dir = tmp_path / "in"
    write_tables(data_dir, contas=bank["contas"], agencias=bank["agencias"])
    original_publish = Folder.publish_text

    def run_job():
        return JOBS[name](
            spark, data_dir, output_dir=tmp_path / "out", files_per_batch=1
        )

    def fail_before_commit(*_):
        raise InterruptedError("stopped")

    def fail_after_commit(*args):
        original_publish(*args)
        raise InterruptedError("stopped")

    write_stream_files(data_dir, table, bank[table][0::3])
    run_job()
    write_stream_files(data_dir, table, bank[table][1::3], bank[table][2::3])
    for failing_publish in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(Folder, "publish_text", failing_publish)
            run_job()

    assert_tables_equal(
        run_job(),
        run_sql(write_tables(tmp_path / "whole", **bank), build_statement(name)),
    )
    assert Store(spark, tmp_path / "out").current.version == 3


def test_late_rows_create_extend_and_merge_bursts(spark, tmp_path):
    """Files cover consecutive time ranges, so each micro-batch sees only part of the stored state."""
    rng = random.Random(7)
    files = [[], [], [], [], []]
    for account in range(40):
        start = event_time = datetime(2024, 3, 1, tzinfo=timezone.utc)
        while (hours := (event_time - start) / timedelta(hours=1)) < 9:
            row = dict(
                cod_transacao=rng.getrandbits(60),
                num_conta=account,
                data_transacao=str(event_time),
                data_registro=event_time,
            )
            is_late = 4 < hours < 4.3
            files[3 if is_late else int(hours // 3)].append(
                dict(row, valor_transacao=rng.choice([-0.1, 5.0, None]))
            )
            event_time += timedelta(seconds=rng.choice([0, 599, 600, 600, 600, 601]))
    files[2] += files[1][-1:]

    for rows in (files[0], files[2], files[1], files[4], files[3]):
        write_stream_files(tmp_path / "in", "transacoes", rows)
        bursts = stream_account_bursts(
            spark, tmp_path / "in", output_dir=tmp_path / "out"
        )

    full_data_dir = write_tables(
        tmp_path / "whole", transacoes=sum(files, []), propostas_credito=[], clientes=[]
    )
    assert_tables_equal(
        bursts, run_sql(full_data_dir, build_statement("stream_account_bursts"))
    )


def test_each_row_is_counted_or_quarantined_with_reason(spark, tmp_path):
    registered_at = datetime(2024, 1, 4, tzinfo=timezone.utc)
    cases = [
        (1, "2024-01-01"),
        (1, "2023-12-31 23:59:59.999999"),
        (1, ""),
        (2, "2024-01-02"),
        (None, "2024-01-02"),
    ]
    transactions = [
        dict(
            cod_transacao=transaction_id,
            num_conta=account,
            data_transacao=raw_date,
            data_registro=registered_at,
        )
        for transaction_id, (account, raw_date) in enumerate(cases)
    ]
    accounts = [{"num_conta": 1, "cod_agencia": 1}, {"num_conta": 2, "cod_agencia": 9}]
    write_tables(
        tmp_path,
        transacoes=transactions,
        contas=accounts,
        agencias=[{"cod_agencia": 1}],
    )

    daily_volume = stream_branch_volume(spark, tmp_path, output_dir=tmp_path / "out")
    assert rows_of(daily_volume) == [(1, datetime(2024, 1, 1).date(), 1, 0.0)]
    quarantined = (
        Store(spark, tmp_path / "out")
        .current.table(QUARANTINE)
        .select("cod_transacao", "reason")
    )
    assert rows_of(quarantined) == [
        (1, "late"),
        (2, "undated"),
        (3, "unrouted"),
        (4, "unrouted"),
    ]


def test_ingest_loads_files_once_and_records_unreadable_files(spark, tmp_path):
    # These files are synthetic; the second is deliberately truncated.
    contents = [
        b"data_proposta,cod_proposta\n2024-01-31 23:00:00-03:00,1\nx,1\n",
        b'a\n"',
        b"cod_proposta\n3",
    ]
    files = make_file_rows(
        *({"propostas_credito.csv": content} for content in contents),
        {"contas.csv": b"a\n1"},
    )
    for new_files in (files[:2], files[2:], []):
        write_stream_files(tmp_path / "in", "arquivos", new_files)
        loaded = stream_file_ingest(spark, tmp_path / "in", output_dir=tmp_path / "out")

    expected = [(1, 1, None), (1, 1, datetime(2024, 2, 1, 2)), (3, 3, None)]
    assert (
        rows_of(loaded.select("cod_arquivo", "cod_proposta", "data_proposta"))
        == expected
    )
    assert rows_of(
        Store(spark, tmp_path / "out")
        .current.table(SKIPPED_FILES)
        .select("cod_arquivo")
    ) == [(2,)]


def test_sample_proposal_files(spark, sample_dir):
    expected = [
        (
            file["cod_arquivo"],
            *(value for name, value in row.items() if name != "data_proposta"),
        )
        for file in read_rows(sample_dir, "arquivos")
        if file["nome_arquivo"] == "propostas_credito.csv"
        and (parsed := parse_csv(file["conteudo"]))
        for row in make_typed_rows("propostas_credito", *parsed[1:])
    ]
    assert_rows_equal_unordered(
        stream_file_ingest(spark, sample_dir).drop("recebido_em", "data_proposta"),
        expected,
    )


def test_stream_resumes_after_output_compaction(spark, tmp_path):
    write_tables(tmp_path, contas=[{"num_conta": 1, "saldo_disponivel": 1.0}])
    first, second, third = (
        [{"cod_transacao": transaction_id, "num_conta": 1, "valor_transacao": 5.0}]
        for transaction_id in (1, 2, 3)
    )
    write_stream_files(tmp_path, "transacoes", first, second)
    stream_liquidity_alerts(
        spark, tmp_path, output_dir=tmp_path / "out", files_per_batch=1
    )

    store = Store(spark, tmp_path / "out")
    compacted = store.commit(
        Change(replace={ALERTS: store.current.table(ALERTS)}), **store.current.notes
    )
    assert len(compacted.folders[ALERTS]) == 1

    write_stream_files(tmp_path, "transacoes", first + third)
    alerts = stream_liquidity_alerts(spark, tmp_path, output_dir=tmp_path / "out")
    assert rows_of(alerts.select("cod_transacao")) == [(1,), (2,), (3,)]


def build_debits(timestamps):
    base_row = {"num_conta": 1, "valor_transacao": -5.0}
    return [
        dict(
            base_row,
            cod_transacao=int(ts.timestamp()),
            data_transacao=str(ts),
            data_registro=ts,
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize("job", [stream_liquidity_alerts, stream_account_bursts])
def test_batch_with_late_duplicate_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, job
):
    def build_burst(index):
        return build_debits(
            utc_datetime(2020, 1, 20) + timedelta(days=64 * index, minutes=step)
            for step in range(5)
        )

    write_tables(tmp_path, contas=[{"num_conta": 1, "saldo_disponivel": 1.0}])
    write_stream_files(tmp_path, "transacoes", *map(build_burst, range(6)))
    initial_count = job(
        spark, tmp_path, output_dir=tmp_path / "out", files_per_batch=1
    ).count()

    scanned_folders = set()
    original_read = Snapshot.read_folders

    def spy_read_folders(snapshot, folders, schema):
        scanned_folders.update(folders if snapshot.version == 6 else ())
        return original_read(snapshot, folders, schema)

    monkeypatch.setattr(Snapshot, "read_folders", spy_read_folders)
    write_stream_files(tmp_path, "transacoes", build_burst(0)[:1] + build_burst(6))
    assert (
        job(spark, tmp_path, output_dir=tmp_path / "out").count()
        == initial_count * 7 / 6
    )
    oldest_partition = (
        datetime(2020, 1, 20) - datetime(1970, 1, 1)
    ).days // PARTITION_DAYS
    assert scanned_folders and all(
        folder.endswith(str(oldest_partition)) for folder in scanned_folders
    )


def test_burst_spanning_multiple_partitions_is_extended(spark, tmp_path):
    rows = build_debits(
        utc_datetime(2024, 1, 1) + timedelta(minutes=10 * step)
        for step in range(15_000)
    )
    write_stream_files(tmp_path, "transacoes", rows[:-1], rows[-2:])
    bursts = stream_account_bursts(
        spark, tmp_path, output_dir=tmp_path / "out", files_per_batch=1
    )
    assert rows_of(bursts.select("started_at", "transaction_count")) == [
        (datetime(2024, 1, 1), 15_000)
    ]


@pytest.mark.parametrize("lost", ["_stream", "_commits"])
def test_mismatched_tables_and_checkpoint_are_rejected(spark, tmp_path, lost):
    write_stream_files(tmp_path, "transacoes", [{"valor_transacao": 1.0}])
    stream_monthly_totals(spark, tmp_path, output_dir=tmp_path / "out")
    shutil.copytree(
        tmp_path / "out", tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    write_stream_files(tmp_path, "transacoes", [{"valor_transacao": 2.0}])
    with pytest.raises(RuntimeError, match="do not belong together"):
        stream_monthly_totals(spark, tmp_path, output_dir=tmp_path / "restored")


def test_stream_can_start_with_empty_source_folder(spark, tmp_path):
    with pytest.raises(MissingInputError, match="transacoes"):
        stream_monthly_totals(spark, tmp_path)
    write_stream_files(tmp_path, "transacoes")
    assert stream_monthly_totals(spark, tmp_path, output_dir=tmp_path / "out").isEmpty()
    write_stream_files(tmp_path, "transacoes", [{"valor_transacao": 2e6}])
    assert rows_of(
        stream_monthly_totals(spark, tmp_path, output_dir=tmp_path / "out")
    ) == [("NaT", 1, 1e6, 0, 0.0)]
