"""End-to-end ETL tests, from source files to CSV. All deliveries built here, including malformed files, are synthetic."""

import json
from datetime import date, datetime

import pytest

from lastro.cli import main
from lastro.plans.etl import run
from lastro.plans.etl.extract import (
    EXTRACTED_STAGE_PATH,
    FILE_REPORT_TABLE,
    OTHER_COLUMNS,
    extract_stage,
)
from lastro.plans.etl.load import load, load_stage
from lastro.plans.etl.run import bank_etl_run
from lastro.plans.etl.transform import TRANSFORMED_STAGE_PATH, transform_stage
from lastro.plans.treated.accounts import account_profile
from lastro.schemas import (
    BANK_TABLES,
    DELIVERED_FILES,
    MissingInputError,
    get_delivered_columns,
)
from lastro.session import settings
from lastro.statements import build_statement
from lastro.storage.csv_export import read_export
from lastro.storage.store import Change, Store
from lastro.storage.workspace import OUTPUT_SETTING
from tests.files import make_delivery_file, make_file_rows, make_typed_rows
from tests.odd_bank import make_edge_case_bank
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    column_by_key,
    count_scans,
    rows_of,
    run_sql,
    write_tables,
)

# For each table, the job that transforms it and the expression summed for its control total.
TABLE_TRANSFORMS = {
    "agencias": ("branch_scorecard", "volume_transacoes"),
    "clientes": ("customer_profile", "idade"),
    "colaborador_agencia": (
        "employee_branch_passthrough",
        "(cod_colaborador + cod_agencia IS NOT NULL)::INT",
    ),
    "colaboradores": ("employee_profile", "length(nome_completo)"),
    "contas": ("account_profile", "saldo_disponivel"),
    "propostas_credito": ("proposal_features", "taxa_aprovacao_colab"),
    "transacoes": ("transaction_features", "valor_transacao"),
}
BANK_DATA = make_edge_case_bank()


def build_delivery(rows_by_table):
    return {
        DELIVERED_FILES[table]: make_delivery_file(table, rows)
        for table, rows in rows_by_table.items()
    }


def build_small_delivery():
    return build_delivery({table: BANK_DATA[table][:3] for table in BANK_TABLES})


def normalize_missing_values(table, rows):
    """Return rows as they would be after a file round trip, with missing-value tokens converted to null."""
    columns = list(get_delivered_columns(table))
    return make_typed_rows(
        table, columns, [[str(row.get(column)) for column in columns] for row in rows]
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the ETL on the edge-case data in two deliveries, plus one with invalid keys and corrupt or unexpected files."""
    deliveries = [
        build_delivery({table: BANK_DATA[table][offset::2] for table in BANK_TABLES})
        for offset in (0, 1)
    ]
    invalid_delivery = build_delivery(
        {
            "agencias": [{"cod_agencia": 2}, {"nome": "Sem código"}],
            "contas": [{"num_conta": 3}],
        }
    )
    invalid_delivery |= {
        "transacoes.csv": b'num_conta\n"1',
        "clientes.xlsx": b"",
        "contas.csv.bak": b"num_conta\n4\n",
    }
    base_dir = tmp_path_factory.mktemp("etl")
    data_dir = write_tables(
        base_dir / "in", arquivos=make_file_rows(*deliveries, invalid_delivery)
    )

    valid_rows = {
        table: normalize_missing_values(table, BANK_DATA[table])
        for table in BANK_TABLES
    }
    valid_rows["agencias"] = [
        row for row in valid_rows["agencias"] if row["cod_agencia"] != 2
    ]
    valid_rows["contas"] = [
        row for row in valid_rows["contas"] if row["num_conta"] != 3
    ]
    totals = bank_etl_run(spark, data_dir, output_dir=base_dir / "out").toArrow()
    return base_dir / "out", write_tables(base_dir / "expected", **valid_rows), totals


@pytest.mark.parametrize("table", BANK_TABLES)
def test_exports_contain_all_readable_rows_transformed(spark, finished, table):
    output_dir, expected_dir, _ = finished
    schema = (
        Store(spark, output_dir / TRANSFORMED_STAGE_PATH).current.table(table).schema
    )
    expected = run_sql(expected_dir, build_statement(TABLE_TRANSFORMS[table][0]))
    assert schema.names == [
        name for name in expected.column_names if name != "data_registro"
    ]
    assert_tables_equal(
        read_export(spark, f"{output_dir}/{table}_tratado", schema),
        expected.select(schema.names),
    )


def test_control_totals(finished):
    _, expected_dir, totals = finished
    sql = "SELECT '{}', count(*), sum({})::DOUBLE FROM ({})"
    queries = (
        sql.format(table, sum_expr, build_statement(job))
        for table, (job, sum_expr) in TABLE_TRANSFORMS.items()
    )
    assert_rows_equal(
        totals, rows_of(run_sql(expected_dir, " UNION ALL ".join(queries)))
    )


def test_rows_with_null_or_duplicate_keys_are_quarantined(spark, finished):
    snapshot = Store(spark, finished[0] / TRANSFORMED_STAGE_PATH).current
    assert rows_of(snapshot.table("agencias_quarentena").select("cod_agencia")) == [
        (None,),
        (2,),
        (2,),
    ]
    assert rows_of(snapshot.table("contas_quarentena").select("num_conta")) == [
        (3,),
        (3,),
    ]


def test_interrupted_run_resumes_and_changed_input_is_reprocessed(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in", arquivos=make_file_rows(build_small_delivery())
    )

    def interrupt_and_get_versions(stage, **options):
        def interrupt(*_, **__):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(run, stage, interrupt)
            bank_etl_run(spark, data_dir, output_dir=tmp_path, **options)
        return [
            Store(spark, tmp_path / path).current.version
            for path in (EXTRACTED_STAGE_PATH, TRANSFORMED_STAGE_PATH)
        ]

    assert interrupt_and_get_versions("transform") == [1, 0]
    assert not list(tmp_path.glob("*_tratado"))
    resumed_totals_df = bank_etl_run(spark, data_dir, output_dir=tmp_path)
    assert column_by_key(resumed_totals_df, "row_count") == dict.fromkeys(
        BANK_TABLES, 3
    )
    assert interrupt_and_get_versions("load") == [1, 1]
    assert interrupt_and_get_versions("load", as_of=datetime(2030, 1, 1)) == [1, 2]
    write_tables(
        data_dir,
        arquivos=make_file_rows(
            build_small_delivery(), {"contas.csv": b"num_conta\n77\n"}
        ),
    )
    assert interrupt_and_get_versions("transform", as_of=datetime(2030, 1, 1)) == [2, 2]


def test_default_as_of_is_reused_on_resume_and_refreshed_on_new_run(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    for name, content in build_small_delivery().items():
        (tmp_path / "in" / name).write_bytes(content)

    def run_and_get_transformed_version():
        main(["etl", str(tmp_path / "in"), str(tmp_path / "out")])
        return Store(spark, tmp_path / "out" / TRANSFORMED_STAGE_PATH).current.version

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(run, "load", lambda *_: 1 / 0)
        run_and_get_transformed_version()
    assert [run_and_get_transformed_version() for _ in range(2)] == [1, 2]


def test_first_run_scans_files_once_per_decoder(spark, tmp_path):
    local_format_csv = make_delivery_file(
        "transacoes", [{"cod_transacao": 1, "data_transacao": "17/08/2023 14:05"}]
    )
    data_dir = write_tables(
        tmp_path / "in",
        arquivos=make_file_rows(
            build_small_delivery() | {"transacoes.csv": local_format_csv}
        ),
    )

    def run_etl():
        bank_etl_run(
            spark, data_dir, output_dir=tmp_path, time_formats=["dd/MM/yyyy HH:mm"]
        )

    assert [count_scans(spark, run_etl, "arquivos", "conteudo") for _ in range(2)] == [
        2,
        1,
    ]
    assert (
        Store(spark, tmp_path / TRANSFORMED_STAGE_PATH)
        .current.table("transacoes")
        .first()
        .mes_ano
        == "2023-08"
    )


def test_missing_tables_and_columns_are_reported_before_writing_output(spark, tmp_path):
    files = build_small_delivery() | {
        "contas.csv": b"num_conta,cod_agencia\n1,1\n",
        "clientes.xlsx": b"text",
    }
    del files["agencias.csv"]
    with pytest.raises(
        MissingInputError,
        match="table agencias, column contas.saldo_disponivel, table clientes",
    ):
        bank_etl_run(
            spark,
            write_tables(tmp_path / "in", arquivos=make_file_rows(files)),
            output_dir=tmp_path,
        )
    with pytest.raises(
        MissingInputError, match="table agencias, table transacoes, table clientes"
    ):
        transform_stage(
            spark, write_tables(tmp_path / "in", contas=[]), output_dir=tmp_path
        )
    assert not (tmp_path / TRANSFORMED_STAGE_PATH).exists() and not list(
        tmp_path.glob("*_tratado")
    )


def test_load_raises_on_missing_or_incomplete_stage(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load(spark, str(tmp_path))
    Store(spark, tmp_path / TRANSFORMED_STAGE_PATH).commit(
        Change({"agencias": spark.range(1)})
    )
    with pytest.raises(MissingInputError, match="table clientes"):
        load(spark, str(tmp_path))
    assert not list(tmp_path.glob("*_tratado"))


def test_branches_and_transactions_share_account_aggregation_and_join(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_bank())

    def count_table_scans(table):
        return count_scans(
            spark,
            lambda: load_stage(spark, data_dir, output_dir=tmp_path),
            table,
            "num_conta",
        )

    # Each table is scanned once for the aggregates and once for its own transformed rows.
    assert (count_table_scans("transacoes"), count_table_scans("contas")) == (2, 2)


@pytest.mark.parametrize("extra_count", [3, 300])
def test_extract_reports_every_expected_file_and_preserves_extra_columns(
    spark, tmp_path, extra_count
):
    numbered_fields = {f"x{i}": f"v{i}" for i in range(extra_count - 2)}
    extra_columns = ["obs", *numbered_fields, "obs"]
    values = ["first", *numbered_fields.values(), "NA"]
    files = make_file_rows(
        {
            "contas.csv": 'obs. 1,num_conta,NUM_CONTA\n"é\n",7,8\n\n,7\n'.encode(
                "latin-1"
            ),
            "agencias.csv": b"cod_agencia\n",
            "colaboradores.csv": f"{','.join(extra_columns)}\n{','.join(values)}".encode(),
            "transacoes.csv": b"a\n1,2\n",
        },
        {"leiame.txt": b"nada"},
    )
    report = rows_of(
        extract_stage(
            spark, write_tables(tmp_path, arquivos=files), output_dir=tmp_path
        )
    )
    assert len(report) == 14
    assert [row for row in report if row[2:] != ("missing", None, None, None)] == [
        (1, "agencias", "loaded", "UTF-8", 0, 1),
        (1, "colaboradores", "loaded", "UTF-8", 1, len(extra_columns)),
        (1, "contas", "loaded", "ISO-8859-1", 2, 3),
        (1, "transacoes", "unreadable", None, None, None),
    ]
    snapshot = Store(spark, tmp_path / EXTRACTED_STAGE_PATH).current
    accounts_df = snapshot.table("contas").select("num_conta", OTHER_COLUMNS)
    assert rows_of(accounts_df) == [
        (7, '{"obs. 1":"é\\n","NUM_CONTA":"8"}'),
        (7, '{"obs. 1":null,"NUM_CONTA":null}'),
    ]
    employees_df = snapshot.table("colaboradores")
    assert employees_df.columns == [
        *get_delivered_columns("colaboradores"),
        OTHER_COLUMNS,
    ]
    assert json.loads(employees_df.first()[OTHER_COLUMNS]) == numbered_fields | {
        "obs": "first",
        "obs.1": None,
    }
    assert snapshot.table("transacoes").isEmpty()


def test_cli_runs_stages_on_plain_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    extra_column_csv = make_delivery_file(
        "contas",
        [dict(BANK_DATA["contas"][0], nota="ok")],
        [*get_delivered_columns("contas"), "nota"],
    )
    local_format_csv = make_delivery_file(
        "transacoes", [{"cod_transacao": 1, "data_transacao": "17/08/2023 14:05"}]
    )
    for name, content in (
        build_small_delivery()
        | {"contas.csv": extra_column_csv, "transacoes.csv": local_format_csv}
    ).items():
        (tmp_path / "in" / name).write_bytes(content)
    output_dir = str(tmp_path / "out")

    main(["extract", str(tmp_path / "in"), output_dir])
    main(
        [
            "transform",
            output_dir,
            "--as-of",
            "2025-01-01 12:00",
            "--time-format",
            "dd/MM/yyyy HH:mm",
        ]
    )
    main(["load", output_dir])

    report_df = Store(spark, f"{output_dir}/{EXTRACTED_STAGE_PATH}").current.table(
        FILE_REPORT_TABLE
    )
    assert rows_of(report_df.select("folder", "status").distinct()) == [
        (str(tmp_path / "in"), "loaded")
    ]
    accounts_df = spark.read.csv(
        f"{output_dir}/contas_tratado", header=True, escape='"'
    )
    assert column_by_key(accounts_df, OTHER_COLUMNS) == {"1": '{"nota":"ok"}'}
    assert column_by_key(
        spark.read.csv(f"{output_dir}/transacoes_tratado", header=True), "mes_ano"
    ) == {"1": "2023-08"}


def test_cli_passes_options_to_job(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "customer_preview",
            sample_dir,
            str(tmp_path),
            "--count",
            "2",
            "--as-of",
            "2030-01-01",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/customer_preview-*.parquet").count() == 2


def test_cli_computes_ages_as_of_current_date(spark, tmp_path):
    write_tables(
        tmp_path, clientes=[{"cod_cliente": 1, "data_nascimento": "1900.01.01"}]
    )
    main(
        [
            "run",
            "customer_profile",
            str(tmp_path),
            str(tmp_path),
            "--time-formats",
            "yyyy.MM.dd",
        ]
    )
    age = spark.read.parquet(f"{tmp_path}/customer_profile-*.parquet").first().idade
    assert age == (date.today() - date(1900, 1, 1)).days // 365


def test_exports_to_configured_output_dir_are_overwritten_and_logged(
    spark, sample_dir, tmp_path, caplog
):
    with settings(spark, {OUTPUT_SETTING: str(tmp_path)}), caplog.at_level(
        "INFO", "lastro"
    ):
        counts = [account_profile(spark, sample_dir).count() for _ in range(2)]
    assert f"{tmp_path}/export/contas_tratado" in caplog.text
    assert (
        spark.read.csv(f"{tmp_path}/*/contas_tratado", header=True).count() == counts[0]
    )
