"""Tests for delivery validation and catalog loading. All files built here, including malformed ones, are synthetic."""

import re
from collections import Counter, defaultdict

import pytest

from lastro.cli import main
from lastro.functions.text import MISSING_TOKENS
from lastro.plans.etl.catalog import FILE_NAMES, csv_catalog_load
from lastro.plans.quality.deliveries import (
    ERROR_COUNTS,
    VALIDATION_ERRORS,
    delivery_validation,
    validate_deliveries,
)
from lastro.plans.quality.structure import FOREIGN_KEYS
from lastro.schemas import (
    BANK_TABLES,
    DELIVERED_FILES,
    get_delivered_columns,
    get_key_column,
)
from lastro.sources.deliveries import Deliveries
from lastro.sources.grids import SKIPPED_FILES
from lastro.sources.xlsx import first_sheet
from lastro.storage.store import Store
from tests.files import NUMBER_PATTERN, make_delivery_file, make_file_rows, parse_csv
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_rows_equal_unordered,
    read_rows,
    rows_of,
    write_tables,
)


def parse_long(text):
    return (
        int(text)
        if text and re.fullmatch(" *[+-]?[0-9]+ *", text) and abs(int(text)) < 2**63
        else None
    )


def parse_header_and_records(file):
    """Return a file's header and its records as dicts with missing values omitted, or None if it is unreadable."""
    if file["nome_arquivo"].endswith(".xlsx"):
        try:
            header, *records = first_sheet(file["conteudo"], {})
        except Exception:
            return None
    elif parsed := parse_csv(file["conteudo"]):
        _, header, records = parsed
    else:
        return None
    return header, [
        {
            column: text
            for column, text in zip(header, row)
            if text not in MISSING_TOKENS
        }
        for row in records
    ]


def compute_expected_violations(files):
    files_by_key, fields = {
        (file["cod_remessa"], file["nome_arquivo"]): file for file in files
    }, []
    for file_key in {
        (file["cod_remessa"], file_name)
        for file in files
        for file_name in DELIVERED_FILES.values()
    }:
        if file_key not in files_by_key or not (
            parsed := parse_header_and_records(files_by_key[file_key])
        ):
            yield *file_key, 0, "(file)", (
                "unreadable_file" if file_key in files_by_key else "missing_file"
            ), None
            continue
        table = file_key[1].partition(".")[0]
        for column, dtype in get_delivered_columns(table).items():
            if column not in parsed[0]:
                yield *file_key, 0, column, "absent_column", None
            elif dtype != "string":
                fields += [
                    ((*file_key, n, column), table, dtype, row.get(column))
                    for n, row in enumerate(parsed[1], 1)
                ]

    key_counts = Counter(
        (table, parse_long(text))
        for location, table, _, text in fields
        if location[-1] == get_key_column(table)
    )
    for location, table, dtype, text in fields:
        long_value = parse_long(text)
        parent_table = FOREIGN_KEYS.get(table, {}).get(location[-1])
        if text is not None and (
            long_value is None
            if dtype == "bigint"
            else not NUMBER_PATTERN.fullmatch(text)
        ):
            yield *location, "bad_number", text
        must_be_unique = table in ("agencias", "contas") and location[
            -1
        ] == get_key_column(table)
        if must_be_unique and (long_value is None or key_counts[table, long_value] > 1):
            yield *location, "bad_key", text
        if (
            parent_table
            and long_value is not None
            and not key_counts[parent_table, long_value]
        ):
            yield *location, "orphan", text


@pytest.mark.parametrize("large_file_bytes", [0, 10**6])
def test_validation_errors_identify_source_record(spark, tmp_path, large_file_bytes):
    key_values = dict.fromkeys(
        ("cod_agencia", "cod_cliente", "cod_colaborador", "num_conta"), 1
    )
    valid_delivery = {
        DELIVERED_FILES[table]: make_delivery_file(table, [key_values])
        for table in BANK_TABLES
    }
    accounts_csv = b"""num_conta,cod_agencia,saldo_disponivel,data_abertura,tipo_conta,x
        7,1,"12,5","two\nlines"\n\n+7, 2 ,1e3\n8.0,NA\n,x"""
    invalid_delivery = valid_delivery | {
        "contas.csv": accounts_csv,
        "agencias.csv": b'cod_agencia\n2\n"',
    }
    del invalid_delivery["transacoes.csv"]
    files_df = spark.createDataFrame(
        make_arrow_table("arquivos", make_file_rows(valid_delivery, invalid_delivery))
    )

    snapshot = validate_deliveries(
        spark, Deliveries(files_df, large_file_bytes), str(tmp_path)
    )
    assert rows_of(snapshot.table(VALIDATION_ERRORS).drop("cod_remessa")) == [
        ("agencias.csv", 0, "(file)", "unreadable_file", None),
        ("contas.csv", 0, "cod_cliente", "absent_column", None),
        ("contas.csv", 1, "num_conta", "bad_key", "        7"),
        ("contas.csv", 1, "saldo_disponivel", "bad_number", "12,5"),
        ("contas.csv", 2, "cod_agencia", "orphan", " 2 "),
        ("contas.csv", 2, "num_conta", "bad_key", "+7"),
        ("contas.csv", 3, "num_conta", "bad_key", "8.0"),
        ("contas.csv", 3, "num_conta", "bad_number", "8.0"),
        ("contas.csv", 4, "cod_agencia", "bad_number", "x"),
        ("contas.csv", 4, "num_conta", "bad_key", None),
        ("transacoes.csv", 0, "(file)", "missing_file", None),
    ]
    assert rows_of(snapshot.table(ERROR_COUNTS)) == [(1, 0), (2, 11)]


def test_sample_deliveries(spark, sample_dir):
    assert_rows_equal_unordered(
        delivery_validation(spark, sample_dir),
        [*compute_expected_violations(read_rows(sample_dir, "arquivos"))],
    )


def test_catalog_load_infers_schemas_and_overwrites_previous_catalog(spark, tmp_path):
    first_delivery = {
        "a [1].b.txt": b"n,x,x,N,,x.1\n 007 ,1,NA,a,,2\n-7,2.5",
        "empty.csv": b"only",
        "bad.csv": b"a\n1,2",
    }
    write_tables(
        tmp_path,
        arquivos=make_file_rows(
            first_delivery, {"a [1].b.txt": 'x.1,n\n"12,5é",7\n'.encode("latin-1")}
        ),
    )

    def load_catalog(*file_names):
        return csv_catalog_load(
            spark, tmp_path, output_dir=tmp_path / "out", file_names=file_names
        )

    assert_rows_equal(
        load_catalog(*first_delivery, "absent.csv"),
        [
            ("a [1].b", "", "double", 3, 3, 0, 0),
            ("a [1].b", "N", "string", 3, 2, 1, 1),
            ("a [1].b", "n", "long", 3, 0, 2, 21),
            ("a [1].b", "x", "double", 3, 1, 2, 3.5),
            ("a [1].b", "x.1", "string", 3, 1, 2, 6),
            ("a [1].b", "x.2", "double", 3, 3, 0, 0),
            ("empty", "only", "double", 0, 0, 0, 0),
        ],
    )
    assert Store(spark, tmp_path / "out/tables").current.notes["missing"] == [
        "bad.csv",
        "absent.csv",
    ]
    assert rows_of(
        Store(spark, tmp_path / "out")
        .current.table(SKIPPED_FILES)
        .select("nome_arquivo")
    ) == [("bad.csv",)]
    assert load_catalog("empty.csv").count() == 1 and load_catalog().count() == 0
    with pytest.raises(ValueError, match="same table"):
        load_catalog("a.csv", "a.txt")


def test_cli_validates_and_loads_plain_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cartoes.csv").write_text("numero,limite,bandeira\n1,2.5,Elo\n")
    main(["validate", str(tmp_path / "in"), str(tmp_path)])
    main(["catalog", str(tmp_path / "in"), str(tmp_path), "cartoes.csv"])

    error_counts_df = Store(spark, tmp_path / "validation").current.table(ERROR_COUNTS)
    assert rows_of(error_counts_df.drop("cod_remessa")) == [(str(tmp_path / "in"), 7)]
    assert rows_of(
        Store(spark, tmp_path / "catalog/tables").current.table("cartoes")
    ) == [(1, 2.5, "Elo")]


def test_sample_catalog(spark, sample_dir):
    columns = defaultdict(set)
    records = defaultdict(list)
    expected = []
    for file in read_rows(sample_dir, "arquivos"):
        if file["nome_arquivo"] in FILE_NAMES and (
            parsed := parse_header_and_records(file)
        ):
            columns[file["nome_arquivo"][:-4]].update(parsed[0])
            records[file["nome_arquivo"][:-4]] += parsed[1]
    for table, column in sorted(
        (table, column) for table in columns for column in columns[table]
    ):
        raw_values = [row[column] for row in records[table] if column in row]
        if raw_values and all(parse_long(text) is not None for text in raw_values):
            dtype = "long"
            values = [*map(int, raw_values)]
            size_fn = abs
        elif all(map(NUMBER_PATTERN.fullmatch, raw_values)):
            dtype = "double"
            values = [*map(float, raw_values)]
            size_fn = abs
        else:
            dtype, values, size_fn = "string", raw_values, len
        row_count = len(records[table])
        expected.append(
            (
                table,
                column,
                dtype,
                row_count,
                row_count - len(values),
                len(set(values)),
                sum(map(size_fn, values)),
            )
        )
    assert_rows_equal(csv_catalog_load(spark, sample_dir), expected)
