"""Tests for parsing delivered files. All files built here, including the corrupt ones, are synthetic."""

import random
from collections import defaultdict

import pytest

from lastro.functions.text import MISSING_TOKENS
from lastro.plans.etl.scans import (
    csv_encoding_fallback,
    csv_scan_transactions,
    csv_schema_inference,
    xlsx_scan_customers,
)
from lastro.schemas import DELIVERED_FILES
from lastro.session import settings
from lastro.sources.deliveries import Deliveries, FolderDeliveries
from lastro.sources.grids import SKIPPED_FILES
from lastro.storage.store import Store
from tests.files import (
    NUMBER_PATTERN,
    make_file_rows,
    parse_csv,
    text_cell,
    make_typed_rows,
    make_workbook,
)
from tests.support import (
    make_arrow_table,
    assert_rows_equal_unordered,
    read_rows,
    rows_of,
    write_tables,
)

CSV_EDGE_CASES = [
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    b"a,b",
    b'\xef\xbb\xbf"a",b\r\n1,2\r\n',
    b"\n\na,b\n\n1\n\r\n,\n",
    b'a,b\n"x,y","line\nbreak\r\n\n""quoted"""\n\\,"\\"\n',
    b'a,b\n5" disk,"x"y"z\n""\n',
    b"a,b\n1,2,3\n",
    b"a,b\n1,2,\n",
    b'a,b\n1,"cut',
    b'a,b\n1,"cut""\n2,3\n',
    "a,b\nJoão,🙂\n".encode(),
    "a,b\nJoão,x\n".encode() + b"\xe9,y\n",
    b"\xef\xbb\xbfcod_colaborador,primeiro_nome\n1,Jos\xe9\n",
    b'\xef\xbb\xbf"a,b\n\xe9,"c\nd"',
    b"\xef\xbb\xbf\n\xe9",
    b'a,b\n1,"' + b'x""\n,' * 20_000 + b'"\n',
]


def generate_random_csv(rng, num_records):
    """Generate mostly well-formed CSV bytes with many quoted line breaks and some unbalanced quotes."""
    fields = [
        "",
        "x",
        "é",
        '"a,b"',
        '"a\nb"',
        '"\n"',
        '"a\r\n,""b""\n\nc"',
        '""',
        '5"',
        '",\n"',
        '"\n""\n"',
    ]
    lines = (
        ",".join(rng.choices(fields, k=rng.randrange(4))) + rng.choice(["\n", "\r\n"])
        for _ in range(num_records)
    )
    return ("a,b,c\n" + "".join(lines)).encode(
        rng.choice(["utf-8", "utf-8-sig", "latin-1"])
    )


def collect_parse_results(grids, key):
    """Map each file to its encoding, header and numbered records, or to None if it is unreadable."""
    metadata_by_file, records = {}, defaultdict(list)
    for row in grids.collect():
        metadata = None if row.problem else (row.encoding, row.header)
        assert metadata_by_file.setdefault(key(row), metadata) == metadata
        records[key(row)] += enumerate(row.records or [], row.first_record or 1)
    return {
        file_id: metadata and (*metadata, sorted(records[file_id]))
        for file_id, metadata in metadata_by_file.items()
    }


def expected_parse_results(contents):
    parsed = map(parse_csv, contents)
    return {
        file_id: result and (*result[:2], [*enumerate(result[2], 1)])
        for file_id, result in enumerate(parsed, 1)
    }


@pytest.mark.parametrize("large_file_bytes", [0, 10**6])
def test_csv_parsing_matches_csv_module(spark, large_file_bytes):
    rng = random.Random(5)
    fuzz_inputs = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "x"], k=rng.randrange(12)))
        for _ in range(1000)
    ]
    contents = (
        CSV_EDGE_CASES
        + [generate_random_csv(rng, 20) for _ in range(30)]
        + [f"a,b,c\n{text}".encode() for text in fuzz_inputs]
    )
    files = spark.createDataFrame(
        make_arrow_table(
            "arquivos",
            make_file_rows(*({"contas.csv": content} for content in contents)),
        )
    )
    grids = Deliveries(files, large_file_bytes).grids(["contas"])
    assert collect_parse_results(
        grids, lambda row: row.cod_arquivo
    ) == expected_parse_results(contents)
    assert (grids.count() > 2 * len(contents)) == (large_file_bytes == 0)


@pytest.mark.parametrize("large_file_bytes", [0, 10**6])
def test_folder_files_parse_identically_whole_or_split_across_tasks(
    spark, tmp_path, large_file_bytes
):
    rng = random.Random(6)
    valid_csvs = [generate_random_csv(rng, 150) for _ in range(4)]
    contents = (
        CSV_EDGE_CASES[:-1]
        + valid_csvs
        + [valid_csvs[0] + b"1,2,3,4\n", valid_csvs[1] + b'"cut\n' + b"x\n" * 200]
    )
    for number, content in enumerate(contents, 1):
        (tmp_path / f"remessa +%{number}").mkdir()
        (tmp_path / f"remessa +%{number}" / "contas.csv").write_bytes(content)

    # binaryFile.maxLength makes any whole-file read of a large file fail.
    limits = {
        "spark.sql.files.maxPartitionBytes": "97",
        "spark.sql.sources.binaryFile.maxLength": str(large_file_bytes + 3),
    }
    with settings(spark, limits):
        deliveries = FolderDeliveries(spark, str(tmp_path), large_file_bytes)
        grids = deliveries.grids(["contas"]).join(deliveries.folders(), "cod_remessa")
        assert collect_parse_results(
            grids, lambda row: int(row.folder.rpartition("%")[2])
        ) == expected_parse_results(contents)
        assert (grids.count() > 2 * len(contents)) == (large_file_bytes == 0)


def test_csv_with_long_multiline_fields_is_chunked(spark):
    content = b"a,b\n" + (b'1,"' + b"a line\n" * 100 + b'"\n') * 200
    files = spark.createDataFrame(
        make_arrow_table("arquivos", make_file_rows({"contas.csv": content}))
    )
    grids = Deliveries(files, large_file_bytes=64_000).grids(["contas"])
    assert collect_parse_results(
        grids, lambda row: row.cod_arquivo
    ) == expected_parse_results([content])
    assert max(len(row.records) for row in grids.collect()) <= 4


def test_folder_fingerprint_changes_only_when_files_change(spark, tmp_path):
    fingerprints = []
    for name, content in (
        ("contas.csv", "a"),
        ("contas.csv", "a,b"),
        ("agencias.csv", ""),
    ):
        (tmp_path / name).write_text(content)
        fingerprints.append(FolderDeliveries(spark, str(tmp_path)).fingerprint())
    assert len(set(fingerprints)) == 3
    assert FolderDeliveries(spark, str(tmp_path)).fingerprint() == fingerprints[-1]


def test_csv_scan_maps_columns_by_name_and_reports_malformed_files(spark, tmp_path):
    content = b'extra,valor_transacao,descricao,cod_transacao\nx,"12,5", NA,1\nx,-3.5,"NA",2.0\nx,N/A\n'
    files = make_file_rows(
        {"transacoes.csv": content, "transacoes.csv.bak": content},
        {"transacoes.csv": content + b'"'},
    )
    scanned = csv_scan_transactions(
        spark, write_tables(tmp_path, arquivos=files), output_dir=tmp_path
    )
    assert rows_of(scanned) == [
        (1, None, None, None, None, None, None, None),
        (1, 1, None, None, None, None, None, " NA"),
        (1, 2, None, None, None, -3.5, None, None),
    ]
    skipped = (
        Store(spark, tmp_path)
        .current.table(SKIPPED_FILES)
        .select("cod_arquivo", "problem")
    )
    assert rows_of(skipped) == [(3, "ends inside quotes")]


def test_xlsx_scan_parses_cells_and_skips_corrupt_workbooks(spark, tmp_path):
    header = "".join(
        map(
            text_cell,
            "data_nascimento cod_cliente extra primeiro_nome data_inclusao cep".split(),
        )
    )
    shared_strings = [
        '<r><t xml:space="preserve"> Ana </t></r><r><t>Lú_x000D_\ncia</t></r><rPh><t>a</t></rPh>',
        "<t>NULL</t>",
    ]
    rows = [
        header,
        '<c s="1"><v>32905</v></c><c><v>1</v></c><c r="D2" t="s"><v>0</v></c><c s="2"><v>45292.9999999</v></c>',
        text_cell("1/2/1990")
        + '<c><v>2.5</v></c><c r="D3" t="s"><v>1</v></c><c r="F3" s="3"><v>1310916</v></c>',
        '<c t="e"><v>#DIV/0!</v></c><c><v>3E0</v></c><c r="E4" s="2"/>'
        + text_cell("01310916", "F4"),
        '<c r="A5" s="1"/>',
    ]
    valid_workbook = make_workbook(rows, shared_strings)
    workbooks = [
        valid_workbook,
        make_workbook(rows[:2], shared_strings, from_1904=True),
        make_workbook([header]),
        b"",
        valid_workbook[:-30],
        b"cod_cliente\n1",
    ]
    data_dir = write_tables(
        tmp_path,
        arquivos=make_file_rows(
            *({"clientes.xlsx": workbook} for workbook in workbooks)
        ),
    )

    scanned = xlsx_scan_customers(spark, data_dir, output_dir=tmp_path)
    assert rows_of(
        scanned.drop("ultimo_nome", "email", "tipo_cliente", "cpfcnpj", "endereco")
    ) == [
        (1, None, None, None, "1/2/1990", "1310916"),
        (1, 1, " Ana Lú\r\ncia", "2024-01-02 00:00:00", "01/02/1990", None),
        (1, 3, None, None, None, "01310916"),
        (2, 1, " Ana Lú\r\ncia", "2028-01-03 00:00:00", "02/02/1994", None),
    ]
    assert rows_of(
        Store(spark, tmp_path).current.table(SKIPPED_FILES).select("cod_arquivo")
    ) == [(4,), (5,), (6,)]


def test_xlsx_scan_tolerates_invalid_cells_and_formats_iso_dates(spark, tmp_path):
    rows = [
        "".join(map(text_cell, ("cod_cliente", "data_nascimento", "data_inclusao"))),
        '<c><v>1</v></c><c s="1"><v>19900201</v></c><c s="2"><v>ontem</v></c>',
        '<c><v>2</v></c><c t="d"><v>1990-02-01T00:00:00</v></c><c t="d"><v>2024-01-31T23:59:59.500Z</v></c>',
        '<c><v>3</v></c><c t="d"><v>1990-02-30</v></c><c t="s"><v>77</v></c>',
    ]
    scanned = xlsx_scan_customers(
        spark,
        write_tables(
            tmp_path, arquivos=make_file_rows({"clientes.xlsx": make_workbook(rows)})
        ),
    )
    assert rows_of(
        scanned.select("cod_cliente", "data_nascimento", "data_inclusao")
    ) == [
        (1, "19900201", "ontem"),
        (2, "01/02/1990", "2024-02-01 00:00:00"),
        (3, "1990-02-30", None),
    ]


def test_large_sheet_is_chunked_unless_last_row_is_corrupt(spark):
    rows = [
        text_cell("cod_cliente"),
        *(f"<c><v>{customer_id}</v></c>" * 3 for customer_id in range(1, 200_001)),
    ]
    workbooks = (
        {"clientes.xlsx": make_workbook(content)}
        for content in (rows, [*rows, "<c><v>"])
    )
    grids = Deliveries(
        spark.createDataFrame(make_arrow_table("arquivos", make_file_rows(*workbooks)))
    ).grids(["clientes"])
    valid_records = grids.where("cod_arquivo = 1").selectExpr(
        "first_record", "posexplode(records)"
    )
    assert (
        valid_records.where("first_record + pos = col[0]").count()
        == valid_records.count()
        == 200_000
    )
    assert valid_records.where("pos > 25000").isEmpty()
    assert rows_of(
        grids.where("cod_arquivo = 2").selectExpr("records IS NULL", "problem IS NULL")
    ) == [(True, False)]


def iter_parsed_files(data_dir, *file_names):
    for row in read_rows(data_dir, "arquivos"):
        if row["nome_arquivo"] in file_names and (parsed := parse_csv(row["conteudo"])):
            yield row, *parsed


def test_sample_transaction_files(spark, sample_dir):
    expected = [
        (file["cod_arquivo"], *row.values())
        for file, _, header, records in iter_parsed_files(sample_dir, "transacoes.csv")
        for row in make_typed_rows("transacoes", header, records)
    ]
    assert_rows_equal_unordered(csv_scan_transactions(spark, sample_dir), expected)


def test_sample_employee_files_decode_as_utf8_or_latin1(spark, sample_dir):
    expected = [
        (file["cod_arquivo"], encoding, *row.values())
        for file, encoding, header, records in iter_parsed_files(
            sample_dir, "colaboradores.csv"
        )
        for row in make_typed_rows("colaboradores", header, records)
    ]
    assert {row[1] for row in expected} == {"UTF-8", "ISO-8859-1"}
    assert_rows_equal_unordered(csv_encoding_fallback(spark, sample_dir), expected)


def test_type_inference_checks_every_value(spark, tmp_path):
    content = b"a,b,c,d,e\n 007 ,1,NA,1,9223372036854775807\n-1,2.5,,12;5,9223372036854775808\n+2\n"
    files = make_file_rows(
        {"contas.csv": content},
        {"contas.csv": b"a,c"},
        {"contas.csv": b"a\n1", "notas.csv": b"a\nx"},
    )
    assert [
        row[1:]
        for row in rows_of(
            csv_schema_inference(spark, write_tables(tmp_path, arquivos=files))
        )
    ] == [
        ("a", "empty", 1, 0, 2),
        ("a", "long", 2, 4, 1),
        ("b", "double", 1, 2, 1),
        ("c", "empty", 2, 0, 1),
        ("d", "string", 1, 2, 1),
        ("e", "double", 1, 2, 1),
    ]


def test_sample_type_inference(spark, sample_dir):
    column_stats = defaultdict(list)
    for file, _, header, records in iter_parsed_files(
        sample_dir, *(set(DELIVERED_FILES.values()) - {"clientes.xlsx"})
    ):
        for index, name in enumerate(header):
            values = [
                row[index]
                for row in records
                if index < len(row) and row[index] not in MISSING_TOKENS
            ]
            type_checks = {
                "empty": lambda _: False,
                "long": lambda v: v.lstrip("+-").isdigit(),
                "double": NUMBER_PATTERN.fullmatch,
            }
            dtype = next(
                (
                    dtype
                    for dtype, predicate in type_checks.items()
                    if all(map(predicate, values))
                ),
                "string",
            )
            column_stats[file["nome_arquivo"], name, dtype].append(
                (file["cod_arquivo"], len(values))
            )
    expected = [
        (*key, len(files), sum(count for _, count in files), min(files)[0])
        for key, files in column_stats.items()
    ]
    assert_rows_equal_unordered(csv_schema_inference(spark, sample_dir), expected)
