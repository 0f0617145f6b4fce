"""Test helpers for delivered files: workbook builders and a simple reference CSV parser."""

import csv
import io
import re
from datetime import datetime, timezone
from xml.sax.saxutils import escape
from zipfile import ZipFile

from lastro.functions.text import MISSING_TOKENS
from lastro.schemas import DELIVERED_FILES, get_delivered_columns

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell styles by index: general, built-in date, custom datetime, and a currency format whose label contains a "d".
_STYLES_XML = f"""<styleSheet {_SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd\\ hh:mm:ss"/>
<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;devido&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def text_cell(value, address=""):
    ref_attr = f' r="{address}"' if address else ""
    return f'<c{ref_attr} t="inlineStr"><is><t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t></is></c>'


def make_workbook(rows, shared_strings=(), from_1904=False):
    """Build an XLSX workbook with the given rows of cell XML in its first sheet, which is stored as `sheet2.xml`."""
    relationships = {
        "draft": ("worksheet", "worksheets/sheet1.xml"),
        "data": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    relationships |= {
        "strings": ("sharedStrings", "sharedStrings.xml"),
        "styles": ("styles", "styles.xml"),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in relationships.items()
    )

    def make_sheet_xml(content):
        body = "".join(f"<row>{row}</row>" for row in content)
        return (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )

    parts = {
        "xl/workbook.xml": f"""<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>
            <sheet name="B" sheetId="2" r:id="data"/><sheet name="A" sheetId="1" r:id="draft"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": make_sheet_xml(
            [text_cell("cod_cliente"), "<c><v>0</v></c>"]
        ),
        "xl/worksheets/sheet2.xml": make_sheet_xml(rows),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_delivery_file(table, rows, columns=None):
    """Serialize rows to bytes in the table's delivery format (XLSX or CSV)."""
    columns = list(columns or get_delivered_columns(table))
    grid = [columns] + [
        ["" if row.get(name) is None else str(row[name]) for name in columns]
        for row in rows
    ]
    if DELIVERED_FILES[table].endswith(".xlsx"):
        return make_workbook(["".join(map(text_cell, record)) for record in grid])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(grid)
    return buffer.getvalue().encode()


def make_file_rows(*deliveries):
    """Build `arquivos` rows from deliveries given as {file name: bytes}. File and delivery IDs start at 1."""
    files = [
        (delivery_id, *item)
        for delivery_id, delivery in enumerate(deliveries, 1)
        for item in delivery.items()
    ]
    received_at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    return [
        dict(
            cod_arquivo=file_id,
            cod_remessa=delivery_id,
            nome_arquivo=name,
            recebido_em=received_at,
            conteudo=content,
        )
        for file_id, (delivery_id, name, content) in enumerate(files, 1)
    ]


def parse_csv(content):
    """Parse bytes with Python's csv module and return (encoding, header, records), or None if unreadable."""
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    # Detect an unclosed quote by appending a sentinel row, which would be parsed as part of the quoted field.
    *rows, last_row = [
        row for row in csv.reader(io.StringIO(text + "\n<end>", newline="")) if row
    ]
    if (
        last_row != ["<end>"]
        or not rows
        or any(len(row) > len(rows[0]) for row in rows)
    ):
        return None
    return encoding, rows[0], rows[1:]


def make_typed_rows(table, header, records):
    """Convert records to dicts, casting values to the table's delivery schema."""

    def cast_field(field, data_type):
        if (
            field is None
            or field in MISSING_TOKENS
            or (data_type != "string" and not NUMBER_PATTERN.fullmatch(field))
        ):
            return None
        if data_type == "bigint":
            return int(float(field)) if float(field).is_integer() else None
        return float(field) if data_type == "double" else field

    raw_rows = (dict(zip(header, record)) for record in records)
    return [
        {
            name: cast_field(row.get(name), data_type)
            for name, data_type in get_delivered_columns(table).items()
        }
        for row in raw_rows
    ]
