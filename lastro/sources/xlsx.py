"""XLSX reader that returns the first sheet's cells as text. Runs inside Spark tasks; see `lastro.sources.workbooks`."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.parsers import expat
from zipfile import ZipFile

TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"

# The number formats that ECMA-376 predefines for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_MAX_COLUMNS = 16_384


def first_sheet(content: bytes, date_layouts: Mapping[str, str]) -> Iterator[list[str]]:
    """Stream the first sheet's non-empty rows, header first. A corrupt archive or XML raises before any row is yielded.

    Date cells use the `strftime` format given for their column in `date_layouts`, defaulting to `TIMESTAMP_FORMAT`.
    Date cells with an invalid value keep their raw text.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        relationships = fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        paths = {
            rel.get("Id"): posixpath.join("xl", rel.get("Target")).lstrip("/")
            for rel in relationships
        }
        parts = {
            posixpath.basename(rel.get("Type")): paths[rel.get("Id")]
            for rel in relationships
        }

        shared_strings = [
            _join_text_runs(item)
            for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
        ]
        date_styles = (
            _find_date_styles(fromstring(archive.read(parts["styles"])))
            if "styles" in parts
            else set()
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        sheet_rel_id = next(
            value
            for key, value in workbook.find("{*}sheets/{*}sheet").items()
            if key.endswith("}id")
        )

        # Parsing without building a tree is fast, and detects corruption late in the file before any row is yielded.
        with archive.open(paths[sheet_rel_id]) as part:
            expat.ParserCreate(namespace_separator=" ").ParseFile(part)

        header: list[str] = []
        for row in _iter_elements(archive, paths[sheet_rel_id], "row"):
            values: list[str] = []
            for cell in row.iterfind("{*}c"):
                values += [""] * (_parse_column_index(cell.get("r", "")) - len(values))
                value, cell_type = _read_cell_text(cell, shared_strings), cell.get(
                    "t", "n"
                )
                if value and (
                    cell_type == "d"
                    or cell_type == "n"
                    and cell.get("s") in date_styles
                ):
                    column_name = (
                        header[len(values)] if len(values) < len(header) else ""
                    )
                    with suppress(ValueError, OverflowError):
                        timestamp = (
                            _parse_iso_datetime(value)
                            if cell_type == "d"
                            else _parse_serial_datetime(float(value), uses_1904_epoch)
                        )
                        value = timestamp.strftime(
                            date_layouts.get(column_name, TIMESTAMP_FORMAT)
                        )
                values.append(value)
            while values and not values[-1]:
                values.pop()
            if values:
                header = header or values
                yield values


def _iter_elements(archive: ZipFile, path: str | None, tag: str) -> Iterator[Element]:
    """Stream the elements with the given tag from an XML part, without loading the whole tree into memory."""
    if path is None:
        return
    with archive.open(path) as part:
        for _, element in iterparse(part):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _join_text_runs(item: Element) -> str:
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return re.sub("_x(00[0-9A-F]{2})_", lambda match: chr(int(match[1], 16)), text)


def _read_cell_text(cell: Element, strings: list[str]) -> str:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.iterfind("{*}is")))
    value = cell.findtext("{*}v") or ""
    if not value or cell_type == "e":
        return ""
    if cell_type == "b":
        return str(value == "1")
    if cell_type == "s":
        return (
            strings[int(value)]
            if re.fullmatch(r"\s*[0-9]{1,10}\s*", value) and int(value) < len(strings)
            else ""
        )
    return value


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as `AB7`, or -1 if it is empty or out of range."""
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1 if index <= _MAX_COLUMNS else -1


def _find_date_styles(styles: Element) -> set[str]:
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_].', "", custom_format.get("formatCode", "")
        )
        if re.search("[dmyhs]", without_literals, re.IGNORECASE):
            date_format_ids.add(int(custom_format.get("numFmtId")))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _parse_iso_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text.strip().removesuffix("Z")) + timedelta(
        milliseconds=500
    )
    return timestamp.replace(microsecond=0, tzinfo=None)


def _parse_serial_datetime(serial: float, uses_1904_epoch: bool) -> datetime:
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if uses_1904_epoch
        else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
    )
    return epoch + timedelta(seconds=round(serial * 86_400))
