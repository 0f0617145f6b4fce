"""Parse binary CSV content into grids using Spark's built-in string functions.

Spark's CSV reader is unsuitable here: it assumes one encoding and one column order for all files, silently
replaces invalid bytes, and drops individual records when a malformed file must be rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    decode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from lastro.operators.columns import evaluate_once
from lastro.sources.grids import FILE_COLUMNS, NO_HEADER_ERROR

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
UNCLOSED_QUOTE_ERROR = "ends inside quotes"
EXTRA_FIELDS_ERROR = "has a record with more fields than its header"

# A quote is special only at the start of a field. An unclosed quoted field extends to the end of the text.
# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf'\G([^"\r\n]*+|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)'
_QUOTED_PARTS_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:[^"]++|(?<=[^,\n])"|"{_QUOTED_CONTENT_PATTERN}")*+"'


def detect_encoding(is_valid_utf8: Column) -> Column:
    """Return the encoding of the whole file: UTF-8 if all its bytes are valid UTF-8, otherwise ISO-8859-1."""
    return when(is_valid_utf8, UTF8).otherwise(LATIN1)


def strip_bom() -> Column:
    """Return the bytes of `conteudo` without a leading UTF-8 byte order mark."""
    return expr("IF(startswith(conteudo, X'EFBBBF'), substr(conteudo, 4), conteudo)")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether CSV text ends in an unclosed quoted field. The text must start at a record boundary."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def first_record_bytes(text: Column) -> Column:
    """The length of the first record of undecoded CSV text; more than the text's if it ends inside quotes."""
    decoded = concat(decode(text.cast("binary"), LATIN1), lit("\n"))
    return length(
        regexp_extract(decoded, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?", 0)
    )


def csv_grids(files: DataFrame) -> DataFrame:
    """Parse each CSV file into a grid, stripping the byte order mark from UTF-8 files."""
    content = when(col("encoding") == UTF8, strip_bom()).otherwise(col("conteudo"))
    metadata_exprs = {
        "header": "get(rows, 0)",
        "most_fields": "array_max(transform(rows, row -> size(row)))",
        "rows_before": "0L",
    }
    return (
        files.withColumn(
            "encoding", detect_encoding(expr("is_valid_utf8(string(conteudo))"))
        )
        .withColumn("conteudo", content)
        .transform(split_rows)
        .withColumns({name: expr(sql) for name, sql in metadata_exprs.items()})
        .transform(to_grids)
    )


def split_rows(parts: DataFrame) -> DataFrame:
    """Decode `conteudo` using `encoding`, split it into `rows` of fields, and flag unclosed quotes in `is_cut_off`."""
    text = expr(
        rf"IF(encoding = '{UTF8}', string(conteudo), decode(conteudo, '{LATIN1}')) || '\n'"
    )
    parts = evaluate_once(
        parts,
        "texts",
        array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), ""),
    )
    # Only an unclosed quote can make the final line feed part of a record.
    parts = parts.withColumn(
        "is_cut_off", expr(r"endswith(try_element_at(texts, -1), '\n')")
    )
    return evaluate_once(parts, "rows", transform("texts", _split_fields)).drop(
        "conteudo", "texts"
    )


def to_grids(parts: DataFrame) -> DataFrame:
    """Build grids from `rows`, validating them with the file-level `header`, `most_fields` and `is_cut_off`.

    When `rows_before` is 0, the part's first row is the header and is excluded from the records.
    """
    error_sql = f"""CASE WHEN header IS NULL THEN '{NO_HEADER_ERROR}'
                       WHEN is_cut_off THEN '{UNCLOSED_QUOTE_ERROR}'
                       WHEN most_fields > size(header) THEN '{EXTRA_FIELDS_ERROR}' END"""
    return parts.withColumn("problem", expr(error_sql)).selectExpr(
        *FILE_COLUMNS,
        "IF(problem IS NULL, encoding, NULL) AS encoding",
        "problem",
        "IF(problem IS NULL, header, NULL) AS header",
        "IF(problem IS NULL, slice(rows, IF(rows_before = 0, 2, 1), size(rows)), NULL) AS records",
        "greatest(rows_before, 1) AS first_record",
    )


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    quoted_content, suffix = (
        regexp_extract(field, _QUOTED_PARTS_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
