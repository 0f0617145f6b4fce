"""Column expressions for parsing and normalizing names, addresses, identifiers and numeric strings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from lastro.functions import ColumnOrName, as_column
from lastro.session import pickle_by_value

# Patterns for an address's state code, in priority order: after a slash, before a trailing postcode, as the last word.
STATE_PATTERNS = (
    r"/\s*([A-Z]{2})\b",
    r"\b([A-Z]{2})\s*\d{5}-?\d{3}$",
    r"\b([A-Z]{2})\s*$",
)
# Word characters used to emulate `\b`. Java's own `\b` treats combining marks differently and varies by version.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Null markers in delivered files. A marker must match the entire field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def full_name(
    first_name: ColumnOrName = "primeiro_nome", last_name: ColumnOrName = "ultimo_nome"
) -> Column:
    """Concatenate first and last name with a space, without trimming. Returns null if either is null."""
    return concat(first_name, lit(" "), last_name)


def extract_state_candidates(address: ColumnOrName) -> list[Column]:
    """Extract one candidate state code per pattern in `STATE_PATTERNS`, with null where there is no match."""
    matches = (
        regexp_extract(address, _to_java_regex(pattern), 1)
        for pattern in STATE_PATTERNS
    )
    return [nullif(code, lit("")) for code in matches]


def _to_java_regex(pattern: str) -> str:
    # Run the uppercase lookahead first to skip the expensive lookbehind at most positions.
    rewritten = pattern.replace(r"\b(", f"(?=[A-Z])(?<!{_WORD_CHARACTER})(").replace(
        r")\b", f")(?!{_WORD_CHARACTER})"
    )
    # (?U) enables Unicode whitespace and digit classes; (?d) makes line feed the only line terminator for `$`.
    return "(?Ud)" + rewritten


def extract_state_code(address: ColumnOrName) -> Column:
    """Extract the two-letter code from the first matching pattern. It is not validated against known states."""
    return coalesce(*extract_state_candidates(address))


def _normalize_nfd_lower(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD").str.lower()


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name for matching: strip accents, lowercase, trim and collapse repeated spaces."""
    # Spark has no built-in Unicode decomposition.
    decomposed = pandas_udf(pickle_by_value(_normalize_nfd_lower), "string")(name)
    return trim(regexp_replace(regexp_replace(decomposed, r"\p{M}+", ""), " {2,}", " "))


def normalize_tax_id(text: ColumnOrName) -> Column:
    """Strip non-digits from a CPF or CNPJ. Returns null unless 11 or 14 digits remain and are not all identical."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(digits.rlike(r"\A(?!(\d)\1*\z)(?:\d{11}|\d{14})\z"), digits)


def normalize_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address. Returns null if it has no `@`."""
    return when(as_column(text).contains("@"), lower(trim(text)))


def null_if_missing_token_sql(field_sql: str) -> Column:
    """Replace `MISSING_TOKENS` values with null in a field given as a SQL expression."""
    return expr(f"IF({field_sql} IN {MISSING_TOKENS}, NULL, {field_sql})")


def null_if_missing_token(field: Column) -> Column:
    """Replace `MISSING_TOKENS` values with null in a Column, such as a lambda argument.

    The expression is slower to build than with `null_if_missing_token_sql`.
    """
    return when(~field.isin(*MISSING_TOKENS), field)


def is_long(text: Column) -> Column:
    """Check whether a string is an optionally signed integer that fits in 64 bits, ignoring surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("long").isNotNull()


def is_decimal(text: Column) -> Column:
    """Check whether a string is numeric (optional sign, decimal point and exponent), ignoring surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def to_double(text: Column) -> Column:
    """Parse a string as a double. Returns null for invalid input such as `12,5` or `inf`."""
    return when(is_decimal(text), text).try_cast("double")


def to_long(text: Column) -> Column:
    """Parse a string as a long, accepting spreadsheet forms such as `7.0` or `7E2`. Returns null for non-integers."""
    decimal_value = when(is_decimal(text), text).try_cast("decimal(38,18)")
    return coalesce(
        text.try_cast("long"),
        when(decimal_value % 1 == 0, decimal_value).try_cast("long"),
    )
