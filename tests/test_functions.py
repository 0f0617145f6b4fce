import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from lastro.functions import money, text, times
from lastro.session import settings, create_small_dataframe
from tests.support import column_by_key


def evaluate(spark, expression, inputs):
    """Evaluate an expression over the `value` column and return a dict mapping each input to its result."""
    inputs = list(inputs)
    df = create_small_dataframe(
        spark, [{"index": index, "value": value} for index, value in enumerate(inputs)]
    )
    results = column_by_key(df.select("index", expression.alias("result")), "result")
    return {value: results[index] for index, value in enumerate(inputs)}


@pytest.fixture(params=["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def any_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_timestamp_strings_are_parsed_as_utc(spark, any_zone):
    expected = {
        "2024-01-31": datetime(2024, 1, 31),
        "  2024-01-31 23:30:00 ": datetime(2024, 1, 31, 23, 30),
        "2024-01-31T23:30:00.5Z": datetime(2024, 1, 31, 23, 30, 0, 500_000),
        "2024-01-31 23:30:00.123456 UTC": datetime(2024, 1, 31, 23, 30, 0, 123_456),
        "2024-01-31 23:30:00-03:00": datetime(2024, 2, 1, 2, 30),
        "2024-01-01 00:00:00+05:30": datetime(2023, 12, 31, 18, 30),
        # This time falls in a daylight saving time gap in São Paulo.
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    }
    assert evaluate(spark, times.utc_instant("value"), expected) == expected


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    invalid_inputs = (
        "",
        "now",
        "2024",
        "2024-1-5",
        "10:30:00",
        "2024-01-31Z",
        "2024-01-31 23:30",
        "2024-01-31 24:00:00",
        "2023-02-29 10:00:00",
        "0000-00-00 00:00:00",
        "2024-01-31 23:30:00.1234567",
        "2024-01-31 23:30:00 America/Bahia",
        "2024-01-31 23:30:00\n",
        "17/08/2023 14:05",
        None,
    )
    for parse in (times.utc_instant, times.wall_clock):
        assert evaluate(spark, parse("value"), invalid_inputs) == dict.fromkeys(
            invalid_inputs
        )


def test_timestamp_parsers_accept_additional_formats(spark, any_zone):
    expected = {
        "17/08/2023 14:05": datetime(2023, 8, 17, 14, 5),
        "2023-08-17": datetime(2023, 8, 17),
        "x": None,
    }
    for parse in (times.utc_instant, times.wall_clock):
        assert (
            evaluate(spark, parse("value", ["dd/MM/yyyy HH:mm"]), expected) == expected
        )


def test_month_labels_use_utc(spark, any_zone):
    expected = {
        "2024-01-31 23:30:00-03:00": "2024-02",
        "2024-01-31 23:59:59.999999": "2024-01",
        "1969-12-31 23:59:59": "1969-12",
        "junk": "NaT",
    }
    assert (
        evaluate(
            spark,
            times.month_label(times.utc_month(times.utc_instant("value"))),
            expected,
        )
        == expected
    )


def test_calendar_day_parses_only_valid_day_first_dates(spark):
    expected = {"1/2/1990": date(1990, 2, 1), "29/02/2000": date(2000, 2, 29)}
    expected |= dict.fromkeys(
        ["31/02/2000", "1990-02-01", "1/2/90", "001/2/1990", "1/2/1990 10:00", ""]
    )
    assert evaluate(spark, times.calendar_day("value"), expected) == expected


def test_age_uses_365_day_years_and_rounds_down(spark):
    expected = {
        "20/06/1974": 50,
        "05/01/1985": 40,
        "01/01/2025": 0,
        "02/01/2025": -1,
        "junk": None,
    }
    assert (
        evaluate(
            spark, times.age_years(times.calendar_day("value"), times.AS_OF), expected
        )
        == expected
    )


def test_tenure_uses_whole_wall_clock_days_and_rounds_half_to_even(spark, any_zone):
    expected = {
        "2024-12-17 12:00:00": 0,
        "2024-11-17 12:00:00": 2,
        "2024-11-17 12:00:00.000001": 1,
        "2024-10-18 12:00:00": 2,
        "2024-11-17 11:00:00-03:00": 2,
        "2025-01-16 12:00:00": 0,
        "2025-01-16 12:00:00.000001": -1,
        "junk": None,
    }
    assert (
        evaluate(
            spark, times.tenure_months(times.wall_clock("value"), times.AS_OF), expected
        )
        == expected
    )


def test_extract_state_code_uses_first_matching_pattern(spark):
    expected = {
        "Rua A, 1 90000-000 Cidade / RS": "RS",
        "Rua A /\N{NO-BREAK SPACE}RS": "RS",
        "Rua A, Cidade SP 01310-916": "SP",
        "Rua A, Cidade SP01310916": "SP",
        "Rua A, Cidade SP 01310-916\n": "SP",
        "Rua A, Cidade SP 01310-916\r\n": None,
        "Rua A, Cidade - MG": "MG",
        "Rua A / PE, Cidade MG": "PE",
        "Rua A, 10/AP 3, Cidade / RS": "AP",
        "Rua A / XX": "XX",
        "Rua A, Cidade - SP, 01310-916": None,
        "Rua A / rs": None,
        "PARAÍBA": None,
        "Lote 3 /KM²": None,
        None: None,
    }
    assert evaluate(spark, text.extract_state_code("value"), expected) == expected


def test_normalize_name_standardizes_case_accents_and_whitespace(spark):
    expected = {
        "  JOÃO   d'Ávila ": "joao d'avila",
        "Joa\N{COMBINING TILDE}o": "joao",
        "Søren": "søren",
        None: None,
    }
    assert evaluate(spark, text.normalize_name("value"), expected) == expected


def test_tax_ids_and_emails_are_normalized_or_null_if_invalid(spark):
    # These tax IDs and email addresses are synthetic.
    tax_ids = {"123.456.789-01": "12345678901", "12.345.678/0001-90": "12345678000190"}
    tax_ids |= dict.fromkeys(["000.000.000-00", "1234567890", "não informado"])
    assert evaluate(spark, text.normalize_tax_id("value"), tax_ids) == tax_ids
    emails = {" Ana@X.Test ": "ana@x.test", "não informado": None}
    assert evaluate(spark, text.normalize_email("value"), emails) == emails


def test_numeric_string_parsing(spark):
    longs = {
        "007": 7,
        " -7 ": -7,
        "7.0": 7,
        "7E2": 700,
        "9007199254740993": 9007199254740993,
    }
    longs |= dict.fromkeys(["7.5", "12,5", "9223372036854775808", "x"])
    assert evaluate(spark, text.to_long(col("value")), longs) == longs
    doubles = {"1.": 1.0, "-.5": -0.5, "+1e3": 1000.0} | dict.fromkeys(
        ["12,5", "inf", "1d", "0x1p3", ".", "٣"]
    )
    assert evaluate(spark, text.to_double(col("value")), doubles) == doubles


def test_clip_bounds_amounts_and_returns_null_for_missing_values(spark):
    expected = {3e6: 1e6, -2e6: -1e6, 1e6: 1e6, -5.5: -5.5, math.nan: None, None: None}
    assert evaluate(spark, money.clip("value"), expected) == expected


def test_balance_ratio_handles_zero_negative_and_missing_balances(spark):
    expected = {4.0: 0.5, 0.0: 2e6, -4.0: -0.5, math.nan: None, None: None}
    assert (
        evaluate(spark, money.balance_ratio(lit(-2.0), "value"), expected) == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_are_exact_regardless_of_partitioning(spark, partitions):
    amounts = spark.range(0, 100_000, 1, partitions).selectExpr(
        "(id * 37 % 9973) / 100 AS amount"
    )
    assert (
        amounts.agg(money.total("amount")).first()[0]
        == sum(n * 37 % 9973 for n in range(100_000)) / 100
    )


def test_totals_preserve_sub_cent_precision(spark):
    assert spark.range(1000).agg(money.total(lit(0.004))).first()[0] == pytest.approx(4)
