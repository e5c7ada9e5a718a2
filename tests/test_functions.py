"""Tests for column expressions on edge-case values, many of them deliberately malformed."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from gavelmart.functions import numbers, parsing, times
from gavelmart.schemas import INT, MONEY, TEXT, TIME, build_struct
from tests.support import collect_rows, table


def parse_texts(spark, parser, texts) -> dict:
    df = table(spark, build_struct(text=TEXT), [(text,) for text in texts])
    return dict(collect_rows(df.select("text", parser(col("text")))))


def test_parse_dollars(spark):
    expected = {
        "$1,204.75": Decimal("1204.75"),
        "-$5": 5,
        "$.5": Decimal("0.5"),
        "USD 7.": 7,
        "$0.005": Decimal("0.01"),
        "$0.00499999999999999999999999999999999999999999": 0,
        "0" * 60 + "3": 3,
        "$9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["$9999999999999999.995", "9" * 60, "$2.50 ea.", ".", "", "٣", None]
        ),
    }
    assert parse_texts(spark, parsing.parse_dollars, expected) == expected


def test_parse_amount(spark):
    expected = {
        "-1.005": Decimal("-1.01"),
        "-.5": Decimal("-0.5"),
        "7.": 7,
        **dict.fromkeys(["$5", "1e3", "+1", " 1", "1\n", "1.2.3", "-", "-.", ""]),
    }
    assert parse_texts(spark, parsing.parse_amount, expected) == expected


def test_parse_integer(spark):
    expected = {
        "007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "+1", " 1", "1\n", "1.0", "٣", "-", ""]),
    }
    assert (
        parse_texts(spark, lambda text: parsing.parse_integer(text, INT), expected)
        == expected
    )


def test_parse_listing_time(spark):
    expected = {
        "Dec-07-01 18:04:59": datetime(2001, 12, 7, 18, 4, 59),
        "\t12-07-99 18:04:59\r\n": datetime(2099, 12, 7, 18, 4, 59),
        "Apr-07-02 02:30:00 local\ntime": datetime(2002, 4, 7, 2, 30),
        "Feb-29-00 00:00:00": datetime(2000, 2, 29),
        **dict.fromkeys(
            ["Feb-29-01 00:00:00", "Jan-01-01 24:00:00", "Jan-01-01 23:59:60", ""]
        ),
        **dict.fromkeys(
            ["DEC-07-01 18:04:59", "13-07-01 18:04:59", "00-07-01 18:04:59", None]
        ),
        **dict.fromkeys(
            ["Dec-7-01 18:04:59", "Dec-07-01 18:04:591", "Dec-07-01 18:04:59\tx"]
        ),
    }
    assert parse_texts(spark, parsing.parse_listing_time, expected) == expected


def test_time_functions_ignore_session_timezone_dst(spark):
    row = ("2002-04-07 01:59:59.5", "2002-04-07 02:30:01.25")
    earlier, later = col("earlier"), col("later")
    result = table(spark, build_struct(earlier=TIME, later=TIME), [row]).select(
        times.hour_start(later),
        times.format_iso_time(later),
        times.seconds_between(earlier, later),
    )
    assert collect_rows(result) == [
        (datetime(2002, 4, 7, 2), "2002-04-07 02:30:01", 1801)
    ]


def test_percentages_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        (1, 800, "0.13"),
        (-1, 800, "-0.13"),
        (1, -800, "-0.13"),
        ("1249999999.99", "1000000000000", "0.12"),
        ("9999999999999999.99", "0.01", "99999999999999999900"),
        (1, 0, None),
        (None, 1, None),
    ]
    amounts = table(spark, build_struct(part=MONEY, whole=MONEY), cases)
    result = amounts.select(numbers.rounded_percent(col("part"), col("whole")))
    assert collect_rows(result) == [
        (percent and Decimal(percent),) for *_, percent in cases
    ]
