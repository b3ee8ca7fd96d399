"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.functions import dates, names, parsing, ratings, text
from newsgauge.model import Period
from newsgauge.operators.calendar import build_calendar


def evaluate(spark, expression, values) -> dict:
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return dict(df.select("x", expression).collect())


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_event_id,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["", "9" * 19, "-1", "+1", " 1", "1\n", "1.0", "٧"],
        ),
        (parsing.parse_count, {"0": 0, "9" * 9: 10**9 - 1}, ["1" * 10, "UNKWN"]),
        (
            parsing.parse_rating,
            {"7": Decimal("7.0"), "-10.0": Decimal("-10.0"), "99.9": Decimal("99.9")},
            ["100", "1.25", ".5", "5.", "+1", "1e1", "3,4", "1.0 "],
        ),
        (
            parsing.parse_day,
            {"20190205": date(2019, 2, 5), "20200229": date(2020, 2, 29)},
            ["20190229", "20191301", "20190100", "2019025", "201902051", "00000101"],
        ),
        (
            parsing.parse_time,
            {"20190310023000": datetime(2019, 3, 10, 2, 30)},
            [
                "20190230100000",
                "20190205240000",
                "20190205106000",
                "20190205100060",
                "20190205",
            ],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, parse, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert evaluate(spark, parse("x"), expected) == expected


def test_date_from_key_returns_null_for_invalid_dates(spark):
    def to_date(key: int) -> date | None:
        try:
            return date(key // 10000, key // 100 % 100, key % 100)
        except ValueError:
            return None

    keys = [
        *range(20190000, 20191400),
        *range(20200200, 20200300),
        -20190101,
        2**31 - 1,
    ]
    assert evaluate(spark, dates.date_from_key("x"), keys) == {
        key: to_date(key) for key in keys
    }


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        (["0.1", "0", "0", "0"], "0.03"),
        (["-0.1", "0", "0", "0"], "-0.03"),
        # 0.0049975, which would become 0.01 if it were rounded to five places first.
        (["10.0", *["0"] * 2000], "0.00"),
        (["10.0", "10.0", "10.0", "-2.0", None], "7.00"),
        ([None], None),
    ],
)
def test_mean_rating_rounds_once_half_away_from_zero(spark, values, mean):
    column = pa.array(
        [value and Decimal(value) for value in values], pa.decimal128(3, 1)
    )
    df = spark.createDataFrame(pa.table({"x": column}))
    assert df.select(ratings.rounded_mean_rating("x")).first()[0] == (
        mean and Decimal(mean)
    )


def test_normalize_outlet_only_lowercases_ascii_and_trims_spaces(spark):
    expected = {
        " Post.EXAMPLE ": "post.example",
        "ÉCHO": "Écho",
        "\tA": "\ta",
        " ": None,
    }
    assert evaluate(spark, text.normalize_outlet("x"), expected) == expected


def test_normalize_name_ignores_formatting_differences(spark):
    variants = ["Café d'Or", " CAFE\u0301  D’OR ", '"cafe dor', "THE CAFE-DOR"]
    expected = {
        **dict.fromkeys(variants, "CAFE DOR"),
        "THEBES": "THEBES",
        "新闻": "新闻",
        "?!": None,
    }
    assert evaluate(spark, names.normalize_name(F.col("x")), expected) == expected


def test_calendar_uses_sunday_based_weekdays_and_iso_weeks(spark):
    calendar_df = build_calendar(spark, Period(date(2019, 1, 1), date(2019, 12, 31)))
    days = {row.datekey: tuple(row[2:]) for row in calendar_df.collect()}
    assert len(days) == 365
    assert days[20190106] == ("Sunday", 0, 6, 6, 1, "January", 1, 2019, None)
    assert days[20191230] == ("Monday", 1, 30, 364, 1, "December", 12, 2019, None)


def test_calendar_is_empty_when_start_is_after_end(spark):
    assert build_calendar(spark, Period(date(2019, 1, 5), date(2019, 1, 1))).isEmpty()
