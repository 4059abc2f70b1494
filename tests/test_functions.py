"""Tests for column expressions, using inputs with known results."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from playmart.functions import conditions, text, times
from playmart.functions.geo import great_circle_km
from playmart.functions.times import WeekdayNumbering
from tests.comparing import assert_rows, collect_rows
from tests.samples import at, make_dataframe

# Timestamps around a leap day, two ISO year boundaries, a DST transition and the Unix epoch.
TIMESTAMPS_MS = [
    1541106106796,
    1543190379796,
    1709251199999,
    1735516800000,
    1609459200000,
]
TIMESTAMPS_MS += [1712412000000, 0, -1, -86_400_001]


def assert_expression_results(spark, column_fn, cases: dict) -> None:
    df = make_dataframe(spark, "value string", [(value,) for value in cases])
    assert dict(collect_rows(df.select("value", column_fn("value")))) == cases


@pytest.mark.parametrize(
    ("numbering", "weekday_of"),
    [
        (WeekdayNumbering.MONDAY_0, lambda timestamp: timestamp.weekday()),
        (WeekdayNumbering.SUNDAY_0, lambda timestamp: timestamp.isoweekday() % 7),
        (WeekdayNumbering.SUNDAY_1, lambda timestamp: timestamp.isoweekday() % 7 + 1),
    ],
)
def test_time_parts_are_utc(spark, numbering, weekday_of):
    timestamps_df = make_dataframe(spark, "ts long", [(ms,) for ms in TIMESTAMPS_MS])
    parts_df = timestamps_df.withColumns(
        {"at": times.ms_to_timestamp("ts"), **times.time_parts("ts", numbering)}
    )
    expected = [
        (t, t.hour, t.day, t.isocalendar().week, t.month, t.year, weekday_of(t))
        for t in map(at, TIMESTAMPS_MS)
    ]
    assert_rows(parts_df.drop("ts"), expected)


def test_timestamps_round_down_to_period_start(spark):
    timestamps_df = make_dataframe(spark, "ts long", [(ms,) for ms in TIMESTAMPS_MS])
    second_start = times.ms_to_timestamp("ts", times.SECOND_MS)
    expected = [
        (
            t.replace(microsecond=0),
            t.date() - dt.timedelta(t.weekday()),
            t.date().replace(day=1),
        )
        for t in map(at, TIMESTAMPS_MS)
    ]
    assert_rows(
        timestamps_df.select(
            second_start, times.week_start("ts"), times.month_start("ts")
        ),
        expected,
    )


def test_conditions_return_false_for_null_input(spark):
    nulls_df = make_dataframe(
        spark, "page string, level string, user_id string, ts long", [(None,) * 4]
    )
    predicates = [
        conditions.is_play(),
        conditions.at_level(conditions.PAID),
        conditions.has_time_and_user(),
        conditions.is_positive_finite("ts"),
    ]
    assert collect_rows(nulls_df.select(*predicates)) == [(False,) * 4]


def test_parse_id_accepts_only_ascii_digits(spark):
    invalid_ids = ["", " 7", "7\n", "+7", "-7", "42.0", "1e3", "٧", "1" * 19, None]
    cases = {"007": 7, "9" * 18: int("9" * 18)} | dict.fromkeys(invalid_ids)
    assert_expression_results(spark, text.parse_id, cases)


def test_parse_decimal_accepts_only_plain_notation(spark):
    cases = {"-201.5": -201.5, "3": 3.0} | dict.fromkeys(
        [".5", "5.", "1e2", "NaN", "201.5 s"]
    )
    assert_expression_results(spark, text.parse_decimal, cases)


def test_extracts_regions_from_location_suffix(spark):
    unknown_cases = {
        location: ["unknown"] for location in (None, "Aa,QB", "Aa, ", "Aa, -")
    }
    assert_expression_results(
        spark,
        text.regions,
        {"Aa-Bb, QB-QD": ["QB", "QD"], "A, B, QF": ["QF"]} | unknown_cases,
    )


def test_extracts_platform_from_first_entry_in_parentheses(spark):
    known_cases = {
        '"T/5 (Slate 11; x64)"': "Slate 11",
        "T ( Phone ) (b)": "Phone",
        "T (open": "open",
    }
    assert_expression_results(
        spark,
        text.platform,
        known_cases | dict.fromkeys([None, "T/5", "T ( ;)"], "unknown"),
    )


def test_great_circle_distance_across_date_line_and_pole(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (10.1, 20.1, 10.1, 20.1),
    ]
    points_df = make_dataframe(spark, "a double, b double, c double, d double", pairs)
    distances = collect_rows(points_df.select(great_circle_km(*map(col, "abcd"))))
    one_degree_km = pytest.approx(111.19493, abs=1e-5)
    assert distances == [(one_degree_km,), (one_degree_km,), (0.0,)]
