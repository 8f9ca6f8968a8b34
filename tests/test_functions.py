"""Tests for column expressions, covering boundary values and parity with Python's string and date handling."""

import sys
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from broadsheet.functions import labels, measures, text, times
from broadsheet.warehouse.calendar import build_calendar
from tests.builders import parse_utc, make_df, collect_sorted_rows


@pytest.fixture
def check(spark):
    """Assert that a function maps each input, a value or a tuple of the given types, to its expected value."""

    def assert_cases(function, types: str, cases: dict) -> None:
        ddl = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(types.split())
        )
        input_df = make_df(
            spark, ddl, [key if isinstance(key, tuple) else (key,) for key in cases]
        )
        actual = (
            input_df.select(function(*map(F.col, input_df.columns)))
            .toArrow()[0]
            .to_pylist()
        )
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_age_group(check):
    bands = {
        None: "Unknown",
        -1: "<18",
        17: "<18",
        18: "18-24",
        24: "18-24",
        25: "25-34",
        35: "35-44",
        54: "45-54",
    }
    check(labels.age_group, "INT", bands | {55: "55+"})


def test_follower_tier(check):
    tiers = {
        None: "nano",
        9_999: "nano",
        10_000: "micro",
        100_000: "mid",
        500_000: "macro",
        1_000_000: "mega",
    }
    check(labels.follower_tier, "INT", tiers)


def test_edu_level_requires_exact_match(check):
    check(
        labels.edu_level,
        "STRING",
        {
            "SMA": 1,
            "D3": 2,
            "S1": 3,
            "S2": 4,
            "S3": 5,
            "s1": 0,
            "S1 ": 0,
            "": 0,
            None: 0,
        },
    )


def test_device_class(check):
    classes = {
        "tablet MOBILE": "mobile",
        "TABLET": "tablet",
        "iPhone": "desktop",
        " ": "desktop",
        "": "unknown",
    }
    check(labels.device_class, "STRING", classes | {None: "unknown"})


def test_channel_category_prefers_slug(check):
    cases = {
        ("1", " x"): " x",
        ("10", ""): "bisnis",
        ("11", None): "other",
        (None, None): "other",
    }
    check(labels.channel_category, "STRING STRING", cases)


def test_whitespace_matches_python_isspace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_clean_text_and_word_count_match_python(check):
    texts = [f"{char}a{char}{char}b{char}" for char in map(chr, range(0x3001))]
    check(
        text.clean_text,
        "STRING",
        {value: value.strip() for value in texts} | {"": None, " \n": None, None: None},
    )
    check(
        text.word_count,
        "STRING",
        {value: len(value.split()) for value in texts} | {"": 0, " ": 0, None: 0},
    )


def test_text_is_stripped_before_truncating_by_code_points(check):
    emojis = "\N{GRINNING FACE}" * 4
    check(
        lambda column: text.clean_text(column, 3),
        "STRING",
        {"\t ab cd ": "ab ", emojis: emojis[:3]},
    )
    check(text.content_length, "STRING", {emojis: 4, " ": 1, None: 0})


def test_join_paragraphs(check):
    check(
        text.join_paragraphs,
        "STRING STRING",
        {("a", "b"): "a\n\nb", (None, "b"): "b", (None, None): None},
    )


def test_integer_parsing_defaults_to_zero_for_invalid_input(check):
    invalid_cases = dict.fromkeys(["2147483648", "1.2k", "7.0", "7\n", "", None], 0)
    check(
        text.whole_number,
        "STRING",
        {"7": 7, "-3": -3, "2147483647": 2**31 - 1} | invalid_cases,
    )


def test_parse_iso_timestamp(check):
    valid = {
        "2024-01-02": parse_utc("2024-01-02"),
        "2024-01-02T03:04": parse_utc("2024-01-02T03:04"),
        "2024-01-02T03:04Z": parse_utc("2024-01-02T03:04"),
        "2024-01-02 03:04:05.1234567": parse_utc("2024-01-02T03:04:05.123456"),
        "2024-01-02T03:04:05+07:00": parse_utc("2024-01-01T20:04:05"),
        "2024-01-02T03:04-0330": parse_utc("2024-01-02T06:34"),
    }
    invalid = [
        "2024",
        "12:30:00",
        "2024-1-2",
        "2024-02-30",
        "2024-01-02T25:00:00Z",
        " 2024-01-02",
        "2024-01-02\n",
        "",
        None,
    ]
    check(times.parse_iso_timestamp, "STRING", valid | dict.fromkeys(invalid))


def test_elapsed_days_are_floored(check):
    start = parse_utc("2024-01-01T23:00")
    microsecond = timedelta(microseconds=1)
    deltas = [
        timedelta(hours=23),
        timedelta(hours=24),
        -microsecond,
        timedelta(hours=-24),
        timedelta(days=2_000_000) - microsecond,
    ]
    cases = {(start, start + delta): delta.days for delta in deltas}
    check(times.elapsed_days, "TIMESTAMP TIMESTAMP", cases | {(start, None): None})


def test_local_day_begins_seven_hours_before_utc(check):
    date_keys = {
        parse_utc("2023-12-31T16:59:59.999999"): 20231231,
        parse_utc("2023-12-31T17:00"): 20240101,
        None: None,
    }
    check(times.local_date_key, "TIMESTAMP", date_keys)


def test_time_parts_use_utc_before_and_after_epoch(check):
    timestamps = [
        parse_utc("1969-12-31T23:59:59.999999"),
        parse_utc("1970-01-01"),
        parse_utc("2024-03-31T23:30"),
        parse_utc("2024-04-01T00:10"),
    ]
    check(times.hour_of_day, "TIMESTAMP", {ts: ts.hour for ts in timestamps})
    check(times.utc_date, "TIMESTAMP", {ts: ts.date() for ts in timestamps})
    check(times.month_label, "TIMESTAMP", {ts: f"{ts:%Y%m}" for ts in timestamps})
    check(
        times.hour_start,
        "TIMESTAMP",
        {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps},
    )


def test_duration_minutes(check):
    minutes = {
        seconds: round(Decimal(seconds) / 60, 2)
        for seconds in [*range(-200, 200), 2**31 - 1, -(2**31)]
    }
    check(measures.duration_minutes, "INT", minutes | {0: None, None: None})


def test_ratios_are_rounded_once_half_away_from_zero(check):
    cases = {
        (202, 201): Decimal("1.00"),
        (201, 200): Decimal("1.01"),
        (-201, 200): Decimal("-1.01"),
    }
    null_cases = {(1, 0): None, (None, 0): None, (10**8, 1): None}
    check(
        lambda total, count: measures.rounded_ratio(total, count, 10, 2),
        "BIGINT BIGINT",
        cases | null_cases,
    )


def test_calendar_matches_python_for_all_dates(spark):
    days = [date(2016, 1, 1) + timedelta(days=offset) for offset in range(7_305)]
    numeric_formats = {
        "date_key": "%Y%m%d",
        "day_of_week": "%u",
        "day_of_month": "%d",
        "day_of_year": "%j",
        "week_of_year": "%W",
    }
    numeric_formats |= {"month_num": "%m", "year": "%Y"}
    expected = [
        (day, f"{day:%A}", f"{day:%B}", (day.month + 2) // 3, day.weekday() > 4)
        + tuple(int(day.strftime(pattern)) for pattern in numeric_formats.values())
        for day in days
    ]
    columns = [
        "full_date",
        "day_name",
        "month_name",
        "quarter",
        "is_weekend",
        *numeric_formats,
    ]
    assert collect_sorted_rows(build_calendar(spark), *columns) == expected
