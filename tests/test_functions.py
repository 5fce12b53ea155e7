from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pointsmith.clock import month_ends, window_start
from pointsmith.functions.calendar import day_period, recency_band, weekday_code
from pointsmith.functions.timestamps import (
    parse_date,
    epoch_seconds,
    from_epoch_seconds,
    parse_timestamp,
)
from tests.awkward import EDGE_CASE_TIMESTAMPS


def evaluate(spark, values, data_type, *columns):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]


def reference_parse_day(text):
    try:
        day = date.fromisoformat(text[:10])
    except (TypeError, ValueError):
        return None
    return day if day.isoformat() == text[:10] else None


def reference_parse_time(text):
    prefix = (text or "")[:19].rstrip(" ")
    try:
        ts = datetime.fromisoformat(prefix).replace(tzinfo=None)
    except ValueError:
        return None
    valid_strings = {
        ts.isoformat(sep)[:length] for sep in " T" for length in (10, 16, 19)
    }
    return ts if prefix in valid_strings else None


def test_dates_and_timestamps_are_parsed_strictly(spark):
    # Fuzz valid timestamps by replacing or dropping characters, or truncating the string.
    rng, texts = Random(0), list(EDGE_CASE_TIMESTAMPS)
    for _ in range(20_000):
        characters = list(
            rng.choice(("2024-02-29 23:59:59.120000", "0001-10-01T00:00    "))
        )
        for _ in range(rng.randrange(3)):
            characters[rng.randrange(19)] = rng.choice([*"0123456789 -:TZ+.\n\t٣", ""])
        texts.append("".join(characters)[: rng.choice((30, 30, rng.randrange(20)))])
    actual = evaluate(
        spark, texts, "string", parse_date("value"), parse_timestamp("value")
    )
    assert dict(zip(texts, actual)) == {
        text: (reference_parse_day(text), reference_parse_time(text)) for text in texts
    }


def test_epoch_seconds_ignores_dst_and_floors_fractions(spark):
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500),
        datetime(2025, 3, 9, 2, 30),
        datetime(9999, 12, 30, 23, 59, 59, 999_999),
    ]
    seconds = epoch_seconds(col("value"))
    actual = evaluate(
        spark, timestamps, "timestamp_ntz", seconds, from_epoch_seconds(seconds)
    )
    assert actual == [
        ((ts - datetime(1970, 1, 1)) // timedelta(seconds=1), ts.replace(microsecond=0))
        for ts in timestamps
    ]


def test_periods_change_on_the_hour(spark):
    timestamps = [
        datetime(2025, 1, 1, hour, 59) for hour in (0, 6, 7, 12, 13, 18, 19, 23)
    ]
    periods = evaluate(spark, [*timestamps, None], "timestamp_ntz", day_period("value"))
    assert periods[0:8:2] == periods[1:8:2] == ["Madrugada", "Manhã", "Tarde", "Noite"]
    assert periods[8] == "Madrugada"


def test_weekdays_start_on_sunday(spark):
    timestamps = [datetime(2024, 1, 7), datetime(2024, 1, 13, 23, 59), None]
    assert evaluate(spark, timestamps, "timestamp_ntz", weekday_code("value")) == [
        "0",
        "6",
        None,
    ]


def test_recency_bands(spark):
    bands = evaluate(
        spark, [0, 6, 7, 27, 28, None], "int", recency_band(col("value"), (28, 7))
    )
    assert bands == ["d7", "d7", "d28", "d28", "lapsed", None]


@given(
    st.dates(min_value=date(2000, 1, 1)),
    st.sampled_from((0, 1, 86_399)),
    st.integers(1, 99),
)
def test_window_starts_at_earliest_day_within_lookback(day, seconds, days):
    def start_of_day(value):
        return datetime(value.year, value.month, value.day)

    as_of = start_of_day(day) + timedelta(seconds=seconds)
    age = as_of - start_of_day(window_start(as_of, days))
    assert age <= timedelta(days=days) < age + timedelta(days=1)


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (date(2024, 1, 31), date(2024, 3, 30), [date(2024, 1, 31), date(2024, 2, 29)]),
        (date(2024, 12, 1), date(2024, 12, 31), [date(2024, 12, 31)]),
        (date(2024, 5, 1), date(2024, 5, 30), []),
    ],
)
def test_month_ends(first, last, expected):
    assert month_ends(first, last) == expected
