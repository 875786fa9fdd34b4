"""Tests that compare column expressions with plain Python results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorloom.functions import clock, geo, values, vectors
from tests.building import create_df, settings

UNPARSEABLE_VALUES = [None, "", " ", "n/a", "NaN", "Infinity", "-", "١٢"]


def evaluate(spark, data_type, inputs, expression):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "bigint",
            {"0": 0, "007": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "-1", "+1", "1.0", "1 ", "1\n"],
        ),
        (
            "double",
            {"-1": -1.0, "+1.50": 1.5, "4.00078E+12": 4.00078e12},
            ["1e999", "1,000", "0x1p3", "1d", " 1"],
        ),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2018-02-29", "2018-2-3", "2018-02-03 00:00:00", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {
                "2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30),
                "2022-01-01 00:00:00.02": datetime(2022, 1, 1, microsecond=20_000),
            },
            [
                "2018-03-11",
                "2018-03-11T02:30:00",
                "2018-03-11 24:00:00",
                "2018-03-11 02:30:00.1234567",
            ],
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, ansi, data_type, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable + UNPARSEABLE_VALUES)}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, "string", expected, values.read_as("value", data_type)
        ) == list(expected.values())


def test_unsupported_type_raises(spark):
    with pytest.raises(ValueError, match="decimal"):
        values.read_as("value", "decimal")


def test_thousands_separators_are_ignored(spark):
    inputs = ["1,234.0", "56", "n/a", None]
    assert evaluate(
        spark, "string", inputs, values.read_number_with_separators("value")
    ) == [1234.0, 56.0, None, None]


def test_non_finite_values_become_null(spark):
    finite = [-1.7e308, 5e-324, 0.0, 2.5]
    actual = evaluate(
        spark,
        "double",
        [*finite, math.nan, math.inf, -math.inf, None],
        values.finite_or_null("value"),
    )
    assert actual == [*finite, None, None, None, None]


def test_floor_division_is_exact(spark):
    numbers = [-7, -6, 0, 7, 2**62 + 1]
    assert evaluate(spark, "bigint", numbers, values.floor_divide("value", 3)) == [
        number // 3 for number in numbers
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2018, 3, 11, 2, 30),
        datetime(2017, 11, 5, 1, 59, 59, 999_000),
        datetime(1969, 12, 31, 23, 30),
    ]
    expression = F.struct(
        clock.floor_hour("value"),
        clock.add_hours("value", 24),
        clock.epoch_millis("value"),
        clock.from_epoch_millis(clock.epoch_millis("value")),
        clock.format_timestamp("value"),
    )
    assert [
        tuple(row) for row in evaluate(spark, "timestamp_ntz", timestamps, expression)
    ] == [
        (
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp + timedelta(days=1),
            (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
            timestamp,
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
        )
        for timestamp in timestamps
    ]


def test_time_range_excludes_start_and_includes_end(spark):
    start = datetime(2018, 1, 1)
    end = datetime(2018, 1, 2)
    timestamps = [
        start,
        start + timedelta(microseconds=1),
        end,
        end + timedelta(microseconds=1),
        None,
    ]
    in_range = evaluate(
        spark, "timestamp_ntz", timestamps, clock.in_time_range("value", start, end)
    )
    assert in_range == [False, True, True, False, None]


def test_cyclical_features_are_periodic(spark):
    origin = datetime(2018, 3, 10)
    features = clock.cyclical_features(clock.hours_since("value", origin))
    timestamps = [origin + timedelta(hours=hours) for hours in (6, 168, 8760)]
    expression = F.struct(*(feature.alias(name) for name, feature in features.items()))
    morning, week, year = evaluate(spark, "timestamp_ntz", timestamps, expression)
    assert (morning.day_sin, morning.day_cos, morning.week_sin) == (
        1,
        0,
        round(math.sin(math.tau / 28), 6),
    )
    assert (week.week_sin, week.week_cos, year.year_sin, year.year_cos) == (0, 1, 0, 1)


def test_ticks_are_converted_to_timestamps(spark):
    start = datetime(2022, 1, 1)
    ticks = [0, 1, 10**9 + 1]
    actual = evaluate(
        spark, "bigint", ticks, clock.tick_to_timestamp("value", 50, start)
    )
    assert actual == [start + timedelta(milliseconds=20 * tick) for tick in ticks]


def test_coordinate_keys_have_six_decimals_and_no_negative_zero(spark):
    actual = evaluate(
        spark,
        "double",
        [-0.0000004, -0.0000005, 41.5, None],
        geo.coordinate_key("value", F.lit(1e-7)),
    )
    assert actual == [
        "0.000000, 0.000000",
        "-0.000001, 0.000000",
        "41.500000, 0.000000",
        None,
    ]


def test_great_circle_distance_across_antimeridian(spark):
    (metres,) = evaluate(
        spark,
        "double",
        [0.0],
        geo.great_circle_m("value", F.lit(179.5), "value", F.lit(-179.5)),
    )
    assert metres == pytest.approx(geo.EARTH_RADIUS_M * math.pi / 180)


def test_classes_are_encoded_and_decoded(spark):
    classes = ["jog", "sit", "wlk"]
    index = vectors.class_index("value", classes)
    expression = F.struct(
        index, vectors.one_hot(index, 3), vectors.class_name(index, classes)
    )
    assert [
        tuple(row)
        for row in evaluate(spark, "string", ["wlk", "jog", "swim", None], expression)
    ] == [
        (2, [0, 0, 1], "wlk"),
        (0, [1, 0, 0], "jog"),
        (None, [0, 0, 0], None),
        (None, [0, 0, 0], None),
    ]


def test_argmax_returns_first_class_on_tie(spark):
    assert evaluate(
        spark,
        "array<double>",
        [[0.2, 0.4, 0.4]],
        vectors.argmax_class("value", ["a", "b", "c"]),
    ) == ["b"]
