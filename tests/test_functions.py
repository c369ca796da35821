"""Test column expressions against hand-computed values."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from larder.conventions import FINANCE_WEEK_ANCHOR
from larder.functions import amounts, times, units
from larder.functions.columns import is_on_days
from tests.records import parse_ts, day


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_invalid_timestamp_strings_parse_to_null(evaluate):
    inputs = [
        None,
        "",
        "N/A",
        "0000",
        "0000-00-00",
        "0000-00-00T00:00:00Z",
        "now",
        "epoch",
        "clock not set",
    ]
    assert set(evaluate(times.parse_time("text"), "text string", inputs)) == {None}
    assert set(evaluate(times.parse_date("text"), "text string", inputs)) == {None}


def test_business_date_rolls_over_at_1830_utc(evaluate):
    inputs = ["2025-03-01T18:29:59Z", "2025-03-01T18:30:00Z"]
    business_dates = evaluate(
        times.business_date(times.parse_time("text")), "text string", inputs
    )
    assert business_dates == [day("2025-03-01"), day("2025-03-02")]


@pytest.mark.parametrize(
    "text", ["2025-03-09 02:30:15", "2025-11-02 01:30:15", "1969-12-31 23:30:15"]
)
def test_time_arithmetic_ignores_daylight_saving(evaluate, text):
    ts = times.parse_time("text")
    expression = F.array(
        times.from_epoch_seconds(times.to_epoch_seconds(ts)),
        times.time_bucket_start(ts, times.HOUR),
    )
    assert evaluate(expression, "text string", [text]) == [
        [parse_ts(text), parse_ts(text).replace(minute=0, second=0)]
    ]


def test_minute_diff_counts_minute_boundaries(evaluate):
    start = parse_ts("2025-08-01 10:00:59")
    end = parse_ts("2025-08-01 10:01:00")
    rows = [(start, end), (end, start), (end, end + timedelta(seconds=59))]
    assert evaluate(
        times.minute_diff("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows
    ) == [1, -1, 0]


def test_week_start_handles_dates_before_and_after_anchor(evaluate):
    dates = [day("2024-12-31"), day("2025-01-07"), day("2025-01-08")]
    week_starts = evaluate(
        times.week_start("day", FINANCE_WEEK_ANCHOR), "day date", dates
    )
    assert week_starts == [day("2024-12-25"), day("2025-01-01"), day("2025-01-08")]


def test_clock_skew_correction_requires_exact_firmware_match(evaluate):
    ts = parse_ts("2025-04-01 03:00")
    rows = [(ts, firmware) for firmware in ("2.1.4", "2.1.40", None)]
    corrected = evaluate(
        times.correct_clock_skew("time", "firmware"),
        "time timestamp_ntz, firmware string",
        rows,
    )
    assert corrected == [parse_ts("2025-03-31 20:00"), ts, ts]


def test_explicit_unit_overrides_vendor_default(evaluate):
    rows = [
        (50.0, None, "COLDEYE"),
        (5.0, "C", "COLDEYE"),
        (50.0, None, "coldeye"),
        (None, "F", None),
    ]
    celsius = units.to_celsius("value", units.resolve_unit("unit", "vendor"))
    assert evaluate(celsius, "value double, unit string, vendor string", rows) == [
        10.0,
        5.0,
        50.0,
        None,
    ]


def test_band_flags_use_inclusive_bounds_and_propagate_nulls(evaluate):
    flags = F.array(*units.band_flags("celsius").values())
    assert evaluate(flags, "celsius double", [1.0, 2.0, 8.0, 9.0, None]) == [
        [False, True],
        [False, False],
        [False, False],
        [True, False],
        [None, None],
    ]


def test_converts_cases_to_eaches(evaluate):
    rows = [(2, "CS", 12), (2, "CS", None), (2, None, 12), (2_000_000_000, "CS", 24)]
    eaches = evaluate(
        units.to_eaches("qty", "uom", "pack"), "qty int, uom string, pack int", rows
    )
    assert eaches == [24, None, 2, 48_000_000_000]


def test_rounds_half_away_from_zero(evaluate):
    assert evaluate(
        amounts.round_for_reporting("value"), "value double", [1.005, -1.005]
    ) == [1.01, -1.01]
    percentages = evaluate(
        amounts.percent("part", "whole", 1),
        "part long, whole long",
        [(1, 16), (-1, 16), (1, 0)],
    )
    assert percentages == [6.3, -6.3, None]


@pytest.mark.parametrize(
    ("lines", "total"),
    [
        ([(0.1, 1)] * 3, 0.3),
        ([(1e12, 10_000), (0.01, 1), (1e12, -10_000)], 0.01),
        ([(0.004, 1000), (1.005, 1)], 5.01),
        ([(None, 1), (5.0, None)], None),
    ],
)
def test_gross_sales_sums_without_floating_point_error(evaluate, lines, total):
    assert evaluate(amounts.gross_sales(), "unit_price double, qty int", lines) == [
        total
    ]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([day("2025-08-01")], [True, False, False]),
        ([day("2025-08-01"), None], [True, False, True]),
        ([None], [False, False, True]),
        ([], [False, False, False]),
    ],
)
def test_is_on_days_is_never_null(evaluate, days, expected):
    timestamps = [parse_ts("2025-08-01 23:59"), parse_ts("2025-08-02"), None]
    assert (
        evaluate(is_on_days("time", days), "time timestamp_ntz", timestamps) == expected
    )
