"""Test the generic operators against brute-force Python implementations, using random data with one hot key."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from larder.operators import point_in_time
from larder.operators.changelog import get_latest_records, build_scd2_history
from larder.operators.compare import result_diff
from larder.operators.components import connected_components
from larder.operators.frames import null_safe_join
from larder.operators.gaps import entity_day_gaps
from larder.operators.ranks import exact_median, with_running_total
from larder.operators.runs import find_runs_above_threshold, sessionize
from larder.operators.timeline import (
    TIE_BLOCK_SIZE,
    with_previous_marked_time,
    with_lead,
    with_lag,
)
from tests.comparing import values
from tests.records import parse_ts, day

CDC_LOG_SCHEMA = "key string, __op string, __op_ts string, __seq long, label string"
TIME_SERIES_SCHEMA = "key string, time timestamp_ntz, id long, value double"


def make_random_time_series(num_rows, days, seed=0):
    """Return random rows sorted by key, time and id. Timestamps fall on 20-minute intervals to produce many ties."""
    rng = random.Random(seed)
    return sorted(
        (
            rng.choice(["hot"] * 4 + ["a", "b", "c", f"rare{rng.randrange(30)}"]),
            parse_ts("2025-11-01") + timedelta(minutes=20 * rng.randrange(72 * days)),
            row_id,
            rng.choice([None, 5.0, 8.0, 9.0, 9.5, 10.0, 11.0, 12.0]),
        )
        for row_id in range(num_rows)
    )


def group_by_key(rows):
    return {key: list(group) for key, group in groupby(rows, key=lambda row: row[0])}


@pytest.mark.parametrize("days", [3, 200])
def test_lead_and_lag_cross_day_and_tie_block_boundaries(spark, days):
    tied_rows = [
        ("hot", parse_ts("2025-11-02 12:00"), i * TIE_BLOCK_SIZE // 7, float(i))
        for i in range(1, 100)
    ]
    rows = sorted(make_random_time_series(500, days) + tied_rows)
    df = with_lead(
        spark.createDataFrame(rows, TIME_SERIES_SCHEMA),
        "next",
        "value",
        ["key"],
        "time",
        "id",
    )
    df = with_lag(df, "previous", "value", ["key"], "time", "id")
    expected = []
    for group in group_by_key(rows).values():
        padded = [None, *(row[3] for row in group), None]
        expected += [(row[2], padded[i], padded[i + 2]) for i, row in enumerate(group)]
    assert values(df, "id", "previous", "next") == sorted(expected)


def test_previous_marked_time_crosses_day_boundaries(spark):
    rows = list({row[:2]: row for row in make_random_time_series(500, days=9)}.values())
    df = with_previous_marked_time(
        spark.createDataFrame(rows, TIME_SERIES_SCHEMA),
        "found",
        F.col("value") == 5,
        ["key"],
        "time",
    )
    expected = [
        (
            row_id,
            max(
                (
                    row[1]
                    for row in rows
                    if row[0] == key and row[3] == 5 and row[1] < ts
                ),
                default=None,
            ),
        )
        for key, ts, row_id, _ in rows
    ]
    assert values(df, "id", "found") == sorted(expected)


def test_scd2_history_has_gaps_for_deletes_and_zero_length_versions_for_ties(spark):
    changes = [
        ("U", "04-01", 9),
        ("I", "01-01", 7),
        ("D", "03-01", 3),
        ("U", "04-01", 5),
        ("U", "02-01", 2),
    ]
    cdc_df = spark.createDataFrame(
        [
            ("k", op, f"2025-{month_day}T00:00:00Z", seq, None)
            for op, month_day, seq in changes
        ],
        CDC_LOG_SCHEMA,
    )
    assert values(
        build_scd2_history(cdc_df, "key"),
        "valid_from",
        "valid_to",
        "version_seq",
        "is_current",
    ) == [
        (parse_ts("2025-01-01"), parse_ts("2025-02-01"), 7, False),
        (parse_ts("2025-02-01"), parse_ts("2025-03-01"), 2, False),
        (parse_ts("2025-04-01"), parse_ts("2025-04-01"), 5, False),
        (parse_ts("2025-04-01"), None, 9, True),
    ]


def test_get_latest_records_respects_ordering_columns(spark):
    cdc_df = spark.createDataFrame(
        [("k", "U", "2025-01-02", 2, None), ("k", "D", "2025-01-01", 3, None)],
        CDC_LOG_SCHEMA,
    )
    assert values(get_latest_records(cdc_df, "key", ["__seq"]), "__op") == ["D"]
    assert values(get_latest_records(cdc_df, "key", ["__op_ts", "__seq"]), "__op") == [
        "U"
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "long_from"), [("10m", 64), ("-1", 64), ("10m", 0)]
)
def test_point_in_time_join_matches_brute_force_lookup(
    spark, settings, monkeypatch, broadcast_limit, long_from
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(point_in_time, "SPANS_PER_CELL", long_from)
    tied_changes = [("tied", parse_ts("2025-11-02"), seq, 9.0) for seq in range(50)]
    changes = make_random_time_series(900, days=5, seed=1) + tied_changes
    facts = [
        (key, ts - timedelta(days=1), row_id)
        for key, ts, row_id, _ in make_random_time_series(600, days=7, seed=2)
    ]
    facts += [
        ("hot", None, -1),
        (None, parse_ts("2025-11-02"), -2),
        ("tied", parse_ts("2025-11-02"), -3),
    ]
    cdc_rows = [
        (key, "U" if value else "D", f"{ts.isoformat()}Z", seq, f"v{seq}")
        for key, ts, seq, value in changes
    ]

    def get_label_as_of(key, ts):
        prior_changes = [
            row for row in changes if ts and row[0] == key and row[1] <= ts
        ]
        return (
            f"v{prior_changes[-1][2]}"
            if prior_changes and prior_changes[-1][3]
            else None
        )

    joined_df = point_in_time.point_in_time_join(
        spark.createDataFrame(facts, "key string, time timestamp_ntz, id long"),
        build_scd2_history(spark.createDataFrame(cdc_rows, CDC_LOG_SCHEMA), "key"),
        "key",
        "time",
    )
    assert values(joined_df, "id", "label") == sorted(
        (row_id, get_label_as_of(key, ts)) for key, ts, row_id in facts
    )


@pytest.mark.parametrize(
    "pause", [timedelta(minutes=20), timedelta(minutes=70), timedelta(hours=30)]
)
def test_sessions_and_runs_match_sequential_scan(spark, pause):
    rows = make_random_time_series(900, days=6)
    sessions, runs = [], []
    for key, group in group_by_key(rows).items():
        last_ts = last_above_ts = None
        for ts, tied_rows in groupby(group, key=lambda row: row[1]):
            peak = max((row[3] for row in tied_rows if row[3]), default=None)
            if last_ts is None or ts - last_ts > pause:
                sessions.append((key, []))
            sessions[-1][1].append((ts, peak))
            last_ts = ts
            if peak and peak > 8:
                if last_above_ts is None or ts - last_above_ts > pause:
                    runs.append((key, []))
                runs[-1][1].append((ts, peak))
            if peak:
                last_above_ts = ts if peak > 8 else None

    def summarize(key, points):
        return (
            key,
            points[0][0],
            points[-1][0],
            max((peak for _, peak in points if peak), default=None),
        )

    df = spark.createDataFrame([*rows, ("hot", None, -1, 99.0)], TIME_SERIES_SCHEMA)
    assert values(sessionize(df, "key", "time", "value", pause)) == [
        summarize(*session) for session in sessions
    ]
    runs_df = find_runs_above_threshold(df, "key", "time", "value", 8.0, pause)
    assert values(runs_df) == [(*summarize(key, run), len(run)) for key, run in runs]


def test_run_can_span_multiple_days(spark):
    rows = [
        ("k", parse_ts("2025-11-01 22:00") + timedelta(hours=hour), hour, 9.0)
        for hour in range(80)
    ]
    runs_df = find_runs_above_threshold(
        spark.createDataFrame(rows, TIME_SERIES_SCHEMA),
        "key",
        "time",
        "value",
        8.0,
        timedelta(hours=1),
    )
    assert values(runs_df) == [("k", rows[0][1], rows[-1][1], 9.0, 80)]


def test_exact_median_handles_varied_distributions(spark):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "pair far apart": [-1e9, 1e9],
        "all equal": [7.0] * 10,
        "two heaps": [1.0] * 50 + [3.0] * 50,
        "one bin": [1000 + rng.random() / 100 for _ in range(200)],
        "both signs": [rng.uniform(-5, 5) for _ in range(301)],
        None: [rng.lognormvariate(5, 3) for _ in range(500)],
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("only null", None)]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key string, value double"),
        "median",
        ["key"],
        "value",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_running_total_accumulates_across_bins(spark):
    rng = random.Random(4)
    rows = [
        (value / 7, rng.randint(-5, 5))
        for value in sorted(rng.sample(range(-40_000, 40_000), 2000))
    ]
    totals_df = with_running_total(
        spark.createDataFrame(rows, "value double, weight long"),
        "total",
        "weight",
        [],
        "value",
    )
    assert [total for _, total in values(totals_df, "value", "total")] == list(
        accumulate(weight for _, weight in rows)
    )


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (3000, 3000), (3001, None)], "a long, b long"
    )
    nodes_by_component = defaultdict(list)
    for node, component in values(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1301)),
        [2000, 2001, 2002],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_entity_day_gaps_reports_feed_wide_gaps_only_with_full_calendar(spark):
    active_days = {"A": [1, 2, 3, 6], "B": [1, 3, 6], None: [5]}
    rows = [
        (entity, day(f"2025-08-0{day_number}"))
        for entity, day_numbers in active_days.items()
        for day_number in day_numbers
    ]
    df = spark.createDataFrame(rows, "entity string, day date")

    def find_gaps(**options):
        return [
            (entity, date.day)
            for entity, date in values(entity_day_gaps(df, "entity", "day", **options))
        ]

    assert find_gaps() == [("A", 5), ("B", 2), ("B", 5)]
    assert find_gaps(full_calendar=True) == [
        ("A", 4),
        ("A", 5),
        ("B", 2),
        ("B", 4),
        ("B", 5),
    ]


def test_result_diff_ignores_column_names_row_order_and_duplicates(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None), (2, "b")], "x int, y string"
    )
    right_df = spark.createDataFrame(
        [(None, None), (3, None), (1, "a")], "same long, same string"
    )
    assert values(result_diff(left_df, right_df)) == [
        ("left_only", 2, "b"),
        ("right_only", 3, None),
    ]
    assert values(result_diff(right_df, left_df)) == [
        ("left_only", 3, None),
        ("right_only", 2, "b"),
    ]
    assert values(result_diff(left_df, left_df.distinct())) == []
    with pytest.raises(ValueError, match="2 columns with one of 1"):
        result_diff(left_df, left_df.select("x"))


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(None, "a", 1), ("a", None, 2)], "p string, q string, x int"
    )
    right_df = spark.createDataFrame([(None, "a", 10)], "p string, q string, y int")
    assert values(null_safe_join(left_df, right_df, ["p", "q"], "left")) == [
        ("a", None, 2, None),
        (None, "a", 1, 10),
    ]
