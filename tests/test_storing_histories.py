"""Tests that SCD2 history tables are written with few passes over their full rows."""

import pytest

from larder.operators import timeline
from larder.plans import build
from tests.comparing import values
from tests.shuffles import make_large_payload_outlets, measure_shuffle_ratio
from tests.test_operators import TIME_SERIES_SCHEMA, make_random_time_series
from tests.test_shuffles import assert_table_matches_reference


def test_interrupted_and_resumed_build_shuffles_short_histories_once(
    spark, tables, warehouse, stop_before_publishing
):
    raw = tables(**make_large_payload_outlets())

    def interrupt_and_resume():
        stop_before_publishing("dim_date")
        with pytest.raises(InterruptedError):
            build.build_tables(raw, warehouse)
        build.build_tables(raw, warehouse, resume=True)

    assert measure_shuffle_ratio(spark, interrupt_and_resume) < 1.3
    assert_table_matches_reference(raw, warehouse, "dim_outlet")


def test_wide_row_lead_matches_standard_lead_for_long_and_short_timelines(
    spark, monkeypatch
):
    monkeypatch.setattr(timeline, "SHORT_TIMELINE", 200)
    rows = make_random_time_series(500, days=3)
    rows += [("long", time, row_id, value) for _, time, row_id, value in rows]
    rows += [
        (None, rows[0][1], -1, 1.0),
        (None, None, -2, 2.0),
        ("long", None, -3, 3.0),
    ]
    df = spark.createDataFrame(rows, TIME_SERIES_SCHEMA)
    wide_df, standard_df = (
        timeline.with_lead(df, "next", "value", ["key"], "time", "id", is_wide)
        for is_wide in (True, False)
    )
    assert wide_df.columns == standard_df.columns
    assert values(wide_df, "id", "key", "next") == values(
        standard_df, "id", "key", "next"
    )
