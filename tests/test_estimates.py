"""Compare approximate aggregates and fitted models with exact results."""

import math
from functools import partial

import numpy as np
import pytest

from larder.metrics import queries as metrics
from larder.quality import queries as quality
from tests.comparing import assert_matches, query_duckdb, values
from tests.records import make_order_change, make_reading


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def assert_near_rank(estimate, sorted_values, quantile, tolerance):
    min_rank = max(math.floor((quantile - tolerance) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + tolerance) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_basket_count_is_within_five_percent_or_two_baskets(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in query_duckdb(data_dir, "FROM exact_baskets_by_period").fetchall()
    }
    estimates = metrics.basket_count_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        line_count, basket_count = exact[row[:3]]
        assert row.line_count == line_count
        assert abs(row.approx_baskets - basket_count) <= (
            max(0.05 * basket_count, 2) if basket_count else 0
        )


def test_temperature_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT warehouse_code, date_trunc('month', reading_ts_utc)::DATE, list(temp_c ORDER BY temp_c)
        FROM stg_reefer_telemetry WHERE reading_ts_utc IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in query_duckdb(data_dir, sql).fetchall()}
    estimates = metrics.temperature_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.readings == len(exact[row[:2]])
        for estimate, quantile in (
            (row.p05_c, 0.05),
            (row.p50_c, 0.5),
            (row.p95_c, 0.95),
        ):
            assert_near_rank(estimate, exact[row[:2]], quantile, 0.005)


def test_daily_median_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
        SELECT warehouse_code, event_date,
            list(event_ts_ist ORDER BY event_ts_ist) FILTER (event_type = 'RECEIVE') AS receives,
            list(event_ts_ist ORDER BY event_ts_ist) FILTER (event_type = 'DISPATCH') AS dispatches
        FROM stg_wms_scan_events WHERE event_date IS NOT NULL GROUP BY ALL
    """
    exact = {
        row[:2]: row[2:]
        for row in query_duckdb(data_dir, sql).fetchall()
        if row[2] and row[3]
    }
    estimates = metrics.cycle_time_daily_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        receives, dispatches = exact[row[:2]]
        assert (row.receives, row.dispatches) == (len(receives), len(dispatches))
        assert_near_rank(row.median_receive_at, receives, 0.5, 0.01)
        assert_near_rank(row.median_dispatch_at, dispatches, 0.5, 0.01)
        gap = row.median_dispatch_at.replace(second=0) - row.median_receive_at.replace(
            second=0
        )
        assert row.gap_minutes * 60 == gap.total_seconds()


def test_uplift_model_matches_numpy_least_squares(spark, data_dir):
    sql = """
        SELECT ln(order_value_gross), 1, ln(line_count), source_system = 'ERP_WEB', source_system = 'PARTNER_API'
        FROM orders_current
        WHERE order_value_gross > 0 AND line_count > 0 AND source_system IN ('SFA_MOBILE', 'ERP_WEB', 'PARTNER_API')
    """
    training = np.array(query_duckdb(data_dir, sql).fetchall(), dtype=float)
    intercept, slope, web_coef, partner_coef = np.linalg.lstsq(
        training[:, 1:], training[:, 0]
    )[0]
    approx = partial(pytest.approx, rel=1e-9)
    assert values(metrics.order_value_uplift_model(spark, data_dir)) == [
        ("ERP_WEB", approx(web_coef), approx(math.exp(web_coef)), len(training)),
        (
            "PARTNER_API",
            approx(partner_coef),
            approx(math.exp(partner_coef)),
            len(training),
        ),
        ("intercept", approx(intercept), None, len(training)),
        ("log_line_count", approx(slope), None, len(training)),
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"SFA_MOBILE": [1, 2], "ERP_WEB": [3, 4]},
        {"SFA_MOBILE": [3, 3], "ERP_WEB": [7, 7], "PARTNER_API": [5]},
    ],
    ids=["no orders", "a source is absent", "size follows from source"],
)
def test_uplift_model_returns_null_coefficients_when_rank_deficient(
    spark, tables, sizes
):
    orders = [
        make_order_change(
            f"{source}{i}",
            source_system=source,
            line_count=line_count,
            order_value_gross=10.0 + i,
        )
        for source, line_counts in sizes.items()
        for i, line_count in enumerate(line_counts)
    ]
    result_df = metrics.order_value_uplift_model(
        spark, tables(sales_order_header=orders).root
    )
    assert (
        values(result_df, "coefficient", "value_factor", "training_orders")
        == [(None, None, len(orders))] * 4
    )


def test_unit_inference_is_as_accurate_as_the_best_threshold(spark, data_dir):
    result_df = quality.temp_unit_inference(spark, data_dir)
    assert_matches(
        result_df.drop("predicted_unit", "disputed_readings"),
        query_duckdb(data_dir, "FROM unit_labels"),
    )
    rows = result_df.collect()
    max_correct = max(
        sum(
            row.labelled_f if row.temp_value > threshold else row.labelled_c
            for row in rows
        )
        for threshold in {-math.inf, *(row.temp_value for row in rows)}
    )
    assert (
        sum(
            row.labelled_f if row.predicted_unit == "F" else row.labelled_c
            for row in rows
        )
        == max_correct
    )
    assert all(
        row.disputed_readings
        == row.unlabelled * (row.predicted_unit != row.default_unit)
        for row in rows
    )


@pytest.mark.parametrize(("stated", "predicted"), [("C", "C"), ("F", "F"), (None, "C")])
def test_unit_inference_handles_single_class_or_missing_labels(
    spark, tables, stated, predicted
):
    raw = tables(
        reefer_telemetry=[
            make_reading("2025-08-01", value, temp_unit=stated) for value in (4.0, 40.0)
        ]
    )
    assert (
        values(quality.temp_unit_inference(spark, raw.root), "predicted_unit")
        == [predicted] * 2
    )


def test_unit_inference_assigns_nearest_label_to_unlabelled_values(spark, tables):
    labels = {4.0: "C", 10.0: "C", 24.0: None, 26.0: None, 40.0: "F"}
    raw = tables(
        reefer_telemetry=[
            make_reading("2025-08-01", value, temp_unit=unit)
            for value, unit in labels.items()
        ]
    )
    unlabelled_df = quality.temp_unit_inference(spark, raw.root).where("unlabelled > 0")
    assert values(
        unlabelled_df, "temp_value", "predicted_unit", "disputed_readings"
    ) == [(24.0, "C", 0), (26.0, "F", 1)]
