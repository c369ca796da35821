"""Property-based tests of invariants that must hold for any input."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from larder.models.clean import dim_outlet
from larder.models.marts import join_outlet_attributes
from larder.models.staging import stg_pos_transactions
from larder.quality.unmatched import MISS_REASONS, count_misses_by_reason
from larder.sources.schemas import OUTLET_LOG, POS, SCHEMAS
from tests.comparing import values
from tests.records import outlet, sale

TIMESTAMPS = st.sampled_from(
    [
        f"2025-08-0{date} {time}"
        for date in (1, 2, 4)
        for time in ("00:00", "12:00", "23:59:59")
    ]
)
OUTLET_CODES = st.sampled_from(["O1", "O2", "O3"])
CDC_LOGS = st.lists(
    st.builds(
        outlet,
        st.sampled_from("IUD"),
        TIMESTAMPS,
        st.integers(0, 99),
        outlet_code=OUTLET_CODES,
    ),
    min_size=5,
    max_size=60,
    unique_by=lambda record: record["__seq"],
)
SALES_BATCHES = st.lists(
    st.builds(
        sale,
        st.sampled_from("ABCDEFGH"),
        st.none() | TIMESTAMPS,
        st.sampled_from(["2025-08-05", "2025-10-05"]),
        outlet_code=st.none() | OUTLET_CODES,
    ),
    min_size=5,
    unique_by=lambda row: (row["txn_id"], row["source_path"]),
)

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@few_examples
@given(SALES_BATCHES)
def test_staging_ignores_row_order_and_duplicates(spark, rows):
    baseline_df, replayed_df = (
        stg_pos_transactions(spark.createDataFrame(feed, SCHEMAS[POS]))
        for feed in (rows, rows[::-1] * 2)
    )
    assert values(baseline_df) == values(replayed_df)
    assert values(baseline_df, "txn_id") == sorted({row["txn_id"] for row in rows})


@few_examples
@given(CDC_LOGS)
def test_scd2_versions_never_overlap_and_only_latest_can_be_current(spark, cdc_records):
    history_df = dim_outlet(spark.createDataFrame(cdc_records, SCHEMAS[OUTLET_LOG]))
    versions = sorted(
        history_df.collect(),
        key=lambda row: (row.outlet_code, row.valid_from, row.version_seq),
    )
    assert len(versions) == sum(record["__op"] != "D" for record in cdc_records)
    for earlier, later in pairwise(versions):
        if earlier.outlet_code == later.outlet_code:
            assert not earlier.is_current
            assert earlier.valid_from <= earlier.valid_to <= later.valid_from


@few_examples
@given(SALES_BATCHES, CDC_LOGS)
def test_each_sale_line_matches_once_or_has_one_miss_reason(spark, rows, cdc_records):
    sales_df = stg_pos_transactions(spark.createDataFrame(rows, SCHEMAS[POS]))
    history_df = dim_outlet(spark.createDataFrame(cdc_records, SCHEMAS[OUTLET_LOG]))
    channels = values(join_outlet_attributes(sales_df, history_df), "channel_master")
    (miss_counts,) = count_misses_by_reason(sales_df, outlet=history_df).collect()
    assert len(channels) == len({row["txn_id"] for row in rows})
    assert (
        channels.count(None)
        == miss_counts.total_misses
        == sum(miss_counts[reason] for reason in MISS_REASONS)
    )
