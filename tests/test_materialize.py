"""Test materializing selected models directly from raw data."""

from larder.metrics.catalogue import SOURCE_TABLES
from larder.models.catalog import materialize
from larder.sources.raw import RawData
from tests.records import outlet, make_product_change, sale
from tests.test_shuffles import assert_table_matches_reference


def test_materializing_metric_sources_reads_outlet_cdc_log_once(
    tables, warehouse, monkeypatch
):
    raw = tables(
        pos_transactions=[
            sale(f"T{month}", f"2025-0{month}-15 10:00") for month in (6, 7, 8, 9)
        ],
        outlet_master=[
            outlet("I", "2025-07-01", 1),
            outlet("D", "2025-08-01", 2),
            outlet("U", "2025-09-01", 3, "MT"),
        ],
        product_master=[
            make_product_change("I", "2025-01-01", 1, category="Tea"),
            make_product_change("D", "2025-09-01", 2, category="Tea"),
        ],
    )
    original_read, read_calls = RawData.read, []
    monkeypatch.setattr(
        RawData,
        "read",
        lambda self, name: read_calls.append(name) or original_read(self, name),
    )
    materialize(raw, warehouse, SOURCE_TABLES)
    assert read_calls.count("outlet_master") == 1
    assert_table_matches_reference(raw, warehouse, "dim_outlet")
    assert_table_matches_reference(raw, warehouse, "fact_sales")
