"""Clean layer: SCD Type 2 history and current-state tables built from the ERP's CDC logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.conventions import FREIGHT_INFLATED_SOURCE
from larder.functions.times import parse_date, parse_time
from larder.operators.changelog import (
    DELETED_COLUMN,
    close_versions,
    is_delete,
    get_latest_records,
    open_versions,
    build_scd2_history,
    drop_soft_deleted,
)


def dim_outlet(log: DataFrame) -> DataFrame:
    """Build the SCD2 outlet dimension, so sales can be reported with the attributes valid at the time of sale."""
    return build_scd2_history(log.drop("extract_date"), "outlet_code")


def dim_product(log: DataFrame) -> DataFrame:
    """Build the SCD2 product dimension, including changes to case pack size."""
    return build_scd2_history(log.drop("extract_date"), "sku_code")


def master_versions(log: DataFrame, key: str) -> DataFrame:
    """Build SCD2 history for storage, keeping the tombstones that incremental loads need for late-arriving records."""
    return close_versions(open_versions(log.drop("extract_date")), key, wide=True)


def parse_order_changes(changes: DataFrame) -> DataFrame:
    """Parse order CDC records into typed rows, flagging deletes and keeping ``__seq`` for merges.

    Freight-inflated values are flagged but never corrected, because Finance owns those figures.
    """
    return changes.withColumns(
        {
            "order_date": parse_date("order_date"),
            "requested_delivery_date": parse_date("requested_delivery_date"),
            "partner_api_freight_flag": F.col("source_system")
            == FREIGHT_INFLATED_SOURCE,
            "last_updated_ts": parse_time("__op_ts"),
            DELETED_COLUMN: is_delete(),
        }
    ).drop("__op", "__op_ts", "extract_date")


def last_order_states(log: DataFrame) -> DataFrame:
    """Return each order's latest state for storage, keeping tombstones so later loads cannot restore deleted orders."""
    return parse_order_changes(
        get_latest_records(log, "order_number", order_by=["__seq"])
    )


def orders_current(log: DataFrame) -> DataFrame:
    """Return the current state of each order, excluding deleted orders.

    Records are ordered by sequence number only: a delete carries the timestamp of the original insert,
    so ordering by timestamp would place it before every update.
    """
    return drop_soft_deleted(last_order_states(log))
