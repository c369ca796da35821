"""Streaming jobs for the ERP change data capture (CDC) logs, whose records may arrive in any later extract."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.incremental.tables import merge_master_changes, merge_order_changes
from larder.models.catalog import MODELS, get_model_table
from larder.sources.raw import RawData
from larder.sources.schemas import CHANGE_LOG_KEYS, ORDER_LOG
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import start_stream


def start_orders_current(
    raw: RawData, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge order changes into ``orders_current``, ignoring late records with a lower sequence number."""
    table = get_model_table(warehouse, "orders_current")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_order_changes(table, batch_df)

    return start_stream(
        "orders_current", raw.stream(ORDER_LOG), warehouse, process_batch, every
    )


def start_history(
    raw: RawData, warehouse: Warehouse, every: str | None = None, *, history: str
) -> StreamingQuery:
    """Merge changes into ``dim_outlet`` or ``dim_product`` (SCD Type 2), correcting versions for late records."""
    table, (change_log,) = get_model_table(warehouse, history), MODELS[history].inputs

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_master_changes(table, batch_df, CHANGE_LOG_KEYS[change_log])

    return start_stream(
        history, raw.stream(change_log), warehouse, process_batch, every
    )
