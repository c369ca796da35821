"""Streaming jobs for the point-of-sale (POS) feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.incremental.derived import DerivedTable
from larder.incremental.merge import upsert_by_precedence
from larder.incremental.tables import merge_pos_lines
from larder.metrics.sales import daily_channel_sales
from larder.models.catalog import derive_model, get_model_table
from larder.models.marts import join_outlet_attributes
from larder.models.staging import LINE_KEY, pos_dedup_order, normalize_pos_lines
from larder.operators.compare import result_diff
from larder.sources.raw import RawData
from larder.sources.schemas import POS
from larder.sources.tables import Days
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import start_stream

LIVE_SALES_TABLE = "reports.live_daily_sales"

_COUNTED_LINES_TABLE = "state.counted_sale_lines"
_OUTLETS_TABLE = "state.counted_sale_outlets"
_SALES_COLUMNS = (
    "outlet_code",
    "qty",
    "unit_price",
    "event_ts_utc",
    "business_date",
    "ingest_date",
    "source_path",
)


def start_pos_staging(
    raw: RawData, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``stg_pos_transactions`` current, with one copy of each line however far apart its copies arrive."""
    table = get_model_table(warehouse, "stg_pos_transactions")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_pos_lines(table, batch_df)

    return start_stream("pos_staging", raw.stream(POS), warehouse, process_batch, every)


def start_daily_sales(
    raw: RawData, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain gross sales per channel and business date.

    A redelivered line can replace one that was already counted, even on another date, so a running sum
    would be wrong. Lines are upserted into a state table, and each micro-batch re-aggregates the dates it changed.
    The outlet change log is read at startup; if it has changed since the last start, all dates are re-aggregated.
    """
    lines_table = warehouse.table(_COUNTED_LINES_TABLE)
    outlets_table = warehouse.table(_OUTLETS_TABLE)
    sales_table = DerivedTable(warehouse.table(LIVE_SALES_TABLE), lines_table)

    def refresh_daily_sales(days: Days, dim_outlet_df: DataFrame) -> None:
        sales_df = daily_channel_sales(
            join_outlet_attributes(lines_table.read(days), dim_outlet_df)
        ).drop("units_sold_native")
        sales_table.refresh_summary(sales_df, "business_date", days)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_by_precedence(
            lines_table, batch_df, LINE_KEY, pos_dedup_order(), "business_date"
        )
        stale_days = sales_table.stale_days()
        if sales_table.needs_refresh(stale_days):
            refresh_daily_sales(stale_days, outlets_table.read())

    latest_dim_outlet_df = derive_model(raw, "dim_outlet")
    if (
        not outlets_table.exists()
        or not result_diff(outlets_table.read(), latest_dim_outlet_df).isEmpty()
    ):
        if lines_table.exists():
            refresh_daily_sales(
                lines_table.days() | sales_table.stale_days(), latest_dim_outlet_df
            )
        outlets_table.replace(latest_dim_outlet_df)

    stream_df = normalize_pos_lines(raw.stream(POS)).select(*LINE_KEY, *_SALES_COLUMNS)
    return start_stream("daily_sales", stream_df, warehouse, process_batch, every)
