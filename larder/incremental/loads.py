"""Load windows (numbered ranges of ingest dates) and the jobs that merge them into staging or clean tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from larder.incremental import tables
from larder.models.catalog import MODELS, get_model_table
from larder.sources.raw import RawData
from larder.sources.schemas import CHANGE_LOG_KEYS, ORDER_LOG, POS
from larder.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Load:
    """A numbered range of ingest dates from ``start`` (inclusive) to ``stop`` (exclusive)."""

    number: int
    start: date = date.min
    stop: date = date.max

    def rows(self, raw: RawData, feed: str) -> DataFrame:
        """Read the rows of ``feed`` ingested within this window."""
        return raw.read_arrivals(feed, self.start, self.stop)


def split_load_windows(split_dates: Sequence[date]) -> list[Load]:
    """Return contiguous load windows covering all dates, with a new window starting on each of ``split_dates``."""
    bounds = pairwise([date.min, *sorted(split_dates), date.max])
    return [
        Load(number, start, stop)
        for number, (start, stop) in enumerate(bounds, start=1)
    ]


def load_pos_lines(raw: RawData, warehouse: Warehouse, load: Load) -> None:
    """Merge a load's till rows into ``stg_pos_transactions``."""
    raw_pos = load.rows(raw.for_copying(), POS)
    tables.merge_pos_lines(
        get_model_table(warehouse, "stg_pos_transactions"), raw_pos, load.number
    )


def load_orders(raw: RawData, warehouse: Warehouse, load: Load) -> None:
    """Merge a load's order changes into ``orders_current``."""
    tables.merge_order_changes(
        get_model_table(warehouse, "orders_current"),
        load.rows(raw, ORDER_LOG),
        load.number,
    )


def load_history(raw: RawData, warehouse: Warehouse, load: Load, history: str) -> None:
    """Merge a load's master data changes into ``dim_outlet`` or ``dim_product``."""
    (cdc_feed,) = MODELS[history].inputs
    tables.merge_master_changes(
        get_model_table(warehouse, history),
        load.rows(raw, cdc_feed),
        CHANGE_LOG_KEYS[cdc_feed],
        load.number,
    )
