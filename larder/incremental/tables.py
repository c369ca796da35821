"""Merges of raw data into the staging and clean tables, shared by batch loads and streaming jobs.

Rows are tagged with their load ID if one is given.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.incremental.merge import upsert_by_precedence, merge_history
from larder.models.clean import parse_order_changes
from larder.models.staging import LINE_KEY, pos_dedup_order, normalize_pos_lines
from larder.operators.changelog import open_versions
from larder.sources.tables import Table


def merge_pos_lines(
    table: Table, raw_pos_df: DataFrame, load_id: int | None = None
) -> None:
    """Upsert POS rows into staging. A duplicate with an earlier sale time replaces the existing line, even across dates.

    ``first_load`` is the load that first delivered a line, and ``kept_load`` is the load of the retained row.
    """
    lines_df = _with_load_id(
        normalize_pos_lines(raw_pos_df), load_id, "first_load", "kept_load"
    )
    preserve_columns, ingest_column = (
        ([], None) if load_id is None else (["first_load"], "ingest_date")
    )
    upsert_by_precedence(
        table,
        lines_df,
        LINE_KEY,
        pos_dedup_order(),
        "business_date",
        preserve_columns,
        ingest_column,
    )


def merge_order_changes(
    table: Table, changelog_df: DataFrame, load_id: int | None = None
) -> None:
    """Upsert order changes. Deletes are kept as tombstones, so a stale update cannot restore a deleted order.

    ``kept_load`` is the load that delivered an order's current record.
    """
    orders_df = _with_load_id(parse_order_changes(changelog_df), load_id, "kept_load")
    upsert_by_precedence(
        table, orders_df, ["order_number"], [F.bitwise_not("__seq")], "order_date"
    )


def merge_master_changes(
    table: Table, changelog_df: DataFrame, key: str, load_id: int | None = None
) -> None:
    """Merge master data changes into an SCD Type 2 history. ``first_load`` is the load that delivered a version."""
    merge_history(
        table,
        _with_load_id(
            open_versions(changelog_df.drop("extract_date")), load_id, "first_load"
        ),
        key,
        {"load": load_id},
    )


def get_loads_merged_since(history: Table, version: int) -> set[int]:
    """Return the IDs of the loads that modified the ``history`` table after ``version``."""
    later_versions = range(version + 1, history.version().number + 1)
    return {history.version(number).marks.get("load") for number in later_versions} - {
        None
    }


def _with_load_id(df: DataFrame, load_id: int | None, *columns: str) -> DataFrame:
    return (
        df
        if load_id is None
        else df.withColumns(dict.fromkeys(columns, F.lit(load_id)))
    )
