"""Incremental refresh of the sales fact table and the published daily sales.

Two things can change a past date: late-arriving or redelivered POS rows, and backdated dimension
records. To recover from an interrupted load, rerun it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import is_on_days
from larder.functions.times import business_date
from larder.functions.units import to_eaches
from larder.incremental.derived import DerivedTable
from larder.incremental.loads import Load, load_history, load_pos_lines
from larder.metrics.sales import daily_channel_sales
from larder.models.catalog import get_model_table
from larder.models.marts import (
    OUTLET_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    fact_sales,
    join_outlet_attributes,
)
from larder.models.staging import LINE_KEY
from larder.operators.changelog import DELETED_COLUMN
from larder.operators.compare import result_diff
from larder.operators.frames import collect_distinct_dates, null_safe_join
from larder.operators.point_in_time import point_in_time_join
from larder.operators.sieve import split_by_keys
from larder.scratch import materialize, saved_briefly
from larder.session import run_concurrently
from larder.sources.raw import RawData
from larder.sources.tables import Days, Table
from larder.sources.warehouse import Warehouse

PUBLISHED_SALES_TABLE = "reports.published_daily_sales"
RESTATEMENTS_TABLE = "reports.daily_sales_restatements"

_LINE_DATE_KEY = (*LINE_KEY, "business_date")


def refresh_fact_sales(raw: RawData, warehouse: Warehouse, load: Load) -> None:
    """Refresh ``fact_sales`` and its three upstream tables, rewriting only the date partitions that change.

    Within those partitions, only new, replaced and restated lines are joined to the dimensions; the rest are copied.
    """
    lines, outlets, products = _merge_source_tables(
        raw, warehouse, load, "dim_outlet", "dim_product"
    )
    fact = DerivedTable(
        get_model_table(warehouse, "fact_sales"),
        lines,
        {"dim_outlet": outlets, "dim_product": products},
    )
    stale_days = fact.stale_days()
    traceable_days = fact.traceable_days()

    def refresh_partitions(
        days: Days, pending_df: DataFrame, unchanged_df: DataFrame | None = None
    ) -> None:
        if fact.needs_refresh(days):
            recomputed_df = fact_sales(
                pending_df, outlets.read(), products.read(), wide=True
            )
            fact.refresh_days(recomputed_df, "business_date", days, unchanged_df)

    if not traceable_days:
        refresh_partitions(stale_days, lines.read(stale_days))
        return
    backdated_dfs = (
        _filter_backdated_records(fact.unseen_records(dim_name), traceable_days)
        for dim_name in fact.masters
    )
    restated_df = _find_restated_lines(fact.table.read(), *backdated_dfs)
    redelivered_df = _find_redelivered_lines(
        fact.table.read(stale_days & traceable_days),
        lines.read(stale_days & traceable_days),
    )
    with saved_briefly(restated_df.union(redelivered_df)) as changed_df:
        days = stale_days | collect_distinct_dates(changed_df, "business_date")
        # Both tables are split by the same key filter, so each line is either recomputed or copied.
        candidates_df, _ = split_by_keys(
            lines.read(days & traceable_days), changed_df, _LINE_DATE_KEY
        )
        _, unchanged_df = split_by_keys(
            fact.table.for_copying(days), changed_df, _LINE_DATE_KEY
        )
        refresh_partitions(
            days,
            lines.read(days - traceable_days).unionByName(candidates_df),
            unchanged_df,
        )


def restate_daily_sales(raw: RawData, warehouse: Warehouse, load: Load) -> None:
    """Update the published daily channel sales, and log every inserted, updated or deleted row."""
    lines, outlets = _merge_source_tables(raw, warehouse, load, "dim_outlet")
    report = DerivedTable(
        warehouse.table(PUBLISHED_SALES_TABLE), lines, {"dim_outlet": outlets}
    )
    days = report.stale_days()
    if other_days := lines.days() - days:
        backdated_df = _filter_backdated_records(
            report.unseen_records("dim_outlet"), other_days
        )
        affected_df = _join_affected_lines(
            backdated_df, lines.read(other_days), "outlet_code", {"channel": "channel"}
        )
        days |= collect_distinct_dates(affected_df, "business_date")

    recomputed_df = materialize(
        daily_channel_sales(join_outlet_attributes(lines.read(days), outlets.read()))
    )
    published_df = recomputed_df.limit(0)
    if report.table.exists():
        published_df = report.table.read().where(is_on_days("business_date", days))
    if (
        not report.needs_refresh(report.stale_days())
        and result_diff(published_df, recomputed_df).isEmpty()
    ):
        return
    # Write the log first, using the report's pre-update version as the batch ID. If the run fails between
    # the two writes, the retry finds the same changes and does not log them twice.
    log_entries_df = diff_daily_sales(published_df, recomputed_df).select(
        F.lit(load.number).alias("load_no"), "*"
    )
    warehouse.table(RESTATEMENTS_TABLE).append_once(
        log_entries_df, None, batch=report.table.version().number
    )
    report.refresh_summary(recomputed_df, "business_date", days)


def diff_daily_sales(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the 'INSERT', 'UPDATE' and 'DELETE' changes between two snapshots of daily channel sales."""
    join_keys = ["business_date", "channel"]

    def pack_metrics(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *join_keys, F.struct("gross_sales_inr", "line_count").alias(name)
        )

    change_type = (
        F.when(F.col("before").isNull(), "INSERT")
        .when(F.col("after").isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        null_safe_join(
            pack_metrics(before_df, "before"),
            pack_metrics(after_df, "after"),
            join_keys,
            "full",
        )
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            *join_keys,
            change_type.alias("change_type"),
            F.col("before.gross_sales_inr").alias("gross_before_inr"),
            F.col("after.gross_sales_inr").alias("gross_after_inr"),
            F.col("before.line_count").alias("lines_before"),
            F.col("after.line_count").alias("lines_after"),
        )
    )


def _merge_source_tables(
    raw: RawData, warehouse: Warehouse, load: Load, *dim_names: str
) -> list[Table]:
    merge_jobs = [partial(load_pos_lines, raw, warehouse, load)]
    merge_jobs += [
        partial(load_history, raw, warehouse, load, dim_name) for dim_name in dim_names
    ]
    run_concurrently(warehouse.spark, merge_jobs)
    return [
        get_model_table(warehouse, name)
        for name in ("stg_pos_transactions", *dim_names)
    ]


def _filter_backdated_records(dim_df: DataFrame, days: Days) -> DataFrame:
    """Return the dimension records that become valid early enough to affect a sale on one of ``days``."""
    return dim_df.where(
        business_date("valid_from")
        <= F.lit(max(filter(None, days), default=None)).cast("date")
    )


def _find_redelivered_lines(sales_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the key and date of each line inserted, deleted or updated in ``lines_df`` since ``sales_df`` was built."""
    lines_df = lines_df.withColumnRenamed("channel", "channel_pos")
    common_columns = [
        F.col(name) for name in sales_df.columns if name in lines_df.columns
    ]
    row_hash = F.xxhash64(
        *common_columns, *(column.isNull() for column in common_columns)
    ).alias("content")
    before_df = sales_df.select(*_LINE_DATE_KEY, row_hash, F.lit(-1).alias("sign"))
    after_df = lines_df.select(*_LINE_DATE_KEY, row_hash, F.lit(1).alias("sign"))
    net_counts_df = (
        before_df.union(after_df)
        .groupBy(*_LINE_DATE_KEY, "content")
        .agg(F.sum("sign").alias("balance"))
    )
    return net_counts_df.where("balance != 0").select(*_LINE_DATE_KEY)


def _find_restated_lines(
    sales_df: DataFrame, outlets_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the key and date of each existing sales line whose values are changed by these dimension records."""
    outlet_changes_df = _join_affected_lines(
        outlets_df, sales_df, "outlet_code", OUTLET_ATTRIBUTES
    ).where(F.struct(*OUTLET_ATTRIBUTES) != F.col("_new"))
    product_columns = {name: name for name in (*PRODUCT_ATTRIBUTES, "case_pack")}
    new_product_values = F.struct(
        *(F.col("_new")[name].alias(name) for name in PRODUCT_ATTRIBUTES),
        to_eaches("qty", "uom", "_new.case_pack").alias("qty_eaches"),
    )
    product_changes_df = _join_affected_lines(
        products_df, sales_df, "sku_code", product_columns
    ).where(F.struct(*PRODUCT_ATTRIBUTES, "qty_eaches") != new_product_values)
    return outlet_changes_df.select(*_LINE_DATE_KEY).union(
        product_changes_df.select(*_LINE_DATE_KEY)
    )


def _join_affected_lines(
    dim_df: DataFrame, lines_df: DataFrame, key: str, attributes: dict[str, str]
) -> DataFrame:
    """Return the lines with a point-in-time match in ``dim_df``, with its attributes in ``_new`` (all null for a delete)."""
    new_values = F.struct(
        *(
            F.when(~F.col(DELETED_COLUMN), F.col(source)).alias(name)
            for name, source in attributes.items()
        )
    )
    min_date = dim_df.agg(business_date(F.min("valid_from"))).scalar()
    candidates_df, _ = split_by_keys(
        lines_df.where(F.col("business_date") >= min_date), dim_df, [key]
    )
    return point_in_time_join(
        candidates_df,
        dim_df.select(key, "valid_from", "valid_to", new_values.alias("_new")),
        key,
        "event_ts_utc",
    ).where(F.col("_new").isNotNull())
