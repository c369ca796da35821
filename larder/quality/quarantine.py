"""Quarantine POS rows that violate the feed's data contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.conventions import CASE, CHANNELS, EACH
from larder.functions.columns import coalesce_renamed
from larder.functions.times import parse_time
from larder.models.staging import LINE_KEY
from larder.session import run_concurrently
from larder.sources.warehouse import Warehouse

ACCEPTED_TABLE = "intake.pos_accepted"
QUARANTINE_TABLE = "intake.pos_quarantine"


def rule_violations() -> Column:
    """Return the comma-separated rules that a raw POS row violates, or an empty string if there are none.

    Product returns, zero values and duplicates are not violations.
    """
    violations = {
        "time": parse_time("event_ts").isNull(),
        "outlet": F.col("outlet_code").isNull(),
        "sku": F.col("sku_code").isNull(),
        "quantity": coalesce_renamed("qty", "quantity_units").isNull(),
        "price": F.col("unit_price").isNull(),
        "channel": F.col("channel").isNull() | ~F.col("channel").isin(*CHANNELS),
        "uom": ~F.col("uom").isin(EACH, CASE),
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in violations.items())
    )


def quarantine_pos(raw_pos_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid rows to the accepted table and invalid rows, with their reasons, to the quarantine table.

    Both tables keep all input columns. Returns the quarantined sale lines per source file with occurrence counts.
    """
    validated_df = raw_pos_df.withColumn("reasons", rule_violations())
    is_valid = F.col("reasons") == ""
    _, quarantined_df = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.store(
                ACCEPTED_TABLE, validated_df.where(is_valid).drop("reasons")
            ),
            lambda: warehouse.store(QUARANTINE_TABLE, validated_df.where(~is_valid)),
        ],
    )
    key_cols = [*LINE_KEY, "source_path", "ingest_date"]
    return (
        quarantined_df.groupBy(*key_cols, "reasons")
        .agg(F.count("*").alias("copies"))
        .select(*key_cols, "copies", "reasons")
    )
