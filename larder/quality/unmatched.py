"""Diagnose sale lines that have no matching version in the outlet or product dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.models.staging import LINE_KEY
from larder.operators.frames import (
    null_safe_join,
    create_df_from_values,
    union_by_name,
    union_with_label,
)
from larder.operators.point_in_time import point_in_time_join

MASTER_KEYS = {"outlet": "outlet_code", "product": "sku_code"}
MISS_REASONS = (
    "never_in_dim",
    "no_time",
    "before_first_version",
    "after_last_version",
    "in_gap",
)


def find_unmatched_sale_lines(
    sale_lines_df: DataFrame, **dimensions: DataFrame
) -> DataFrame:
    """Return one row per sale line and dimension with no valid version, with the first of ``MISS_REASONS`` to apply.

    Pass the SCD Type 2 dimensions to check as ``outlet=`` and ``product=``. The sale lines are read once for both.
    """
    sale_lines_df = sale_lines_df.select(
        *LINE_KEY, *MASTER_KEYS.values(), "event_ts_utc", "source_path"
    )
    match_results, validity_ranges = [], {}
    for dim_name, dim_df in dimensions.items():
        join_key = MASTER_KEYS[dim_name]
        versions_df = dim_df.select(
            join_key, "valid_from", "valid_to", F.lit(True).alias(f"has_{dim_name}")
        )
        sale_lines_df = point_in_time_join(
            sale_lines_df, versions_df, join_key, "event_ts_utc"
        )
        is_matched = F.col(f"has_{dim_name}").alias("matched")
        match_results.append(
            F.struct(
                F.lit(dim_name).alias("master"),
                F.col(join_key).alias("code"),
                is_matched,
            )
        )
        validity_ranges[dim_name] = dim_df.groupBy(F.col(join_key).alias("code")).agg(
            F.min("valid_from").alias("first_start"),
            F.when(~F.bool_or("is_current"), F.max("valid_to")).alias("last_end"),
        )
    unmatched_df = sale_lines_df.select("*", F.inline(F.array(*match_results))).where(
        F.col("matched").isNull()
    )
    return null_safe_join(
        unmatched_df,
        union_with_label("master", validity_ranges),
        ["master", "code"],
        "left",
    ).select(
        *LINE_KEY,
        "master",
        "code",
        "event_ts_utc",
        _miss_reason().alias("reason"),
        "source_path",
    )


def count_misses_by_reason(
    sale_lines_df: DataFrame, **dimensions: DataFrame
) -> DataFrame:
    """Return one row per dimension with ``total_misses`` and a count column for each of ``MISS_REASONS``."""
    dim_names_df = create_df_from_values(
        sale_lines_df.sparkSession, "master", list(dimensions)
    )
    return (
        union_by_name(
            [dim_names_df, find_unmatched_sale_lines(sale_lines_df, **dimensions)]
        )
        .groupBy("master")
        .agg(
            F.count("reason").alias("total_misses"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in MISS_REASONS
            ),
        )
    )


def _miss_reason() -> Column:
    sold_at = F.col("event_ts_utc")
    return (
        F.when(F.col("first_start").isNull(), "never_in_dim")
        .when(sold_at.isNull(), "no_time")
        .when(sold_at < F.col("first_start"), "before_first_version")
        .when(sold_at >= F.col("last_end"), "after_last_version")
        .otherwise("in_gap")
    )
