"""Gap detection and filling for daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    daily_counts: DataFrame, entity_col: str, day: str, count_col: str
) -> DataFrame:
    """Zero-fill per-entity daily counts for missing days between two active days.

    Adds ``last_active_day``, the entity's most recent day with data, and ``feed_active``, which indicates
    whether the feed had any rows that day. Rows with a null entity count towards ``feed_active`` but are
    excluded from the output. Each window partition holds one row per day or one row per entity.
    """
    next_active_day = F.lead(day).over(Window.partitionBy(entity_col).orderBy(day))
    return (
        daily_counts.withColumn(
            "_days", F.coalesce(F.datediff(next_active_day, day), F.lit(1))
        )
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
        .select(
            entity_col,
            F.date_add(day, "_offset").alias(day),
            F.when(F.col("_offset") == 0, F.col(count_col))
            .otherwise(0)
            .alias(count_col),
            F.col(day).alias("last_active_day"),
        )
        .withColumn("feed_active", F.max(count_col).over(Window.partitionBy(day)) > 0)
        .where(F.col(entity_col).isNotNull())
    )


def entity_day_gaps(
    rows: DataFrame, entity_col: str, day: str, full_calendar: bool = False
) -> DataFrame:
    """Return the days with no rows between each entity's first and last active day.

    Days on which the entire feed is empty do not indicate an entity-level gap, so they are included only with
    ``full_calendar``.
    """
    gaps = fill_missing_days(
        rows.groupBy(entity_col, day).count(), entity_col, day, "count"
    ).where(F.col("count") == 0)
    return (gaps if full_calendar else gaps.where("feed_active")).select(
        entity_col, day
    )
