"""Audit CDC logs for late and out-of-order records, and measure their effect on a naive replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.times import to_calendar_date, parse_time
from larder.operators.changelog import is_delete
from larder.operators.frames import create_df_from_values, union_with_label
from larder.sources.raw import RawData
from larder.sources.schemas import CHANGE_LOGS, CHANGE_LOG_KEYS, ORDER_LOG


def change_log_audit(raw: RawData) -> DataFrame:
    """Count late and tied records, deleted and reinserted keys, and ordering conflicts per change log.

    ``wrong_by_extract`` counts keys whose latest extract does not contain their true latest record.
    ``time_seq_conflicts`` counts keys whose latest record by timestamp is not their latest by sequence number.
    Every metric is derived from per-key aggregates such as min and max, which avoids sorting the history.
    """
    committed_at = parse_time("__op_ts")
    seq = F.col("__seq")
    changes_df = union_with_label(
        "feed",
        {
            log: raw.read(log).select(
                F.col(key).alias("key"),
                committed_at.alias("time"),
                "__op",
                seq,
                "extract_date",
            )
            for log, key in CHANGE_LOG_KEYS.items()
        },
    )
    timestamp_stats_df = changes_df.groupBy("feed", "key", "time").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("extract_date") > to_calendar_date("time")).alias("late"),
        F.max(seq).alias("last"),
        F.max(F.when(~is_delete(), seq)).alias("last_live"),
        F.min(F.when(is_delete(), seq)).alias("first_delete"),
        F.max(F.struct("extract_date", seq.alias("seq"))).alias("last_extracted"),
    )

    def build_sort_key(seq_col: str) -> Column:
        """Order master data changes by timestamp then sequence number, and the order log by sequence number only."""
        commit_time = F.when(F.col("feed") != ORDER_LOG, F.col("time"))
        return F.when(
            F.col(seq_col).isNotNull(),
            F.struct(commit_time.alias("time"), F.col(seq_col).alias("seq")),
        )

    last_change = F.max(build_sort_key("last"))
    last_upsert = F.max(build_sort_key("last_live"))
    key_stats_df = timestamp_stats_df.groupBy("feed", "key").agg(
        F.sum("records").alias("records"),
        F.sum("late").alias("late"),
        F.sum(F.col("records") - 1).alias("tied"),
        (~last_change.eqNullSafe(last_upsert)).alias("deleted"),
        (last_upsert > F.min(build_sort_key("first_delete"))).alias("revived"),
        (F.max("last_extracted")["seq"] != last_change["seq"]).alias(
            "wrong_by_extract"
        ),
        (F.max_by("last", "time") != F.max("last")).alias("conflicting"),
    )
    log_stats_df = key_stats_df.groupBy("feed").agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("key_count"),
        F.sum("late").alias("late_records"),
        F.sum("tied").alias("tied_records"),
        F.count_if("deleted").alias("deleted_keys"),
        F.count_if("revived").alias("revived_keys"),
        F.count_if("wrong_by_extract").alias("wrong_by_extract"),
        F.count_if("conflicting").alias("time_seq_conflicts"),
    )
    return (
        create_df_from_values(raw.spark, "feed", CHANGE_LOGS)
        .join(log_stats_df, "feed", "left")
        .fillna(0)
    )
