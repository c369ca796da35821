"""Warehouse handling metrics. ``scans`` is either the staged scans or the scan event fact table.

The feed has no job key. The closest proxy is a pallet load: one batch on one pallet at one site.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.conventions import DISPATCH, RECEIVE, STAGES
from larder.functions.amounts import percent, round_for_reporting
from larder.functions.columns import mapped
from larder.functions.times import (
    to_epoch_seconds,
    from_epoch_seconds,
    minute_diff,
    time_bucket,
)
from larder.metrics.periods import date_in_range
from larder.operators.components import connected_components
from larder.operators.frames import null_safe_join
from larder.operators.ranks import exact_median
from larder.operators.timeline import with_previous_marked_time
from larder.scratch import materialize

PALLET_LOAD_KEY = ("warehouse_code", "pallet_id", "batch_id")

# Receive and dispatch scans further apart than this are not matched.
MAX_DWELL = timedelta(days=7)
DISPATCHES_PER_BUCKET = 256

# Accuracy for percentile_approx: the relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 500


def dock_scans(scans: DataFrame) -> DataFrame:
    """Return the receive and dispatch scans with a non-null timestamp."""
    return scans.where(
        F.col("event_type").isin(RECEIVE, DISPATCH) & F.col("event_ts_ist").isNotNull()
    )


def warehouse_cycle_time_proxy(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Compute the mean daily gap between the median receive and dispatch times, per site name.

    This does not track individual goods, so it is only a rough proxy. Scans are pre-aggregated per second,
    which limits the input of each exact daily median to 86,400 values regardless of scan volume.
    """
    counts_per_second = (
        dock_scans(fact.where(date_in_range("event_date", start, end)))
        .groupBy(
            "warehouse_name",
            "event_date",
            "event_type",
            to_epoch_seconds("event_ts_ist").alias("second"),
        )
        .count()
    )

    def median_minute(stage: str) -> Column:
        return F.floor(
            F.percentile(_when_stage(stage, F.col("second")), 0.5, F.col("count")) / 60
        )

    return (
        counts_per_second.groupBy("warehouse_name", "event_date")
        .agg((median_minute(DISPATCH) - median_minute(RECEIVE)).alias("gap"))
        .where(F.col("gap").isNotNull())
        .groupBy("warehouse_name")
        .agg(
            F.count("*").alias("days"),
            round_for_reporting(F.avg("gap"), 1).alias("avg_gap_minutes"),
        )
    )


def cycle_time_daily_approx(scans: DataFrame) -> DataFrame:
    """Estimate the median receive and dispatch times per site and day, in a single pass with bounded memory."""

    def median_time(stage: str) -> Column:
        epoch_seconds = _when_stage(stage, to_epoch_seconds("event_ts_ist"))
        return from_epoch_seconds(
            F.percentile_approx(epoch_seconds, 0.5, MEDIAN_ACCURACY)
        )

    return (
        dock_scans(scans)
        .groupBy("warehouse_code", "event_date")
        .agg(
            F.count_if(_is_stage(RECEIVE)).alias("receives"),
            F.count_if(_is_stage(DISPATCH)).alias("dispatches"),
            median_time(RECEIVE).alias("median_receive_at"),
            median_time(DISPATCH).alias("median_dispatch_at"),
        )
        .where((F.col("receives") > 0) & (F.col("dispatches") > 0))
        .withColumn(
            "gap_minutes", minute_diff("median_receive_at", "median_dispatch_at")
        )
    )


def dock_to_dispatch_cycle_time(scans: DataFrame) -> DataFrame:
    """Compute the exact median time from a pallet load's latest receive to its dispatch, per site.

    Handheld scanners drop scans, so the result also reports how many dispatches were matched to a receive.
    """
    scans_per_timestamp = (
        dock_scans(scans)
        .groupBy(*PALLET_LOAD_KEY, "event_ts_ist")
        .agg(
            F.count_if(_is_stage(DISPATCH)).alias("dispatches"),
            F.bool_or(_is_stage(RECEIVE)).alias("received"),
        )
    )
    is_receive = F.col("received") & _has_pallet_load_key()
    cycle_seconds = to_epoch_seconds("event_ts_ist") - to_epoch_seconds("received_at")
    cycle_time_counts = materialize(
        with_previous_marked_time(
            scans_per_timestamp,
            "received_at",
            is_receive,
            PALLET_LOAD_KEY,
            "event_ts_ist",
        )
        .where(F.col("dispatches") > 0)
        .groupBy("warehouse_code", cycle_seconds.alias("seconds"))
        .agg(F.sum("dispatches").alias("count"))
    )
    totals = cycle_time_counts.groupBy("warehouse_code").agg(
        F.sum("count").alias("dispatches"),
        F.sum(F.when(F.col("seconds").isNotNull(), F.col("count")).otherwise(0)).alias(
            "linked_dispatches"
        ),
    )
    medians = exact_median(
        cycle_time_counts,
        "median_seconds",
        ["warehouse_code"],
        "seconds",
        weight="count",
    )
    return null_safe_join(totals, medians, ["warehouse_code"], "left").select(
        *totals.columns, (F.col("median_seconds") / 60).alias("median_minutes")
    )


def join_dispatches_to_receives(
    dispatch_scans: DataFrame,
    receive_scans: DataFrame,
    max_dwell: timedelta = MAX_DWELL,
) -> DataFrame:
    """Join each dispatch to the receives of the same pallet load that precede it by at most ``max_dwell``.

    The range join uses time buckets of width ``max_dwell``: a receive is compared only with dispatches in its
    own bucket and the next. This spreads out loads that are scanned all year and avoids a per-load cross join.
    Skewed join keys are salted: their dispatches are hashed to a salt, and their receives are replicated per salt.
    """
    bucket = time_bucket("event_ts_ist", max_dwell)
    dispatches = dispatch_scans.where(_is_stage(DISPATCH)).select(
        *PALLET_LOAD_KEY,
        bucket.alias("slot"),
        F.col("scan_id").alias("dispatch_scan_id"),
        F.col("event_ts_ist").alias("dispatched_at"),
    )
    receives = receive_scans.where(_is_stage(RECEIVE)).select(
        *PALLET_LOAD_KEY,
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        F.col("scan_id").alias("receive_scan_id"),
        F.col("event_ts_ist").alias("received_at"),
    )
    join_keys = [*PALLET_LOAD_KEY, "slot"]
    num_salts = F.coalesce("shares", F.lit(1))
    salts_per_key = dispatches.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / DISPATCHES_PER_BUCKET).alias("shares")
    )
    skewed_keys = salts_per_key.where(F.col("shares") > 1)
    dispatches = dispatches.join(skewed_keys, join_keys, "left").withColumn(
        "share", F.pmod(F.xxhash64("dispatch_scan_id"), num_salts)
    )
    receives = receives.join(skewed_keys, join_keys, "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    dwell_time = F.col("dispatched_at") - F.col("received_at")
    return (
        dispatches.join(receives, [*join_keys, "share"])
        .where(
            (F.col("received_at") < F.col("dispatched_at"))
            & (dwell_time <= F.lit(max_dwell))
        )
        .select(
            "dispatch_scan_id",
            "receive_scan_id",
            "warehouse_code",
            "pallet_id",
            "received_at",
            "dispatched_at",
            dwell_time.cast("long").alias("cycle_seconds"),
        )
    )


def wms_missing_scan_rate(scans: DataFrame) -> DataFrame:
    """Compute, per site and stage, the percentage of pallet loads scanned at a later stage but not at this one."""
    stage_bit = mapped(
        "event_type", {stage: 1 << position for position, stage in enumerate(STAGES)}
    )
    load_bitmasks = (
        scans.where(_has_pallet_load_key())
        .groupBy(*PALLET_LOAD_KEY)
        .agg(F.bit_or(stage_bit).alias("scanned"))
    )
    return (
        load_bitmasks.select(
            "warehouse_code",
            "scanned",
            F.posexplode(F.lit(list(STAGES))).alias("position", "stage"),
        )
        .where("shiftright(scanned, position + 1) > 0")
        .groupBy("warehouse_code", "stage")
        .agg(
            F.count("*").alias("expected_loads"),
            F.count_if(F.bit_get("scanned", "position") == 0).alias("missing_loads"),
        )
        .withColumn("missing_pct", percent("missing_loads", "expected_loads"))
    )


def wms_job_stitching(scans: DataFrame) -> DataFrame:
    """Return one row per job: a site's scans that are transitively linked by shared orders or pallet loads.

    To avoid a self-join, scans are first aggregated to one row per order and load. Each row is an edge
    between its order and its load, and jobs are the connected components of that much smaller graph.
    """
    order_node = _composite_node_id("warehouse_code", "order_number")
    load_node = _composite_node_id(*PALLET_LOAD_KEY)
    edges = materialize(
        scans.groupBy(
            order_node.alias("order"),
            F.coalesce(load_node, order_node, _composite_node_id("scan_id")).alias(
                "node"
            ),
        ).agg(
            F.min("scan_id").alias("first_scan"),
            F.count("*").alias("scans"),
            F.max("order_number").alias("order_number"),
            F.min(_when_stage(RECEIVE, F.col("event_ts_ist"))).alias("received_at"),
            F.max(_when_stage(DISPATCH, F.col("event_ts_ist"))).alias("dispatched_at"),
        )
    )
    return (
        edges.join(connected_components(edges.select("node", "order")), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("job"))
        .agg(
            F.min("first_scan").alias("job_id"),
            F.sum("scans").alias("scans"),
            F.count_distinct("order_number").alias("orders"),
            F.min("received_at").alias("first_receive_at"),
            F.max("dispatched_at").alias("last_dispatch_at"),
        )
        .drop("job")
    )


def _composite_node_id(*columns: str) -> Column:
    """Build a composite string key, or null if any column is null. Length prefixes prevent collisions."""
    return F.concat(
        *(
            F.concat(F.octet_length(name).cast("string"), F.lit(":"), name)
            for name in columns
        )
    )


def _has_pallet_load_key() -> Column:
    return (
        F.col("warehouse_code").isNotNull()
        & F.col("pallet_id").isNotNull()
        & F.col("batch_id").isNotNull()
    )


def _is_stage(stage: str) -> Column:
    return F.col("event_type") == stage


def _when_stage(stage: str, value: Column) -> Column:
    return F.when(_is_stage(stage), value)
