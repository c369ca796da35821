"""Helpers for measuring a job's shuffle volume, using synthetic rows with large random payloads."""

import random
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tests.records import Record, outlet, make_product_change, make_reading, sale

ROWS, TEXT_BYTES = 1000, 4000


def make_incompressible_strings(seed: int) -> list[str]:
    """Generate random strings that do not compress in a shuffle and dominate the row size."""
    rng = random.Random(seed)
    return [rng.randbytes(TEXT_BYTES // 2).hex() for _ in range(ROWS)]


def make_large_payload_sales() -> dict[str, list[Record]]:
    """Build one day of sales lines, plus a late line, a correction and a backdated change to a small outlet, all arriving in December."""
    late_arrival = {"arrived": "2025-12-05"}
    lines = [
        sale(f"T{i}", "2025-10-03 10:00", promo_code=payload)
        for i, payload in enumerate(make_incompressible_strings(0))
    ]
    lines += [lines[0], sale("small", "2025-10-03 10:00", outlet_code="O2")]
    lines += [
        sale("late", "2025-10-03 11:00", **late_arrival),
        sale("T1", "2025-10-03 09:00", **late_arrival),
    ]
    outlets = [
        outlet("I", "2025-01-01", 1),
        outlet("I", "2025-10-02", 2, "MT", outlet_code="O2", **late_arrival),
    ]
    return {
        "pos_transactions": lines,
        "outlet_master": outlets,
        "product_master": [make_product_change("I", "2025-01-01", 1, 12)],
    }


def make_large_payload_readings() -> dict[str, list[Record]]:
    """Build one day of telemetry readings, including one duplicate."""
    readings = [
        make_reading("2025-10-03", 5.0, vehicle_registration=payload)
        for payload in make_incompressible_strings(1)
    ]
    return {"reefer_telemetry": [*readings, readings[0]]}


def make_large_payload_outlets() -> dict[str, list[Record]]:
    """Build CDC records with two versions per outlet."""
    records = [
        outlet(
            "U",
            f"2025-0{1 + i % 2}-01",
            i,
            outlet_code=f"O{i // 2}",
            outlet_name=payload,
        )
        for i, payload in enumerate(make_incompressible_strings(2))
    ]
    return {"outlet_master": records}


def measure_shuffle_ratio(spark: SparkSession, job: Callable[[], object]) -> float:
    """Run ``job`` and return its shuffle write bytes as a multiple of the payload size, ``ROWS * TEXT_BYTES``."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    job()
    return (get_shuffle_write_bytes() - bytes_before) / (ROWS * TEXT_BYTES)


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle records written across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
