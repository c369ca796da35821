"""Entry points for the reconciliation reports. Each reads a landing zone or a directory of raw tables.

Without a ``warehouse_dir``, intermediate tables are kept in shared scratch space until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.finance import bridge, reconciliation
from larder.models.catalog import derive_model
from larder.sources.raw import open_raw
from larder.sources.schemas import FINANCE_REPORT, POS
from larder.sources.warehouse import Warehouse


def legacy_report_reconstruction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconstruct and store the legacy weekly report, reproducing its two suspected defects."""
    return reconciliation.store_reconstruction(
        open_raw(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def legacy_report_comparison(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the comparison of published and reconstructed weekly totals."""
    return reconciliation.store_comparison(
        open_raw(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def finance_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the reconstructed report and the comparison, and return a one-row summary of the comparison."""
    return reconciliation.summarize_reconciliation(
        legacy_report_comparison(spark, data_dir, warehouse_dir)
    )


def reconciliation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per channel, the weeks in which reconstructed sales are above or below published sales."""
    raw = open_raw(spark, data_dir)
    reconstructed = reconciliation.reconstruct_legacy_report(raw.read(POS))
    return reconciliation.compute_reconciliation_bias(
        reconciliation.legacy_comparison(raw.read(FINANCE_REPORT), reconstructed)
    )


def finance_gap_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap between published and governed weekly sales, broken down by cause."""
    raw = open_raw(spark, data_dir)
    return bridge.build_finance_gap_bridge(
        raw.read(POS), derive_model(raw, "dim_outlet"), raw.read(FINANCE_REPORT)
    )
