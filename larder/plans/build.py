"""Full warehouse builds, with support for resuming an interrupted build."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from larder.functions.columns import mapped
from larder.models.catalog import (
    CLEAN,
    MARTS,
    MODELS,
    STAGING,
    get_models_in_layers,
    read_models,
    get_model_table,
)
from larder.plans import audits
from larder.plans.layers import build_models, get_raw_inputs
from larder.quality.manifest import reconcile_feed_totals
from larder.sources.raw import RawData
from larder.sources.schemas import EVENT_FEEDS, MANIFEST
from larder.sources.screening import skip_unreadable
from larder.sources.storage import CommitLog
from larder.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Input validation results and output table metrics for a build."""

    feed_totals: list[Row]
    unreadable_files: DataFrame
    fact_measures: list[Row]
    row_counts: DataFrame


def build_warehouse(
    raw: RawData, warehouse: Warehouse, resume: bool = False, verify_pages: bool = False
) -> BuildReport:
    """Reconcile the event feeds against the manifest, build all twelve tables, and audit them.

    Unreadable event files and manifest mismatches are reported but do not fail the build. A corrupt change log
    does, because a missing change would make other rows incorrect. For ``resume``, see :func:`build_tables`.
    """
    raw.require([*get_raw_inputs(MODELS.values()), MANIFEST])
    screening = skip_unreadable(raw, EVENT_FEEDS, warehouse, verify_pages)
    feed_totals = reconcile_feed_totals(screening.files, raw.read(MANIFEST)).collect()
    for total in feed_totals:
        level = logging.INFO if total.status == "OK" else logging.WARNING
        log.log(
            level,
            "%s: %d readable rows, %d in the manifest",
            total.feed,
            total.actual_rows,
            total.expected_rows,
        )

    build_tables(screening.raw, warehouse, resume)

    tables = read_models(warehouse, MODELS)
    fact_metrics = audits.compute_fact_metrics(tables).collect()
    for metric in fact_metrics:
        log.info("%s: %s = %d", *metric)
    return BuildReport(
        feed_totals,
        screening.unreadable(),
        fact_metrics,
        audits.count_rows_by_table(tables),
    )


def build_tables(raw: RawData, warehouse: Warehouse, resume: bool = False) -> None:
    """Write the staging and clean layers, then the marts.

    Runs are numbered in the warehouse's run log, and each table is committed with its run number.
    With ``resume``, the run continues the previous build and skips every table completed since that
    build started. The raw input must not have changed between runs.
    """
    run_log = CommitLog(warehouse.location / "_runs")
    run_number = run_log.last_number() + 1
    first_run = (
        run_log.read(run_number - 1)["first_run"]
        if resume and run_number > 1
        else run_number
    )
    run_log.add(run_number, {"first_run": first_run})
    for models in (get_models_in_layers(STAGING, CLEAN), get_models_in_layers(MARTS)):
        pending = [
            model
            for model in models
            if (_get_table_run_number(warehouse, model.name) or 0) < first_run
        ]
        log.info(
            "Run %d builds: %s",
            run_number,
            ", ".join(model.name for model in pending) or "nothing",
        )
        build_models(raw, warehouse, pending, marks={"run": run_number})


def get_build_status(warehouse: Warehouse) -> DataFrame:
    """Return the row count and run number of each completed table."""
    built_tables = [
        name for name in MODELS if get_model_table(warehouse, name).exists()
    ]
    if not built_tables:
        raise FileNotFoundError(f"No table has been built in {warehouse.location.path}")
    run_number = mapped(
        "table_name",
        {name: _get_table_run_number(warehouse, name) for name in built_tables},
    )
    return audits.count_rows_by_table(read_models(warehouse, built_tables)).withColumn(
        "built_in_run", run_number.cast("int")
    )


def _get_table_run_number(warehouse: Warehouse, table_name: str) -> int | None:
    return get_model_table(warehouse, table_name).version().marks.get("run")
