"""Layer builds. Every table is fully overwritten, so builds are idempotent."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import mapped
from larder.models.catalog import (
    CLEAN,
    MARTS,
    MODELS,
    STAGING,
    Model,
    get_models_in_layers,
    read_models,
    get_model_table,
)
from larder.operators.frames import union_by_name, union_with_label
from larder.plans import audits
from larder.session import run_concurrently
from larder.sources.raw import RawData
from larder.sources.schemas import CASE_SIZES, EVENT_FEEDS, CHANGE_LOG_KEYS
from larder.sources.screening import skip_unreadable
from larder.sources.warehouse import Warehouse

# Upstream warehouse tables that the marts depend on.
MARTS_INPUTS = tuple(
    name
    for model in get_models_in_layers(MARTS)
    for name in model.inputs
    if name in MODELS
)


def get_raw_inputs(models: Iterable[Model]) -> list[str]:
    """Return the names of the raw inputs that these models read directly."""
    return sorted(
        {name for model in models for name in model.inputs if name not in MODELS}
    )


def build_models(
    raw: RawData,
    warehouse: Warehouse,
    models: Iterable[Model],
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Build mutually independent models concurrently from raw inputs and materialized upstream layers."""

    def read_input(name: str) -> DataFrame:
        if name not in MODELS:
            return raw.read(name)
        table = get_model_table(warehouse, name)
        return table.for_copying() if MODELS[name].layer == STAGING else table.read()

    def build_model(model: Model) -> None:
        inputs = [read_input(name) for name in model.inputs]
        output_df = model.arrange(model.to_store(*inputs), inputs[0])
        get_model_table(warehouse, model.name).replace(
            output_df, model.day_column, marks, True
        )

    run_concurrently(warehouse.spark, (partial(build_model, model) for model in models))


def build_staging_layer(
    raw: RawData, warehouse: Warehouse, verify_pages: bool = False
) -> DataFrame:
    """Stage the readable files of the three event feeds, and report the number of duplicates dropped per table."""
    models = get_models_in_layers(STAGING)
    raw.require(EVENT_FEEDS)
    screening = skip_unreadable(raw, EVENT_FEEDS, warehouse, verify_pages)
    build_models(screening.raw, warehouse, models)

    staging_table_name = mapped(
        "feed", {model.inputs[0]: model.name for model in models}
    )
    raw_counts = screening.files.groupBy(staging_table_name.alias("table_name")).agg(
        F.sum("row_count").alias("raw_rows")
    )
    raw_rows = F.coalesce("raw_rows", F.lit(0))
    return (
        audits.count_rows_by_table(_read_stored_models(warehouse, models))
        .join(raw_counts, "table_name", "left")
        .select(
            "table_name",
            raw_rows.alias("raw_rows"),
            F.col("row_count").alias("staged_rows"),
            (raw_rows - F.col("row_count")).alias("duplicates_dropped"),
        )
    )


def build_clean_layer(raw: RawData, warehouse: Warehouse) -> DataFrame:
    """Replay the three change logs, and report each table's total row, current row and key counts."""
    models = get_models_in_layers(CLEAN)
    raw.require(get_raw_inputs(models))
    build_models(raw, warehouse, models)

    def summarize_model(model: Model) -> DataFrame:
        (log_name,) = model.inputs
        return audits.summarize_cdc_replay(
            get_model_table(warehouse, model.name).read(),
            raw.read(log_name),
            CHANGE_LOG_KEYS[log_name],
        )

    return union_with_label(
        "table_name", {model.name: summarize_model(model) for model in models}
    )


def build_marts_layer(raw: RawData, warehouse: Warehouse) -> DataFrame:
    """Build the star schema from the stored staging and clean tables, and report row counts and integrity metrics."""
    models = get_models_in_layers(MARTS)
    raw.require([*get_raw_inputs(models), CASE_SIZES])
    build_models(raw, warehouse, models)

    tables = _read_stored_models(warehouse, models)
    dimensions = {
        model.name: tables[model.name] for model in models if model.day_column is None
    }
    case_size_mismatches = audits.lookup_agreement(
        raw.read(CASE_SIZES), get_model_table(warehouse, "dim_product").read()
    )
    return union_by_name(
        [
            audits.unpivot_counts(audits.count_rows_by_table(dimensions).drop("layer")),
            audits.compute_fact_metrics(tables),
            audits.unpivot_counts(
                union_with_label("table_name", {"dim_product": case_size_mismatches})
            ),
        ]
    )


def _read_stored_models(
    warehouse: Warehouse, models: Iterable[Model]
) -> dict[str, DataFrame]:
    return read_models(warehouse, (model.name for model in models))
