"""Registry of warehouse models and their dependencies."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import to_calendar_date
from larder.models import clean, marts, staging
from larder.operators.changelog import drop_soft_deleted
from larder.scratch import saved_briefly
from larder.session import run_concurrently
from larder.sources import schemas
from larder.sources.days import repartition_by_day, is_clustered_by_day
from larder.sources.raw import RawData
from larder.sources.tables import Table
from larder.sources.warehouse import Warehouse

STAGING = "staging"
CLEAN = "clean"
MARTS = "marts"

_EVENT_DATE = "_event_date"
# Ingestion date of telemetry readings and scan events.
SOURCE_DATE_COLUMN = "source_dt"


@dataclass(frozen=True)
class Model:
    """A table definition, named after the function that computes it from ``inputs`` (raw inputs or other models).

    The table is partitioned by ``day_column``. If that is the ingestion date, date ranges apply to ``event_time``.
    ``with_deletes`` computes the same rows plus the tombstones that are stored for incremental loads.
    A ``wide`` model is written using a plan that shuffles less when all columns are needed. If ``arranged`` is set,
    that plan reads its inputs several times and its output is already partitioned by day.
    """

    layer: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    day_column: str | None = None
    event_time: str | None = None
    with_deletes: Callable[..., DataFrame] | None = None
    wide: bool = False
    arranged: bool = False

    @property
    def name(self) -> str:
        """The table's name within its layer."""
        return self.compute.__name__

    def to_store(self, *inputs: DataFrame) -> DataFrame:
        """Compute the DataFrame to write to the table.

        Spark can skip Parquet files using min/max statistics on dates but not on TIMESTAMP_NTZ columns,
        so models with an ``event_time`` get an additional internal date column.
        """
        df = (
            self.compute(*inputs, wide=True)
            if self.wide
            else (self.with_deletes or self.compute)(*inputs)
        )
        return (
            df.withColumn(_EVENT_DATE, to_calendar_date(self.event_time))
            if self.event_time
            else df
        )

    def arrange(
        self,
        df: DataFrame,
        source_df: DataFrame,
        ingest_date_col: str = SOURCE_DATE_COLUMN,
    ) -> DataFrame:
        """Repartition ``df`` for writing, assuming it is clustered like the ``source_df`` it was computed from."""
        if self.day_column is None or self.arranged:
            return df
        return repartition_by_day(
            df,
            self.day_column,
            (
                SOURCE_DATE_COLUMN
                if is_clustered_by_day(source_df, ingest_date_col)
                else None
            ),
        )


def _scd2_model(compute: Callable[[DataFrame], DataFrame], log_name: str) -> Model:
    return Model(
        CLEAN,
        compute,
        (log_name,),
        with_deletes=partial(
            clean.master_versions, key=schemas.CHANGE_LOG_KEYS[log_name]
        ),
    )


MODELS = {
    model.name: model
    for model in (
        Model(STAGING, staging.stg_pos_transactions, (schemas.POS,), wide=True),
        Model(STAGING, staging.stg_reefer_telemetry, (schemas.TELEMETRY,), wide=True),
        Model(STAGING, staging.stg_wms_scan_events, (schemas.SCANS,)),
        _scd2_model(clean.dim_outlet, schemas.OUTLET_LOG),
        _scd2_model(clean.dim_product, schemas.PRODUCT_LOG),
        Model(
            CLEAN,
            clean.orders_current,
            (schemas.ORDER_LOG,),
            with_deletes=clean.last_order_states,
        ),
        Model(MARTS, marts.dim_date, (schemas.CALENDAR,)),
        Model(MARTS, marts.dim_warehouse, (schemas.SITES,)),
        Model(MARTS, marts.dim_carrier, (schemas.CARRIERS,)),
        Model(
            MARTS,
            marts.fact_sales,
            ("stg_pos_transactions", "dim_outlet", "dim_product"),
            "business_date",
            wide=True,
            arranged=True,
        ),
        Model(
            MARTS,
            marts.fact_cold_chain_reading,
            ("stg_reefer_telemetry", schemas.SITES),
            SOURCE_DATE_COLUMN,
            "reading_ts_utc",
        ),
        Model(
            MARTS,
            marts.fact_wms_scan_event,
            ("stg_wms_scan_events", schemas.SITES),
            "event_date",
        ),
    )
}


def get_models_in_layers(*layers: str) -> list[Model]:
    """Return the models in the given layers. Models in the same layer do not depend on each other."""
    return [model for model in MODELS.values() if model.layer in layers]


def get_model_table(warehouse: Warehouse, name: str) -> Table:
    """Return the warehouse table that stores a model."""
    return warehouse.table(f"{MODELS[name].layer}.{name}")


def read_models(warehouse: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read stored models into a dict keyed by name, listing their files concurrently."""
    names = list(names)
    tables = run_concurrently(
        warehouse.spark, (get_model_table(warehouse, name).read for name in names)
    )
    return dict(zip(names, tables, strict=True))


def read_period(warehouse: Warehouse, name: str, start: date, end: date) -> DataFrame:
    """Read a stored model for a date range query. Rows outside the range may be pruned."""
    table = get_model_table(warehouse, name)
    if MODELS[name].event_time is None:
        return table.read()
    return drop_soft_deleted(
        table.stored().where(F.col(_EVENT_DATE).between(start, end))
    )


def derive_model(raw: RawData, name: str) -> DataFrame:
    """Build a model as a single lazy plan over the raw input, without writing intermediate tables."""
    if name not in MODELS:
        return raw.read(name)
    return MODELS[name].compute(
        *(derive_model(raw, source) for source in MODELS[name].inputs)
    )


def materialize(raw: RawData, warehouse: Warehouse, names: Iterable[str]) -> None:
    """Build only the named models from raw input and write them, overwriting existing tables.

    A requested history table that another requested model depends on is written first and read back,
    so its change log is replayed only once.
    """
    names = list(names)
    if any(MODELS[name].day_column for name in names):
        raw = raw.for_copying()
    dependencies = {source for name in names for source in MODELS[name].inputs}
    shared_models = [
        name for name in names if name in dependencies and MODELS[name].layer == CLEAN
    ]

    def resolve_input(name: str) -> DataFrame:
        if name not in MODELS:
            return raw.read(name)
        if name in shared_models:
            return get_model_table(warehouse, name).read()
        return drop_soft_deleted(
            MODELS[name].to_store(*map(resolve_input, MODELS[name].inputs))
        )

    def write_model(name: str) -> None:
        model = MODELS[name]
        with ExitStack() as stack:
            inputs = [resolve_input(source) for source in model.inputs]
            if model.arranged:
                save_tasks = (
                    partial(stack.enter_context, saved_briefly(df)) for df in inputs
                )
                inputs = run_concurrently(warehouse.spark, save_tasks)
            df = model.to_store(*inputs)
            if model.day_column:
                (feed,) = MODELS[model.inputs[0]].inputs
                df = model.arrange(df, raw.read(feed), schemas.PARTITION_COLUMNS[feed])
            get_model_table(warehouse, name).replace(
                df, model.day_column, arranged=True
            )

    for batch in (shared_models, [name for name in names if name not in shared_models]):
        run_concurrently(
            warehouse.spark, (partial(write_model, name) for name in batch)
        )
