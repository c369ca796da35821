"""A common interface for reading models from either a built warehouse or raw input."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.models.catalog import (
    CLEAN,
    MARTS,
    STAGING,
    derive_model,
    materialize,
    read_period,
    get_model_table,
)
from larder.models.marts import join_outlet_attributes, join_product_attributes
from larder.models.staging import normalize_readings
from larder.sources.raw import RawData, open_raw
from larder.sources.schemas import TELEMETRY
from larder.sources.storage import Location
from larder.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredModels:
    """Models read from a built warehouse. Prefer this for frequent queries, since cleaning runs only once."""

    warehouse: Warehouse

    def read(self, name: str) -> DataFrame:
        """Read a model's table."""
        return get_model_table(self.warehouse, name).read()

    def read_period(self, name: str, start: date, end: date) -> DataFrame:
        """Read a model for a date range query. Rows outside the range may be pruned."""
        return read_period(self.warehouse, name, start, end)

    def sales_with_outlet(self) -> DataFrame:
        """Return sales lines with at least their outlet attributes."""
        return self.read("fact_sales")

    def sales_with_product(self) -> DataFrame:
        """Return sales lines with at least their product attributes."""
        return self.read("fact_sales")

    def readings(self) -> DataFrame:
        """Return normalized readings for queries that are unaffected by duplicates."""
        return self.read("stg_reefer_telemetry")

    def in_warehouse(self, names: Iterable[str]) -> Warehouse:
        """Return the warehouse after checking that it contains the named models."""
        if missing := [
            name for name in names if not get_model_table(self.warehouse, name).exists()
        ]:
            raise FileNotFoundError(
                f"Not built in {self.warehouse.location.path}: {', '.join(missing)}"
            )
        return self.warehouse


@dataclass(frozen=True)
class DerivedModels:
    """Models computed as lazy plans over raw input, skipping the joins and shuffles a query does not need."""

    raw: RawData

    def read(self, name: str) -> DataFrame:
        """Compute a model from the raw input."""
        return derive_model(self.raw, name)

    def read_period(self, name: str, start: date, end: date) -> DataFrame:
        """Return the unfiltered model, because rows in the date range may have been ingested on any date."""
        return self.read(name)

    def sales_with_outlet(self) -> DataFrame:
        """Return sales lines with their outlet attributes, skipping the product join."""
        return join_outlet_attributes(
            self.read("stg_pos_transactions"), self.read("dim_outlet")
        )

    def sales_with_product(self) -> DataFrame:
        """Return sales lines with their product attributes, skipping the outlet join."""
        return join_product_attributes(
            self.read("stg_pos_transactions"), self.read("dim_product")
        )

    def readings(self) -> DataFrame:
        """Return normalized readings without deduplicating them."""
        return normalize_readings(self.raw.read(TELEMETRY))

    def in_warehouse(self, names: Iterable[str]) -> Warehouse:
        """Materialize only the named models in a scratch warehouse and return it."""
        warehouse = Warehouse(self.raw.spark)
        materialize(self.raw, warehouse, names)
        return warehouse


def open_models(spark: SparkSession, data_dir: str) -> StoredModels | DerivedModels:
    """Return a model reader for a built warehouse, a landing zone or a directory of raw tables."""
    if any(
        (Location(spark, data_dir) / layer).exists()
        for layer in (STAGING, CLEAN, MARTS)
    ):
        return StoredModels(Warehouse(spark, data_dir))
    return DerivedModels(open_raw(spark, data_dir))
