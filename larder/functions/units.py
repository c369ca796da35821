"""Unit conversions for temperatures and quantities."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.conventions import (
    BAND_HIGH_C,
    BAND_LOW_C,
    CASE,
    CELSIUS,
    FAHRENHEIT,
    VENDOR_UNITS,
)
from larder.functions.columns import ColumnOrName, as_column, mapped


def default_unit(
    vendor: ColumnOrName, vendor_units: Mapping[str, str] = VENDOR_UNITS
) -> Column:
    """Return the vendor's default temperature unit, used for readings with no unit."""
    return mapped(vendor, vendor_units, CELSIUS)


def resolve_unit(
    unit: ColumnOrName,
    vendor: ColumnOrName,
    vendor_units: Mapping[str, str] = VENDOR_UNITS,
) -> Column:
    """Return the reading's unit, falling back to the vendor default if it is null."""
    return F.coalesce(unit, default_unit(vendor, vendor_units))


def to_celsius(value: ColumnOrName, unit: ColumnOrName) -> Column:
    """Convert a temperature to Celsius without rounding. Null readings (sensor dropouts) stay null."""
    value = as_column(value)
    return F.when(as_column(unit) == FAHRENHEIT, (value - 32) * 5 / 9).otherwise(value)


def band_flags(
    celsius: ColumnOrName, low: float = BAND_LOW_C, high: float = BAND_HIGH_C
) -> dict[str, Column]:
    """Return the ``above_band`` and ``below_band`` flags. Both are null for a null reading (sensor dropout)."""
    celsius = as_column(celsius)
    return {"above_band": celsius > high, "below_band": celsius < low}


def to_eaches(
    quantity: ColumnOrName, uom: ColumnOrName, case_pack: ColumnOrName
) -> Column:
    """Convert a quantity to eaches. Cases with a null ``case_pack`` return null; a null ``uom`` means eaches."""
    quantity = as_column(quantity).cast("long")
    return F.when(as_column(uom) == CASE, quantity * as_column(case_pack)).otherwise(
        quantity
    )
