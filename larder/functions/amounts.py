"""Column expressions for monetary amounts and percentages.

Source feeds store money as doubles, and floating-point sums depend on the order of addition. Amounts are
therefore summed exactly and cast back to double only for reporting, so results are deterministic
across runs and partition counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.columns import ColumnOrName, as_column


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with a larger scale than any source system uses."""
    return as_column(amount).cast("decimal(24,6)")


def round_for_reporting(value: ColumnOrName, scale: int = 2) -> Column:
    """Round to ``scale`` decimal places (half away from zero) and cast to double."""
    return F.round(value, scale).cast("double")


def gross_value() -> Column:
    """Sum price times quantity over sale lines, as a decimal. Returns null if no line has both values.

    Prices are per unit sold, so cases are not converted to eaches. Whole paise are summed as integers,
    which is as exact as decimals and several times faster. Any fractional paise are summed separately.
    """
    price = F.col("unit_price")
    quantity = F.col("qty")
    paise = F.rint(price * 100)
    rounded_total = F.sum(paise.cast("long") * quantity).cast("decimal(20,0)") / 100
    return to_decimal(rounded_total) + to_decimal(
        F.sum((price - paise / 100) * quantity)
    )


def gross_sales() -> Column:
    """Return the :func:`gross_value` aggregate in rupees, rounded to two decimal places for reporting."""
    return round_for_reporting(gross_value())


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator`` (null if that is 0), rounded if ``scale`` is given."""
    pct = F.try_divide(as_column(numerator) * 100, denominator)
    return pct.cast("double") if scale is None else round_for_reporting(pct, scale)
