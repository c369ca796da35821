"""Business rules and source system constants shared by all metrics."""

from datetime import date, timedelta

# POS timestamps are in UTC; business dates are in India Standard Time (UTC+05:30).
BUSINESS_DAY_OFFSET = timedelta(minutes=330)

# First ingest date on which the POS schema has quantity_units, uom and loyalty_id instead of qty.
POS_LAYOUT_CHANGE = date(2025, 10, 1)

# Sales channels and units of measure.
CHANNELS = ("GT", "MT", "HORECA", "ECOM")
EACH = "EA"
CASE = "CS"

# Clock skew by firmware version: how far the device clock runs ahead of UTC.
FIRMWARE_CLOCK_SKEW = {"2.1.4": timedelta(hours=7)}

# Temperature units, and the vendors whose readings default to a unit other than Celsius.
CELSIUS = "C"
FAHRENHEIT = "F"
VENDOR_UNITS = {"COLDEYE": FAHRENHEIT}

# Allowed temperature band for chilled goods in transit, in Celsius. Both bounds are inclusive.
BAND_LOW_C = 2.0
BAND_HIGH_C = 8.0

# Warehouse handling stages, in processing order.
STAGES = ("RECEIVE", "PUTAWAY", "PICK", "PACK", "STAGE", "DISPATCH")
RECEIVE = STAGES[0]
DISPATCH = STAGES[-1]

# Order source systems, the source whose order values include freight, and the terminal order status.
ORDER_SOURCES = ("SFA_MOBILE", "ERP_WEB", "PARTNER_API")
FREIGHT_INFLATED_SOURCE = "PARTNER_API"
DELIVERED = "DELIVERED"

# Finance weeks are seven-day periods anchored on this Wednesday.
FINANCE_WEEK_ANCHOR = date(2025, 1, 1)
