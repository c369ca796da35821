"""Random low-cardinality raw tables, in which ties, duplicates, nulls and boundary values are common.

All data is synthetic, including the invalid timestamps and the edge-case names.
"""

import random
from datetime import timedelta

from larder.conventions import CHANNELS, ORDER_SOURCES, POS_LAYOUT_CHANGE, STAGES
from larder.sources.schemas import PARTITION_COLUMNS, EVENT_FEEDS
from tests.records import (
    Record,
    day,
    make_order_change,
    outlet,
    make_product_change,
    make_reading,
    sale,
    make_scan,
)

# Dates on both sides of the reporting period boundaries, the POS schema change, load cutoffs and DST transitions.
DAYS = (
    *(
        "2025-03-09",
        "2025-06-30",
        "2025-07-01",
        "2025-07-14",
        "2025-09-30",
        "2025-10-01",
        "2025-11-02",
    ),
    *(
        "2025-11-30",
        "2025-12-01",
        "2026-01-31",
        "2026-02-01",
        "2026-02-09",
        "2026-02-28",
        "2026-03-01",
    ),
)
TIMES_OF_DAY = (
    "00:00:00",
    "00:30:00",
    "01:30:00",
    "02:30:00",
    "07:00:00",
    "18:29:59",
    "18:30:00",
    "23:30:00",
    "23:59:59",
)
UNREADABLE = (None, "", "N/A", "0000", "0000-00-00T00:00:00Z", "now")
EDGE_CASE_STRINGS = (
    "plain",
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "ज़ोर 🙂",
    "null",
)
OUTLETS = ("O1", "O1", "O1", "O2", "O3", "O4", "O5", "o1", "O2 ")
PRODUCTS = ("S1", "S1", "S1", "S2", "S3", "S4", "S5", "s1")
SITES = ("W1", "W1", "W2", "W3", "W9")


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate records for all twelve raw tables."""
    generator = _RecordGenerator(seed)
    feeds = {
        "pos_transactions": generator.sales(),
        "reefer_telemetry": generator.readings(),
        "wms_scan_events": generator.scans(),
        "outlet_master": generator.outlets(),
        "product_master": generator.products(),
        "sales_order_header": generator.orders(),
    }
    return {
        **feeds,
        "expected_partitions": generator.manifest(feeds),
        **generator.lookups(),
    }


class _RecordGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def time(self, days=DAYS):
        return f"{self.choice(days)} {self.choice(TIMES_OF_DAY)}"

    def dirty_time(self, days=DAYS):
        return self.choice(UNREADABLE) if self.random() < 0.08 else self.time(days)

    def with_copies(self, records):
        return records + self.choices(records, k=len(records) // 8)

    def log_entries(self, count):
        return [
            (self.choice("IUUUD"), self.time(), seq)
            for seq in self.sample(range(10 * count), count)
        ]

    def sales(self):
        rows_by_file_and_line = {}
        for _ in range(600):
            row = sale(
                f"T{self.randrange(150)}",
                self.dirty_time(),
                self.choice(DAYS),
                file=self.choice("ab"),
                txn_line_no=self.randrange(3),
                basket_id=self.maybe(["", *(f"K{i}" for i in range(40))]),
                outlet_code=self.maybe((*OUTLETS, "O8", "O9")),
                sku_code=self.maybe((*PRODUCTS, "S9")),
                channel=self.maybe((*CHANNELS, "gt")),
                quantity=self.maybe((-2, 0, 1, 3, 40)),
                unit_price=self.maybe((0.0, 0.1, 1.005, 19.99, 80.0)),
                discount_amount=self.maybe((0.0, 0.25, 1.0, 2.0)),
                promo_code=self.maybe(EDGE_CASE_STRINGS),
            )
            if row["ingest_date"] >= POS_LAYOUT_CHANGE:
                row |= {
                    "uom": self.maybe(("EA", "CS", "CS", "cs")),
                    "loyalty_id": self.maybe(("L1",)),
                }
            rows_by_file_and_line[
                row["source_path"], row["txn_id"], row["txn_line_no"]
            ] = row
        return self.with_copies(list(rows_by_file_and_line.values()))

    def readings(self):
        high_volume_days = [
            str(day("2026-02-01") + timedelta(offset))
            for offset in range(14)
            if offset != 5
        ]
        rows = [
            make_reading(
                self.dirty_time(),
                self.maybe(
                    (-3.0, 1.9, 2.0, 5.0, 8.0, 8.1, 9.5, 12.0, 35.6, 46.4, 50.0)
                ),
                self.choice((*DAYS, *high_volume_days, *high_volume_days)),
                file=self.choice(("part-00000.parquet", "part-00001.parquet")),
                device_id=self.choice(("V1", "V1", "V2", "V3")),
                telemetry_vendor=self.maybe(("THERMLOG", "COLDEYE", "coldeye")),
                firmware_version=self.maybe(("2.1.4", "2.1.40", "3.0", "3.0")),
                warehouse_code=self.maybe(SITES),
                gateway_id=self.maybe((*["GW-017"] * 6, *["G2"] * 3, "G3")),
                temp_unit=self.maybe(("C", "C", "C", "F")),
            )
            for _ in range(500)
        ]
        rows = [
            row
            for row in rows
            if (row["gateway_id"], row["dt"]) != ("GW-017", day("2026-02-12"))
        ]
        redelivered_rows = [
            {**row, "dt": day("2026-03-01"), "source_path": "resent"}
            for row in self.sample(rows, 30)
        ]
        return self.with_copies(rows + redelivered_rows)

    def scans(self):
        return [
            make_scan(
                self.maybe((*STAGES, *("RECEIVE", "DISPATCH") * 3, "receive")),
                self.dirty_time((*DAYS, "2025-07-07", "2025-07-08")),
                self.choice(DAYS),
                scan_id=f"N{i}",
                warehouse_code=self.maybe(SITES),
                pallet_id=self.maybe(("NOLABEL", "NOLABEL", "P1", "P2", "P3", "P")),
                batch_id=self.maybe(("B1", "B1", "B2", "1B1")),
                order_number=self.choice((None, None, None, f"R{self.randrange(90)}")),
            )
            for i in range(600)
        ]

    def outlets(self):
        records = [
            outlet(
                *entry,
                self.maybe((*CHANNELS, "gt")),
                arrived=self.choice(DAYS),
                outlet_code=self.choice(OUTLETS),
                outlet_name=self.maybe(EDGE_CASE_STRINGS),
                city=self.maybe(("North", "South")),
                warehouse_code=self.maybe(SITES),
                credit_limit=self.maybe((0.5, 1000.0)),
            )
            for entry in self.log_entries(150)
        ]
        return [*records, outlet("D", DAYS[0], 1, outlet_code="O8")]

    def products(self):
        return [
            make_product_change(
                *entry,
                self.maybe((6, 12, 24)),
                arrived=self.choice(DAYS),
                sku_code=self.choice(PRODUCTS),
                category=self.maybe(("Dairy", "Oils")),
                is_chilled=self.maybe((0, 1)),
            )
            for entry in self.log_entries(120)
        ]

    def orders(self):
        return [
            make_order_change(
                f"R{self.randrange(140)}",
                *entry,
                arrived=self.choice(DAYS),
                outlet_code=self.maybe(OUTLETS),
                warehouse_code=self.maybe(SITES),
                order_date=self.maybe((*DAYS, "0000")),
                requested_delivery_date=self.maybe((*DAYS, "2026-02-27", "ASAP")),
                order_status=self.maybe(
                    ("CREATED", "DELIVERED", "DELIVERED", "delivered")
                ),
                line_count=self.maybe((0, 1, 2, 5, 9)),
                order_value_gross=self.maybe(
                    (0.0, 0.5, 108.50005, 999.5, 1000.0, 52000.25)
                ),
                source_system=self.maybe((*ORDER_SOURCES, *ORDER_SOURCES, "FAX")),
            )
            for entry in self.log_entries(400)
        ]

    def manifest(self, feeds):
        entries = [
            ("pos_transactions", "dt=2025-07-01", 5),
            ("wms_scan_events", "dt=2025-08-08", 5),
        ]
        for feed in EVENT_FEEDS:
            for partition_date in self.sample(DAYS, 11):
                total = sum(
                    row[PARTITION_COLUMNS[feed]] == day(partition_date)
                    for row in feeds[feed]
                ) + self.choice((0, 0, 1, -1))
                entries += [
                    (feed, f"{PARTITION_COLUMNS[feed]}={partition_date}", count)
                    for count in (total // 2, total - total // 2)
                ]
        return [
            {
                "feed": feed,
                "partition_dir": partition_dir,
                "file_count": 1,
                "row_count": row_count,
                "byte_count": 1,
            }
            for feed, partition_dir, row_count in entries
        ]

    def lookups(self):
        calendar_dates = [
            day("2025-04-01") + timedelta(offset) for offset in range(365)
        ]
        return {
            "uom_conversion": [
                {
                    "sku_code": self.choice(("S1", "S2", "S3", "S9")),
                    "eaches_per_case": self.maybe((6, 12)),
                }
                for _ in range(9)
            ],
            "warehouse_master": [
                {
                    "warehouse_code": "W1",
                    "warehouse_name": 'Dock "A", east ',
                    "region_name": "Coast",
                },
                {
                    "warehouse_code": "W2",
                    "warehouse_name": 'Dock "A", east ',
                    "region_name": None,
                },
                {
                    "warehouse_code": "W3",
                    "warehouse_name": None,
                    "region_name": "Délta\nsouth",
                },
            ],
            "carrier_master": [
                {"carrier_id": "H1", "carrier_name": " Vans, Ltd", "rate_per_km": 0.1}
            ],
            "legacy_finance_weekly_report": [
                {
                    "week_ending": day(week),
                    "channel": channel,
                    "gross_sales_inr": self.maybe((0.0, 800.0, 1234.56)),
                }
                for week in (
                    "2025-01-01",
                    "2025-06-25",
                    "2025-10-01",
                    "2025-11-26",
                    "2026-01-28",
                )
                for channel in CHANNELS
            ],
            "fiscal_calendar": [
                {
                    "calendar_date": date,
                    "fiscal_year": "FY26",
                    "fiscal_quarter": f"Q{(date.month - 4) % 12 // 3 + 1}",
                    "fiscal_month_no": (date.month - 4) % 12 + 1,
                    "iso_week": date.isocalendar().week,
                    "day_of_week": f"{date:%A}",
                    "is_weekend": max(date.weekday() - 4, 0),
                }
                for date in calendar_dates
            ],
        }
