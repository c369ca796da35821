"""Helpers for building raw test records and writing them to files. Unspecified fields are null."""

import csv
import uuid
from collections import defaultdict
from datetime import date, datetime
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from larder.conventions import POS_LAYOUT_CHANGE
from larder.sources.raw import LandingZone
from larder.sources.schemas import PARTITION_COLUMNS, FEEDS, MANIFEST, POS, SCHEMAS

Record = dict[str, Any]

day = date.fromisoformat
parse_ts = datetime.fromisoformat

_ARROW_TYPES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "date": "date32",
}
_scan_id_counter = count(1)


def format_utc_timestamp(time: str | None) -> str | None:
    """A time such as '2025-08-01 10:00' in the feeds' UTC form. Text that is no time is left alone."""
    return f"{parse_ts(time).isoformat()}Z" if time and time.startswith("20") else time


def sale(
    txn_id: str, time: str | None, arrived: str | None = None, **fields: Any
) -> Record:
    """Build a POS record for one item at ten rupees. The ingest date defaults to the date of ``time``."""
    arrived = arrived or time[:10]
    quantity_column = "qty" if day(arrived) < POS_LAYOUT_CHANGE else "quantity_units"
    return {
        "txn_id": txn_id,
        "txn_line_no": 1,
        "outlet_code": "O1",
        "sku_code": "S1",
        "channel": "GT",
        "event_ts": format_utc_timestamp(time),
        quantity_column: fields.pop("quantity", 1),
        "unit_price": 10.0,
        "ingest_date": day(arrived),
        "source_path": f"pos_transactions/ingest_date={arrived}/{fields.pop('file', 'a')}",
        **fields,
    }


def make_reading(
    time: str | None,
    temperature: float | None,
    arrived: str | None = None,
    **fields: Any,
) -> Record:
    """Build a telemetry record with a temperature in Celsius."""
    arrived = arrived or time[:10]
    return {
        "device_id": "V1",
        "telemetry_vendor": "THERMLOG",
        "warehouse_code": "W1",
        "gateway_id": "G1",
        "reading_ts": format_utc_timestamp(time),
        "temp_value": temperature,
        "temp_unit": "C",
        "dt": day(arrived),
        "source_path": f"reefer_telemetry/dt={arrived}/{fields.pop('file', 'a')}",
        **fields,
    }


def make_scan(
    stage: str | None, time: str | None, arrived: str | None = None, **fields: Any
) -> Record:
    """Build a WMS scan event with a unique scan ID."""
    arrived = arrived or time[:10]
    return {
        "scan_id": f"N{next(_scan_id_counter):06d}",
        "warehouse_code": "W1",
        "event_type": stage,
        "pallet_id": "P1",
        "batch_id": "B1",
        "event_ts": str(parse_ts(time)) if time and time.startswith("20") else time,
        "dt": day(arrived),
        "source_path": f"wms_scan_events/dt={arrived}/a",
        **fields,
    }


def make_change(
    op: str, time: str, seq: int, arrived: str | None = None, **fields: Any
) -> Record:
    """Build a change data capture (CDC) record."""
    return {
        "__op": op,
        "__op_ts": format_utc_timestamp(time),
        "__seq": seq,
        "extract_date": day(arrived or time[:10]),
        **fields,
    }


def outlet(
    op: str, time: str, seq: int, channel: str | None = "GT", **fields: Any
) -> Record:
    """Build a CDC record for an outlet (O1 by default)."""
    return make_change(
        op, time, seq, **{"outlet_code": "O1", "channel": channel, **fields}
    )


def make_product_change(
    op: str, time: str, seq: int, case_pack: int | None = 12, **fields: Any
) -> Record:
    """Build a CDC record for a product (S1 by default)."""
    return make_change(
        op, time, seq, **{"sku_code": "S1", "case_pack": case_pack, **fields}
    )


def make_order_change(
    number: str, op: str = "I", time: str = "2025-08-01", seq: int = 1, **fields: Any
) -> Record:
    """Build a CDC record for an order."""
    return make_change(
        op, time, seq, **{"order_number": number, "order_date": "2025-08-01", **fields}
    )


def to_arrow_table(table_name: str, records: list[Record]) -> pa.Table:
    """Convert records to an Arrow table with the full schema of the given raw input."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES.get(dtype, dtype) for name, dtype in columns}),
    )


def write_tables(folder: Path, **records_by_table: list[Record]) -> str:
    """Write one Parquet file per raw input, and return the folder."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, records_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_landing_files(
    landing: LandingZone,
    keep_source_path: bool = True,
    **records_by_table: list[Record],
) -> list[Path]:
    """Write records to a landing zone in the source systems' file layout, and return the new feed files."""
    files = []
    for name, rows in records_by_table.items():
        path = Path(landing.location(name).path)
        if name in FEEDS:
            files += _write_feed_files(path, name, rows, keep_source_path)
        else:
            _write_csv_file(
                path / f"{name}.csv" if name == MANIFEST else path,
                to_arrow_table(name, rows),
            )
    return files


def truncate(file: Path) -> None:
    """Truncate a file to simulate an interrupted transfer."""
    content = file.read_bytes()
    file.write_bytes(content[: len(content) * 2 // 3])


def _write_feed_files(
    folder: Path, feed: str, records: list[Record], keep_source_path: bool
) -> list[Path]:
    partition_column = PARTITION_COLUMNS[feed]
    rows_by_date = defaultdict(list)
    files = []
    folder.mkdir(parents=True, exist_ok=True)
    for record in records:
        rows_by_date[record[partition_column]].append(record)
    for partition_date, rows in rows_by_date.items():
        excluded_columns = (
            {partition_column}
            if keep_source_path
            else {partition_column, "source_path"}
        )
        if feed == POS:
            excluded_columns |= (
                {"quantity_units", "uom", "loyalty_id"}
                if partition_date < POS_LAYOUT_CHANGE
                else {"qty"}
            )
        table = to_arrow_table(feed, rows)
        files.append(
            folder
            / f"{partition_column}={partition_date}"
            / f"part-{uuid.uuid4().hex}.parquet"
        )
        files[-1].parent.mkdir(exist_ok=True)
        pq.write_table(
            table.select(
                [name for name in table.column_names if name not in excluded_columns]
            ),
            files[-1],
        )
    return files


def _write_csv_file(file: Path, table: pa.Table) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    with file.open("w", newline="", encoding="utf-8") as output:
        writer = csv.DictWriter(output, table.column_names)
        writer.writeheader()
        writer.writerows(table.to_pylist())
