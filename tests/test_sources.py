"""Tests for reading and ingesting files. The corrupt files and edge-case strings are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from larder.quality import landed
from larder.sources.csv_files import export_csv, read_export, scan_csv
from larder.sources.deliveries import land_pos_deliveries
from larder.sources.raw import LandingZone, TableFolder, open_raw
from larder.sources.schemas import CARRIERS, MANIFEST, POS, TELEMETRY
from larder.sources.screening import validate_files
from tests.awkward import EDGE_CASE_STRINGS
from tests.comparing import assert_matches, values
from tests.records import (
    parse_ts,
    day,
    write_landing_files,
    make_reading,
    sale,
    truncate,
)


def load(feed, partition_dir, row_count):
    return {
        "feed": feed,
        "partition_dir": partition_dir,
        "file_count": 1,
        "row_count": row_count,
        "byte_count": 1,
    }


def test_open_raw_detects_directory_layout(spark, landing, awkward_dir):
    write_landing_files(landing, pos_transactions=[])
    assert isinstance(open_raw(spark, landing.root), LandingZone)
    assert isinstance(open_raw(spark, awkward_dir), TableFolder)


def test_both_pos_schemas_are_read_as_one_feed_with_source_paths(landing):
    rows = [
        sale("old", "2025-09-30 10:00", quantity=2),
        sale("new", "2025-10-01 10:00", quantity=3, uom="CS"),
    ]
    old_file, new_file = write_landing_files(
        landing, keep_source_path=False, pos_transactions=rows
    )
    assert values(
        landing.read(POS), "ingest_date", "qty", "quantity_units", "uom", "source_path"
    ) == [
        (
            day("2025-09-30"),
            2,
            None,
            None,
            f"pos_transactions/ingest_date=2025-09-30/{old_file.name}",
        ),
        (
            day("2025-10-01"),
            None,
            3,
            "CS",
            f"pos_transactions/ingest_date=2025-10-01/{new_file.name}",
        ),
    ]
    assert values(landed.summarize_pos_layouts(landing)) == [
        (day("2025-09-30"), 1, 1, 0, 0, 0, 2, 1, 1),
        (day("2025-10-01"), 1, 0, 1, 1, 0, 3, 1, 1),
    ]


@pytest.mark.parametrize(
    "damage",
    [
        truncate,
        lambda file: file.write_bytes(b""),
        lambda file: file.write_bytes(b"PAR1" + b"\xff" * 9 + b"\x09\0\0\0PAR1"),
    ],
    ids=["truncated", "empty", "garbled footer"],
)
def test_corrupt_files_are_reported_and_valid_files_are_read(landing, caplog, damage):
    write_landing_files(
        landing,
        reefer_telemetry=[
            make_reading("2025-08-01", 1.0),
            make_reading("2025-08-02", 2.0),
        ],
    )
    corrupt_files = write_landing_files(
        landing,
        reefer_telemetry=[
            make_reading("2025-08-02", 3.0),
            make_reading("2025-08-03", 4.0),
        ],
    )
    for file in corrupt_files:
        damage(file)
    assert values(landed.summarize_telemetry_partitions(landing)) == [
        (day("2025-08-01"), 1, 1, 0),
        (day("2025-08-02"), 1, 1, 1),
        (day("2025-08-03"), 0, 0, 1),
    ]
    assert all(file.name in caplog.text for file in corrupt_files)


def test_verify_pages_detects_corrupt_pages(landing):
    (file,) = write_landing_files(
        landing,
        reefer_telemetry=[
            make_reading("2025-08-01", float(value)) for value in range(100)
        ],
    )
    content = file.read_bytes()
    file.write_bytes(content[:4] + b"\xff" * 40 + content[44:])
    assert validate_files(landing, [TELEMETRY]).unreadable().count() == 0
    validation = validate_files(landing, [TELEMETRY], verify_pages=True)
    assert validation.unreadable().count() == 1
    assert validation.raw.read(TELEMETRY).count() == 0


def test_file_validation_handles_special_characters_and_ignores_temporary_files(
    spark, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "landing zone+1"))
    valid_file, corrupt_file, temp_file = (
        write_landing_files(
            landing, reefer_telemetry=[make_reading("2025-08-01", 1.0)]
        )[0]
        for _ in range(3)
    )
    valid_file.rename(valid_file.with_name("part [1] 100%.parquet"))
    truncate(corrupt_file)
    truncate(temp_file)
    (temp_file.parent / "_temporary").mkdir()
    temp_file.rename(temp_file.parent / "_temporary" / temp_file.name)
    assert validate_files(landing, [TELEMETRY]).unreadable().count() == 1
    assert validate_files(landing, [TELEMETRY]).raw.read(TELEMETRY).count() == 1


def test_partition_audit_distinguishes_all_five_statuses(landing):
    manifest_counts = {"01": [1, 1], "02": [3], "03": [2], "04": [2], "06": [2]}
    files = write_landing_files(
        landing,
        reefer_telemetry=[
            make_reading(f"2025-08-{date}", 5.0)
            for date in ("01", "02", "03", "05")
            for _ in range(2)
        ],
        expected_partitions=[
            load(TELEMETRY, f"dt=2025-08-{date}", count)
            for date in manifest_counts
            for count in manifest_counts[date]
        ],
    )
    truncate(files[2])
    (files[0].parents[1] / "dt=2025-08-06").mkdir()
    audit_df = landed.audit_partitions(landing)
    assert values(
        audit_df, "partition_dir", "expected_rows", "actual_rows", "status"
    ) == [
        ("dt=2025-08-01", 2, 2, "OK"),
        ("dt=2025-08-02", 3, 2, "MISMATCH"),
        ("dt=2025-08-03", 2, None, "UNREADABLE"),
        ("dt=2025-08-04", 2, 0, "MISSING"),
        ("dt=2025-08-05", None, 2, "UNEXPECTED"),
        ("dt=2025-08-06", 2, 0, "MISMATCH"),
    ]
    (error,) = filter(None, values(audit_df, "error_text"))
    assert files[2].name in error


def test_lookup_columns_are_resolved_by_header_or_alias(landing):
    file = Path(landing.location(CARRIERS).path)
    file.parent.mkdir(parents=True)
    file.write_text(
        'mode,carrier_id,extra,carrier_name,rate_per_km,sla_hours\r\nVAN,H1,x,"",,24\r\n',
        newline="",
    )
    assert values(landing.read(CARRIERS)) == [("H1", "", "VAN", 24, None)]
    assert dict(scan_csv(landing.spark, str(file)).dtypes)["sla_hours"] == "int"
    file.write_text("carrier_id\nH1\n")
    with pytest.raises(ValueError, match="has no column carrier_name"):
        landing.read(CARRIERS)


def test_csv_export_round_trips_all_values(spark, tmp_path):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\",
        '\\"',
        " ",
        "\t",
        "\r",
        "\n",
        "a\n\nb",
        "\\N",
        "x" * 5000,
    ]
    rows = [
        (text, i, parse_ts("2025-03-09 02:30:00.000123"), 0.1 + i)
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "text string, number smallint, time timestamp_ntz, amount double"
    )
    export_dir = Path(export_csv(df, str(tmp_path)))
    assert read_export(spark, str(tmp_path)).dtypes == df.dtypes
    assert_matches(read_export(spark, str(tmp_path)), df)

    parsed_by_stdlib = {}
    for file in export_dir.glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            parsed_by_stdlib |= {
                int(row["number"]): row["text"] for row in csv.DictReader(csv_file)
            }
    assert parsed_by_stdlib == {i: text or "" for i, text in enumerate(texts)}


def test_single_column_null_row_is_not_dropped_as_blank_line(spark, tmp_path):
    export_csv(
        spark.createDataFrame([(None,), ("",), ("a",)], "text string"), str(tmp_path)
    )
    assert values(read_export(spark, str(tmp_path)), "text") == ["", "a", None]


def test_export_overwrites_previous_export_and_keeps_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    export_csv(spark.range(3), str(tmp_path))
    export_csv(spark.range(1), str(tmp_path))
    assert values(read_export(spark, str(tmp_path)), "id") == [0]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def write_raw_file(file, rows):
    file.parent.mkdir(exist_ok=True)
    lines = (
        json.dumps({**row, "source_path": None}, default=str, ensure_ascii=False) + "\n"
        for row in rows
    )
    file.write_text("".join(lines), encoding="utf-8")


def test_ingestion_preserves_values_and_is_idempotent(landing, tables, tmp_path):
    first_batch = [
        sale(f"T{i}", "2025-09-30 10:00", promo_code=text)
        for i, text in enumerate([None, *EDGE_CASE_STRINGS])
    ]
    first_batch.append(first_batch[0])
    second_batch = [
        sale("late", "N/A", "2025-09-30", quantity=5),
        sale("next", "2025-10-01 10:00", promo_code="🙂"),
    ]
    deliveries_dir = tmp_path / "deliveries"

    write_raw_file(deliveries_dir / "first.jsonl", first_batch)
    land_pos_deliveries(str(deliveries_dir), landing)
    write_raw_file(deliveries_dir / "second.jsonl", second_batch)
    partition_stats = values(land_pos_deliveries(str(deliveries_dir), landing))
    assert values(land_pos_deliveries(str(deliveries_dir), landing)) == partition_stats

    expected_df = tables(pos_transactions=first_batch + second_batch).read(POS)
    assert_matches(
        landing.read(POS).drop("source_path"), expected_df.drop("source_path")
    )
    assert [
        (partition_dir, row_count, quantity, promo_chars)
        for _, partition_dir, _, row_count, _, quantity, promo_chars in partition_stats
    ] == [
        (
            "ingest_date=2025-09-30",
            len(first_batch) + 1,
            len(first_batch) + 5,
            sum(map(len, EDGE_CASE_STRINGS)),
        ),
        ("ingest_date=2025-10-01", 1, 1, 1),
    ]
    assert values(landing.read(MANIFEST), "row_count") == [1, 1, len(first_batch)]
    assert values(landed.audit_partitions(landing), "status") == ["OK", "OK"]


def test_ingestion_rejects_changes_to_already_ingested_lines(landing, tmp_path):
    for name, price in (("first", 10.0), ("corrected", 12.0)):
        write_raw_file(
            tmp_path / name / "tills.jsonl",
            [sale("T", "2025-09-30 10:00", unit_price=price)],
        )
    land_pos_deliveries(str(tmp_path / "first"), landing)
    with pytest.raises(
        ValueError, match="changes lines that have landed for 2025-09-30"
    ):
        land_pos_deliveries(str(tmp_path / "corrected"), landing)
    assert (
        values(landing.read(POS), "unit_price"),
        values(landing.read(MANIFEST), "row_count"),
    ) == ([10.0], [1])


def test_undated_lines_require_explicit_ingest_date(landing, tmp_path):
    write_raw_file(
        tmp_path / "deliveries" / "tills.jsonl", [{"txn_id": "T", "txn_line_no": 1}]
    )
    with pytest.raises(SparkRuntimeException, match="give an arrival day"):
        land_pos_deliveries(str(tmp_path / "deliveries"), landing)
    partition_stats_df = land_pos_deliveries(
        str(tmp_path / "deliveries"), landing, day("2025-08-01")
    )
    assert values(partition_stats_df, "partition_dir", "row_count") == [
        ("ingest_date=2025-08-01", 1)
    ]
