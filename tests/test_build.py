"""Tests for building a warehouse from a landing zone and querying it through the metric catalogue, SQL and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from larder import cli
from larder.metrics import catalogue
from larder.metrics import queries as metrics
from larder.metrics.adhoc import ReadOnlySqlRunner, StatementError
from larder.models.catalog import get_model_table
from larder.plans.build import get_build_status, build_tables, build_warehouse
from larder.plans.layers import build_marts_layer
from larder.sources.csv_files import read_export
from larder.sources.raw import LandingZone, TableFolder
from larder.sources.screening import SKIPPED_FILES_TABLE
from larder.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches, query_duckdb, values
from tests.records import write_landing_files, outlet, make_reading, sale, truncate


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from a landing zone containing the edge-case tables plus one truncated telemetry file."""
    root = tmp_path_factory.mktemp("built")
    landing = LandingZone(spark, str(root / "landing"))
    warehouse = Warehouse(spark, str(root / "warehouse"))
    write_landing_files(landing, **generate_edge_case_tables(seed=1))
    (corrupt_file,) = write_landing_files(
        landing, reefer_telemetry=[make_reading("2025-07-14 10:00", 77.0)]
    )
    truncate(corrupt_file)
    return SimpleNamespace(
        landing=landing,
        warehouse=warehouse,
        lost=corrupt_file,
        report=build_warehouse(landing, warehouse),
    )


@pytest.fixture(scope="module")
def intact(spark, tmp_path_factory):
    """Create the same landing zone as ``built``, without the corrupt file."""
    landing = LandingZone(spark, str(tmp_path_factory.mktemp("intact")))
    write_landing_files(landing, **generate_edge_case_tables(seed=1))
    return landing


@pytest.fixture(scope="module")
def desk(built):
    return ReadOnlySqlRunner(built.warehouse)


def test_marts_require_materialized_upstream_layers(spark, awkward_dir, warehouse):
    with pytest.raises(
        FileNotFoundError, match="stg_pos_transactions has not been built"
    ):
        build_marts_layer(TableFolder(spark, awkward_dir), warehouse)


@pytest.mark.parametrize("name", catalogue.METRICS)
def test_catalogue_metric_matches_reference_query(built, awkward_dir, name):
    result_df = catalogue.run_metric(
        built.warehouse, name, metrics.DEFAULT_START_DATE, metrics.DEFAULT_END_DATE
    )
    assert_matches(result_df, query_duckdb(awkward_dir, f"FROM {name}"))


def test_metrics_documentation_matches_catalogue():
    assert (
        Path(__file__).parents[1] / "METRICS.md"
    ).read_text() == catalogue.describe_catalogue()


def test_rejects_unknown_metric(built):
    with pytest.raises(ValueError, match="no metric 'profit'"):
        catalogue.run_metric(
            built.warehouse,
            "profit",
            metrics.DEFAULT_START_DATE,
            metrics.DEFAULT_END_DATE,
        )


@pytest.mark.parametrize(
    "query",
    [metrics.channel_disagreement, metrics.units_sold_eaches, metrics.trip_breach_rate],
)
def test_query_results_match_on_warehouse_and_landing_zone(
    spark, built, intact, awkward_dir, query
):
    for data_dir in (built.warehouse.location.path, intact.root):
        assert_matches(
            query(spark, data_dir), query_duckdb(awkward_dir, f"FROM {query.__name__}")
        )


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE fact_sales",
        "CREATE TABLE copy AS SELECT * FROM fact_sales",
        "INSERT INTO dim_carrier SELECT * FROM dim_carrier",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{root}' USING csv SELECT * FROM one",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{root}' USING csv (SELECT 1",
        "SELECT 1; DROP TABLE fact_sales",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_sql_runner_rejects_mutating_statements(built, desk, statement):
    root = Path(built.warehouse.location.path)
    paths_before = sorted(root.rglob("*"))
    with pytest.raises(StatementError, match="Only a single, well-formed query"):
        desk.query(statement.format(root=root))
    assert sorted(root.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT TRANSFORM (carrier_id) USING 'cat' FROM dim_carrier",
        "SELECT * FROM dim_carrier WHERE carrier_id IN (SELECT java_method('java.lang.Math', 'abs', 1))",
        "SELECT IDENTIFIER('try_' || 'reflect')('java.lang.Math', 'abs', 1)",
    ],
)
def test_sql_runner_rejects_arbitrary_code_execution(desk, statement):
    with pytest.raises(StatementError, match="may not call scripts"):
        desk.query(statement)


def test_sql_runner_accepts_layer_qualified_table_names(desk):
    query_text = """
        SELECT 'marts.dim_carrier', count(*) > 0 -- it's the text that must stay
        FROM Marts.dim_carrier WHERE EXISTS (SELECT 'x' FROM clean.dim_outlet)
    """
    assert [tuple(row) for row in desk.query(query_text).collect()] == [
        ("marts.dim_carrier", True)
    ]


def test_sql_runner_supports_show_describe_and_explain(desk):
    assert "fact_sales" in values(desk.query("SHOW TABLES"), "tableName")
    assert "carrier_id" in values(desk.query("DESCRIBE marts.dim_carrier;"), "col_name")
    assert (
        "Physical Plan"
        in desk.query("EXPLAIN FORMATTED SELECT * FROM dim_carrier").first()[0]
    )
    assert (
        desk.query(
            "/* hauliers */ SELECT * FROM `marts`.`dim_carrier`; -- all of them"
        ).count()
        == 1
    )


def test_sql_runner_rejects_direct_file_queries(desk, awkward_dir):
    with pytest.raises(StatementError):
        desk.query(f"SELECT * FROM parquet.`{awkward_dir}/carrier_master.parquet`")


def test_sql_runner_reports_errors_and_remains_usable(spark, desk, tmp_path):
    with pytest.raises(StatementError, match="no_such_column"):
        desk.answer("SELECT no_such_column FROM fact_sales", str(tmp_path))
    with pytest.raises(StatementError, match="stg_pos_transactions"):
        desk.answer("SELECT * FROM stg_pos_transactions", str(tmp_path))
    with pytest.raises(StatementError, match="DIVIDE_BY_ZERO"):
        desk.answer(
            "SELECT 1 / (count(*) - 1) AS broken FROM dim_carrier", str(tmp_path)
        )

    query_text = "WITH one AS (SELECT * FROM dim_carrier WHERE carrier_id = :id) SELECT carrier_id, '{x}' braces FROM one;"
    result = desk.answer(query_text, str(tmp_path), {"id": "H1"})
    assert (result.query_text, values(result.rows)) == (query_text, [("H1", "{x}")])
    assert "carrier_id,braces\nH1,{x}\n" in [
        file.read_text() for file in Path(result.csv_path).glob("*.csv")
    ]
    assert not spark.catalog.tableExists("dim_carrier")


def test_cli_commands(spark, built, intact, awkward_dir, tmp_path, capsys):
    def run_cli(*args, exit_code=0):
        assert cli.main(args) == exit_code
        return "".join(capsys.readouterr())

    landing = built.landing.root
    warehouse = built.warehouse.location.path
    assert all(name in run_cli("catalogue") for name in catalogue.METRICS)
    assert "UNREADABLE" in run_cli("audit", landing)
    assert "fact_sales" in run_cli("status", warehouse)
    assert "2.1.4" in run_cli("report", intact.root, "firmware_clock_audit")
    assert "Q2" in run_cli(
        "report", warehouse, "sales_last_fiscal_quarter", "--set", "as_of=2025-10-01"
    )
    assert "It takes: pause, limit" in run_cli(
        "report", warehouse, "trip_breach_rate", "--set", "as_of=1", exit_code=1
    )
    assert "Raw input is absent" in run_cli(
        "build", str(tmp_path), warehouse, exit_code=1
    )
    assert run_cli("superseded", warehouse) == run_cli("compact", warehouse) == ""

    output = run_cli(
        "sql",
        warehouse,
        "DROP TABLE dim_carrier",
        "SELECT carrier_id FROM dim_carrier",
        exit_code=1,
    )
    assert all(
        text in output
        for text in (
            "SELECT carrier_id FROM dim_carrier",
            "H1",
            "1 of 2 statements failed",
        )
    )

    run_cli(
        "metric",
        warehouse,
        "service_level",
        "--start",
        "2025-07-01",
        "--end",
        "2026-02-28",
        "--csv",
        str(tmp_path),
    )
    assert_matches(
        read_export(spark, str(tmp_path)),
        query_duckdb(awkward_dir, "FROM service_level"),
    )


def test_cli_load_and_stream_update_tables_incrementally(built, awkward_dir, warehouse):
    paths = (built.landing.root, warehouse.location.path)
    assert (
        cli.main(
            ["load", *paths, "orders_current", "--number", "1", "--stop", "2025-12-01"]
        )
        == 0
    )
    assert (
        cli.main(
            ["load", *paths, "orders_current", "--number", "2", "--start", "2025-12-01"]
        )
        == 0
    )
    assert cli.main(["stream", *paths, "dim_outlet"]) == 0
    for name in ("orders_current", "dim_outlet"):
        assert_matches(
            get_model_table(warehouse, name).read().drop("kept_load"),
            query_duckdb(awkward_dir, f"FROM {name}"),
        )


def test_metric_fails_on_corrupt_cdc_file(spark, landing):
    write_landing_files(
        landing,
        pos_transactions=[sale("A", "2025-10-03 10:00")],
        outlet_master=[outlet("I", "2025-01-01", 1)],
    )
    truncate(
        *write_landing_files(
            landing, outlet_master=[outlet("U", "2025-10-02", 2, "MT")]
        )
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        metrics.gross_sales_by_channel(spark, landing.root).collect()


def test_load_skips_and_records_corrupt_file_only_when_requested(landing, warehouse):
    _, corrupt_file = write_landing_files(
        landing,
        pos_transactions=[sale("A", "2025-10-03 10:00"), sale("B", "2025-10-04 10:00")],
    )
    truncate(corrupt_file)
    command = [
        "load",
        landing.root,
        warehouse.location.path,
        "pos_staging",
        "--number",
        "1",
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        cli.main(command)
    assert cli.main([*command, "--skip-unreadable", "pos_transactions"]) == 0
    assert values(
        get_model_table(warehouse, "stg_pos_transactions").read(), "txn_id"
    ) == ["A"]
    assert warehouse.read(SKIPPED_FILES_TABLE).first().path.endswith(corrupt_file.name)
