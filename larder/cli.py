"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.conventions import POS_LAYOUT_CHANGE
from larder.finance import queries as finance
from larder.incremental import backfill, loads, refresh
from larder.incremental import sales as incremental_sales
from larder.metrics import catalogue
from larder.metrics import queries as metrics
from larder.metrics.adhoc import ReadOnlySqlRunner, StatementError
from larder.plans import build, layers
from larder.quality import landed, validation
from larder.quality import queries as quality
from larder.scratch import create_scratch_dir
from larder.session import get_session
from larder.sources.csv_files import export_csv
from larder.sources.deliveries import land_pos_deliveries
from larder.sources.raw import LandingZone, open_raw
from larder.sources.schemas import EVENT_FEEDS
from larder.sources.screening import skip_unreadable
from larder.sources.warehouse import Warehouse
from larder.streaming import handling, masters, sales, telemetry

Args = argparse.Namespace

REPORTS = {
    name: function
    for module in (metrics, finance, quality)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}
LOAD_JOBS = {
    "all": refresh.refresh_warehouse,
    "pos_staging": loads.load_pos_lines,
    "orders_current": loads.load_orders,
    "dim_outlet": partial(loads.load_history, history="dim_outlet"),
    "dim_product": partial(loads.load_history, history="dim_product"),
    "fact_sales": incremental_sales.refresh_fact_sales,
    "daily_sales": incremental_sales.restate_daily_sales,
}
STREAMS = {
    "pos_staging": sales.start_pos_staging,
    "daily_sales": sales.start_daily_sales,
    "cold_chain_hourly": telemetry.start_cold_chain_hourly,
    "gateway_outages": telemetry.start_gateway_outages,
    "scan_facts": handling.start_scan_facts,
    "dispatch_matching": handling.start_dispatch_matching,
    "orders_current": masters.start_orders_current,
    "dim_outlet": partial(masters.start_history, history="dim_outlet"),
    "dim_product": partial(masters.start_history, history="dim_product"),
}

# How the text of a report's parameter is read, by the type of its default. Pauses are given in minutes.
_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    timedelta: lambda text: timedelta(minutes=float(text)),
    bool: lambda text: text.lower() == "true",
    int: int,
    float: float,
    type(None): str,
}

_PATH_ARGUMENT_HELP = {
    "raw": "landing zone or folder of raw tables",
    "landing": "landing zone",
    "warehouse": "warehouse folder",
    "data": "built warehouse, landing zone or folder of raw tables",
    "deliveries": "folder of newline JSON files",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or export its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "catalogue":
        print(catalogue.describe_catalogue(), end="")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        result = args.run(get_session(args.master, dict(args.conf)), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"larder: {error}", file=sys.stderr)
        return 1
    if result is not None and args.csv:
        print(export_csv(result, args.csv, args.csv_name))
    elif result is not None:
        result.orderBy(*result.columns).show(args.rows, truncate=False)
    return 0


def _validate(spark: SparkSession, args: Args) -> DataFrame:
    """Check the raw feeds before a build."""
    probe = validation.GatewayProbe(args.gateway, args.probe_start, args.probe_end)
    return validation.validate_raw_feeds(
        open_raw(spark, args.raw), args.drift_date, probe
    )


def _audit(spark: SparkSession, args: Args) -> DataFrame:
    """List the day folders that do not agree with the manifest."""
    return landed.audit_partitions(
        LandingZone(spark, args.landing), args.verify_pages
    ).where("status <> 'OK'")


def _land(spark: SparkSession, args: Args) -> DataFrame:
    """Land JSON till deliveries as Parquet day folders."""
    return land_pos_deliveries(
        args.deliveries, LandingZone(spark, args.landing), args.day
    )


def _build(spark: SparkSession, args: Args) -> DataFrame:
    """Build the whole warehouse, or one layer of it."""
    raw = open_raw(spark, args.raw)
    warehouse = Warehouse(spark, args.warehouse)
    if args.layer == "staging":
        return layers.build_staging_layer(raw, warehouse, args.verify_pages)
    if args.layer == "clean":
        return layers.build_clean_layer(raw, warehouse)
    if args.layer == "marts":
        return layers.build_marts_layer(raw, warehouse)
    return build.build_warehouse(
        raw, warehouse, args.resume, args.verify_pages
    ).row_counts


def _status(spark: SparkSession, args: Args) -> DataFrame:
    """Show the completed tables, their rows, and the run that built each."""
    return build.get_build_status(Warehouse(spark, args.warehouse))


def _register(spark: SparkSession, args: Args) -> DataFrame:
    """Offer the tables to other Spark applications, as views in a database that all later jobs keep current."""
    Warehouse(spark, args.warehouse).register(args.database)
    return (
        spark.sql(f"SHOW VIEWS IN `{args.database}`")
        .where("NOT isTemporary")
        .drop("isTemporary")
    )


def _superseded(spark: SparkSession, args: Args) -> None:
    """List the folders that no table uses any more, for a retention job to remove."""
    for table in Warehouse(spark, args.warehouse).tables():
        for folder in table.superseded_folders():
            print(folder)


def _compact(spark: SparkSession, args: Args) -> None:
    """Gather up the days that many loads or batches have added to. Run it while no other job writes."""
    for table in Warehouse(spark, args.warehouse).tables():
        if days := table.compact(args.min_writes):
            print(f"{table.location.path}: {len(days)} days")


def _metric(spark: SparkSession, args: Args) -> DataFrame:
    """Run a governed metric for a period."""
    return catalogue.run_metric(
        Warehouse(spark, args.warehouse), args.name, args.start, args.end
    )


def _report(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named analysis, reconciliation or quality check."""
    report = REPORTS[args.name]
    readers = {
        name: _PARAMETER_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(report).parameters.items()
        if type(parameter.default) in _PARAMETER_PARSERS
    }
    if unknown := [name for name, _ in args.set if name not in readers]:
        raise ValueError(
            f"{args.name} has no parameter {unknown[0]}. It takes: {', '.join(readers) or 'none'}"
        )
    return report(
        spark, args.data, **{name: readers[name](value) for name, value in args.set}
    )


def _sql(spark: SparkSession, args: Args) -> None:
    """Run read-only SQL over the clean and marts tables, showing each statement with its result."""
    desk = ReadOnlySqlRunner(Warehouse(spark, args.warehouse))
    failures = 0
    for statement in args.statements:
        print(statement)
        try:
            answer = desk.answer(
                statement, args.csv or create_scratch_dir(spark, "export")
            )
        except StatementError as error:
            print(error, file=sys.stderr)
            failures += 1
            continue
        answer.rows.show(args.rows, truncate=False)
        if args.csv:
            print(answer.csv_path)
    if failures:
        raise StatementError(f"{failures} of {len(args.statements)} statements failed")


def _load(spark: SparkSession, args: Args) -> None:
    """Merge a range of arrival days into stored tables."""
    raw = open_raw(spark, args.raw)
    warehouse = Warehouse(spark, args.warehouse)
    if args.skip_unreadable:
        raw = skip_unreadable(raw, args.skip_unreadable, warehouse).raw
    LOAD_JOBS[args.job](raw, warehouse, loads.Load(args.number, args.start, args.stop))


def _backfill(spark: SparkSession, args: Args) -> DataFrame:
    """Rebuild arrival days of the cold chain fact after lost files were delivered again."""
    counts = backfill.backfill_telemetry(
        open_raw(spark, args.raw), Warehouse(spark, args.warehouse), args.days
    )
    return counts.where(counts["source_dt"].isin(args.days))


def _stream(spark: SparkSession, args: Args) -> None:
    """Keep a table current from arriving files."""
    STREAMS[args.job](
        open_raw(spark, args.raw), Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Build, check and query the warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    day = date.fromisoformat
    probe = validation.KNOWN_OUTAGE
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    deep_check = {
        "action": "store_true",
        "help": "decode all data, to find damage that footers do not show",
    }
    export_name = {
        "metavar": "TABLE",
        "help": "with --csv: a catalog table that always shows the latest export",
    }

    def command(
        run: Callable[[SparkSession, Args], DataFrame | None], *places: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        for place in places:
            sub.add_argument(place, help=_PATH_ARGUMENT_HELP[place])
        sub.add_argument("--master", help="Spark master; leave out under spark-submit")
        sub.add_argument("--conf", **assignments, help="a Spark setting")
        sub.add_argument(
            "--csv", metavar="FOLDER", help="export the whole result as CSV"
        )
        sub.add_argument(
            "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
        )
        sub.set_defaults(run=run, csv_name=None)
        return sub

    sub = command(_validate, "raw")
    sub.add_argument("--drift-date", type=day, default=POS_LAYOUT_CHANGE)
    sub.add_argument("--gateway", default=probe.gateway_id)
    sub.add_argument("--probe-start", type=day, default=probe.start)
    sub.add_argument("--probe-end", type=day, default=probe.end)

    command(_audit, "landing").add_argument("--verify-pages", **deep_check)
    command(_land, "deliveries", "landing").add_argument(
        "--day", type=day, help="arrival day of undated lines"
    )

    sub = command(_build, "raw", "warehouse")
    scope = sub.add_mutually_exclusive_group()
    scope.add_argument("--layer", choices=("staging", "clean", "marts"))
    scope.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the stopped build completed",
    )
    sub.add_argument("--verify-pages", **deep_check)

    command(_status, "warehouse")
    command(_register, "warehouse").add_argument(
        "database", help="its name in Spark's catalog"
    )
    command(_superseded, "warehouse")
    command(_compact, "warehouse").add_argument(
        "--min-writes", type=int, default=16, help="writes that a day lies in"
    )
    commands.add_parser(
        "catalogue", help="Print the definitions of the governed metrics."
    )

    sub = command(_metric, "warehouse")
    sub.add_argument("name", choices=catalogue.METRICS)
    sub.add_argument("--csv-name", **export_name)
    sub.add_argument("--start", type=day, required=True)
    sub.add_argument("--end", type=day, required=True)

    sub = command(_report, "data")
    sub.add_argument("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    sub.add_argument(
        "--set",
        **assignments,
        help="a parameter of the report, such as as_of=2026-01-05",
    )
    sub.add_argument("--csv-name", **export_name)

    command(_sql, "warehouse").add_argument("statements", nargs="+")

    sub = command(_load, "raw", "warehouse")
    sub.add_argument("job", choices=LOAD_JOBS)
    sub.add_argument(
        "--number",
        type=int,
        required=True,
        help="the load's number; repeat it to rerun the load",
    )
    sub.add_argument("--start", type=day, default=date.min, help="first arrival day")
    sub.add_argument(
        "--stop", type=day, default=date.max, help="first arrival day of the next load"
    )
    sub.add_argument(
        "--skip-unreadable",
        action="append",
        choices=EVENT_FEEDS,
        help="go on without its damaged files",
    )

    command(_backfill, "raw", "warehouse").add_argument("days", type=day, nargs="+")

    sub = command(_stream, "raw", "warehouse")
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    return parser
