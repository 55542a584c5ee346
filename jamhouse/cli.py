"""The command line: ``python -m jamhouse --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from jamhouse import catalog
from jamhouse.plans.ingest.measure_files import read_numbered_lines, parse_lines
from jamhouse.plans.ingest.roads import build_segments
from jamhouse.plans.load.adoption import import_star_schema
from jamhouse.plans.load.daily import daily_load
from jamhouse.plans.load.facts import (
    DEFAULT_BATCH_ID,
    reconcile_line_counts,
    commit_staged,
    load_lines,
)
from jamhouse.plans.maintenance.monthly_mart import refresh_from_stored_facts
from jamhouse.plans.maintenance.place_history import merge_extract
from jamhouse.plans.maintenance.place_repair import repair_places
from jamhouse.plans.maintenance.ranges import compact
from jamhouse.plans.maintenance.repairs import repair_events, repair_facts
from jamhouse.plans.maintenance.retention import (
    find_expired_folders,
    reclaim,
    get_storage_usage,
)
from jamhouse.plans.maintenance.rollback import roll_back_batch
from jamhouse.plans.maintenance.weather_revisions import restate_weather
from jamhouse.plans.reporting.exports import export_dashboard
from jamhouse.plans.reporting.lookups import find_facts
from jamhouse.plans.reporting.marts import update_marts
from jamhouse.plans.reporting.models import MODEL_TESTS, check_models, update_models
from jamhouse.plans.reporting.names import register_warehouse
from jamhouse.plans.reporting.order import sort_report
from jamhouse.plans.reporting.requests import REQUESTS, answer
from jamhouse.session import build_session
from jamhouse.settings import Settings
from jamhouse.sources.files import CSV, JSON, PARQUET
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.warehouse import Warehouse
from jamhouse.streaming import alerts, hourly, ingest, live, pulse
from jamhouse.streaming.feed import start_feed_query

FORMATS = {file_format.source: file_format for file_format in (PARQUET, CSV, JSON)}
STREAMING_JOBS = {
    job.name: job
    for job in (
        ingest.INGEST_JOB,
        hourly.HOURLY_JOB,
        live.LIVE_JOB,
        alerts.ALERTS_JOB,
        pulse.HEARTBEAT_JOB,
    )
}
REPAIRS = {"facts": repair_facts, "events": repair_events, "places": repair_places}


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(), args.warehouse, Settings(args.first_day, args.last_day)
    )


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        FORMATS[args.format].writer(rows).save(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the jobs that 'run' knows."""
    for name, job in catalog.get_jobs().items():
        print(f"{name}: {catalog.summary(job)}")


def _run(args: argparse.Namespace) -> None:
    """Run one job on a folder of inputs or on a warehouse."""
    rows = catalog.get_jobs()[args.job](build_session(), args.data)
    _write_or_show(sort_report(rows, args.job), args)


def _sql(args: argparse.Namespace) -> None:
    """Query a warehouse's star schema, marts and models in Spark SQL."""
    warehouse = _open_warehouse(args)
    register_warehouse(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _request(args: argparse.Namespace) -> None:
    """Print the answer to one dashboard request, as one JSON record a line."""
    for (record,) in answer(
        _open_warehouse(args), args.name, args.district
    ).toLocalIterator():
        print(record)


def _facts(args: argparse.Namespace) -> None:
    """Fetch the stored facts of a place, a district, a level of service, a period, or with incidents."""
    criteria = {
        name: getattr(args, name)
        for name in ("place", "district", "level", "incidents", "start", "end")
    }
    _write_or_show(find_facts(_open_warehouse(args), **criteria), args)


def _adopt(args: argparse.Namespace) -> None:
    """Take an existing star schema into a warehouse, migrate its facts to weekly ranges, and publish it."""
    warehouse = _open_warehouse(args)
    import_star_schema(warehouse, Inputs(warehouse.spark, args.data).star)
    if args.reclaim:
        reclaim(warehouse, timedelta(0))


def _daily_load(args: argparse.Namespace) -> None:
    """Load landed roads, weather and readings, and refresh the marts."""
    warehouse = _open_warehouse(args)
    daily_load(
        Inputs(warehouse.spark, args.data),
        warehouse,
        args.run_id,
        batch_id=args.batch_id,
    )


def _load_files(args: argparse.Namespace) -> None:
    """Load CSV measure files into the fact table; without --files, resume the load that stopped."""
    warehouse = _open_warehouse(args)
    if args.files:
        lines = parse_lines(read_numbered_lines(warehouse.spark, args.files))
        load_lines(warehouse, lines, args.batches, batch_id=args.batch_id)
    else:
        commit_staged(warehouse, args.batches)
    _write_or_show(reconcile_line_counts(warehouse), args)


def _merge_places(args: argparse.Namespace) -> None:
    """Merge a new road extract into the place dimension, keeping history."""
    warehouse = _open_warehouse(args)
    inputs = Inputs(warehouse.spark, args.data)
    rules = inputs.district_rules
    merge_extract(
        warehouse, build_segments(inputs.road_edges, rules), rules, args.effective
    )


def _repair(args: argparse.Namespace) -> None:
    """Merge the facts, event kinds or places that were loaded more than once."""
    REPAIRS[args.table](_open_warehouse(args))


def _roll_back(args: argparse.Namespace) -> None:
    """Withdraw one batch from the facts, keep it aside, and republish the marts."""
    print(f"Rewrote {len(roll_back_batch(_open_warehouse(args), args.batch))} ranges.")


def _restate_weather(args: argparse.Namespace) -> None:
    """Carry revised or late weather documents into the stored facts."""
    warehouse = _open_warehouse(args)
    restate_weather(warehouse, Inputs(warehouse.spark, args.data).weather_documents)


def _refresh_marts(args: argparse.Namespace) -> None:
    """Bring the four marts and the monthly one up to date, from the ranges that have changed."""
    warehouse = _open_warehouse(args)
    update_marts(warehouse)
    refresh_from_stored_facts(warehouse)


def _build_models(args: argparse.Namespace) -> int:
    """Bring the models up to date and test them. Exits with 1 if a test fails."""
    warehouse = _open_warehouse(args)
    update_models(warehouse)
    verdict = check_models({name: warehouse.spark.table(name) for name in MODEL_TESTS})
    _write_or_show(verdict.outcomes, args)
    return 0 if verdict.passed else 1


def _export_dashboard(args: argparse.Namespace) -> None:
    """Write the dashboard's JSON exports."""
    warehouse = _open_warehouse(args)
    star = warehouse.star
    export_dashboard(warehouse, star.facts, star.places, star.events)


def _compact(args: argparse.Namespace) -> None:
    """Compact the fact ranges that have gone cold."""
    print(f"Compacted {len(compact(_open_warehouse(args).facts, args.today))} ranges.")


def _space(args: argparse.Namespace) -> None:
    """Show the bytes that each table stores and no longer needs; with --paths, list the folders that may go."""
    retention = timedelta(hours=args.retention_hours)
    for name, table in _open_warehouse(args).stored_tables().items():
        if args.paths:
            for path in find_expired_folders(table, retention):
                print(path)
        else:
            space = get_storage_usage(table, retention)
            print(
                f"{name}: {space.stored} bytes stored, {space.obsolete} obsolete, {space.expired} expired"
            )


def _follow(args: argparse.Namespace) -> None:
    """Follow the sensor feed: until caught up, or for ever with --every."""
    trigger = {"processingTime": args.every} if args.every else {}
    start_feed_query(
        _open_warehouse(args), args.landing, STREAMING_JOBS[args.job], **trigger
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    data, stored, output, loading = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of input tables")
    stored.add_argument(
        "--warehouse", required=True, help="root of the stored warehouse"
    )
    stored.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=Settings.first_day,
        help="of the calendar",
    )
    stored.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=Settings.last_day,
        help="of the calendar",
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    output.add_argument("--format", choices=FORMATS, default=PARQUET.source)
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")
    loading.add_argument(
        "--batch-id",
        default=DEFAULT_BATCH_ID,
        help="the name by which the load can be rolled back",
    )

    parser = argparse.ArgumentParser(
        prog="jamhouse", description="A road-congestion warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    command(_list)
    command(_run, data, output).add_argument(
        "job", choices=catalog.get_jobs(), metavar="job"
    )
    command(_sql, stored, output).add_argument("statement")
    request = command(_request, stored)
    request.add_argument("name", choices=REQUESTS)
    request.add_argument("--district", help="exact name, for the two filtered requests")
    facts = command(_facts, stored, output)
    facts.add_argument("--place", type=int, help="an id_lieu")
    facts.add_argument("--district", help="exact name")
    facts.add_argument("--level", help="of service, such as F")
    facts.add_argument(
        "--incidents", action="store_true", help="only facts with an incident"
    )
    facts.add_argument("--start", type=datetime.fromisoformat, help="included")
    facts.add_argument("--end", type=datetime.fromisoformat, help="excluded")
    adoption = command(_adopt, data, stored)
    adoption.add_argument(
        "--reclaim",
        action="store_true",
        help="then remove this run's unpartitioned facts",
    )
    command(_daily_load, data, stored, loading).add_argument(
        "--run-id", default=str(date.today())
    )
    load = command(_load_files, stored, output, loading)
    load.add_argument("--files", help="a file, folder or glob")
    load.add_argument("--batches", type=int, default=1)
    command(_merge_places, data, stored).add_argument(
        "--effective", type=date.fromisoformat, default=date.today()
    )
    command(_repair, stored).add_argument("table", choices=REPAIRS)
    command(_roll_back, stored).add_argument("batch", help="the exact batch_id")
    command(_restate_weather, data, stored)
    command(_refresh_marts, stored)
    command(_build_models, stored, output)
    command(_export_dashboard, stored)
    command(_compact, stored).add_argument(
        "--today", type=date.fromisoformat, default=date.today()
    )
    space = command(_space, stored)
    space.add_argument(
        "--retention-hours",
        type=float,
        default=24,
        help="longer than any reader or writer runs",
    )
    space.add_argument("--paths", action="store_true")
    follow = command(_follow, stored)
    follow.add_argument("job", choices=STREAMING_JOBS)
    follow.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files of readings land",
    )
    follow.add_argument("--every", help="time between batches, such as '1 minute'")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jamhouse").setLevel(logging.INFO)
    return args.action(args) or 0
