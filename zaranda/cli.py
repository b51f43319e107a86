"""Curate, check and report on farm yield and weather data."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators.curation import reconcile_partitions
from zaranda.operators.history import flatten_reports
from zaranda.plans import bi, monitoring, quarantine
from zaranda.plans.compaction import MAX_ROWS_PER_FILE, compact
from zaranda.plans.curation import curate_csv, restore_curated
from zaranda.plans.daily import DailyRun, table_summaries
from zaranda.plans.ingest import ingest_uploads
from zaranda.plans.merge import CurrentYields, LatestWeather, YieldVersions
from zaranda.plans.quality import check_rules, check_table
from zaranda.plans.summary import MonthlyWeather
from zaranda.queries.index import all_queries
from zaranda.session import build_session
from zaranda.sources.archive import SCHEMAS, read_archive, read_table
from zaranda.sources.catalog import register_table
from zaranda.sources.curated import open_curated
from zaranda.sources.landing import read_csv, read_report_files, read_uploads
from zaranda.sources.parquet import ParquetTable, overwrite_table
from zaranda.sources.versions import VersionedFolder
from zaranda.sources.workspace import unique_name
from zaranda.streaming import conditions, curation, quality, silences
from zaranda.streaming.job import FILES_PER_BATCH, read_inbox
from zaranda.tables import PARTITION_BY_CAMPAIGN, PARTITION_BY_LOT, CLIMA, RINDE, SPECS

Arguments = argparse.Namespace

# Streaming job: how it is built, and the tables whose inboxes it reads.
_STREAMING_JOBS = {
    "curate-rinde": (partial(curation.curate_stream, spec=RINDE), [RINDE.name]),
    "curate-clima": (partial(curation.curate_stream, spec=CLIMA), [CLIMA.name]),
    "dedupe-clima": (partial(curation.dedupe_stream, spec=CLIMA), [CLIMA.name]),
    "yield-quality": (quality.yield_quality, [RINDE.name]),
    "null-rate-alarm": (quality.null_rate_alarm, ["metricas"]),
    "latest-conditions": (conditions.latest_conditions, [CLIMA.name]),
    "wet-harvests": (conditions.wet_harvests, [RINDE.name, CLIMA.name]),
    "lot-silences": (silences.lot_silences, [CLIMA.name]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An error ends it with a non-zero status; a failed check does not."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zaranda").setLevel(logging.INFO)
    outcome = args.run(build_session(), args)
    if isinstance(outcome, DataFrame):
        outcome.show(truncate=False)
    elif outcome is not None:
        print(json.dumps(outcome, indent=2))


def _curate(spark: SparkSession, args: Arguments) -> dict:
    """Turn a landed CSV into a curated table."""
    names = ("multiline", "strict", "touched_only", "layout")
    options = {name: getattr(args, name) for name in names}
    load = curate_csv(spark, SPECS[args.table], args.input, args.output, **options)
    return {
        name: getattr(load, name) for name in ("rows_read", "rows_kept", "rows_dropped")
    }


def _restore(spark: SparkSession, args: Arguments) -> dict:
    """List the versions that loads have replaced in a curated table, or put one of them back."""
    if args.version is not None:
        restore_curated(
            spark, SPECS[args.table], args.path, args.version, args.database
        )
    versions = VersionedFolder(spark, args.path)
    return {"current": versions.current(), "replaced": versions.records()}


def _check(spark: SparkSession, args: Arguments) -> dict:
    """Run a quality suite on a table and save its report."""
    where = args.database, args.table, args.results
    options = {"fallback_path": args.fallback, "check_dates": args.dates}
    report = check_table(spark, args.suite, *where, **options)
    return {"report": report.path, "all_success": report.all_success}


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare a curated table with its landed CSV, and save the state of each partition."""
    spec = SPECS[args.table]
    landed = read_csv(spark, args.input, multiline=args.multiline)
    states = reconcile_partitions(
        open_curated(spark, spec, args.path).read(), landed, spec
    )
    return overwrite_table(states, args.output).groupBy("state").count()


def _daily(spark: SparkSession, args: Arguments) -> list[dict]:
    """Curate, register and check both tables."""
    where = args.landing, args.curated, args.database
    run = DailyRun(
        spark, *where, args.run_id or unique_name("run"), args.multiline, args.layout
    )
    return table_summaries(run.execute())


def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Register both curated tables, or refresh their partitions, and create the BI view."""
    for spec in SPECS.values():
        table = open_curated(spark, spec, f"{args.curated}/{spec.name}")
        register_table(table, args.database, spec.name)
    view = bi.create_lot_campaign_view(spark, args.database)
    return {"view": f"{args.database}.{bi.LOT_CAMPAIGN_VIEW}", "columns": view.columns}


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show some rows of a registered table and save them as CSV."""
    return bi.preview(spark, args.database, args.table, args.output, args.rows)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load every new file of an upload folder exactly once."""
    ledger = ingest_uploads(read_uploads(spark, args.uploads, args.since), args.curated)
    return ledger.groupBy("status").count()


def _quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the rows of a landed CSV that curation drops, with their reasons."""
    landed = read_csv(spark, args.input, multiline=args.multiline)
    rejects = quarantine.quarantine_rejects(landed, SPECS[args.table], args.output)
    return rejects.read().groupBy("reasons").count()


def _repair(spark: SparkSession, args: Arguments) -> dict:
    """Move quarantined rows that only use local notation into the curated table."""
    spec = SPECS[args.table]
    rejects = _open_existing_table(spark, args.quarantine)
    curated = open_curated(spark, spec, args.output)
    return {"rows_recovered": quarantine.replay_repairs(rejects, curated, spec)}


def _gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the deliveries in which few rows lack a key, and hold the others back."""
    landed = read_table(spark, args.input, args.table)
    decisions = quarantine.gate_deliveries(
        landed, SPECS[args.table], args.output, args.holding
    )
    return decisions.groupBy("decision").count()


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a load into a table in which later deliveries replace earlier ones."""
    table = {RINDE.name: CurrentYields, CLIMA.name: LatestWeather}[args.table](
        spark, args.output
    )
    table.merge(read_table(spark, args.input, args.table))


def _version(spark: SparkSession, args: Arguments) -> dict:
    """Publish the current yields as a new numbered snapshot."""
    landed = read_table(spark, args.input, RINDE.name)
    return {"version": YieldVersions(spark, args.output).publish(landed)}


def _monthly(spark: SparkSession, args: Arguments) -> None:
    """Bring the monthly weather summary up to date with a load."""
    landed = read_table(spark, args.input, CLIMA.name)
    MonthlyWeather(spark, args.output).apply(args.load_id, landed)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the small files of a partitioned table."""
    partitions = compact(_open_existing_table(spark, args.path), args.max_rows)
    return partitions.groupBy().sum("n_rows", "files_before", "files_after")


def _rules(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check both landed tables against a table of rules and save the results."""
    landed = {
        spec: read_archive(spark, args.archive, name) for name, spec in SPECS.items()
    }
    results = check_rules(
        read_table(spark, args.rules, "reglas_dq"), landed, args.output
    )
    return results.groupBy("status").count()


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Flatten a folder of JSON quality reports into a table of checks."""
    checks = overwrite_table(
        flatten_reports(read_report_files(spark, args.reports)), args.output
    )
    return checks.groupBy("report_state").count()


def _nulls(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a load's null percentages as monitoring points."""
    landed = read_table(spark, args.input, args.table)
    points = monitoring.publish_null_percentages(landed, SPECS[args.table], args.output)
    return points.groupBy("column_name", "over_limit").count()


def _alarms(spark: SparkSession, args: Arguments) -> dict:
    """Evaluate the null-rate and job-failure alarms and store their alerts."""
    points = read_table(spark, args.points, "metricas")
    periods, episodes = monitoring.raise_alerts(points, args.output)
    return {
        "high_null_rate": periods.filter("alarm").count(),
        "job_failure": episodes.count(),
    }


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Bring a streaming job up to date with its inbox, printing a line per batch."""
    build, tables = _STREAMING_JOBS[args.job]
    streams = (
        read_inbox(spark, f"{args.inbox}/{name}", SCHEMAS[name], args.files_per_batch)
        for name in tables
    )
    job = build(*streams, folder=args.output)
    for report in job.follow(args.every) if args.every else job.drain():
        print(json.dumps(report))


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named report or job over an archive folder."""
    result = all_queries()[args.name](spark, args.archive)
    return overwrite_table(result, args.output) if args.output else result


def _open_existing_table(spark: SparkSession, path: str) -> ParquetTable:
    table = ParquetTable.discover(spark, path)
    if table is None:
        raise SystemExit(f"There is no table at {path}.")
    return table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zaranda", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **required: str) -> argparse.ArgumentParser:
        """Add the command named after ``run``, with its required options and their help."""
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for option, meaning in required.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=meaning
            )
        return sub

    def table_command(run: Callable, **required: str) -> argparse.ArgumentParser:
        sub = command(run, **required)
        sub.add_argument("table", choices=SPECS)
        return sub

    csv = "CSV file or folder, with a header"
    load = "Parquet rows with their entrega_id and recibido"
    replaced = "folder whose contents the result replaces"
    kept = "folder in which the table is kept between runs"
    curated = "folder that holds both curated tables"
    database = "catalog database"

    landing = "folder that holds rinde_lotes.csv and clima_diario.csv"
    sub = command(_daily, landing=landing, curated=curated, database=database)
    sub.add_argument("--run-id", help="give the id of a stopped run to resume it")
    _add_multiline_option(sub)
    _add_layout_option(sub)

    sub = table_command(_curate, input=csv, output=replaced)
    sub.add_argument(
        "--strict", action="store_true", help="ask for real dates; store them typed"
    )
    sub.add_argument(
        "--touched-only", action="store_true", help="keep partitions without new rows"
    )
    _add_multiline_option(sub)
    _add_layout_option(sub)

    sub = command(
        _check,
        suite="name of the suite, such as rinde_suite",
        database=database,
        table="table to check",
        results="folder under which dq_results is kept",
    )
    sub.add_argument(
        "--fallback", help="folder to read if the catalog cannot give the table"
    )
    sub.add_argument(
        "--dates", action="store_true", help="also check that dates are real"
    )

    sub = table_command(_restore, path="the curated table")
    sub.add_argument(
        "--version", type=int, help="the one to put back; without it, only list them"
    )
    sub.add_argument(
        "--database", help=f"{database} in which to bring the table up to date"
    )

    _add_multiline_option(
        table_command(_reconcile, input=csv, path="the curated table", output=replaced)
    )
    command(_publish, curated=curated, database=database)
    sub = command(
        _preview, database=database, table="table or view", output="new folder"
    )
    sub.add_argument(
        "--rows", type=int, default=10, help="how many (default: %(default)s)"
    )

    sub = command(_ingest, uploads="folder of hand-made CSV files", curated=curated)
    sub.add_argument(
        "--since", type=datetime.fromisoformat, help="open no older file; in UTC"
    )

    _add_multiline_option(table_command(_quarantine, input=csv, output=replaced))
    table_command(
        _repair, quarantine="folder of rejected rows", output="curated table to add to"
    )
    table_command(
        _gate, input=load, output=replaced, holding="folder for the held deliveries"
    )
    table_command(_merge, input=load, output=kept)
    command(_version, input=load, output=kept)
    command(
        _monthly,
        input=load,
        output=kept,
        load_id="name under which the load counts once",
    )

    sub = command(_compact, path="folder of the table")
    sub.add_argument(
        "--max-rows",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="per file (default: %(default)s)",
    )

    archive = "folder with a NAME.parquet for each landed table"
    command(_rules, rules="Parquet table of rules", archive=archive, output=replaced)
    command(_history, reports="folder of JSON reports", output=replaced)
    table_command(_nulls, input=load, output=replaced)
    command(
        _alarms,
        points="Parquet table of monitoring points",
        output="folder for the alerts",
    )

    sub = command(
        _stream, inbox="folder in which Parquet files land, under TABLE/", output=kept
    )
    sub.add_argument("job", choices=_STREAMING_JOBS)
    sub.add_argument(
        "--every", help="keep running, with a batch at this interval: '5 minutes'"
    )
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    sub = command(_query, archive=archive)
    sub.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    sub.add_argument(
        "--output", help=f"{replaced}; without it, the first rows are only shown"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in all_queries().items()
    )
    return parser


def _add_multiline_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="look for files with quoted line breaks first, or take every line for a row",
    )


def _add_layout_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--by-campaign",
        dest="layout",
        action="store_const",
        const=PARTITION_BY_CAMPAIGN,
        default=PARTITION_BY_LOT,
        help="write a folder per campaign instead of one per campaign and lot",
    )
