"""Command-line interface: ``python -m starloom <command>``. Prints JSON and exits with 1 if a job is rejected."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry, SchemaMismatch
from starloom.jobs import (
    backfill,
    catalog,
    clean,
    daily,
    erase,
    extract,
    history,
    load,
    model,
    report,
    validate,
)
from starloom.operators.merge import AmbiguousMerge
from starloom.plans import calendar, gold, merge_rules
from starloom.quality.gate import GateResult
from starloom.session import build_session
from starloom.sources import parquet
from starloom.sources.files import MissingInputError
from starloom.sources.snapshot import STORED_NAMES, Snapshot
from starloom.sources.warehouse import CommitConflict
from starloom.streaming import launch

_EXPECTED_ERRORS = (
    MissingInputError,
    SchemaMismatch,
    AmbiguousMerge,
    CommitConflict,
    load.StaleSnapshot,
    report.PartialExtract,
    erase.LoadInProgress,
)
_FLAG = {"action": "store_true"}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--date": {**_DATE_OPTION, "required": True, "help": "the run date"},
    "--first": {**_DATE_OPTION, "required": True, "help": "the first day"},
    "--last": {**_DATE_OPTION, "required": True, "help": "the last day"},
    "--on-failure": {
        "type": daily.OnFailure,
        "choices": list(daily.OnFailure),
        "default": daily.OnFailure.STOP,
        "help": "what a failed gold check does",
    },
    "--incremental": {**_FLAG, "help": "extract only the run date's orders"},
    "--count-units": {
        **_FLAG,
        "help": "give lines their real number of units instead of 1",
    },
    "--stable-keys": {
        **_FLAG,
        "help": "hash only ids into keys, so that versions don't pile up",
    },
    "--idempotent": {
        **_FLAG,
        "help": "merge facts so that loading them again adds nothing",
    },
    "--gzip": {**_FLAG, "help": "compress the raw CSV files"},
    "--by-line": {
        **_FLAG,
        "help": "store product ids on the fact, so that no line is ever stored twice",
    },
    "--guard-day": {
        **_DATE_OPTION,
        "default": merge_rules.CUTOFF_DATE,
        "help": "facts from before this day never match",
    },
    "--until": {"metavar": "STAGE", "help": "stop after this stage"},
    "--start-over": {**_FLAG, "help": "redo all stages, even if the date is loaded"},
    "--wait-minutes": {
        "type": float,
        "default": 0,
        "help": "how long to let runs of earlier dates merge first",
    },
    "--allow-partial": {
        **_FLAG,
        "help": "report on an incremental or filtered extract all the same",
    },
    "--users": {
        "required": True,
        "metavar": "PATH",
        "help": "a Parquet table with the column user_id",
    },
    "--output": {
        "required": True,
        "metavar": "PATH",
        "help": "a new folder for the result, as Parquet",
    },
    "--fold": {
        **_FLAG,
        "help": "afterwards, fold the stored batches so that reading is cheap",
    },
    "--keep-versions": {
        "type": int,
        "default": 7,
        "help": "the number of latest versions that readers may still use",
    },
    "--inbox": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where Parquet files land, in one folder per table",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "the most files of a feed that one batch takes",
    },
}

Arguments = argparse.Namespace


def _daily(spark: SparkSession, args: Arguments) -> dict:
    """Run or resume the whole job for one date."""
    run_kwargs = {
        "until": args.until,
        "start_over": args.start_over,
        "wait": timedelta(minutes=args.wait_minutes),
    }
    run = daily.run_day(
        spark,
        _source(spark, args),
        args.root,
        args.date,
        args.declarations,
        _build_run_options(args),
        **run_kwargs,
    )
    return {
        "ok": not run.stopped_at_gate,
        "executed": run.executed,
        "failures": [
            str(failure)
            for failure in (*run.source_verdict.failures, *run.gold_verdict.failures)
        ],
        "gold_rows": run.gold_rows,
        "quarantined_rows": run.quarantined_rows,
        "staged_rows": run.staged_rows,
        "version": run.version,
    }


def _extract(spark: SparkSession, args: Arguments) -> dict:
    """Check the source tables and, if they pass, copy them into the date's raw folder."""
    source = _source(spark, args)
    validation_result = extract.check_sources(spark, source, args.declarations)
    if validation_result.passed:
        extract.extract(
            spark,
            source,
            args.root,
            args.date,
            args.declarations,
            args.incremental,
            _combine_table_filters(args),
        )
    return _summarize_validation(validation_result)


def _clean(spark: SparkSession, args: Arguments) -> dict:
    """Turn the date's raw files into silver tables."""
    stats_by_table = clean.clean(
        spark, args.root, args.date, args.declarations, args.count_units
    )
    return {name: stats._asdict() for name, stats in stats_by_table.items()}


def _model(spark: SparkSession, args: Arguments) -> dict:
    """Turn the date's silver tables into the star schema."""
    registry = _build_run_options(args).declarations(args.declarations)
    return {
        "rows": model.model(spark, args.root, args.date, registry, args.stable_keys)
    }


def _validate(spark: SparkSession, args: Arguments) -> dict:
    """Check the date's gold tables."""
    return _summarize_validation(
        validate.validate(spark, args.root, args.date, args.declarations)
    )


def _load(spark: SparkSession, args: Arguments) -> dict:
    """Check the date's gold tables, stage them, merge them into the warehouse as one transaction, and drop staging."""
    options = _build_run_options(args)
    registry = options.declarations(args.declarations)
    load_result = load.load_day(
        spark, args.root, args.date, registry, options.rules, options.on_failure
    )
    return {
        "ok": load_result.outcome != load.LoadOutcome.REFUSED,
        "outcome": load_result.outcome,
        "failures": list(map(str, load_result.verdict.failures)),
        "quarantined_rows": load_result.quarantined_rows,
        "merged": [stats._asdict() for stats in load_result.accounts],
    }


def _report(spark: SparkSession, args: Arguments) -> dict:
    """Write reports, audits and predictions from the tables of a modelled date."""
    row_counts = report.write_reports(
        spark, args.root, args.date, args.names, args.declarations, args.allow_partial
    )
    return {"rows": row_counts}


def _sql(spark: SparkSession, args: Arguments) -> dict:
    """Run a Spark SQL query over the warehouse's tables and dim_date."""
    catalog.query(spark, args.root, args.statement, args.declarations).write.parquet(
        args.output
    )
    return {"rows": parquet.read(spark, args.output).count()}


def _erase(spark: SparkSession, args: Arguments) -> dict:
    """Erase users' personal details from every dated folder and the warehouse. Their sales stay."""
    erasure_results = erase.erase_users(
        spark, args.root, parquet.read(spark, args.users), args.declarations
    )
    return {
        "erased": [
            result._asdict() for result in erasure_results if result.affected_rows
        ]
    }


def _stream(spark: SparkSession, args: Arguments) -> dict:
    """Start or resume a streaming job. Without an interval it works off its inbox and stops."""
    job, query = launch.launch(
        spark,
        args.job,
        args.root,
        args.inbox,
        _source(spark, args),
        args.interval,
        args.files_per_batch,
    )
    query.awaitTermination()
    if args.fold:
        job.fold()
    return {"folder": job.folder, "rows": job.result().count()}


def _backfill(spark: SparkSession, args: Arguments) -> dict:
    """Load the orders of the days that no run has loaded."""
    options = _build_run_options(args)
    warehouse = load.open_warehouse(
        spark, args.root, options.declarations(args.declarations)
    )
    backfill_kwargs = {
        "rule": options.rules[gold.FACT_TABLE],
        "stable_keys": args.stable_keys,
        "count_units": args.count_units,
    }
    return {
        "days": backfill.backfill(
            warehouse, _source(spark, args), args.first, args.last, **backfill_kwargs
        )
    }


def _history(spark: SparkSession, args: Arguments) -> dict:
    """Add the date's silver products to the product history."""
    products_df = clean.read_silver(spark, args.root, args.date, args.declarations)[
        "products"
    ]
    return {
        "applied": history.update_product_history(
            spark, products_df, args.root, args.date
        )
    }


def _calendar(spark: SparkSession, args: Arguments) -> dict:
    """Create or replace the calendar dimension."""
    return {"rows": model.write_calendar(spark, args.root, args.first, args.last)}


def _status(spark: SparkSession, args: Arguments) -> dict:
    """Show the warehouse's version, rows and loads, and the folders that it no longer needs."""
    warehouse = load.open_warehouse(spark, args.root, args.declarations)
    version = warehouse.current()
    return {
        "version": version.number,
        "rows": {name: version[name].row_count for name in warehouse.tables},
        "loads": sorted(version.loads),
        "superseded": warehouse.superseded_folders(args.keep_versions),
        "abandoned": warehouse.abandoned_folders(),
    }


def _source(spark: SparkSession, args: Arguments) -> Snapshot:
    if args.source_catalog:
        return Snapshot.in_catalog(spark, args.source_catalog)
    return Snapshot.in_folder(spark, args.source, args.prefix)


def _build_run_options(args: Arguments) -> daily.RunOptions:
    names = (field.name for field in fields(daily.RunOptions))
    return daily.RunOptions(
        **{name: getattr(args, name) for name in names if name in args}
    )


def _parse_table_filter(text: str) -> tuple[str, str]:
    table, _, condition = text.partition(":")
    if table not in STORED_NAMES or not condition:
        raise argparse.ArgumentTypeError(
            f"expected TABLE:CONDITION with one of {list(STORED_NAMES)}"
        )
    return table, condition


def _combine_table_filters(args: Arguments) -> dict[str, str]:
    return {
        name: " AND ".join(
            f"({condition})" for table, condition in args.where if table == name
        )
        for name, _ in args.where
    }


def _summarize_validation(result: GateResult) -> dict:
    return {
        "ok": result.passed,
        "checks": len(result.outcomes),
        "failures": list(map(str, result.failures)),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="A daily star-schema warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *options: str, reads_source: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--root",
            required=True,
            help="the storage root, on any file system that Spark can reach",
        )
        subparser.add_argument(
            "--declarations",
            type=SchemaRegistry.load,
            default=DEFAULT_REGISTRY,
            metavar="FOLDER",
            help="own schemas and suites",
        )
        if reads_source:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--source",
                metavar="FOLDER",
                help="a folder with the source tables as Parquet",
            )
            source_group.add_argument(
                "--source-catalog",
                metavar="NAMESPACE",
                help="a namespace with the source tables",
            )
            subparser.add_argument(
                "--prefix",
                default="",
                help="what the file names in --source begin with",
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    transform_flags = ("--count-units", "--stable-keys")
    merge_flags = ("--by-line", "--guard-day")
    load_flags = ("--on-failure", "--idempotent", *merge_flags)
    run_flags = ("--until", "--start-over", "--wait-minutes")
    add_command(
        "daily",
        _daily,
        "--date",
        "--incremental",
        "--gzip",
        *transform_flags,
        *load_flags,
        *run_flags,
        reads_source=True,
    )
    add_command(
        "extract", _extract, "--date", "--incremental", reads_source=True
    ).add_argument(
        "--where",
        action="append",
        default=[],
        type=_parse_table_filter,
        metavar="TABLE:CONDITION",
        help="a row filter",
    )
    add_command("clean", _clean, "--date", "--count-units")
    add_command("model", _model, "--date", "--stable-keys", "--by-line")
    add_command("validate", _validate, "--date")
    add_command("load", _load, "--date", *load_flags)
    add_command(
        "backfill",
        _backfill,
        "--first",
        "--last",
        *transform_flags,
        *merge_flags,
        reads_source=True,
    )
    add_command("history", _history, "--date")
    add_command("erase", _erase, "--users")
    add_command("sql", _sql, "--output").add_argument("statement")
    add_command("status", _status, "--keep-versions")
    calendar_parser = add_command("calendar", _calendar)
    calendar_parser.add_argument("--first", **_DATE_OPTION, default=calendar.FIRST_DAY)
    calendar_parser.add_argument("--last", **_DATE_OPTION, default=calendar.LAST_DAY)
    report_parser = add_command("report", _report, "--date", "--allow-partial")
    report_parser.add_argument(
        "names",
        nargs="+",
        choices=report.REPORTS,
        metavar="name",
        help="any of: %(choices)s",
    )
    stream_parser = add_command(
        "stream",
        _stream,
        "--inbox",
        "--interval",
        "--files-per-batch",
        "--fold",
        reads_source=True,
    )
    stream_parser.add_argument("job", choices=launch.JOBS)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = args.handler(spark or build_session(), args)
    except _EXPECTED_ERRORS as error:
        result = {"ok": False, "error": str(error)}
    print(json.dumps(result, default=str, indent=2))
    return 0 if result.get("ok", True) else 1
