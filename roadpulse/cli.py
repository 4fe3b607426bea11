"""Command-line interface: ``python -m roadpulse <job> <paths>``. Arguments are derived from job signatures."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.crash_rules import DetectorSettings
from roadpulse.jobs import (
    accident_logs,
    crash_response,
    evaluation,
    fleet_export,
    motion_features,
    preparation,
    severity_table,
    training,
)
from roadpulse.jobs.unit_logs import audit_unit_logs, import_unit_logs
from roadpulse.models.forest import ForestSettings
from roadpulse.plans import (
    cases,
    detection,
    emergency,
    impacts,
    learning,
    live,
    motion,
    tracks,
    unit_logs,
)
from roadpulse.session import build_session
from roadpulse.sources.schemas import (
    ACCIDENTS_SCHEMA,
    DEVICE_MESSAGES_SCHEMA,
    GPS_FIXES_SCHEMA,
    TELEMETRY_SCHEMA,
)
from roadpulse.sources.tables import read_table, write_table
from roadpulse.streaming import (
    archive,
    devices,
    fleet,
    response,
    sessions,
    signals,
    traffic,
)
from roadpulse.streaming.detection import run_behaviour_scoring, run_crash_detection
from roadpulse.streaming.feed import Feed
from roadpulse.streaming.replay import Replay

JOBS: dict[str, Callable[..., object]] = {
    "import-cases": severity_table.import_case_releases,
    "severity-table": severity_table.build_severity_table,
    "first-records": preparation.keep_first_records,
    "prune-features": preparation.prune_features,
    "split-cases": preparation.split_cases,
    "learn-medians": preparation.impute_features,
    "learn-vocabulary": preparation.encode_texts,
    "motion-features": motion_features.build_motion_features,
    "train-severity": training.train_severity_model,
    "train-outcome": training.train_outcome_model,
    "train-behaviour": training.train_behaviour_model,
    "evaluate": evaluation.evaluate_models,
    "check-behaviour": evaluation.check_behaviour_model,
    "score-accidents": crash_response.score_accidents,
    "decide": crash_response.log_crash_decisions,
    "respond": crash_response.respond_to_crashes,
    "triage": accident_logs.log_decisions,
    "dispatch": accident_logs.log_dispatches,
    "alert": accident_logs.log_alerts,
    "export-fleet": fleet_export.export_fleet,
    "import-unit-logs": import_unit_logs,
    "audit-unit-logs": audit_unit_logs,
    "stream-detection": run_crash_detection,
    "stream-sessions": sessions.run_session_detection,
    "stream-behaviour": run_behaviour_scoring,
    "stream-response": response.run_crash_response,
    "stream-log": response.run_telemetry_log,
    "stream-archive": archive.run_archive_merge,
    "stream-ingest": devices.run_message_ingest,
    "stream-device-alerts": devices.run_device_crash_alerts,
    "stream-register": fleet.run_location_upsert,
    "stream-dispatch": fleet.run_fleet_dispatch,
    "stream-signals": signals.run_signal_switching,
    "stream-broadcasts": traffic.run_repeat_broadcasts,
    "stream-traffic-alerts": traffic.run_traffic_alerts,
}
# Feed schemas, keyed by the parameter names that streaming jobs use.
FEED_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "messages": DEVICE_MESSAGES_SCHEMA,
    "fixes": GPS_FIXES_SCHEMA,
    "accidents": ACCIDENTS_SCHEMA,
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions of the ``plans`` package that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            detection,
            motion,
            cases,
            impacts,
            learning,
            tracks,
            emergency,
            live,
            unit_logs,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }


def _job_parameters(job: Callable[..., object]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    parameter_types = {parameter.annotation for parameter in _job_parameters(job)}
    for parameter in _job_parameters(job):
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation in (str, int, float, int | None):
            arg_type = int if parameter.default is None else parameter.annotation
            parser.add_argument(
                _to_cli_flag(parameter.name), type=arg_type, default=parameter.default
            )
        elif parameter.annotation is bool:
            parser.add_argument(_to_cli_flag(parameter.name), action="store_true")
        elif parameter.annotation is ForestSettings:
            max_rows = parameter.default.max_training_rows
            parser.add_argument(
                "--max-training-rows",
                type=int,
                default=max_rows,
                help="default %(default)s",
            )
    if Feed in parameter_types:
        mode_group = parser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--interval",
            help="keep running, with a micro-batch this often, like '2 seconds'",
        )
        mode_group.add_argument(
            "--replay",
            action="store_true",
            help="deliver an archived table in order of arrival",
        )
    if {"telemetry", "messages"} & {
        parameter.name for parameter in _job_parameters(job)
    }:
        parser.add_argument(
            "--like",
            help="an archive of the feed, in which to look for very busy vehicles",
        )
    if DetectorSettings in parameter_types:
        group = parser.add_argument_group("crash detector")
        for field in dataclasses.fields(DetectorSettings):
            group.add_argument(
                _to_cli_flag(field.name),
                type=field.type,
                default=field.default,
                help="default %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``query`` for the named queries."""
    parser = argparse.ArgumentParser(
        prog="roadpulse", description="Road-crash telematics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of tables."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    return parser


def _build_feeds(spark: SparkSession, names: Sequence[str], args: dict) -> list[Feed]:
    if args.get("replay"):
        archive_dfs = [
            read_table(spark, args[name], FEED_SCHEMAS[name]) for name in names
        ]
        return (
            Replay.together(archive_dfs)
            if len(archive_dfs) > 1
            else [Replay.in_arrival_order(*archive_dfs)]
        )
    reference_dfs = [
        (
            read_table(spark, args["like"], FEED_SCHEMAS[name])
            if args.get("like")
            else None
        )
        for name in names
    ]
    return [
        Feed(args[name], args["interval"], like=reference_df)
        for name, reference_df in zip(names, reference_dfs)
    ]


def _resolve_argument(parameter: inspect.Parameter, args: dict) -> object:
    if parameter.annotation is DetectorSettings:
        return DetectorSettings(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(DetectorSettings)
            }
        )
    if parameter.annotation is ForestSettings:
        return dataclasses.replace(
            parameter.default, max_training_rows=args["max_training_rows"]
        )
    return args.get(parameter.name, parameter.default)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print any batch job report as JSON. Return exit code 1 if an evaluation reports failures."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadpulse").setLevel(logging.INFO)
    spark = build_session(f"roadpulse {args['command']}")

    if args["command"] == "query":
        result_df = named_queries()[args["name"]](spark, args["data_dir"])
        if args["output"]:
            write_table(result_df, args["output"])
        else:
            result_df.show(truncate=False)
        return 0

    job = JOBS[args["command"]]
    feed_names = [
        parameter.name
        for parameter in _job_parameters(job)
        if parameter.annotation is Feed
    ]
    args |= dict(zip(feed_names, _build_feeds(spark, feed_names, args)))
    report = job(
        spark,
        *[_resolve_argument(parameter, args) for parameter in _job_parameters(job)],
    )
    if report is not None and not isinstance(report, DataFrame):
        print(
            json.dumps(
                (
                    dataclasses.asdict(report)
                    if dataclasses.is_dataclass(report)
                    else report
                ),
                indent=2,
            )
        )
    return (
        1 if isinstance(report, evaluation.EvaluationReport) and report.failures else 0
    )
