"""Run a built-in job from the command line or with spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

import pandas as pd

from millrace.jobs.catalog import Job, discover_jobs
from millrace.session import build_session
from millrace.sources.sinks import catalog_table
from millrace.sources.topics import KafkaTopic, Subscription, stream_kafka
from millrace.streaming.run import Run, RunOptions


def duration(text: str) -> timedelta:
    """Parse a duration such as `30s`, `5min` or `2 days`."""
    if not any(char.isalpha() for char in text):
        raise ValueError(f"{text} needs a unit")
    return pd.Timedelta(text).to_pytimedelta()


def destination(text: str) -> tuple[str, str]:
    """Parse `output=name` into an output name and its target table or topic."""
    output, name = text.split("=", 1)
    return output, name


_FINAL_HELP = """whether no input will come after this run. Assumed unless --max-delay or --follow is given. A final run
fires all pending timeouts, so a job that has any cannot be resumed with more input"""

_STRING_PARSERS = {
    timedelta: duration,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Decimal: Decimal,
    str: str,
}


def _convert_setting(value: Any, target_type: Any) -> Any:
    """Convert a JSON value to `target_type`. Objects populate dataclasses such as `Route` or `Subscription`."""
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if value is None:
        return None
    if origin in (types.UnionType, typing.Union):
        return _convert_setting(value, type_args[0])
    if origin is Sequence:
        return [
            _convert_setting(item, type_args[0])
            for item in (value if isinstance(value, list) else [value])
        ]
    if is_dataclass(target_type):
        hints = typing.get_type_hints(target_type)
        return target_type(
            **{
                name: _convert_setting(item, hints[name])
                for name, item in value.items()
            }
        )
    return (
        _STRING_PARSERS[target_type](str(value))
        if target_type in _STRING_PARSERS and not isinstance(value, dict)
        else value
    )


def _get_default_settings(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def describe(job: Job) -> str:
    settings = [
        f"  {name} = {default}" for name, default in _get_default_settings(job).items()
    ] or ["  none"]
    return "\n".join(
        [
            f"{job.__module__}.{job.__name__}",
            "",
            inspect.getdoc(job),
            "",
            "Settings:",
            *settings,
        ]
    )


def parse_job_settings(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` strings into the job's keyword arguments. Values may be JSON or plain text."""
    defaults = _get_default_settings(job)
    hints, settings = typing.get_type_hints(job), {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has {', '.join(defaults) or 'none'}"
            )
        try:
            value = json.loads(text)
        except json.JSONDecodeError:
            value = text
        settings[name] = _convert_setting(value, hints[name])
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    subparsers.add_parser(
        "describe", help="explain one job and its settings"
    ).add_argument("job")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument(
        "--input", required=True, help="folder with the input tables as <name>.parquet"
    )
    run.add_argument(
        "--output", help="folder for the job's tables; use the same one to resume"
    )
    run.add_argument(
        "--checkpoint",
        help="folder for offsets and state (default: _restart in the output)",
    )
    run.add_argument("--follow", action="store_true", help="keep waiting for new input")
    run.add_argument(
        "--freshness",
        type=duration,
        default=RunOptions.freshness,
        help="time between micro-batches",
    )
    run.add_argument(
        "--max-delay", type=duration, help="how far out of order rows may be"
    )
    run.add_argument("--final", action=argparse.BooleanOptionalAction, help=_FINAL_HELP)
    run.add_argument(
        "--files-per-batch", type=int, help="the most input files in one micro-batch"
    )
    run.add_argument(
        "--state-partitions",
        type=int,
        help="the number of parts of the state, fixed at the first start",
    )
    run.add_argument(
        "--brokers", help="the Kafka servers for --from-topic and --to-topic"
    )
    run.add_argument(
        "--from-topic",
        action="append",
        default=[],
        help="a topic to read in place of topic_records",
    )
    for sink_type in ("table", "topic"):
        help_kwargs = {
            "metavar": f"OUTPUT={sink_type.upper()}",
            "help": f"write an output to an existing {sink_type} as well",
        }
        run.add_argument(
            f"--to-{sink_type}",
            action="append",
            default=[],
            type=destination,
            **help_kwargs,
        )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; see 'millrace list'")
    job = jobs[args.job]
    if args.command == "describe":
        print(describe(job))
        return
    try:
        settings = parse_job_settings(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    if (args.from_topic or args.to_topic) and not args.brokers:
        parser.error("topics need --brokers")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session(f"millrace {args.job}")
    subscription = Subscription(args.from_topic)
    sinks = {output: catalog_table(spark, name) for output, name in args.to_table}
    options = RunOptions(
        output_dir=args.output,
        checkpoint_dir=args.checkpoint,
        follow=args.follow,
        freshness=args.freshness,
        max_delay=args.max_delay,
        final=args.final,
        files_per_batch=args.files_per_batch,
        state_partitions=args.state_partitions,
        inputs=(
            {"topic_records": stream_kafka(spark, args.brokers, subscription)}
            if args.from_topic
            else {}
        ),
        sinks=sinks
        | {output: KafkaTopic(args.brokers, name) for output, name in args.to_topic},
    )
    if "options" in inspect.signature(job).parameters:
        result = job(spark, args.input, options, **settings)
    else:
        result = job(spark, args.input, **settings)
        if args.output:
            result = Run(spark, args.input, options).publish(args.job, result)
    if args.show:
        result.show(args.show)
