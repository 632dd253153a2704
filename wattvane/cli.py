"""Command-line interface with one subcommand per job, exposing job parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Literal, get_args, get_origin

import pandas as pd

from wattvane.functions.geo import BoundingBox
from wattvane.jobs import all_jobs, takes_options
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.datasets import DATASETS, Dataset
from wattvane.session import build_session
from wattvane.sources.grib2 import decode_with_pygrib
from wattvane.sources.grid_files import Decoder
from wattvane.sources.http import HttpGet


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90 minutes``."""
    return pd.Timedelta(text).to_pytimedelta()


def box(text: str) -> BoundingBox:
    """Parse a ``WEST,SOUTH,EAST,NORTH`` bounding box given in degrees."""
    return BoundingBox(*map(float, text.split(",")))


def schema_id(text: str) -> tuple[str, int]:
    """Parse ``TOPIC=ID`` into a topic and its schema ID."""
    topic, raw_id = text.split("=")
    return topic, int(raw_id)


def _make_choice_argument(values: dict[str, object]) -> dict:
    def parse_choice(name: str) -> object:
        if name not in values:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(values)}")
        return values[name]

    return {"type": parse_choice, "metavar": "|".join(values)}


_DATASET_ARGUMENT = _make_choice_argument(
    {dataset.name: dataset for dataset in DATASETS}
)

# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_ARGUMENT_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    datetime: {"type": utc_time, "metavar": "ISO_TIME"},
    datetime | None: {"type": utc_time, "metavar": "ISO_TIME"},
    timedelta: {"type": duration, "metavar": "'N hours'"},
    BoundingBox: {"type": box, "metavar": "WEST,SOUTH,EAST,NORTH"},
    Dataset: _DATASET_ARGUMENT,
    Sequence[Dataset]: {**_DATASET_ARGUMENT, "nargs": "+"},
    Decoder: _make_choice_argument({"pygrib": decode_with_pygrib}),
}


def _get_keyword_only_parameters(job_func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job_func).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind == parameter.KEYWORD_ONLY
    ]


def _add_arguments(parser: argparse.ArgumentParser, job_func: Callable) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--result", help="new Parquet folder for the result, instead of a preview"
    )
    if takes_options(job_func):
        parser.add_argument("--output", help="the job's own folder; reuse it to resume")
        parser.add_argument("--every", help="keep a stream running, e.g. '10 minutes'")
        parser.add_argument(
            "--files-per-batch", type=int, default=DEFAULTS.files_per_batch
        )
        parser.add_argument(
            "--messages-per-batch", type=int, default=DEFAULTS.messages_per_batch
        )
        parser.add_argument("--brokers", help="Kafka bootstrap servers")
        parser.add_argument(
            "--topics-dir", help="another job's topics folder, to consume from"
        )
        parser.add_argument("--consumer-group", help="Kafka consumer group")
        parser.add_argument(
            "--client-options", type=Path, help="JSON: Kafka client settings"
        )
        parser.add_argument("--starting-offsets", choices=("earliest", "latest"))
        parser.add_argument(
            "--schema-ids", type=schema_id, nargs="+", metavar="TOPIC=ID"
        )
        parser.add_argument(
            "--credentials", type=Path, help="JSON: query parameters by host"
        )
    for parameter in _get_keyword_only_parameters(job_func):
        annotation = parameter.annotation
        required = parameter.default is parameter.empty
        type_kwargs = (
            {"choices": get_args(annotation)}
            if get_origin(annotation) is Literal
            else _ARGUMENT_KWARGS_BY_TYPE[annotation]
        )
        flag = "--" + parameter.name.replace("_", "-")
        show_default = isinstance(
            parameter.default, str | int | float | datetime | timedelta
        )
        help_text = "default: %(default)s" if show_default else None
        parser.add_argument(
            flag,
            default=parameter.default,
            required=required,
            help=help_text,
            **type_kwargs,
        )


def _load_settings(path: Path | None) -> dict:
    return json.loads(path.read_text()) if path else {}


def _build_job_options(args: argparse.Namespace) -> JobOptions:
    return JobOptions(
        output=args.output,
        every=args.every,
        files_per_batch=args.files_per_batch,
        messages_per_batch=args.messages_per_batch,
        brokers=args.brokers,
        topics_dir=args.topics_dir,
        consumer_group=args.consumer_group,
        client_options=_load_settings(args.client_options),
        starting_offsets=args.starting_offsets or DEFAULTS.starting_offsets,
        schema_ids=dict(args.schema_ids or ()),
        transport=HttpGet(_load_settings(args.credentials)),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="wattvane", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in jobs.items():
        description = inspect.getdoc(job_func)
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job_func
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattvane").setLevel(logging.INFO)
    job_func = jobs[args.job]
    job_kwargs = {
        p.name: getattr(args, p.name) for p in _get_keyword_only_parameters(job_func)
    }
    if takes_options(job_func):
        job_kwargs["options"] = _build_job_options(args)
    result_df = job_func(build_session(f"wattvane {args.job}"), args.data, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
