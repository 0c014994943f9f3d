"""Command-line interface: ``python -m gustline JOB DATA_DIR [--out-dir DIR] [--SETTING VALUE ...]``.

Options are generated from each job's keyword arguments. Dataclass arguments are flattened into their fields, so
``Training.epochs`` becomes ``--epochs`` and ``RecordType.measures`` becomes ``--measures``. A job's staging tables are
deleted after its result has been saved or displayed.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gustline.plans import (
    accuracy,
    answers,
    backtest,
    checkpoints,
    forecasting,
    graph,
    history,
    ingest,
    operation,
    raw_store,
    series,
    training,
)
from gustline.sources.workspace import scratch
from gustline.streaming import cycles, forecasts, live, model_updates, readings

_SERVING_MODULES = (
    ingest,
    raw_store,
    series,
    graph,
    forecasting,
    answers,
    accuracy,
    operation,
)
_MODELLING_MODULES = (history, checkpoints, backtest, training)
_STREAMING_MODULES = (readings, forecasts, cycles, live, model_updates)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (*_SERVING_MODULES, *_MODELLING_MODULES, *_STREAMING_MODULES)
    for name in module.__all__
}


def _parse_option_value(text: str) -> object:
    """Parse an option value as JSON (numbers, null, lists), falling back to the raw string."""
    try:
        value = json.loads(text)
    except ValueError:
        return text
    return tuple(value) if isinstance(value, list) else value


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _flatten_options(defaults: dict[str, object]) -> Iterator[tuple[str, object]]:
    for name, default in defaults.items():
        yield from (
            _flatten_options(vars(default))
            if dataclasses.is_dataclass(default)
            else [(name, default)]
        )


def _build_job_arguments(
    defaults: dict[str, object], options: dict[str, object]
) -> dict[str, object]:
    return {
        name: (
            type(default)(**_build_job_arguments(vars(default), options))
            if dataclasses.is_dataclass(default)
            else options[name]
        )
        for name, default in defaults.items()
    }


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("gustline", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        for option, default in dict(
            _flatten_options(_get_parameter_defaults(job))
        ).items():
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if isinstance(default, bool)
                else {"type": _parse_option_value}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
                **kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    job_kwargs = _build_job_arguments(_get_parameter_defaults(job), vars(args))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"gustline {args.job}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    with scratch(spark):
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=40)
