"""CLI that exposes each job and named query as a subcommand, with its parameters as arguments."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from types import NoneType

from pyspark.sql import DataFrame

from shelfcast.models.seasonal_fit import Settings
from shelfcast.plans import (
    all_series,
    exploration,
    ingest,
    release,
    review,
    shock_scenario,
    single_series,
)
from shelfcast.queries import (
    diagnostics,
    forecasting,
    histories,
    jobs,
    profiles,
    reporting,
    streams,
    upkeep,
)
from shelfcast.session import get_session
from shelfcast.sources.storage import save_parquet

JOBS = [
    single_series.forecast_one_series,
    single_series.outlook_for_one_series,
    exploration.explore_stores_and_items,
    all_series.forecast_all_series,
    all_series.forecast_with_run_log,
    all_series.evaluate_all_series,
    release.release_forecasts,
    release.refresh_release,
    review.review_models,
    shock_scenario.plan_for_shock,
    ingest.ingest_sales,
    ingest.validate_uploads,
    ingest.take_in_uploads,
]
QUERY_MODULES = [
    profiles,
    histories,
    diagnostics,
    forecasting,
    reporting,
    jobs,
    upkeep,
    streams,
]
# A job's ``settings`` parameter is expanded into one CLI option per field.
_MODEL_OPTIONS = inspect.signature(Settings).parameters


def list_queries() -> list[Callable[..., DataFrame]]:
    """Return all functions defined in the query modules."""
    return [
        func
        for module in QUERY_MODULES
        for func in vars(module).values()
        if inspect.isfunction(func) and func.__module__ == module.__name__
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with ``job`` and ``query`` commands, each with one subcommand per function."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand forecasting on Spark."
    )
    groups = parser.add_subparsers(required=True, metavar="KIND")
    job_parser = groups.add_parser(
        "job", help="run a job from an input path to an output folder"
    )
    query_parser = groups.add_parser(
        "query", help="run a named query over a data folder"
    )
    _add_commands(job_parser, JOBS)
    for command in _add_commands(query_parser, list_queries()):
        command.add_argument(
            "--save", help="write the result here as Parquet, not to the screen"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    func = args.pop("function")
    save_path = args.pop("save", None)
    if settings_param := inspect.signature(func).parameters.get("settings"):
        options = {name: args.pop(name) for name in _MODEL_OPTIONS}
        # For jobs that default to their stored settings, omitted options are None.
        if overrides := {
            name: value for name, value in options.items() if value is not None
        }:
            args["settings"] = replace(
                settings_param.default or Settings(), **overrides
            )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    result = func(get_session(f"shelfcast {func.__name__}"), **args)
    if save_path:
        save_parquet(result, save_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _add_commands(
    parent: argparse.ArgumentParser, functions: Sequence[Callable]
) -> list[argparse.ArgumentParser]:
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    commands = []
    for func in functions:
        description = inspect.getdoc(func)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(
            func.__name__, help=summary, description=description
        )
        command.set_defaults(function=func)
        parameters = dict(inspect.signature(func).parameters)
        del parameters["spark"]
        if settings_param := parameters.pop("settings", None):
            for name, option in _MODEL_OPTIONS.items():
                parameters[name] = option.replace(
                    default=getattr(settings_param.default, name, None)
                )
        for parameter in parameters.values():
            _add_parameter(command, parameter)
        commands.append(command)
    return commands


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, options = parameter.annotation, {}
    if NoneType in typing.get_args(arg_type):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type = typing.get_args(arg_type)[0]
        options = {"nargs": "+"}
    elif typing.get_origin(arg_type) is typing.Literal:
        arg_type, options = str, {"choices": typing.get_args(arg_type)}
    if arg_type is bool:
        options["action"] = argparse.BooleanOptionalAction
    else:
        options["type"] = date.fromisoformat if arg_type is date else arg_type
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **options)
    else:
        options.update(default=parameter.default, help="default: %(default)s")
        command.add_argument("--" + parameter.name.replace("_", "-"), **options)
