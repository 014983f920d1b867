"""Command-line interface. Each command maps to a job function and derives its arguments from the signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from playfactor.model import Hyperparameters
from playfactor.plans import (
    evaluate,
    experiments,
    halving,
    prepare,
    refresh,
    serve,
    study,
    train,
    tune,
)
from playfactor.queries import all_queries
from playfactor.runtime.session import build_session
from playfactor.sources.tables import write_table
from playfactor.streaming import jobs as streaming

_MAX_DISPLAY_ROWS = 100


def run_query(spark: SparkSession, name: str, data_folder: str) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_folder)


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "sql": prepare.run_sql,
    "split": prepare.make_splits,
    "validate": prepare.validate_splits,
    "downsample": prepare.downsample_train,
    "fit-dictionaries": prepare.fit_dictionaries,
    "encode": prepare.encode_splits,
    "encode-variant": prepare.encode_variant,
    "count-variants": prepare.write_count_variants,
    "prepare": prepare.prepare_training_data,
    "train": train.train_model,
    "train-long": train.train_long_run,
    "train-and-recommend": train.train_and_recommend,
    "refit": train.refit_model,
    "grid-search": tune.grid_search,
    "random-search": tune.random_search,
    "halving-search": halving.halving_search,
    "study": study.run_study,
    "compare-variants": experiments.compare_count_variants,
    "downsampling-curve": experiments.downsampling_curve,
    "convergence": experiments.follow_convergence,
    "cold-start": experiments.simulate_cold_start,
    "evaluate": evaluate.evaluate_model,
    "compare-models": evaluate.compare_models,
    "export-truth": evaluate.export_ground_truth,
    "export-search-inputs": evaluate.export_search_inputs,
    "backtest": evaluate.backtest,
    "evaluate-search": evaluate.evaluate_fast_search,
    "sweep-search": evaluate.sweep_search_effort,
    "recommend": serve.write_recommendations,
    "build-index": serve.build_search_index,
    "search-index": serve.search_index,
    "publish": serve.publish_lists,
    "decode-model": serve.decode_model,
    "import-model": serve.import_model,
    "list-replaced": serve.list_replaced,
    "export-mllib": serve.export_for_mllib,
    "start-counts": refresh.start_play_counts,
    "merge-listens": refresh.merge_listens,
    "extend-dictionaries": refresh.extend_dictionaries,
    "update": refresh.update_and_publish,
    "stream-counts": streaming.count_listens,
    "stream-encode": streaming.encode_plays,
    "stream-daily-top": streaming.rank_daily_tracks,
    "stream-hit-rate": streaming.watch_hit_rate,
    "stream-staleness": streaming.watch_staleness,
    "stream-answers": streaming.answer_users,
    "stream-user-vectors": streaming.update_user_vectors,
    "stream-index": streaming.update_index,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _parse_named_path(text: str) -> tuple[str, str]:
    name, separator, path = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=PATH")
    return name, path


def _add_argument(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add a parameter as an option if it has a default, otherwise as a positional argument."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is Mapping:
        kwargs = {"type": _parse_named_path, "nargs": "+", "metavar": "NAME=PATH"}
    elif annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": type_args[0] if type_args else annotation,
            "nargs": "+" if origin is Sequence else None,
        }
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "playfactor", description="Music recommendation from play counts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if parameter.annotation is Hyperparameters:
                for field in dataclasses.fields(Hyperparameters):
                    _add_argument(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_argument(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="PATH", help="write the whole result there as Parquet"
            )
    return parser


def _build_job_arguments(job: Callable, parsed: dict) -> dict:
    arguments = {}
    for parameter in _get_job_parameters(job):
        if parameter.annotation is Hyperparameters:
            value = Hyperparameters(
                *(parsed[field.name] for field in dataclasses.fields(Hyperparameters))
            )
        elif typing.get_origin(parameter.annotation) is Mapping:
            value = dict(parsed[parameter.name])
        else:
            value = parsed[parameter.name]
        arguments[parameter.name] = value
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, log its progress and show the first rows of its result."""
    parsed = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playfactor").setLevel(logging.INFO)

    job = COMMANDS[parsed["command"]]
    try:
        result = job(
            build_session(f"playfactor {parsed['command']}"),
            **_build_job_arguments(job, parsed),
        )
    except (FileExistsError, FileNotFoundError, OverflowError, ValueError) as error:
        raise SystemExit(f"playfactor {parsed['command']}: {error}") from error
    if isinstance(result, DataFrame):
        output_df = write_table(result, parsed["save"]) if parsed["save"] else result
        output_df.show(_MAX_DISPLAY_ROWS, truncate=60)
