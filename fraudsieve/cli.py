"""Command-line interface: ``python -m fraudsieve JOB ...``, with one subcommand per job.

A job's required parameters become positional arguments and its optional parameters become options.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fraudsieve.errors import FraudsieveError
from fraudsieve.plans import (
    evaluation,
    ingestion,
    preparation,
    profiling,
    scoring,
    selection,
    training,
)
from fraudsieve.session import build_session
from fraudsieve.streaming import ingestion as live_ingestion
from fraudsieve.streaming import monitoring
from fraudsieve.streaming import scoring as live_scoring

JOB_MODULES = (
    ingestion,
    profiling,
    preparation,
    training,
    selection,
    scoring,
    evaluation,
    live_ingestion,
    live_scoring,
    monitoring,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {job.__name__: job for module in JOB_MODULES for job in module.JOBS}

_PARAMETER_HELP = {
    "data_dir": "folder with the input tables",
    "output": "folder for what the job stores; without it, nothing outlasts the run",
    "model_dir": "output folder of the training job that saved the model",
    "seed": "seed of all random draws",
    "interval": "keep running, and look for new files every so many seconds",
    "neighbor_recall": "use approximate SMOTE neighbours, this share of which are true ones",
    "max_fit_rows": "most training rows that trees are fitted to",
    "training_set": "labelled Parquet table to learn from, in place of the one in the data folder",
    "min_split_rows": "fewest rows of a node that is split",
    "task_rows": "largest node that one task finishes; this never changes the tree",
    "recall": "share of the neighbours that should be true ones",
    "k": "neighbours per payment",
    "test_share": "share of the rows to hold out",
    "goal": "share of frauds to catch",
    "bins": "number of bins",
    "label": "class to keep",
    "n_rows": "number of rows",
    "fraud_pct": "percentage of frauds",
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    master, settings, show_limit, save_path = (
        arguments.pop(name) for name in ("master", "conf", "show", "save")
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fraudsieve").setLevel(logging.INFO)
    spark = build_session(master, dict(settings))
    try:
        result = job(spark, **arguments)
    except FraudsieveError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_limit, truncate=40)
    return 0


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fraudsieve", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        _add_common_options(subparser)
    return parser


def _add_common_options(subparser: argparse.ArgumentParser) -> None:
    def setting(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    common = subparser.add_argument_group("options of every job")
    common.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    common.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    common.add_argument(
        "--show", type=int, default=30, metavar="N", help="result rows to print"
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder instead",
    )


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    help_text = _PARAMETER_HELP.get(parameter.name, parameter.name.replace("_", " "))
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=value_type, help=help_text)
        return
    if parameter.default is not None:
        help_text += " (default: %(default)s)"
    option = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        option, type=value_type, default=parameter.default, help=help_text
    )
