"""Run any job from the command line: ``python -m leafledger JOB FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from leafledger.analytics import jobs as analytics
from leafledger.integrity import jobs as integrity
from leafledger.models import jobs as models
from leafledger.plans import jobs as plans
from leafledger.reports import jobs as reports
from leafledger.scratch import scratch_space
from leafledger.session import session_builder
from leafledger.streaming import jobs as streaming

# Maps each optional job parameter to its argparse type converter and help text.
_OPTIONS = {
    "location": (
        str,
        "where the job keeps what it writes (default: only until it ends)",
    ),
    "as_of": (date.fromisoformat, "the day that counts as today (default: today)"),
    "since": (
        date.fromisoformat,
        "the first day of the sales to merge (default: %(default)s)",
    ),
    "seed": (int, "the seed of all random draws (default: %(default)s)"),
    "tokenizer": (
        str,
        "a tokenizer file (default: byte_bpe_50k.json in $TOKENIZER_DIR)",
    ),
    "user": (str, "the account named in new audit rows (default: %(default)s)"),
}

_FARM_MODULES = (plans, reports, integrity, analytics, streaming, models)


def discover_jobs(
    modules: Sequence[ModuleType] = _FARM_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given ``jobs`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _FARM_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leafledger")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the folder that holds <table>.parquet for each table"
        )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            converter, help_text = _OPTIONS[parameter.name]
            default = date.today() if parameter.name == "as_of" else parameter.default
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, type=converter, default=default, help=help_text
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _FARM_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    spark = session_builder().getOrCreate()
    with scratch_space(spark):
        result = job(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=False)
