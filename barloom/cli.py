"""Run any job from the command line: ``python -m barloom JOB --data DIR --output DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barloom.plans import (
    datasets,
    end_to_end,
    evaluation,
    features,
    ingest,
    monitoring,
    runs,
    serving,
    streams,
    training,
)
from barloom.session import build_session
from barloom.settings import load_settings
from barloom.sources.storage import save_table

_JOB_MODULES = (
    end_to_end,
    ingest,
    features,
    datasets,
    training,
    runs,
    serving,
    evaluation,
    monitoring,
    streams,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``barloom.plans`` that return a DataFrame, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save its result under ``OUTPUT/results/JOB`` and print the first rows."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="barloom",
        description="Trading signals from daily price bars on Apache Spark.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with the input tables or raw files"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for results, stored tables, models and stream progress",
    )
    parser.add_argument("--settings", help="TOML file that overrides default settings")
    args = parser.parse_args(argv)

    job = jobs[args.job]
    available_kwargs = {"output_dir": args.output}
    if args.settings:
        try:
            available_kwargs["settings"] = load_settings(args.settings)
        except (OSError, ValueError) as error:
            parser.error(f"{args.settings}: {error}")
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    result = job(build_session(), args.data, **job_kwargs)
    save_table(result, f"{args.output}/results/{args.job}").show()
