"""Run a built-in job: ``python -m tickloom JOB DATA_DIR [--out OUT_DIR]``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tickloom import plans
from tickloom.session import create_session_builder
from tickloom.sources.tables import write_table

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``module`` that accept ``data_dir``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_available_jobs() -> JobRegistry:
    """Return all jobs defined in :mod:`tickloom.plans`, sorted by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def main(
    argv: Sequence[str] | None = None,
    jobs: JobRegistry | None = None,
    package: str = "tickloom",
) -> None:
    jobs = jobs or get_available_jobs()
    summaries = [
        f"  {name:30}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--out", help="keep the job's tables and its result in this folder"
    )
    args = parser.parse_args(argv)

    spark = create_session_builder().appName(f"tickloom {args.job}").getOrCreate()
    job = jobs[args.job]
    writes_tables = "out_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.data_dir, **({"out_dir": args.out} if writes_tables else {})
    )
    if args.out:
        result = write_table(result, f"{args.out}/result")
    result.show(truncate=False)


if __name__ == "__main__":
    main()
