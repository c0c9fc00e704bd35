"""Command line: run one job over a folder of landed tables.

    python -m railspark <job> <root> [--param NAME=VALUE ...] [--show N] [--out PATH]

``--param`` sets any further parameter of the job, such as ``station``,
``hour`` or the ``workdir`` from which a stopped job resumes; times are
written as 2026-03-29T07:00.
``--show`` prints the first rows, ``--out`` writes the result as Parquet
(the folder must not exist).  The session comes from the environment
(``spark-submit`` settings or spark-defaults), so the cluster's
``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from datetime import datetime
from types import NoneType
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from railspark.plans import (
    feed_checks,
    ingest,
    landing,
    maintenance,
    matching,
    movements,
    network,
    outcomes,
    reports,
    stations,
    warehouse,
)
from railspark.streaming import jobs as streaming

MODULES = [feed_checks, ingest, landing, maintenance, matching, movements, network, outcomes, reports, stations, warehouse, streaming]


def jobs() -> dict:
    """Every public job ``name(spark, root, ...)`` of the plan and streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def parameters(job: Callable, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as arguments of ``job``, in the types that it declares."""
    hints = get_type_hints(job)
    values = {}
    for name, found, text in (x.partition("=") for x in given):
        if not found or name not in list(inspect.signature(job).parameters)[2:]:
            raise ValueError(f"{job.__name__} has no parameter like {name!r}; write NAME=VALUE")
        kind = next(k for k in get_args(hints[name]) or [hints[name]] if k is not NoneType)
        values[name] = datetime.fromisoformat(text) if kind is datetime else kind(text)
    return values


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="railspark", description="Run a railspark job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the tables or files that the job reads")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    job = available[args.job]
    try:
        values = parameters(job, args.param)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"railspark-{args.job}").getOrCreate()
    result = job(spark, args.root, **values)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
