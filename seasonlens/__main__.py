"""Command-line runner: ``python -m seasonlens <query> <tables_dir> [output_dir] [--season Y]``.

Runs one query or job over a table folder.  With an output folder the result
is written there as Parquet (replacing what was there); without one, the first
rows are shown.  Use ``python -m seasonlens --list`` for the query names.
Under spark-submit, pass this module's file as the application.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = (
    "seasonlens.plans.customer",
    "seasonlens.plans.campaign",
    "seasonlens.plans.contacts",
    "seasonlens.plans.products",
    "seasonlens.plans.quality",
    "seasonlens.plans.loading",
    "seasonlens.plans.features",
    "seasonlens.plans.model",
    "seasonlens.streaming.jobs",
)


def available() -> dict:
    """Public (spark, tables_dir) functions of the plan modules, by name."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seasonlens", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--season", type=int)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"seasonlens-{args.query}").getOrCreate()
    fn = queries[args.query]
    kwargs = {"season": args.season} if args.season is not None and "season" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output_dir:
        result.write.mode("overwrite").parquet(args.output_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
