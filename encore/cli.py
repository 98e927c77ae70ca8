"""Run any ready-made job by name and write its result.

    python -m encore.cli JOB DATASET_FOLDER OUTPUT_FOLDER [--format parquet|csv|json]
    python -m encore.cli --list

``DATASET_FOLDER`` holds the tables (``listens.parquet`` and so on). The
output folder must not exist. Under ``spark-submit`` the cluster's session
settings apply; the UTC time zone and adaptive execution are added.
"""

from __future__ import annotations

import argparse
import inspect

from encore.plans import discovery, feed, flagship, insights, listening, log_files

PLAN_MODULES = [flagship, listening, insights, feed, log_files, discovery]


def jobs() -> dict:
    """Every job defined in the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("dataset", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:40s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.dataset and args.output):
        parser.error("JOB, DATASET_FOLDER and OUTPUT_FOLDER are required")
    from encore.session import build_session
    spark = build_session(f"encore-{args.job}")
    result = registry[args.job](spark, args.dataset)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    elif args.format == "json":
        writer.json(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
