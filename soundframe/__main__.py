"""Run one job over a folder of tables: ``python -m soundframe <job> <tables_dir> [--out DIR]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
``python -m soundframe --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from soundframe.plans import catalogue, charts, clustering, features, listening


def jobs() -> dict:
    found = {}
    for module in (catalogue, charts, features, clustering, listening):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "load_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="soundframe")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = SparkSession.builder.appName(f"soundframe-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
