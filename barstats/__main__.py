"""Run one named query over a folder of tables, or every analysis over a bar store.

    python -m barstats QUERY DATA_DIR [--out PATH] [--show N]
    python -m barstats --store STORE --out PATH [--text FILES] [--contract NAME ...]

With ``--out`` a query's result is written as Parquet; otherwise its first rows are printed.
``python -m barstats --list`` names every query. The second form first adds the export files
of ``--text`` to the store, if given, and then writes every report table of the contracts
named, or of all.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from barstats.plans import runs, tables

HELPERS = {"raw_bars", "bars", "days", "classified", "sessions_full", "pairs", "requests", "shared", "rollups"}


def query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(tables, inspect.isfunction)
        if fn.__module__ == tables.__name__ and not name.startswith("_") and name not in HELPERS
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m barstats", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--store", help="folder of the bar store")
    parser.add_argument("--text", help="export text files to add to the store")
    parser.add_argument("--contract", action="append", help="a contract to analyse; may be repeated")
    args = parser.parse_args()
    if args.store:
        if not args.out or args.query:
            parser.error("--store needs --out, and takes no query")
        spark = SparkSession.builder.appName("barstats analysis").getOrCreate()
        if args.text:
            written = runs.analyze_export_files(spark, args.text, args.store, args.out, args.contract)
        else:
            written = runs.analyze_store(spark, args.store, args.out, args.contract)
        written.show(1000, truncate=False)
        return
    if args.list or not args.query:
        print("\n".join(query_names()))
        return
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; --list names them")
    spark = SparkSession.builder.appName(f"barstats {args.query}").getOrCreate()
    df = getattr(tables, args.query)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
