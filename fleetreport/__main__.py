"""Command line: run the report job, or write one named query's result.

    python -m fleetreport [--master URL] reports --tables DIR --out DIR [--strict]
    python -m fleetreport query NAME --tables DIR --out DIR [--format parquet] [--dealer NAME]
    python -m fleetreport list

The checkpoint folder is read from the session's ``spark.checkpoint.dir``;
``--checkpoint-dir`` sets it only when the session has none.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetreport import queries


def named_queries() -> dict:
    """Every public query function of ``fleetreport.queries``, by name."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def dealer_sections() -> dict:
    """The section queries that take a dealer name, by query name."""
    from fleetreport.operators import downloads, lifecycle

    return {"installs": lifecycle.installs, "removals": lifecycle.removals,
            "blocked_removals": lifecycle.blocked_removals, "downloads": downloads.downloads,
            "lock_codes": downloads.lock_codes, "repeat_lockouts": downloads.repeat_lockouts}


def _session(args):
    from fleetreport.session import build_session

    spark = build_session(master=args.master)
    # the setting is fixed once a session runs; the folder goes on the SparkContext instead
    if (args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None)
            and spark.sparkContext.getCheckpointDir() is None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetreport", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master (default: from spark-submit or the environment)")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, used when the session names none")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("reports", help="build and write every requested report and the manifest")
    rep.add_argument("--tables", required=True, help="folder holding {table}.parquet for every input table")
    rep.add_argument("--out", required=True, help="output root for the report layouts and the manifest")
    rep.add_argument("--strict", action="store_true", help="fail when any report request is invalid")

    one = sub.add_parser("query", help="write the result of one named query")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--format", default="parquet")
    one.add_argument("--dealer", help="narrow a section query to one dealer name (case and trailing spaces ignored)")

    sub.add_parser("list", help="print the names of the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(named_queries())))
        return 0
    spark = _session(args)
    if args.command == "reports":
        from fleetreport.plans.jobs import run_reports
        from fleetreport.sources.tables import check_columns, load_tables

        missing = {name: cols for name, cols in check_columns(spark, args.tables).items() if cols}
        if missing:
            parser.error(f"input tables lack declared columns: {missing}")
        run_id = run_reports(spark, load_tables(spark, args.tables), args.out, strict=args.strict)
        print(run_id)
        return 0
    fn = named_queries().get(args.name)
    if fn is None:
        parser.error(f"unknown query {args.name!r}; see 'list'")
    if args.dealer is None:
        result = fn(spark, args.tables)
    else:
        from fleetreport.sources.tables import load_tables

        section = dealer_sections().get(args.name)
        if section is None:
            parser.error(f"--dealer applies to: {', '.join(sorted(dealer_sections()))}")
        result = section(load_tables(spark, args.tables), dealer=args.dealer)
    result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
