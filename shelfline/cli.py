"""Command line: run the batch jobs, one query, or a streaming ingest.

    spark-submit --py-files shelfline.zip shelfline/cli.py batch --tables DIR --out DIR [--as-of 2026-02-15] [--sharded]
    spark-submit --py-files shelfline.zip shelfline/cli.py query --tables DIR --name merge_snapshots --out DIR
    spark-submit --py-files shelfline.zip shelfline/cli.py stream-validate --landing DIR --out DIR --checkpoint DIR
    spark-submit --py-files shelfline.zip shelfline/cli.py stream-upsert --landing DIR --out DIR --checkpoint DIR
    spark-submit --py-files shelfline.zip shelfline/cli.py stream-totals --records DIR --out DIR --checkpoint DIR

``python -m shelfline.cli ...`` runs the same commands on a local session. ``--continuous`` keeps a
stream running with a one-minute trigger instead of processing what is available and stopping.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import catalog, expressions, files, jobs, landing, price_records, state_history, user_activity, user_functions, votes

QUERY_MODULES = [catalog, landing, state_history, price_records, user_activity, votes, expressions, user_functions, files]


def available_queries() -> dict[str, object]:
    """Every query function of (spark, folder) in the plan modules, by name."""
    found = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "folder"]
                    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from shelfline.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfline")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="run every catalogue batch job; resumes a stopped run")
    batch.add_argument("--tables", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--as-of", default="2026-02-15")
    batch.add_argument("--sharded", action="store_true", help="one part file per task instead of one file")
    batch.add_argument("--require-unique-types", action="store_true")
    query = sub.add_parser("query", help="run one query and write it as Parquet")
    query.add_argument("--tables", required=True)
    query.add_argument("--name", required=True, choices=sorted(available_queries()))
    query.add_argument("--out", required=True)
    for name, source in (("stream-validate", "--landing"), ("stream-upsert", "--landing"), ("stream-totals", "--records")):
        s = sub.add_parser(name)
        s.add_argument(source, required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--files-per-batch", type=int, default=100)
        s.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "batch":
        ledger = jobs.catalog_batch_run(spark, args.tables, args.out, dt.date.fromisoformat(args.as_of),
                                        require_unique_types=args.require_unique_types, single_file=not args.sharded)
        ledger.show(truncate=False)
    elif args.command == "query":
        available_queries()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command in ("stream-validate", "stream-upsert"):
        from shelfline.streaming import landing as ls

        stream = ls.landing_stream(spark, args.landing, args.files_per_batch)
        if args.command == "stream-validate":
            started = [ls.validate_lines_stream(stream, f"{args.out}/valid", f"{args.out}/quarantine", args.checkpoint,
                                                available_now=not args.continuous)]
        else:
            started = list(ls.snapshot_upsert_stream(stream, f"{args.out}/catalog", f"{args.out}/quarantine",
                                                     args.checkpoint, available_now=not args.continuous))
        for q in started:
            q.awaitTermination()
    else:
        from shelfline.streaming import price_records as ps

        q = ps.user_totals_stream(ps.price_record_stream(spark, args.records, args.files_per_batch),
                                  f"{args.out}/totals", args.checkpoint, available_now=not args.continuous)
        q.awaitTermination()


if __name__ == "__main__":
    main()
