"""Command line: run an analysis, publish the clean table, ingest uploads or keep a stream running."""

from __future__ import annotations

import argparse
import inspect

from salescope.plans import analytics, reports, uploads
from salescope.plans.publish import write_clean_table, write_table
from salescope.session import build_session
from salescope.sources.tables import read_invoice_lines, read_landing_files, spread_small_scan
from salescope.streaming.ingest import raw_line_stream, start_clean_ingest


def _jobs() -> dict:
    jobs = {
        name: getattr(analytics, name)
        for name in dir(analytics)
        if not name.startswith("_") and callable(getattr(analytics, name))
        and getattr(getattr(analytics, name), "__module__", "") == analytics.__name__
        and name not in ("clean_lines", "clean_lines_between", "RuleInputs")
    }
    jobs["rfm"] = analytics.rfm_scores
    for name in ("read_csv_uploads", "read_workbooks", "preview_uploads", "preview_upload_rows", "profile_uploads", "validate_by_source", "union_sources", "monthly_revenue_by_source", "ingest_uploads"):
        jobs[name] = getattr(uploads, name)
    for name in ("write_recommendations", "write_report"):
        jobs[name] = getattr(reports, name)
    return jobs


def _parameters(job, settings: list[str]) -> dict:
    """``name=value`` settings as keyword arguments of a job; whole numbers where the default is one."""
    known = inspect.signature(job).parameters
    chosen = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known or name in ("spark", "data_dir"):
            raise SystemExit(f"unknown parameter {name!r}; this query takes: {', '.join(list(known)[2:]) or 'none'}")
        chosen[name] = int(value) if isinstance(known[name].default, int) else value
    return chosen


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salescope")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one analysis over a data folder")
    q.add_argument("name")
    q.add_argument("--data-dir", required=True)
    q.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the analysis, such as country=France")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", help="write the result as Parquet here instead of showing it")

    p = sub.add_parser("publish", help="clean the raw export and publish it partitioned by month")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--csv")

    u = sub.add_parser("ingest-uploads", help="decode, validate and clean a landing folder of uploads")
    u.add_argument("--landing", required=True)
    u.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="keep the clean (and monthly) table current from a landing folder")
    s.add_argument("--landing", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--monthly")
    s.add_argument("--schema-from", help="a data folder whose invoice_lines gives the raw schema")
    s.add_argument("--max-files", type=int, default=1)
    s.add_argument("--available-now", action="store_true")

    args = parser.parse_args(argv)
    if args.command == "query":
        job = _jobs()[args.name]
        parameters = _parameters(job, args.set)
    spark = build_session(master=args.master)
    if args.command == "query":
        df = job(spark, args.data_dir, **parameters)
        if args.out:
            write_table(df, args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "publish":
        from salescope.operators.cleaning import clean_transactions

        write_clean_table(clean_transactions(spread_small_scan(read_invoice_lines(spark, args.data_dir))), args.out, args.csv)
    elif args.command == "ingest-uploads":
        print(uploads.run_upload_ingest(read_landing_files(spark, args.landing), args.out))
    elif args.command == "stream":
        if args.schema_from:
            schema = read_invoice_lines(spark, args.schema_from).schema
        else:
            schema = ", ".join(
                f"{c} string" for c in ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country")
            )
        query = start_clean_ingest(
            raw_line_stream(spark, args.landing, schema, args.max_files),
            args.table,
            args.checkpoint,
            args.monthly,
            available_now=args.available_now,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
