"""Command line: run the cleaning, report, dashboard, feed and generator jobs.

    python -m tallyspark clean     --data /data/retail --out /shared/out/clean
    python -m tallyspark clean     --csv "/data/exports/*.csv" --out /shared/out/clean --write-csv
    python -m tallyspark report    --clean /shared/out/clean/clean --out /shared/out/report --year 2023
    python -m tallyspark dashboard --clean /shared/out/clean/clean --out /shared/out/dash \\
                                   --category Beauty --channel All --quarter 4
    python -m tallyspark ingest    --data /data/retail --out /shared/out/feed
    python -m tallyspark generate  --data /data/retail --out /shared/out/synthetic --rows 1000000

``--data`` is a folder holding the stored tables; ``--csv`` names plain headed
CSV files; ``--clean`` is a clean table written by the cleaning job. Each job
replaces its outputs under ``--out``. ``generate`` draws raw lines from the
catalog and writes them as CSV files, which ``clean --csv`` reads.
"""

from __future__ import annotations

import argparse

from tallyspark.schema import ALL


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyspark", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    sub = parser.add_subparsers(dest="job", required=True)

    clean = sub.add_parser("clean", help="profile raw lines, write returns, clean table and reports")
    source = clean.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--csv", help="plain CSV files instead of the stored table")
    clean.add_argument("--multi-line", action="store_true", help="the CSV files hold line breaks inside quotes")
    clean.add_argument("--write-csv", action="store_true", help="write returns and clean table as CSV too")
    clean.add_argument("--out", required=True)

    report = sub.add_parser("report", help="write the report tables and the insights row")
    report.add_argument("--clean", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--year", type=int, default=2023)

    dash = sub.add_parser("dashboard", help="write the KPIs and panels of one filter choice")
    dash.add_argument("--clean", required=True)
    dash.add_argument("--out", required=True)
    dash.add_argument("--category", default=ALL)
    dash.add_argument("--channel", default=ALL)
    dash.add_argument("--quarter", default=ALL)

    ingest = sub.add_parser("ingest", help="parse the CSV export feed, quarantine bad lines and clean it")
    ingest.add_argument("--data", required=True)
    ingest.add_argument("--out", required=True)

    generate = sub.add_parser("generate", help="write synthetic raw lines drawn from the catalog")
    generate.add_argument("--data", required=True)
    generate.add_argument("--out", required=True)
    generate.add_argument("--rows", type=int, default=15_000)
    generate.add_argument("--seed", type=int, default=42)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tallyspark-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()

    if args.job == "clean":
        from tallyspark.plans.cleaning_job import export_csv, run_cleaning, run_csv_cleaning
        from tallyspark.sources.tables import raw_transactions

        if args.csv:
            run = run_csv_cleaning(spark, args.csv, args.out, args.multi_line)
        else:
            run = run_cleaning(raw_transactions(spark, args.data), args.out)
        if args.write_csv:
            export_csv(run)
        run.table("report/summary").show(truncate=False)
    elif args.job == "report":
        from tallyspark.plans.report_job import run_sales_report

        run_sales_report(spark.read.parquet(args.clean), args.out, args.year).show(truncate=False)
    elif args.job == "dashboard":
        from tallyspark.plans.dashboard_job import run_dashboard

        kpis = run_dashboard(spark.read.parquet(args.clean), args.out, args.category, args.channel, args.quarter)
        kpis.show(truncate=False)
    elif args.job == "ingest":
        from tallyspark.plans.landing_job import run_landing_cleaning
        from tallyspark.sources.tables import landing_lines

        run = run_landing_cleaning(landing_lines(spark, args.data), args.out)
        run.table("report/summary").show(truncate=False)
    elif args.job == "generate":
        from tallyspark.operators.synth import generate_transactions
        from tallyspark.sources.csv_io import write_csv
        from tallyspark.sources.tables import product_catalog

        write_csv(generate_transactions(spark, product_catalog(spark, args.data), args.rows, args.seed), args.out)


if __name__ == "__main__":
    main()
