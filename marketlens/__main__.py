"""Command line: build the warehouse and write reports.

    python -m marketlens build STAGING_DIR WAREHOUSE_DIR
    python -m marketlens load CSV_DIR WAREHOUSE_DIR
    python -m marketlens reports WAREHOUSE_DIR OUTPUT_DIR [NAME ...]
    python -m marketlens dashboard WAREHOUSE_DIR OUTPUT_DIR
    python -m marketlens query WAREHOUSE_DIR "SELECT * FROM v_kpi"

``STAGING_DIR`` holds one ``<table>.parquet`` per export and ``CSV_DIR`` one
folder of text files per export, named like its table; the other folders are table stores (each output replaced atomically).  Spark settings come
from the usual ``spark-submit`` configuration; ``spark.checkpoint.dir`` must
name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens")
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="type, check and write the star schema")
    build.add_argument("staging_dir")
    build.add_argument("warehouse_dir")
    load = commands.add_parser("load", help="build the warehouse from CSV exports")
    load.add_argument("csv_dir")
    load.add_argument("warehouse_dir")
    rep = commands.add_parser("reports", help="write reports over a built warehouse")
    rep.add_argument("warehouse_dir")
    rep.add_argument("output_dir")
    rep.add_argument("names", nargs="*", help="report names (default: all fourteen)")
    dash = commands.add_parser("dashboard", help="write the five dashboard datasets")
    dash.add_argument("warehouse_dir")
    dash.add_argument("output_dir")
    query = commands.add_parser("query", help="run SQL over the views of a built warehouse")
    query.add_argument("warehouse_dir")
    query.add_argument("statement")
    args = parser.parse_args(argv)

    from .plans import publish, reports
    from .plans.stored_views import open_views
    from .plans.warehouse import Warehouse, build_from_csv, build_warehouse
    from .session import build_session
    from .sources.staging import read_staging
    from .sources.store import TableStore

    spark = build_session()
    if args.command == "build":
        store = TableStore(spark, args.warehouse_dir)
        build_warehouse(spark, read_staging(spark, args.staging_dir), store).show(truncate=False)
    elif args.command == "load":
        build_from_csv(spark, args.csv_dir, TableStore(spark, args.warehouse_dir)).show(truncate=False)
    elif args.command == "query":
        open_views(spark, args.warehouse_dir)
        spark.sql(args.statement).show(truncate=False)
    elif args.command == "reports":
        w = Warehouse.from_store(TableStore(spark, args.warehouse_dir))
        out = TableStore(spark, args.output_dir)
        available = reports.all_reports(w)
        names = args.names or list(available)
        unknown = [n for n in names if n not in available]
        if unknown:
            parser.error(f"unknown report(s): {', '.join(unknown)}")
        for name in names:
            out.write(name, available[name])
            print(f"{name}: {out.read(name).count()} rows")
    else:
        w = Warehouse.from_store(TableStore(spark, args.warehouse_dir))
        publish.export_dashboard_data(w, TableStore(spark, args.output_dir)).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
