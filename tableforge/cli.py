"""Command line: generate a dataset, load it into a database, reconcile and verify counts.

    python -m tableforge generate --out DIR [--seed 42] [--scale 1.0] [--formats csv,parquet] [--spec FILE.json]
    python -m tableforge load --data DIR --jdbc-url URL [--jdbc-driver CLASS] [--user U --password P]
                              [--from-csv EXPORT_DIR]
    python -m tableforge reconcile --data DIR        # counts within 1% of base volumes
    python -m tableforge verify --data DIR           # exact exported counts; exit 1 on any mismatch

``--data`` is a folder of ``<table>.parquet`` tables including ``count_targets``
(and ``load_manifest`` for ``load``).  Reports are printed as tables; every
command exits with status 1 when its check fails.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from tableforge.session import build_session


def _print(report) -> None:
    """Print every row of a report (one per table and format, so it is small)."""
    report.show(max(1, report.count()), truncate=False)


def _generate(args, spark) -> int:
    from tableforge.plans.generate import DEFAULT_VOLUMES, DatasetSpec, control_tables, generate_dataset
    from tableforge.sources.files import check_formats, export_tables
    formats = check_formats([f.strip() for f in args.formats.split(",") if f.strip()])
    if os.path.isdir(args.out) and os.listdir(args.out) and not args.replace:
        print(f"{args.out} is not empty; pass --replace to overwrite the exported tables in it", file=sys.stderr)
        return 1
    volumes = {name: max(1, int(round(n * args.scale))) for name, n in DEFAULT_VOLUMES.items()}
    options = {"seed": args.seed, "volumes": volumes, "formats": formats}
    if args.spec:
        with open(args.spec, encoding="utf-8") as file:
            options |= json.load(file)
    spec = DatasetSpec.from_options(options)
    _print(export_tables(spark, generate_dataset(spark, spec), args.out, spec.formats, reread=False))
    # count targets and manifest beside the Parquet tables, so the folder can be loaded and verified
    for name, df in control_tables(spark, spec).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/parquet/{name}.parquet")
    return 0


def _load(args, spark) -> int:
    from tableforge.plans.load_jobs import load_exports
    from tableforge.sources import database
    props = {"driver": args.jdbc_driver} if args.jdbc_driver else {}
    if args.user:
        props.update(user=args.user, password=args.password or "")
    dialect = database.DIALECTS["derby" if args.jdbc_url.startswith("jdbc:derby:") else "sqlserver"]
    report = load_exports(spark, args.data, database.Target(args.jdbc_url, props, dialect), csv_root=args.from_csv)
    _print(report)
    failed = report.where("status = 'failed'").count()
    return 1 if failed else 0


def _reconcile(args, spark) -> int:
    from tableforge.plans.audits import reconcile_counts_tolerant
    report = reconcile_counts_tolerant(spark, args.data)
    _print(report)
    return 1 if report.where("status <> 'OK'").count() else 0


def _verify(args, spark) -> int:
    from tableforge.plans.audits import verify_exported_counts
    report = verify_exported_counts(spark, args.data)
    _print(report)
    return 1 if report.where("status <> 'OK'").count() else 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tableforge", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    gen = sub.add_parser("generate", help="generate, dirty and export the retail dataset")
    gen.add_argument("--out", required=True)
    gen.add_argument("--seed", type=int, default=42)
    gen.add_argument("--scale", type=float, default=1.0, help="multiplier of the default volumes")
    gen.add_argument("--formats", default="csv,parquet")
    gen.add_argument("--spec", default=None, help="JSON file with further options: dates, volumes, defect rates, countries, categories")
    gen.add_argument("--replace", action="store_true", help="overwrite exported tables already in --out")
    load = sub.add_parser("load", help="load the tables into a database in manifest order")
    load.add_argument("--data", required=True)
    load.add_argument("--jdbc-url", required=True)
    load.add_argument("--jdbc-driver", default=None)
    load.add_argument("--user", default=None)
    load.add_argument("--password", default=None)
    load.add_argument("--from-csv", default=None, help="load the CSV files the manifest names, relative to this folder")
    for name in ("reconcile", "verify"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"tableforge-{args.command}")
    handlers = {"generate": _generate, "load": _load, "reconcile": _reconcile, "verify": _verify}
    try:
        return handlers[args.command](args, spark)
    finally:
        spark.stop()
