"""Command line: build the patient dataset.

    python -m cohortflow build --tables DIR --out DIR [--csv PATH]
    python -m cohortflow build --bundle-dir DIR --out DIR [--csv PATH]

`--tables` names a folder holding `bundle_files.parquet`; `--bundle-dir` a
folder of `*.json` bundle documents. The dataset table is written under
`<out>/patient_dataset` and the resource tables under `<out>/resources`.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cohortflow import session
from cohortflow.plans import ingest
from cohortflow.sources import bundles, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortflow")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build the patient dataset from landed bundles")
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding bundle_files.parquet")
    source.add_argument("--bundle-dir", help="folder of *.json bundle documents")
    build.add_argument("--out", required=True, help="output folder")
    build.add_argument("--csv", help="CSV export folder")
    build.add_argument("--as-of", type=dt.date.fromisoformat, help="date ages are computed at (default: today)")
    build.add_argument("--single-csv", action="store_true", help="write the CSV export as one file (small exports)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cohortflow-build").getOrCreate()
    session.use_utc(spark)
    files = (tables.bundle_files(spark, args.tables) if args.tables
             else bundles.read_bundle_directory(spark, args.bundle_dir))
    dataset = ingest.build_patient_dataset(spark, files, args.out, as_of=args.as_of,
                                           csv_path=args.csv, single_csv=args.single_csv)
    print(f"patient dataset written to {args.out}/patient_dataset ({dataset.count()} rows)")


if __name__ == "__main__":
    main()
