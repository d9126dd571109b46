"""Command line: run the warehouse jobs on a cluster or locally.

    python -m vitrine refresh  SOURCE_DIR TARGET_DIR [--dedupe-geo]
    python -m vitrine validate SOURCE_DIR
    python -m vitrine load-csv CSV_DIR TARGET_DIR

``refresh`` stages the nine sources, publishes eight dimensions and four
facts under TARGET_DIR, writes the validation report and exits non-zero,
listing every failed check, when validation fails.
"""

from __future__ import annotations

import argparse
import logging
import sys

from vitrine.plans.quality import ValidationFailed, raise_on_failure, validate_warehouse
from vitrine.plans.star import StarSchema
from vitrine.plans.warehouse import refresh_warehouse
from vitrine.session import build_session
from vitrine.sources.csv_files import load_csv_sources
from vitrine.sources.tables import SourceTables, read_source


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="full warehouse rebuild and validation")
    r.add_argument("source_dir")
    r.add_argument("target_dir")
    r.add_argument("--dedupe-geo", action="store_true",
                   help="reduce geolocation to one point per zip prefix first")
    v = sub.add_parser("validate", help="build the warehouse in memory and run the 26 checks")
    v.add_argument("source_dir")
    c = sub.add_parser("load-csv", help="load <table>.csv files into typed Parquet tables")
    c.add_argument("csv_dir")
    c.add_argument("target_dir")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    try:
        if args.command == "refresh":
            counts, report = refresh_warehouse(
                spark, lambda name: read_source(spark, args.source_dir, name), args.target_dir,
                args.dedupe_geo)
            for table, layer, rows in counts:
                logging.info("%s %s: %d rows", layer, table, rows)
            raise_on_failure(report)
        elif args.command == "validate":
            src = SourceTables(spark, args.source_dir)
            report = validate_warehouse(src, StarSchema(src))
            report.orderBy("check_no").show(26, truncate=False)
            raise_on_failure(report)
        else:
            load_csv_sources(spark, args.csv_dir, f"{args.target_dir}/tables",
                             f"{args.target_dir}/load").show(truncate=False)
    except ValidationFailed as err:
        logging.error("%s", err)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
