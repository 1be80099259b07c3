"""Command line: ``python -m cirrus audit|daily|normalize|detect ...``.

``audit`` reads raw activity records and inventory snapshots, applies the eight rules and
saves a report; ``normalize`` stores the ``access_logs`` and ``resources`` tables.
Inputs are either a folder of landed parquet tables (``--tables``) or raw JSON documents
(``--activity-json`` and ``--inventory-json``). ``detect`` audits tables stored as delimited
text earlier (``--logs`` and ``--resources``). ``daily`` saves one report for each day of the landed
tables, or for each ``--day`` given, and replaces those days' earlier reports.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime

from cirrus.config import Thresholds
from cirrus.plans import daily, jobs
from cirrus.session import audit_session
from cirrus.sources import documents
from cirrus.sources.tables import TRAIL_EVENTS, inventories, load


def _inputs(spark, args):
    if args.tables:
        return (load(spark, args.tables, TRAIL_EVENTS), *inventories(spark, args.tables))
    records = documents.read_activity_records(spark, args.activity_json, layout=args.activity_layout)
    sections = documents.read_inventory_sections(spark, args.inventory_json, multi_line=args.inventory_multiline)
    return (records, sections["S3"], sections["EC2"], sections["IAM"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cirrus", description=__doc__)
    parser.add_argument("command", choices=["audit", "daily", "normalize", "detect"])
    parser.add_argument("--tables", help="folder of landed parquet tables")
    parser.add_argument("--activity-json", help="raw activity documents")
    parser.add_argument(
        "--activity-layout",
        default=documents.DOCUMENT_PER_FILE,
        choices=[documents.DOCUMENT_PER_FILE, documents.DOCUMENT_PER_LINE, documents.RECORD_PER_LINE],
    )
    parser.add_argument("--inventory-json", help="raw inventory documents")
    parser.add_argument("--inventory-multiline", action=argparse.BooleanOptionalAction, default=True)
    parser.add_argument("--logs", help="stored access-log table, for detect")
    parser.add_argument("--resources", help="stored resource table, for detect")
    parser.add_argument("--day", action="append", type=date.fromisoformat, help="day to audit, for daily; may be repeated")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--report-time", help="ISO 8601 report time (default: now, UTC)")
    parser.add_argument("--single-document", action="store_true", help="save the report as one JSON document")
    defaults = Thresholds()
    parser.add_argument("--brute-force-failures", type=int, default=defaults.brute_force_failures)
    parser.add_argument("--brute-force-window", type=int, default=defaults.brute_force_window_seconds)
    parser.add_argument("--suspicious-ip-count", type=int, default=defaults.suspicious_ip_count)
    parser.add_argument("--suspicious-ip-window", type=int, default=defaults.suspicious_ip_window_seconds)
    parser.add_argument("--admin-daily-actions", type=int, default=defaults.admin_daily_actions)
    parser.add_argument("--admin-user", default=defaults.admin_user)
    args = parser.parse_args(argv)
    if args.command == "detect":
        if not (args.logs and args.resources):
            parser.error("detect needs --logs and --resources")
    elif args.command == "daily" and not args.tables:
        parser.error("daily needs --tables")
    elif not args.tables and not (args.activity_json and args.inventory_json):
        parser.error("give --tables, or both --activity-json and --inventory-json")

    spark = audit_session()
    if args.command == "normalize":
        records, buckets, instances, roles = _inputs(spark, args)
        counts = jobs.write_normalized_tables(
            spark, records, buckets, instances, roles, f"{args.output}/access_logs", f"{args.output}/resources"
        )
        counts.show()
        return
    thresholds = Thresholds(
        brute_force_failures=args.brute_force_failures,
        brute_force_window_seconds=args.brute_force_window,
        suspicious_ip_count=args.suspicious_ip_count,
        suspicious_ip_window_seconds=args.suspicious_ip_window,
        admin_daily_actions=args.admin_daily_actions,
        admin_user=args.admin_user,
    )
    when = datetime.fromisoformat(args.report_time) if args.report_time else None
    if args.command == "daily":
        found = daily.daily_audits(spark, args.tables, args.output, args.day, thresholds, when)
        print(f"{found.count()} findings saved under {args.output}")
        return
    if args.command == "detect":
        saved = jobs.audit_stored_tables(spark, args.logs, args.resources, args.output, thresholds, when, args.single_document)
    else:
        saved = jobs.run_audit(spark, *_inputs(spark, args), args.output, thresholds, when, args.single_document)
    print(f"{saved.count()} findings saved under {args.output}/report")


if __name__ == "__main__":
    main()
