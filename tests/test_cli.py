import json
import os

from cirrus.__main__ import main
from cirrus.plans import detection, storage
from cirrus.sources import reports as report_io


def test_audit_from_raw_documents(spark, scratch):
    # made-up activity and inventory documents for the test: one user fails six times in a minute
    records = [
        {"eventID": f"e{i}", "eventTime": f"2024-03-01T10:00:{i * 10:02d}Z", "eventName": "ConsoleLogin",
         "sourceIPAddress": "10.0.0.9", "errorCode": "Failed", "userIdentity": {"userName": "Mallory"}}
        for i in range(6)
    ]
    os.makedirs(f"{scratch}/activity")
    with open(f"{scratch}/activity/a.json", "w") as f:
        json.dump({"Records": records}, f)
    inventory = {
        "snapshot_at": "2024-03-04T06:00:00Z",
        "S3Buckets": [{"BucketId": "open-bucket"}],
        "EC2Instances": [],
        "IAMRoles": [{"RoleId": "AROA1", "AttachedPolicies": [{"PolicyArn": "arn:aws:iam::aws:policy/AdministratorAccess"}]}],
    }
    os.makedirs(f"{scratch}/inventory")
    with open(f"{scratch}/inventory/i.json", "w") as f:
        json.dump(inventory, f)
    main(
        [
            "audit",
            "--activity-json", f"{scratch}/activity",
            "--inventory-json", f"{scratch}/inventory",
            "--output", f"{scratch}/out",
            "--report-time", "2024-04-01T00:00:00+00:00",
        ]
    )
    found = report_io.read_written_findings(spark, f"{scratch}/out/report").orderBy("position").collect()
    assert [(r.position, r.rule, r.resource_id) for r in found] == [
        (1, "Public Storage", "open-bucket"),
        (2, "Brute Force Attempt", "user:mallory"),
        (3, "Over-Privileged Role", "AROA1"),
        (4, "No Encryption", "open-bucket"),
    ]
    summary = report_io.read_written_summaries(spark, f"{scratch}/out/report").first()
    assert summary.generated_at == "2024-04-01T00:00:00+00:00"
    assert (summary.summary.total, summary.summary.HIGH, summary.summary.MEDIUM) == (4, 2, 2)


def test_detect_reads_stored_tables(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    logs, resources = storage.store_normalized_text(spark, tables, scratch)
    main(["detect", "--logs", logs, "--resources", resources, "--output", f"{scratch}/out", "--single-document"])
    saved = report_io.read_report_documents(spark, f"{scratch}/out/report").drop("report_id", "generated_at")
    expected = detection.all_findings(spark, tables).select(saved.columns)
    assert saved.count() > 0 and sorted(map(repr, saved.collect())) == sorted(map(repr, expected.collect()))


def test_findings_report_saves_no_guidance(spark, data_root, scratch):
    import datetime as dt

    from cirrus.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    when = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    shown = jobs.findings_report(spark, folder, output=f"{scratch}/rep", generated_at=when)
    assert "why_dangerous" in shown.columns and shown.filter("why_dangerous IS NOT NULL").count() > 0
    saved = spark.read.json(f"{scratch}/rep/report/findings")
    assert "why_dangerous" not in saved.columns and "real_world_fix" not in saved.columns
    assert saved.count() == shown.count()
    summary = report_io.read_written_summaries(spark, f"{scratch}/rep/report").first()
    assert summary.generated_at == "2024-04-01T00:00:00+00:00" and summary.summary.total == shown.count()
