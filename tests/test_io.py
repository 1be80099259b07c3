import datetime as dt
import os

import pytest

from cirrus.schemas import ACCESS_LOG_COLUMNS, ACCESS_LOG_DDL, RESOURCE_COLUMNS, RESOURCE_DDL
from cirrus.sources import delimited, documents
from cirrus.sources import reports as report_io
from tests.conftest import rows


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_resources_round_trip_and_header_binding(spark, scratch):
    res = spark.createDataFrame(
        [("a,b", "S3", True, None, 'q"x', False, None), ("", "EC2", False, 22, "user", True, True)], RESOURCE_DDL
    )
    delimited.write_table(res, f"{scratch}/r", RESOURCE_COLUMNS)
    raw = b"".join(open(os.path.join(f"{scratch}/r", f), "rb").read() for f in sorted(os.listdir(f"{scratch}/r")) if f.endswith(".csv"))
    assert b"\r\n" in raw and b'"q""x"' in raw and b"True" in raw
    write_text(
        f"{scratch}/r2/x.csv",
        "iam_role,resource_id,public_access,encryption,port_open,resource_type\r\nuser,R9,TRUE,yes,80,EC2\r\nnull,R10,false,1,,IAM\r\n",
    )
    got = rows(delimited.read_resources(spark, [f"{scratch}/r", f"{scratch}/r2"]))
    assert got == sorted(
        [
            ("a,b", "S3", True, None, 'q"x', False, None),
            ("", "EC2", False, 22, "user", True, True),
            ("R9", "EC2", True, 80, "user", None, None),
            ("R10", "IAM", False, None, "null", None, None),
        ],
        key=repr,
    )


def test_access_logs_round_trip_keeps_text(spark, scratch):
    logs = spark.createDataFrame(
        [
            (dt.datetime(2024, 3, 1, 1, 2, 3), "null", "1.2.3.4", "GetObject", "unknown", "fail"),
            (None, "nan", None, "", "R1", "success"),
            (dt.datetime(2024, 3, 2), "n/a", "::1", "a,b\nc", "R2", "success"),
        ],
        ACCESS_LOG_DDL,
    )
    delimited.write_table(logs, f"{scratch}/l", ACCESS_LOG_COLUMNS)
    assert rows(delimited.read_access_logs(spark, f"{scratch}/l")) == rows(logs)
    lines = [r.row_text for r in delimited.stored_lines(spark, f"{scratch}/l", ACCESS_LOG_COLUMNS).collect()]
    assert "2024-03-01 01:02:03,null,1.2.3.4,GetObject,unknown,fail" in lines


def test_activity_documents(spark, scratch):
    # made-up activity documents for the test
    write_text(
        f"{scratch}/docs/a.json",
        '{"Records": [\n {"eventID": "e1", "eventName": 5, "userIdentity": {"userName": "bob"},\n'
        '  "requestParameters": {"instancesSet": {"items": [{"instanceId": 7}, {"instanceId": "i-2"}]}}},\n'
        ' {"eventID": "e2", "userIdentity": "oops", "sourceIPAddress": "1.2.3.4", "extra": [1, 2]}\n]}',
    )
    write_text(f"{scratch}/docs/b.json", '{"Other": 1}')
    write_text(f"{scratch}/docs/c.json", '{"Records": []}')
    write_text(f"{scratch}/docs/d.json", '{"Records": null}')
    got = {r.eventID: r for r in documents.read_activity_records(spark, f"{scratch}/docs").collect()}
    assert set(got) == {"e1", "e2"}
    assert got["e1"].eventName is None and got["e1"].userIdentity.userName == "bob"
    assert [i.instanceId for i in got["e1"].requestParameters.instancesSet["items"]] == [None, "i-2"]
    assert got["e2"].userIdentity is None and got["e2"].sourceIPAddress == "1.2.3.4"

    write_text(f"{scratch}/lines/x.json", '{"eventID": "e3", "eventTime": "2024-03-01T00:00:00Z"}\n{"eventID": "e4"}\n')
    got = documents.read_activity_records(spark, f"{scratch}/lines", layout=documents.RECORD_PER_LINE)
    assert sorted(r.eventID for r in got.collect()) == ["e3", "e4"]

    write_text(f"{scratch}/bad/x.json", '{"Records": [{"eventID": "e1"')
    with pytest.raises(Exception):
        documents.read_activity_records(spark, f"{scratch}/bad").collect()


def test_numbers_in_text_fields_are_null_and_text_like_numbers_stays(spark, scratch):
    # made-up activity records for the test
    values = ["7", "-1.5e300", "1E-7", "0.25", "true", "[1]", '"7"', '"1e5"', '"10.0.0.1"', '"-.5"', '"NaN"']
    lines = [f'{{"eventID": "e{i}", "eventName": {v}}}' for i, v in enumerate(values)]
    write_text(f"{scratch}/numbers/x.json", "\n".join(lines))
    got = documents.read_activity_records(spark, f"{scratch}/numbers", layout=documents.RECORD_PER_LINE)
    names = {r.eventID: r.eventName for r in got.collect()}
    assert [names[f"e{i}"] for i in range(len(values))] == [None] * 6 + ["7", "1e5", "10.0.0.1", "-.5", "NaN"]


def test_inventory_documents(spark, scratch):
    # made-up inventory document for the test
    write_text(
        f"{scratch}/inv/a.json",
        '{"snapshot_at": "2024-03-04T06:00:00Z", "S3Buckets": [{"BucketId": "b1", "PublicAccessBlockConfiguration": "bad"}],'
        ' "EC2Instances": null, "IAMRoles": [{"RoleId": "r1", "AttachedPolicies": []}]}',
    )
    write_text(f"{scratch}/inv/b.json", '{"S3Buckets": []}')
    sections = documents.read_inventory_sections(spark, f"{scratch}/inv")
    assert [r.BucketId for r in sections["S3"].collect()] == ["b1"]
    assert sections["S3"].first().PublicAccessBlockConfiguration is None
    assert sections["EC2"].count() == 0
    assert sections["IAM"].first().snapshot_at == dt.datetime(2024, 3, 4, 6)


def test_reports_distributed_and_single_document(spark, scratch):
    findings = spark.createDataFrame(
        [
            (1, "LOW", "Monitoring Disabled", "i-1", "r"),
            (1, "HIGH", "Public Storage", "b-1", "r"),
            (2, "MEDIUM", "No Encryption", "b-2", "r"),
        ],
        "report_id BIGINT, severity STRING, rule STRING, resource_id STRING, reason STRING",
    )
    stamp = report_io.utc_stamp(dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    report_io.write_reports(findings, f"{scratch}/dist", stamp)
    back = rows(report_io.read_written_findings(spark, f"{scratch}/dist"), "report_id", "position", "rule")
    assert back == [(1, 1, "Public Storage"), (1, 2, "Monitoring Disabled"), (2, 1, "No Encryption")]
    summary = {r.report_id: r for r in report_io.read_written_summaries(spark, f"{scratch}/dist").collect()}
    assert summary[1].generated_at == "2024-04-01T00:00:00+00:00" and summary[1].summary.total == 2

    report_io.write_reports(findings, f"{scratch}/docs", stamp, single_document=True)
    docs = report_io.read_report_documents(spark, f"{scratch}/docs")
    assert rows(docs, "report_id", "rule")[0] == (1, "Monitoring Disabled")
    assert docs.count() == 3
    stored = {r.report_id: r for r in report_io.read_report_summaries(spark, f"{scratch}/docs").collect()}
    assert stored[1].generated_at == stamp and (stored[1].total, stored[1].LOW, stored[1].findings) == (2, 1, 2)

    write_text(f"{scratch}/indented/12.json", '{\n  "summary": {"total": 3},\n  "findings": [\n    {"rule": "r"}\n  ]\n}\n')
    read = report_io.read_report_summaries(spark, f"{scratch}/indented").first()
    assert (read.report_id, read.generated_at, read.total, read.HIGH, read.findings) == (12, "unknown", 3, None, 1)
    write_text(f"{scratch}/corrupt/12.json", '{"findings": [')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        report_io.read_report_summaries(spark, f"{scratch}/corrupt").collect()

    write_text(f"{scratch}/empty/report_id=7/x.json", '{"summary": {"total": 0, "HIGH": 0, "MEDIUM": 0, "LOW": 0}, "findings": []}\n')
    write_text(f"{scratch}/empty/report_id=8/x.json", '{"findings": [{"severity": "LOW", "rule": "r", "resource_id": "x", "reason": "y"}]}\n')
    got = rows(report_io.read_report_documents(spark, f"{scratch}/empty"))
    assert got == [(8, "unknown", "LOW", "r", "x", "y")]


def test_rewriting_a_date_keeps_other_dates(spark, scratch):
    from pyspark.sql import functions as F

    from cirrus.plans.storage import write_logs_by_date
    from cirrus.schemas import ACCESS_LOG_DDL

    day1 = dt.datetime(2024, 3, 1, 8)
    day2 = dt.datetime(2024, 3, 2, 8)
    first = spark.createDataFrame(
        [(day1, "a", "1.1.1.1", "x", "r", "fail"), (day2, "b", "1.1.1.1", "x", "r", "fail"), (None, "c", None, "x", "r", "fail")],
        ACCESS_LOG_DDL,
    )
    write_logs_by_date(first, f"{scratch}/logs")
    again = spark.createDataFrame([(day1, "z", "2.2.2.2", "y", "r", "success")] * 2, ACCESS_LOG_DDL)
    write_logs_by_date(again, f"{scratch}/logs")
    stored = spark.read.parquet(f"{scratch}/logs")
    per_day = {r.event_date: r["count"] for r in stored.groupBy("event_date").count().collect()}
    assert per_day == {dt.date(2024, 3, 1): 2, dt.date(2024, 3, 2): 1, None: 1}
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.filter(F.col("event_date") == dt.date(2024, 3, 2)).explain("formatted")
    assert "PartitionFilters: [isnotnull(event_date" in buf.getvalue()
