"""Stored text tables, reports and the resource table keep everything they were given."""

import os

import pytest
from pyspark.sql import functions as F

from cirrus.plans import inventory
from cirrus.schemas import ACCESS_LOG_COLUMNS, FINDING_COLUMNS
from cirrus.sources import delimited, reports
from cirrus.streaming.detection import ActivityDetector
from cirrus.streaming.sources import RAW_ACTIVITY_STREAM_DDL


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_any_number_of_further_columns(spark, scratch):
    more = [f"extra{i}" for i in range(30)]
    write_text(f"{scratch}/t/a.csv", ",".join([*more, "iam_role", "resource_id"]) + "\r\n" + ",".join(["x"] * 30 + ["admin", "r1"]) + "\r\n")
    write_text(f"{scratch}/t/b.csv", "resource_id,owner,port_open\r\nr2,me,22\r\n")
    found = delimited.read_resources(spark, f"{scratch}/t").collect()
    assert sorted((r["resource_id"], r["iam_role"], r["port_open"]) for r in found) == [("r1", "admin", None), ("r2", None, 22)]


def test_one_known_column_is_enough(spark, scratch):
    write_text(f"{scratch}/t/a.csv", "\ufeffresource_id,owner\r\nr1,me\r\n")
    assert [r["resource_id"] for r in delimited.read_resources(spark, f"{scratch}/t").collect()] == ["r1"]


def test_any_cell_text_survives(spark, scratch):
    # Made-up cells that a careless reader would take for quoting, a header or a new row.
    cells = ['"' * 100_000, '"', '",', "a\r\nb", "\\", "#x", "x" * 200_000, "timestamp,user", ""]
    logs = [(None, c, c, c, c, c) for c in cells] + [(None, *ACCESS_LOG_COLUMNS[1:])]
    table = spark.createDataFrame(logs, "timestamp timestamp_ntz, " + ", ".join(f"`{c}` string" for c in ACCESS_LOG_COLUMNS[1:]))
    delimited.write_table(table.coalesce(2), f"{scratch}/logs", ACCESS_LOG_COLUMNS)
    assert sorted(map(tuple, delimited.read_access_logs(spark, f"{scratch}/logs").collect()), key=repr) == sorted(logs, key=repr)


def test_file_without_header_fails(spark, scratch):
    write_text(f"{scratch}/t/a.csv", "resource_id,iam_role\r\nr1,admin\r\n")
    write_text(f"{scratch}/t/b.csv", "r2,user\r\n")
    with pytest.raises(Exception, match="no header"):
        delimited.read_resources(spark, f"{scratch}/t").collect()


def test_padded_text_survives(spark, scratch):
    row = (None, " ann ", "1.2.3.4 ", " ConsoleLogin", "\tb, \"c\" ", "fail")
    logs = spark.createDataFrame([row], "timestamp timestamp_ntz, user string, ip_address string, action string, resource_id string, status string")
    delimited.write_table(logs, f"{scratch}/logs", ACCESS_LOG_COLUMNS)
    assert tuple(delimited.read_access_logs(spark, f"{scratch}/logs").first()) == row


@pytest.mark.parametrize("single", [False, True])
def test_report_without_findings_is_written(spark, scratch, single):
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in FINDING_COLUMNS))
    reports.write_reports(none, f"{scratch}/r", "2024-04-01T00:00:00+00:00", group_cols=[], single_document=single)
    found = spark.read.option("multiLine", single).json(f"{scratch}/r" if single else f"{scratch}/r/summary").first()
    assert found["generated_at"] == "2024-04-01T00:00:00+00:00" and found["summary"]["total"] == 0
    read = reports.read_report_documents(spark, f"{scratch}/r") if single else reports.read_written_findings(spark, f"{scratch}/r")
    assert read.count() == 0


def test_resources_merge_into_the_stored_table(spark, data_root, scratch):
    tables, older, newer = f"{data_root}/sf0.001", f"{scratch}/older", f"{scratch}/newer"
    for name in ("bucket_inventory", "instance_inventory", "role_inventory"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        rows.where("snapshot_at < '2024-03-15'").write.parquet(f"{older}/{name}.parquet")
        rows.where("snapshot_at >= '2024-03-15'").write.parquet(f"{newer}/{name}.parquet")
    whole = sorted(map(repr, inventory.upsert_resources(spark, tables).collect()))
    inventory.upsert_resources(spark, older, f"{scratch}/table")
    for _ in range(2):
        assert sorted(map(repr, inventory.upsert_resources(spark, newer, f"{scratch}/table").collect())) == whole


def test_resources_merge_after_a_failed_write(spark, data_root, scratch, monkeypatch):
    tables, table = f"{data_root}/sf0.001", f"{scratch}/table"
    for name in ("bucket_inventory", "instance_inventory", "role_inventory"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{scratch}/none/{name}.parquet")
    assert inventory.upsert_resources(spark, f"{scratch}/none", table).count() == 0
    merge = inventory.inv.upsert_snapshot
    broken = lambda current, rows: merge(current, rows).withColumn("resource_id", F.raise_error(F.lit("lost")).cast("string")) if current else merge(current, rows)
    with monkeypatch.context() as patch:
        patch.setattr(inventory.inv, "upsert_snapshot", broken)
        with pytest.raises(Exception, match="lost"):
            inventory.upsert_resources(spark, tables, table)
    merged = inventory.upsert_resources(spark, tables, table)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, inventory.upsert_resources(spark, tables).collect()))
    assert inventory.upsert_resources(spark, f"{scratch}/none", table).count() == merged.count() > 0


def test_detector_starts_with_a_batch_without_signals(spark, scratch):
    detector = ActivityDetector(spark, f"{scratch}/state")
    assert detector.latest().count() == 0
    detector.process_batch(spark.createDataFrame([], RAW_ACTIVITY_STREAM_DDL), 0)
    assert detector.latest().count() == 0
