"""Physical plan shape: pushed filters, no shuffle where none is needed, single scans, no Python."""

import contextlib
import io
import os
import re

import pytest

from cirrus.plans import activity, detection, inventory, reports


def scans(text):
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_normalization_is_one_narrow_stage(spark, folder):
    text = plan_text(activity.normalize_activity(spark, folder))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(userIdentity.userName)" in text
    read_schema = re.search(r"ReadSchema: (.*)", text).group(1)
    assert "userAgent" not in read_schema and "errorMessage" not in read_schema
    assert "accountId" not in read_schema


def test_brute_force_reads_raw_records_once(spark, folder):
    text = plan_text(detection.rule_brute_force(spark, folder))
    assert scans(text) == 1


def test_resource_rules_read_each_source_once(spark, folder):
    text = plan_text(detection.resource_rules(spark, folder))
    main_plan = text.split("===== Subqueries =====")[0]
    assert scans(main_plan) == 3
    assert "Union" in main_plan


@pytest.mark.parametrize(
    "job",
    [
        activity.normalize_activity,
        activity.user_daily_baseline,
        activity.approx_distinct_ips_per_user,
        inventory.normalize_resources,
        inventory.port_exposure,
        detection.all_findings,
        detection.threshold_sweep,
        reports.findings_ranked,
        reports.report_severity_trend,
    ],
)
def test_no_python_in_plans(spark, folder, job):
    text = plan_text(job(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_ranking_has_no_single_partition_window(spark, folder):
    text = plan_text(reports.findings_ranked(spark, folder))
    assert "SinglePartition" not in text
    assert "Scan ExistingRDD" in text
    assert "row_number" not in text


def test_behaviour_rules_share_one_scan_of_raw_records(spark, folder):
    text = plan_text(detection.all_findings(spark, folder))
    main_plan = text.split("===== Subqueries =====")[0]
    read = re.findall(r"^Location: .*", main_plan, re.M)
    assert len([place for place in read if folder in place]) == 3 and "trail_events" not in main_plan
    assert len([place for place in read if "rule-inputs" in place]) == scans(main_plan) - 3 >= 3
