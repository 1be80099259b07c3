import datetime as dt
import random

from pyspark.sql import functions as F

from cirrus.operators import activity as act
from cirrus.operators import rules
from cirrus.schemas import BUCKET_DDL, INSTANCE_DDL, ROLE_DDL
from cirrus.streaming import detection, ingest
from cirrus.streaming import inventory as snapshot_rules
from cirrus.streaming.sources import RAW_ACTIVITY_STREAM_DDL, inventory_stream, raw_activity_stream
from tests.conftest import rows

T0 = dt.datetime(2024, 3, 1, 23, 50, 0)


def made_up_records(seed, n=500):
    """Made-up activity records for the test: bursts, sign-ins from several addresses, late deliveries."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        user = rnd.choice(["Alice", "bob", " admin", "carol", None])
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        name = rnd.choice(["ConsoleLogin", "GetObject", "DeleteObject"])
        out.append(
            {
                "eventID": f"e{i}",
                "eventTime": rnd.choice([t.strftime("%Y-%m-%dT%H:%M:%SZ"), t.strftime("%Y-%m-%dT%H:%M:%SZ"), "junk"]),
                "eventName": name,
                "sourceIPAddress": rnd.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", ""]),
                "errorCode": rnd.choice([None, None, "AccessDenied"]),
                "userIdentity": None if user is None else {"type": "IAMUser", "userName": user, "accountId": "1", "arn": None},
                "responseElements": {"ConsoleLogin": rnd.choice(["Success", "Failure"])} if name == "ConsoleLogin" else None,
                "requestParameters": None,
                "log_file": f"f{rnd.randint(0, 9)}",
                "record_index": i,
                "delivered_at": t + dt.timedelta(hours=rnd.choice([0, 0, 0, 30])),
            }
        )
    return out


def land(spark, recs, folder):
    spark.createDataFrame(recs, RAW_ACTIVITY_STREAM_DDL).coalesce(1).write.mode("overwrite").parquet(folder)


def slices(recs, k):
    ordered = sorted(recs, key=lambda r: r["delivered_at"])
    size = len(ordered) // k + 1
    return [ordered[i : i + size] for i in range(0, len(ordered), size)]


def test_incremental_detection_equals_batch_rules(spark, scratch):
    recs = made_up_records(11)
    t = rules.Thresholds(brute_force_failures=3, suspicious_ip_count=2)
    parts = slices(recs, 5)
    for landed in (parts[:2], parts[2:]):
        for p in landed:
            land(spark, p, f"{scratch}/landing/p{parts.index(p)}")
        source = raw_activity_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
        detection.start_detection(source, f"{scratch}/state", f"{scratch}/ck", t).awaitTermination()
    all_logs = act.normalize_activity(spark.createDataFrame(recs, RAW_ACTIVITY_STREAM_DDL))
    expected = rules.activity_findings(all_logs, t)
    detector = detection.ActivityDetector(spark, f"{scratch}/state", t)
    assert rows(detector.latest("findings")) == rows(expected)
    assert rows(expected.filter(F.col("rule") != "Admin Overuse")), "the records should trigger the rules"
    bursts = rules.brute_force_findings(detector.latest("bursts").filter("burst"), t)
    assert rows(bursts) == rows(rules.brute_force(all_logs, t))
    assert rows(rules.suspicious_ip_findings(detector.latest("sign_ins"), t)) == rows(rules.suspicious_ip(all_logs, t))


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    recs = made_up_records(5, 200)
    df = spark.createDataFrame(recs, RAW_ACTIVITY_STREAM_DDL)
    detector = detection.ActivityDetector(spark, f"{scratch}/state")
    detector.process_batch(df.filter("record_index < 100"), 0)
    detector.process_batch(df.filter("record_index >= 100"), 1)
    first = rows(detector.latest("findings"))
    detector.process_batch(df.filter("record_index >= 100"), 1)
    assert rows(detector.latest("findings")) == first
    assert first == rows(rules.activity_findings(act.normalize_activity(df)))


def test_detector_reads_each_record_of_a_batch_once(spark, scratch):
    recs = made_up_records(7, 200)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    df = spark.createDataFrame(recs, RAW_ACTIVITY_STREAM_DDL)
    detector = detection.ActivityDetector(spark, f"{scratch}/state")
    detector.process_batch(df.withColumn("eventTime", counted.asNondeterministic()("eventTime")), 0)
    assert 0 < read.value <= len(recs)
    assert rows(detector.latest("findings")) == rows(rules.activity_findings(act.normalize_activity(df)))


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    recs = made_up_records(3, 300)
    parts = slices(recs, 4)
    for i, p in enumerate(parts[:2]):
        land(spark, p, f"{scratch}/landing/p{i}")
    source = raw_activity_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
    ingest.start_ingest(source, f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        land(spark, p, f"{scratch}/landing/p{i}")
    source = raw_activity_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
    query = ingest.start_ingest(source, f"{scratch}/table", f"{scratch}/ck")
    query.awaitTermination()
    counts = ingest.batch_counts(query)
    assert len(counts) == 2 and all(c["kept"] + c["skipped"] > 0 for c in counts)
    stored = ingest.read_ingested(spark, f"{scratch}/table").select(*act.normalize_activity(spark.createDataFrame(recs, RAW_ACTIVITY_STREAM_DDL)).columns)
    expected = act.normalize_activity(spark.createDataFrame(recs, RAW_ACTIVITY_STREAM_DDL))
    assert rows(stored) == rows(expected)


def test_snapshot_rules_stream(spark, scratch):
    snaps = [dt.datetime(2024, 3, 4, 6), dt.datetime(2024, 3, 11, 6)]
    for i, s in enumerate(snaps):
        spark.createDataFrame([(f"b{i}", None, None, s)], BUCKET_DDL + ", snapshot_at TIMESTAMP").write.parquet(f"{scratch}/b/s{i}")
        spark.createDataFrame([("i1", "1.1.1.1", None, None, None, None, s)], INSTANCE_DDL + ", snapshot_at TIMESTAMP").write.parquet(f"{scratch}/i/s{i}")
        spark.createDataFrame([("r1", None, None, s)], ROLE_DDL + ", snapshot_at TIMESTAMP").write.parquet(f"{scratch}/r/s{i}")
        snapshot_rules.start_snapshot_rules(
            inventory_stream(spark, f"{scratch}/b/*", BUCKET_DDL),
            inventory_stream(spark, f"{scratch}/i/*", INSTANCE_DDL),
            inventory_stream(spark, f"{scratch}/r/*", ROLE_DDL),
            f"{scratch}/out",
            f"{scratch}/ck",
        ).awaitTermination()
    got = rows(spark.read.parquet(f"{scratch}/out"), "snapshot_at", "rule", "resource_id")
    per_snapshot = [("Public Storage", "b"), ("No Encryption", "b"), ("No Encryption", "i1"), ("Monitoring Disabled", "i1")]
    expected = []
    for i, s in enumerate(snaps):
        for rule, rid in per_snapshot:
            expected.append((s, rule, f"b{i}" if rid == "b" else rid))
    assert got == sorted(expected, key=repr)
