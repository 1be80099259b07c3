import csv
import io
import os

from pyspark.sql import functions as F

from cirrus.plans import activity, storage
from cirrus.schemas import ACCESS_LOG_COLUMNS


def test_address_estimates_are_close_and_exact_when_small(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = activity.approx_distinct_ips_per_user(spark, folder)
    logs = activity.access_logs(spark, folder).filter(F.col("user").isNotNull() & F.col("ip_address").isNotNull())
    exact = logs.groupBy("user").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("ip_address").alias("ips"),
        F.count_distinct(F.when(F.col("action") == "ConsoleLogin", F.col("ip_address"))).alias("login_ips"),
    )
    joined = est.join(exact, "user", "full").collect()
    assert joined
    inside = 0
    for r in joined:
        assert r.events == r.n
        for e, x in ((r.ips_est, r.ips), (r.login_ips_est, r.login_ips)):
            if x <= 100:
                assert e == x
            inside += abs(e - x) <= 0.05 * x
    assert inside >= 0.95 * 2 * len(joined)


def test_stored_text_lines_parse_back_to_the_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = storage.write_normalized_csv(spark, folder)
    lines = [r.row_text for r in out.filter(F.col("table_name") == "access_logs").collect()]
    logs = activity.access_logs(spark, folder).collect()
    assert len(lines) == len(logs)
    parsed = sorted(tuple(next(csv.reader(io.StringIO(line)))) for line in lines)

    def text(r):
        ts = "" if r.timestamp is None else r.timestamp.strftime("%Y-%m-%d %H:%M:%S")
        return tuple([ts] + ["" if r[c] is None else r[c] for c in ACCESS_LOG_COLUMNS[1:]])

    assert parsed == sorted(text(r) for r in logs)
    assert out.filter(F.col("table_name") == "resources").count() > 0
