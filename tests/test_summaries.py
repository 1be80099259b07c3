"""Merged daily sketches against exact results on made-up activity."""

import datetime as dt
import random
from collections import Counter

import pytest

from cirrus.operators import summaries
from cirrus.plans import investigation

LOGS = "timestamp timestamp_ntz, user string, ip_address string"
START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def calls():
    chance = random.Random(8)
    found = []
    for day in range(6):
        for _ in range(4000):
            time = START + dt.timedelta(days=day, seconds=chance.randrange(86_400))
            found.append((time, chance.choice("aab"), f"10.0.{int(chance.paretovariate(0.7)) % 2000}.1"))
    return found


def test_top_sources_of_some_days_are_within_the_stated_error(spark, calls):
    logs = spark.createDataFrame([*calls, (None, "a", "10.0.1.1"), (START, "a", None)], LOGS)
    for tracked in (100, summaries.SOURCES_TRACKED):
        days = summaries.source_sketches(logs, tracked).where("date between '2024-03-02' and '2024-03-05'")
        exact = Counter(ip for t, _, ip in calls if 2 <= t.day <= 5)
        found = {r["ip_address"]: r["calls"] for r in summaries.top_sources(days, 10, tracked).collect()}
        error = 3.5 / tracked * exact.total() if tracked < len(exact) else 0
        assert len(found) == 10 and all(abs(n - exact[ip]) <= error for ip, n in found.items())
        assert min(exact[ip] for ip in found) >= exact.most_common(10)[-1][1] - 2 * error
    assert summaries.top_sources(summaries.source_sketches(logs.where("false"))).count() == 0


def test_gap_quantiles_of_merged_days_are_near_the_exact_ones(spark, calls):
    regular = [(START + dt.timedelta(seconds=60 * i), "script", "10.0.0.9") for i in range(3000)]
    logs = spark.createDataFrame([*calls, *calls[:99], *regular, (START, "once", None), (START, None, None), (None, "a", None)], LOGS)
    gaps = {}
    for user, day in {(u, t.date()) for t, u, _ in [*calls, *regular]}:
        times = sorted({t for t, u, _ in [*calls, *regular] if u == user and t.date() == day})
        gaps.setdefault(user, []).extend((b - a).seconds for a, b in zip(times, times[1:], strict=False))
    found = {r["user"]: r for r in summaries.call_gap_quantiles(summaries.call_gap_sketches(logs)).collect()}
    assert found.keys() == gaps.keys()
    for user, row in found.items():
        own = sorted(gaps[user])
        assert row["gaps"] == len(own)
        for name, share in (("median", 0.5), ("p90", 0.9), ("p99", 0.99)):
            below, upto = sum(g < row[name] for g in own) / len(own), sum(g <= row[name] for g in own) / len(own)
            assert below - 0.04 <= share <= upto + 0.04
    assert (found["script"]["median"], found["script"]["p99"], found["script"]["days"]) == (60, 60, 3)


def test_stored_sketches_answer_for_a_range_of_days(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    whole = investigation.top_sources(spark, folder, f"{scratch}/sources")
    stored = spark.read.parquet(f"{scratch}/sources")
    first = stored.orderBy("date").limit(1)
    assert 0 < summaries.top_sources(first).count() <= 100 and 0 < whole.count() <= 100
    assert investigation.call_gap_quantiles(spark, folder).count() > 0
