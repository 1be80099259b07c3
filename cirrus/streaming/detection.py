"""Incremental behaviour rules over arriving activity records.

Each micro-batch is handled by :class:`ActivityDetector` inside ``foreachBatch``. Rather
than holding every event of a user in memory state, the detector keeps its state as
tables under one folder:

``signals``
    The failures, sign-ins and administrator's calls of each batch, partitioned by
    (time span, batch). A batch only ever rewrites its own partitions.
    The raw records of a batch are read once, to write these; all rules then read them.
``bursts/version=N``, ``sign_ins/version=N``, ``admin_days/version=N``
    Per-key results after batch N: failure totals and burst flags per user; the earliest
    qualifying sign-in window per user; the administrator's count per day.
``findings/version=N``
    The findings of all three rules after batch N.

A late event at time t can only change windows anchored in [t - W, t], so a batch
re-examines just the spans its own events touch (plus their neighbours) for the users
it mentions; everything else is carried over from version N-1. Every output of batch N
is written to folders named after N with overwrite, so a batch that is replayed after a
stop rewrites exactly what it wrote before: no loss and no double counting, whatever
the batch sizes or arrival order. The final findings equal the batch rules over all
records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cirrus.config import DEFAULT_THRESHOLDS, Thresholds
from cirrus.functions.time import EPOCH, epoch_seconds
from cirrus.operators import rules
from cirrus.operators.activity import normalize_activity

DAY_SECONDS = 86400

SIGNALS_DDL = "user STRING, sec BIGINT, ip STRING, failed BOOLEAN, sign_in BOOLEAN, span BIGINT, batch INT"
BURSTS_DDL = "user STRING, total_failures BIGINT, burst BOOLEAN"
SIGN_INS_DDL = "user STRING, sec BIGINT, ips ARRAY<STRING>"
ADMIN_DAYS_DDL = "activity_date DATE, event_count BIGINT"
FINDINGS_DDL = (
    "severity STRING, rule STRING, resource_id STRING, evidence_date DATE, evidence_count BIGINT, reason STRING"
)


class ActivityDetector:
    """Keeps rules 5, 6 and 7 current as batches of raw records arrive."""

    def __init__(self, spark: SparkSession, state_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS):
        self.spark = spark
        self.state_dir = state_dir
        self.t = thresholds
        # Width of a stored time span; windows never reach past the next span.
        self.span = max(DAY_SECONDS, thresholds.brute_force_window_seconds, thresholds.suspicious_ip_window_seconds)

    # ------------------------------------------------------------ state tables

    def _path(self, name: str, version: int | None = None) -> str:
        base = f"{self.state_dir}/{name}"
        return base if version is None else f"{base}/version={version}"

    def _version(self, name: str, version: int, ddl: str) -> DataFrame:
        if version < 0:
            return self.spark.createDataFrame([], StructType.fromDDL(ddl))
        return self.spark.read.schema(ddl).parquet(self._path(name, version))

    def _write(self, df: DataFrame, name: str, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(name, version))
        return self.spark.read.parquet(self._path(name, version))

    # ------------------------------------------------------------ batch step

    def process_batch(self, records: DataFrame, batch_id: int) -> None:
        """Takes in one batch of raw records."""
        self.process_logs(normalize_activity(records), batch_id)

    def process_logs(self, logs: DataFrame, batch_id: int) -> None:
        """Takes in one batch of normalized records."""
        signals = self._store_signals(logs, batch_id)
        # Spans this batch touches, with their neighbours: bounded by the batch's time range.
        touched = signals.filter("sec IS NOT NULL AND (failed OR sign_in)").select("span").distinct()
        near = touched.select(F.explode(F.array(F.col("span") - 1, F.col("span"), F.col("span") + 1)).alias("span"))
        self._spans = [r[0] for r in near.distinct().collect()]
        bursts = self._update_bursts(signals, batch_id)
        sign_ins = self._update_sign_ins(signals, batch_id)
        admin_days = self._update_admin_days(signals, batch_id)
        self._write(self._findings(bursts, sign_ins, admin_days), "findings", batch_id)

    def _store_signals(self, logs: DataFrame, batch_id: int) -> DataFrame:
        sec = epoch_seconds(F.col("timestamp"))
        # Other records are left out before their times are parsed.
        rows = rules.rule_inputs(logs, self.t).filter(F.col("user").isNotNull()).select(
            "user",
            sec.alias("sec"),
            F.col("ip_address").alias("ip"),
            (F.col("status") == "fail").alias("failed"),
            ((F.col("action") == "ConsoleLogin") & sec.isNotNull() & F.col("ip_address").isNotNull()).alias("sign_in"),
        )
        rows = rows.withColumn("span", F.floor(F.col("sec") / F.lit(self.span))).withColumn(
            "batch", F.lit(int(batch_id))
        )
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("span", "batch").parquet(
            self._path("signals")
        )
        return self.spark.read.schema(SIGNALS_DDL).parquet(self._path("signals")).filter(F.col("batch") == int(batch_id))

    def _history(self, touched: DataFrame, kind: str, neighbours: list[int]) -> DataFrame:
        """Stored signals of ``kind`` for the touched (user, span) pairs and their neighbours.

        The list of spans (collected once per batch, bounded by the time range one batch
        covers) filters stored partitions by name; the (user, span) pairs stay distributed and the
        semi-join is left to adaptive execution, which broadcasts them when small.
        """
        wanted = touched.select("user", F.explode(F.array(*[F.col("span") + d for d in neighbours])).alias("span"))
        wanted = wanted.distinct()
        stored = self.spark.read.schema(SIGNALS_DDL).parquet(self._path("signals")).filter(F.col("span").isin(self._spans) & F.col(kind))
        return stored.join(wanted, ["user", "span"], "left_semi")

    def _update_bursts(self, signals: DataFrame, batch_id: int) -> DataFrame:
        t = self.t
        fails = signals.filter("failed")
        totals = fails.groupBy("user").agg(F.count(F.lit(1)).alias("total_failures"))
        touched = fails.filter(F.col("sec").isNotNull()).select("user", "span").distinct()
        history = self._history(touched, "failed", [-1, 0, 1]).filter(F.col("sec").isNotNull())
        hits = rules.burst_hits(history, t.brute_force_failures, t.brute_force_window_seconds, t.brute_force_bucket_seconds)
        found = hits.groupBy("user").agg(F.max("hit").alias("burst"))
        merged = (
            self._version("bursts", batch_id - 1, BURSTS_DDL)
            .unionByName(totals.withColumn("burst", F.lit(False)))
            .unionByName(found.withColumn("total_failures", F.lit(0).cast("bigint")))
        )
        out = merged.groupBy("user").agg(
            F.sum("total_failures").cast("bigint").alias("total_failures"), F.max("burst").alias("burst")
        )
        return self._write(out, "bursts", batch_id)

    def _update_sign_ins(self, signals: DataFrame, batch_id: int) -> DataFrame:
        t = self.t
        touched = signals.filter("sign_in").select("user", "span").distinct()
        history = self._history(touched, "sign_in", [-1, 0, 1]).select("user", "sec", "ip")
        w, b = t.suspicious_ip_window_seconds, t.suspicious_ip_bucket_seconds
        counts = rules.address_counts(history, w, b)
        anchors = touched.select("user", F.explode(F.array(F.col("span") - 1, F.col("span"))).alias("span")).distinct()
        counts = counts.withColumn("span", F.floor(F.col("sec") / F.lit(self.span))).join(
            anchors, ["user", "span"], "left_semi"
        )
        found = rules.earliest_address_windows(history, counts, t.suspicious_ip_count, w, b)
        merged = self._version("sign_ins", batch_id - 1, SIGN_INS_DDL).unionByName(found.select("user", "sec", "ips"))
        # The earliest window wins; for the same second the later reading holds every address.
        best = F.min_by(F.struct("sec", "ips"), F.struct(F.col("sec"), (-F.size("ips")).alias("n")))
        out = merged.groupBy("user").agg(best.alias("b")).select("user", "b.sec", "b.ips")
        return self._write(out, "sign_ins", batch_id)

    def _update_admin_days(self, signals: DataFrame, batch_id: int) -> DataFrame:
        timed = signals.withColumn("timestamp", F.timestamp_add("SECOND", F.col("sec"), F.lit(EPOCH).cast("timestamp_ntz")))
        delta = rules.admin_daily_counts(timed, self.t.admin_user)
        merged = self._version("admin_days", batch_id - 1, ADMIN_DAYS_DDL).unionByName(delta)
        out = merged.groupBy("activity_date").agg(F.sum("event_count").cast("bigint").alias("event_count"))
        return self._write(out, "admin_days", batch_id)

    def _findings(self, bursts: DataFrame, sign_ins: DataFrame, admin_days: DataFrame) -> DataFrame:
        t = self.t
        none_date = F.lit(None).cast("date").alias("evidence_date")
        bf = rules.brute_force_findings(bursts.filter("burst"), t).select(
            "severity", "rule", "resource_id", none_date, F.col("total_failures").alias("evidence_count"), "reason"
        )
        si = rules.suspicious_ip_findings(sign_ins, t).select(
            "severity", "rule", "resource_id", none_date, F.col("ip_count").alias("evidence_count"), "reason"
        )
        ao = rules.admin_overuse_findings(admin_days.filter(F.col("event_count") >= t.admin_daily_actions), t).select(
            "severity",
            "rule",
            "resource_id",
            F.col("activity_date").alias("evidence_date"),
            F.col("event_count").alias("evidence_count"),
            "reason",
        )
        return bf.unionByName(si).unionByName(ao)

    # ------------------------------------------------------------ results

    def latest(self, name: str = "findings") -> DataFrame:
        """The newest version of a state table (empty before the first batch)."""
        ddl = {"findings": FINDINGS_DDL, "bursts": BURSTS_DDL, "sign_ins": SIGN_INS_DDL, "admin_days": ADMIN_DAYS_DDL}[name]
        try:
            versions = self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], StructType.fromDDL(ddl))
        newest = versions.agg(F.max("version")).scalar()
        return versions.filter(F.col("version") == newest).drop("version")


def start_detection(
    records: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Runs :class:`ActivityDetector` over a stream of raw activity records."""
    detector = ActivityDetector(records.sparkSession, state_dir, thresholds)
    # Normalized inside the stream, so that only the fields it needs are read from the landed files.
    logs = normalize_activity(records)
    writer = logs.writeStream.foreachBatch(detector.process_logs).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
