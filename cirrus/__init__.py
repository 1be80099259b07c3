"""cirrus: cloud-account auditing on Apache Spark.

Raw activity records and inventory snapshots are flattened into two typed tables
(``access_logs`` and ``resources``), eight explainable rules turn them into findings,
and the findings are ranked, counted, explained and saved as reports. Every step is a
DataFrame transformation built from Spark's own expressions, so it runs unchanged from
a laptop to a large cluster.
"""

from cirrus.config import DEFAULT_THRESHOLDS, PolicySets, Thresholds

__all__ = ["DEFAULT_THRESHOLDS", "PolicySets", "Thresholds"]
