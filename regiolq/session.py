"""Session helper for running the jobs from a script or a notebook."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on; anything else is left to the cluster.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rewriting a year replaces only that year's partition of a table.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def scan_split_bytes(input_bytes: int, cores: int, low: int = 1 << 20, high: int = 128 << 20) -> int:
    """``spark.sql.files.maxPartitionBytes`` giving every core about four scan
    tasks, within [1 MiB, 128 MiB]: small inputs still spread their row
    groups over all cores, large ones keep the usual 128 MiB splits."""
    return max(low, min(high, input_bytes // max(1, 4 * cores)))


def get_session(
    master: str | None = None, app_name: str = "regiolq", input_bytes: int | None = None, cores: int = 8,
    **conf: str,
) -> SparkSession:
    """A session with the job settings; ``input_bytes`` (the size of the
    delivered tables) sizes the scan splits for ``cores`` cores."""
    if input_bytes is not None:
        conf.setdefault("spark.sql.files.maxPartitionBytes", str(scan_split_bytes(input_bytes, cores)))
        conf.setdefault("spark.sql.files.openCostInBytes", str(1 << 20))
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**JOB_SETTINGS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()
