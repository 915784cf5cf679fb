"""A Spark session configured for the ledger jobs.

On a cluster the session comes from the platform; this builder is for local
runs and tests. It keeps the UI off, turns on adaptive execution (partition
coalescing and skew-join splitting) and pins the session time zone to UTC
for display; the jobs themselves bucket in UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "mintwatch") -> SparkSession:
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
