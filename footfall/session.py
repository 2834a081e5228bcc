"""SparkSession builders for the CLI and local development.

The library works with any session and never modifies its configuration; these are just the settings it is tuned for.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew is measured in compressed bytes, and the rows of one hot key compress about three times better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Nearly every request is its own group, so the small first-level aggregation hash map always misses.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

_LOCAL_JVM_OPTIONS = (
    "-XX:InitialRAMPercentage=20 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, using the master set by ``spark-submit``."""
    return (
        SparkSession.builder.appName("footfall")
        .config(map={**RECOMMENDED_CONF, **(overrides or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_conf, **(overrides or {})})


def command_line_session() -> SparkSession:
    """Return the active session, or build one: on the ``spark-submit`` master if submitted, otherwise in local mode."""
    if active := SparkSession.getActiveSession():
        return active
    return (
        build_session()
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else local_session(os.cpu_count())
    )
