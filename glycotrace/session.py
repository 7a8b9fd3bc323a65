"""SparkSession setup tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only to keys that neither the cluster nor the caller has set.
SQL_DEFAULTS = {
    # Sensor tables compress to a few bytes per row, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Prefer a shuffled hash join when the build side is small, to avoid sorting the samples.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def create_session(
    name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; the master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
