"""SparkSession setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative algorithms and streaming micro-batches reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build side's partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These jobs are compute-heavy per byte, so even files of a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # AQE regenerates the full plan description after every stage, and iterative algorithms have large plans.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "tallyworks", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which are optional and only affect performance.

    The master, the executors and ``spark.checkpoint.dir`` come from the cluster configuration, which
    also takes precedence over ``DEFAULT_SETTINGS``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = builder.getOrCreate()
    apply_missing_settings(spark, DEFAULT_SETTINGS)
    return spark


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the ``settings`` that are not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
