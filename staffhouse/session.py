"""Spark settings tuned for the warehouse's jobs. None of them affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key from the skew join.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load has more codegen stages than the default cache size of 100, and each batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings above. Values in `overrides` take precedence."""
    spark = (
        SparkSession.builder.appName("staffhouse")
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
