"""Recommended static Spark configuration, which cannot be changed after a session starts."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Recording the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder() -> SparkSession.Builder:
    """Create a session builder with ``SPARK_CONF``. Job results do not depend on these settings."""
    return SparkSession.builder.config(map=SPARK_CONF)
