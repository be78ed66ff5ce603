"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete checkpoints that are no longer referenced by any plan.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Over loopback TCP, a task can deadlock when Spark and a Python worker both fill their socket buffers.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partitions come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("imagelens")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
