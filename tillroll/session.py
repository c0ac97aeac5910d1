"""SparkSession configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# A job plans dozens of queries, so per-expression and per-stage overhead adds up.
_LOW_OVERHEAD_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder for ``app_name``. Resource sizing is left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_LOW_OVERHEAD_SETTINGS)
