"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "orderlens") -> SparkSession:
    """Build a session with Hive support so that tables persist between CLI commands.

    The master, the metastore and ``spark.checkpoint.dir`` come from Spark's own configuration.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return builder.enableHiveSupport().getOrCreate()
