"""Default SparkSession setup for callers that do not provide their own."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results: the library also runs in a session without them.
COMMON_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Local-mode inputs are small: use few shuffle partitions and spread file reads across all cores.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is not set, the `spark-submit` value applies."""
    builder = SparkSession.builder.appName("halfstar").config(map=COMMON_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
