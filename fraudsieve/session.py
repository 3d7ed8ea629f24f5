"""SparkSession setup with defaults tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A training run compiles several hundred stages; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode a single JVM holds all cached data and models, so Spark's 1 GB default is not enough.
LOCAL_SPARK_CONFIG = {"spark.driver.memory": "4g"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("fraudsieve").config(
        map=DEFAULT_SPARK_CONFIG
    )
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONFIG if master.startswith("local") else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in get_local_shuffle_config(spark).items():
        spark.conf.set(key, value)
    return spark


def get_local_shuffle_config(spark: SparkSession) -> dict[str, str]:
    """Return config for one shuffle partition per core instead of 200 in local mode, unless already set."""
    key = "spark.sql.shuffle.partitions"
    context = spark.sparkContext
    if context.master.startswith("local") and spark.conf.get(key, None) is None:
        return {key: str(context.defaultParallelism)}
    return {}


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
