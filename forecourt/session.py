"""Spark session setup with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Static configuration that cannot change after the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of each expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Caches and streams run in cloned sessions. With a shared class loader, generated code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only to keys that the deployment has not set.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text parsing is CPU-intensive, so small inputs should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_SESSION_CONFIG_LOCK = RLock()


def build_session(
    app_name: str = "forecourt",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. No other thread may be using the session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def lent_settings(
    spark: SparkSession, settings: Mapping[str, str], unless_set: bool = False
) -> Iterator[None]:
    """Apply :func:`changed_settings` under a lock, for short operations in a shared session."""
    with _SESSION_CONFIG_LOCK:
        overrides = {
            key: value
            for key, value in settings.items()
            if not unless_set or spark.conf.get(key, None) is None
        }
        with changed_settings(spark, overrides):
            yield
