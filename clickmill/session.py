"""Spark session configuration for the warehouse. Every job can also run on a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that Spark only reads at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless overridden by spark-submit, spark-defaults.conf or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_session(
    app_name: str = "clickmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from the cluster or from `settings`."""
    settings = settings or {}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **settings})
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not submitted_conf.contains(name) and name not in settings:
            spark.conf.set(name, value)
    return spark


def clone_session_with_setting(
    spark: SparkSession, name: str, value: str | int
) -> SparkSession:
    """Clone a session and override one setting. Jobs never modify the settings of the caller's session."""
    cloned_session = spark.newSession()
    for conf_key, conf_value in {
        **spark.conf.getAll,
        name: str(value),
    }.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(conf_key, conf_value)
    return cloned_session


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a SQL setting for the duration of the block. Intended for callers with exclusive use of the session."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
