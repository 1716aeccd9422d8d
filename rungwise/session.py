"""SparkSession builders with the recommended configuration. Externally created sessions are also supported."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate object keys, but Spark rejects them by default when parsing to VARIANT.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this type has statistics that enable row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A refresh or micro-batch generates more classes than the default codegen cache can retain for the next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let the driver and tasks, which run in the same JVM, share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Opening and listing local files is cheap, so split small inputs and list directories without a Spark job.
    "spark.sql.files.openCostInBytes": "131072",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# A quarter of Spark's defaults.
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
    "spark.sql.files.openCostInBytes": 2**20,
}


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session and restore the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size. Settings already below the cap are left unchanged.

    Spark sizes splits by bytes on disk, and compressed JSON expands about 10x, which is too large to sort in memory.
    """
    to_bytes = getattr(
        spark.sparkContext._gateway.jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        key: limit
        for key, limit in _SMALL_SPLIT_CONF.items()
        if to_bytes(spark.conf.get(key)) > limit
    }
    with overridden(spark, overrides):
        yield


def build_session(
    app_name: str = "rungwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``. ``settings`` override ``RECOMMENDED_CONF``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with ``cores`` threads."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        settings={**LOCAL_CONF, **parallelism_conf, **(settings or {})}
    )
