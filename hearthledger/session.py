"""SparkSession setup for the CLI, and config overrides for expensive steps in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_CONF_LOCK = Lock()

# Performance tuning only; job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow but compute-heavy, so avoid coalescing partitions and leaving cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Listing a few hundred partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # A run has hundreds of short stages with similar generated code; reuse the compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods larger than this, so Spark should not generate them.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("hearthledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit generated methods to a size that the JVM will JIT-compile.

    Otherwise a wide projection becomes one huge method that is interpreted for every row. When
    called from multiple threads, only the thread that changed the setting restores it.
    """
    limit = RECOMMENDED_SETTINGS[_HUGE_METHOD_LIMIT_KEY]
    with _CONF_LOCK:
        previous_limit = spark.conf.get(_HUGE_METHOD_LIMIT_KEY)
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, limit)
    try:
        yield
    finally:
        if previous_limit != limit:
            with _CONF_LOCK:
                spark.conf.set(_HUGE_METHOD_LIMIT_KEY, previous_limit)
