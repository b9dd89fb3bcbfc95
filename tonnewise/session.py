"""SparkSession configuration tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint on every iteration, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and fitting are CPU-heavy relative to data size, so coalesce small shuffle partitions less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods above this size, so wide stages run faster when split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reports and iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and the class lookups would slow down every compilation in a task.
    "spark.sql.artifact.isolation.enabled": "false",
    # Otherwise each executor spends seconds building ICU case-mapping tables before processing its first name.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the call site of each expression costs about a dozen Py4J calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tonnewise").config(
        map={**SPARK_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, options: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``options``, without affecting threads sharing ``spark``."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_conf, **options}.items():
        session.conf.set(key, value)
    return session
