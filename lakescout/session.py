"""SparkSession factory with the package's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lakescout.scale.workspace import is_local

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Static settings that Spark reads only at startup.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming jobs checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch generates the same code, and more of it than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Paths and schemas compress so well that estimates from file size would broadcast large tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Hand-edited JSON may contain duplicate keys. Keep the last value, as most parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming jobs keep state for every file indefinitely, which would not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lakescout").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_conf = {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    for key, value in (_DEFAULT_CONF | (local_conf if is_local(spark) else {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
