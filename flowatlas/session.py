"""Spark session configuration tuned for large XML values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions at runtime, since many mappings can share one workflow or table.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each row holds a whole file, so the default batch sizes would use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Parsing costs far more than I/O, so even a small row group justifies its own task.
    "spark.sql.files.openCostInBytes": "64k",
    # XML names are case-sensitive. This makes Spark's parser respect case and also speeds it up.
    "spark.sql.caseSensitive": "true",
    # State for pending requests and received exports never expires, so it would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A conversion generates more classes than the default codegen cache holds, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flowatlas").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_conf(spark: SparkSession, key: str) -> None:
    """Set ``key`` from :data:`DEFAULT_SPARK_CONF` unless the session already has a value.

    The setting is left in place because query plans read it at execution time.
    """
    spark.conf.set(key, spark.conf.get(key, DEFAULT_SPARK_CONF[key]))
