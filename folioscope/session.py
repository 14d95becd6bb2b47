"""Build a Spark session with the recommended configuration. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Compressed columnar data expands severalfold when shuffled as rows.
_STORED_BYTES_PER_PARTITION = 32 * 1024 * 1024
_MAX_SHUFFLE_PARTITIONS = 100_000

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A full batch compiles several hundred stages; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streams accept arbitrarily late data, so their state keeps growing and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional settings for local mode, where fixed overhead dominates processing time.
LOCAL_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit; `conf` overrides the settings above."""
    settings = {
        **RECOMMENDED_CONF,
        **(LOCAL_CONF if master and master.startswith("local") else {}),
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("folioscope").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Raise the initial shuffle partition count to suit a table's on-disk size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but does not split large ones for aggregations or windows.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = min(
        table_bytes // _STORED_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
    )
    if spark.conf.get(conf_key, None) is None and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(conf_key, num_partitions)
