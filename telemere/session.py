"""SparkSession creation and configuration for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 8

_OBJECT_HASH_AGGREGATE_KEY = "spark.sql.execution.useObjectHashAggregateExec"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# The two settings required by the Delta Lake documentation.
_DELTA_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(
    app_name: str = "telemere",
    enable_delta: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Set the master and resources through `spark-submit` or `settings`.

    No result depends on these defaults: every job also runs in an externally created session.
    """
    config = {
        **_DEFAULT_CONF,
        **(_DELTA_CONF if enable_delta else {}),
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing to one task per core (at least `_MIN_LISTING_TASKS`), unless already configured.

    By default, Spark starts a task for every file in a micro-batch, which costs more than reading a small file.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS),
        )


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Enable the RocksDB state store with changelog checkpointing, without overriding existing settings.

    By default, Spark keeps all state on the executor heap, which state without a watermark eventually exhausts.
    """
    for key, value in _ROCKSDB_STATE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def collecting_by_sort(spark: SparkSession) -> Iterator[None]:
    """Use sort-based aggregation for `collect_set` and `collect_list` in streams started within this block.

    By default, Spark tries object hash aggregation first and, at 128 keys, falls back to a sort that uses far more
    memory than aggregating sorted rows one key at a time.
    """
    previous_value = spark.conf.get(_OBJECT_HASH_AGGREGATE_KEY)
    spark.conf.set(_OBJECT_HASH_AGGREGATE_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_OBJECT_HASH_AGGREGATE_KEY, previous_value)
