"""SparkSession builder with default settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting lessons when price list partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load plus the reports exceeds the default 100 cached classes, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The upload monitor retains one state row per upload indefinitely, so keep state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of every expression takes longer than planning a whole job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the value from spark-submit.

    Both ``settings`` and spark-submit options override the defaults. Results do not depend on
    the defaults, so the library also works with a user-provided session.
    """
    config = {**({"spark.master": master} if master else {}), **(settings or {})}
    if SparkSession.getActiveSession() is None:
        # spark-submit settings are only visible in SparkConf once the JVM gateway is initialized.
        SparkContext._ensure_initialized(conf=SparkConf().setAll(list(config.items())))
        submit_conf = SparkConf()
        config = {
            k: v for k, v in DEFAULT_SETTINGS.items() if not submit_conf.contains(k)
        } | config
    return SparkSession.builder.appName("lessonledger").config(map=config).getOrCreate()
