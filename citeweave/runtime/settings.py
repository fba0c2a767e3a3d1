"""Session settings that control how work is partitioned. They never affect exact results."""

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.citeweave.hotKeyRows"
CHUNK_SIZE_CONF = "spark.citeweave.chunkSize"
TILE_ROWS_CONF = "spark.citeweave.tileRows"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_SETTINGS = {
    # Streaming state grows with the feed, so keep it on disk instead of on the heap.
    STATE_STORE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Use a shuffled hash join to avoid the sort when the measured partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE split skewed keys that are not salted, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_recommended_settings(spark: SparkSession, *names: str) -> None:
    """Apply the named ``RECOMMENDED_SETTINGS`` (all by default), skipping any already set."""
    for name in names or RECOMMENDED_SETTINGS:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, RECOMMENDED_SETTINGS[name])


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a join key is salted."""
    return _get_positive_int(spark, HOT_KEY_ROWS_CONF, 30_000)


def get_chunk_size(spark: SparkSession) -> int:
    """Return the number of set members packed into one array."""
    return _get_positive_int(spark, CHUNK_SIZE_CONF, 256)


def get_tile_rows(spark: SparkSession) -> int:
    """Return the number of rows per side in one tile of a many-to-many join."""
    return _get_positive_int(spark, TILE_ROWS_CONF, 1_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_positive_int(spark: SparkSession, name: str, default: int) -> int:
    value = int(spark.conf.get(name, str(default)))
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return value
