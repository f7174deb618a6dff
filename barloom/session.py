"""SparkSession factory with the recommended configuration. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streams retain state for every ID and window so late rows are never dropped. This unbounded state must be stored
# on disk rather than on the JVM heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # HotSpot does not JIT-compile methods over 8000 bytes, which codegen would otherwise emit for wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STATE_STORE_OPTIONS,
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
