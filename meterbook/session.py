"""SparkSession helpers and recommended settings. None of the settings affects query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Exports are a few kilobytes each. At the default open cost of 4 MB per file, a task would read only 32 of them.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}
# For tasks that sort their entire input partition: 8 MB of Parquet holds about a million billing rows.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SMALL_FILE_SETTINGS,
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An import generates hundreds of classes. These two settings let each compile quickly and only once per stream.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("meterbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


def session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a new session with the settings of `spark`, falling back to `defaults` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`. They are visible to the session's other threads, so must not affect results."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if settings[key] != original_conf[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
