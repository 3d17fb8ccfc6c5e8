"""Spark session setup for the CLI, and configuration for partitioned writes in any session.

These settings do not affect results, so the library also works with an externally built session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A task sees only a few months or files, so keep a writer open for each to avoid a sort.
    _MAX_FILE_WRITERS_KEY: "16",
}

# Enough for years of monthly files. Keep this low: each open file has buffers that cannot spill.
OPEN_FILES_PER_TASK = 32

# Per-session stack of limits saved by active writes. The last to finish restores the first saved.
_previous_limits: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_limits_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and sizing come from spark-submit or from `settings`."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Let `partitionBy` write tasks keep one file open per output partition within the block.

    Spark would otherwise sort all of a task's rows, which takes many times their on-disk size. A
    task that reaches `OPEN_FILES_PER_TASK` falls back to sorting its remaining rows. A non-default
    session limit is preserved. A session with no limit is left with the default on exit, because a
    write that another thread has planned without a sort cannot run with a single open file.
    Spark's built-in value of 0 is treated as unset, even when configured explicitly.
    """
    default = DEFAULT_SETTINGS[_MAX_FILE_WRITERS_KEY]
    with _limits_lock:
        saved_limits = _previous_limits.setdefault(spark, [])
        limit = spark.conf.get(_MAX_FILE_WRITERS_KEY)
        saved_limits.append(limit if int(limit) > 0 else default)
        if saved_limits[-1] == default:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        with _limits_lock:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, saved_limits.pop())
