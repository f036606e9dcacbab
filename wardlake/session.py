"""Spark session setup, with helpers for shared directories and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

# Spark sorts a task's remaining rows once this many writers are open, so two outputs need no sort.
SPLIT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Defaults that callers can override. They do not affect job results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join to sort-merge when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loads and graph jobs run many small plans, so minimize planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **SPLIT_WRITE_SETTINGS,
}

_active_split_writes: Counter[SparkSession] = Counter()
_split_write_cleanups: dict[SparkSession, ExitStack] = {}
_split_writes_lock = Lock()


def build_session(
    app_name: str = "wardlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resources and master come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def split_write_settings(spark: SparkSession) -> Iterator[None]:
    """Allow writing two partitions at once. The last concurrent write restores the settings."""
    with _split_writes_lock:
        if not _active_split_writes[spark]:
            exit_stack = _split_write_cleanups[spark] = ExitStack()
            exit_stack.enter_context(session_settings(spark, SPLIT_WRITE_SETTINGS))
        _active_split_writes[spark] += 1
    try:
        yield
    finally:
        with _split_writes_lock:
            _active_split_writes[spark] -= 1
            if not _active_split_writes[spark]:
                del _active_split_writes[spark]
                _split_write_cleanups.pop(spark).close()


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder that every executor can reach, below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wardlake-{purpose}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
