"""Materialize intermediate tables with low memory use and eager shuffle file cleanup."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadlake.sources.folders import WorkFolder
from roadlake.sources.scratch import materialize, shared_folder, short_lived, store

_STAGING_CONF = {
    # By default Spark keeps shuffle files until the next garbage collection, so a multi-step job
    # would need disk space for all of its steps at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each text batch is copied several times during transfer to Python, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_conf: dict[SparkSession, dict[str, str]] = {}


def stage_to_disk(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and clean up its shuffle files."""
    with _override_staging_conf(rows.sparkSession):
        return materialize(rows)


@contextmanager
def staged_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame like ``stage_to_disk``, and delete it when the context exits."""
    spark = rows.sparkSession
    folder = WorkFolder(spark, shared_folder(spark), "roadlake-staged")
    try:
        with _override_staging_conf(spark):
            staged_df = store(rows, folder.path)
        yield staged_df
    finally:
        folder.remove()


def run_staged_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result, and return the final one.

    Once a step's result is written, its intermediate tables and the previous result are deleted.
    A pipeline of any length therefore needs disk space for two results and leaves only one.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = WorkFolder(spark, shared_folder(spark), "roadlake-staged")
        folder.remove_at_exit()
        with short_lived(), _override_staging_conf(spark):
            rows = store(step(rows), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


@contextmanager
def _override_staging_conf(spark: SparkSession) -> Iterator[None]:
    """Apply ``_STAGING_CONF`` to the session until the last thread exits this context."""

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    with _lock:
        if not _active_writers[spark]:
            _original_conf[spark] = {
                name: spark.conf.get(name) for name in _STAGING_CONF
            }
            set_conf(_STAGING_CONF)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                set_conf(_original_conf.pop(spark))
