"""Spark session utilities for checkpointing, configuration and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Random forests shuffle large arrays of doubles, which is slow with the default Java serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_ROWS_PER_TASK = 40_000

_overrides_lock = threading.Lock()
_replaced_values: dict[tuple[SparkSession, str], list[str | None]] = {}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The library also works with any other session."""
    return SparkSession.builder.appName("voltsift").config(map=RECOMMENDED_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="voltsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Pass ``estimated_rows`` for shuffle output. Small results are then coalesced into a few partitions, even without
    adaptive partition coalescing, so later scans do not each launch hundreds of empty tasks.
    """
    get_shared_folder(df.sparkSession)
    return (
        df
        if estimated_rows is None
        else df.coalesce(estimated_rows // _ROWS_PER_TASK + 1)
    ).checkpoint()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings that have no per-read or per-write option.

    Contexts may overlap across threads; the last one to exit restores the original value.
    """
    with _overrides_lock:
        for key, value in settings.items():
            _replaced_values.setdefault((spark, key), []).append(
                spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                previous = _replaced_values[spark, key].pop()
                if not _replaced_values[spark, key]:
                    del _replaced_values[spark, key]
                if previous is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling that group cancels them too.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        return [
            future.result()
            for future in [pool.submit(action) for action in thread_targets]
        ]


class ResourceBudget:
    """A weighted semaphore that limits concurrent use of a shared resource, such as executor memory."""

    def __init__(self) -> None:
        self._returned = threading.Condition()
        self._taken = 0

    @contextmanager
    def take(self, amount: int, limit: int) -> Iterator[None]:
        """Reserve ``amount``, blocking until total usage would stay within ``limit``.

        A request larger than ``limit`` waits for exclusive access.
        """
        with self._returned:
            self._returned.wait_for(
                lambda: not self._taken or self._taken + amount <= limit
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of fitted values, such as outlier bounds or importances, via Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
