"""Versioned Parquet tables whose writes are safe to retry or interrupt.

Every write goes to a new numbered subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker.
Nothing is renamed, overwritten or deleted, so readers never see a partial write, on either object stores or HDFS.
A table supports one writer at a time.

A table with ``day`` among its keys is partitioned by month, so the merge-on-read and compaction costs of an upsert
are limited to the months it touches.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltsift.operators.joins import null_safe_join, stack
from voltsift.session import overridden, run_concurrently, get_shared_folder
from voltsift.sources.files import literal_pattern, glob_paths

log = logging.getLogger(__name__)

# Spark's default Parquet timestamp is a legacy type without statistics, which prevents data skipping on time filters.
MICROSECOND_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Lets a task keep one file open per output partition instead of first sorting its rows by the partition columns.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# A snapshot replaces the table, a fold (compaction) replaces the partitions it contains, and a patch upserts by key.
_SNAPSHOT = "snapshot"
_FOLD = "fold"
_PATCH = "patch"
_WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_PERIOD, _COLUMNS = "period", "_columns"


class _Version(NamedTuple):
    path: str
    number: int
    kind: str
    change_id: str
    periods: list[str]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. ``keys`` are required only for tables with upserts; key matching is null-safe."""

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    max_patches: int = 16

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def applied_changes(self) -> set[str]:
        """Return the change IDs of all committed upserts."""
        return {version.change_id for version in self._versions()} - {""}

    def has_applied(self, change_id: str) -> bool:
        """Return whether an upsert with this change ID has been committed."""
        return change_id in self.applied_changes()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, prune partitions to the months in its ``day`` column."""
        versions = self._versions()
        partition_paths = _folders_by_partition(versions)
        if near is not None and "" not in partition_paths:
            selected = {
                f"{_PERIOD}={month}"
                for month, in near.select(_month_partition()).distinct().collect()
            }
            partition_paths = {
                partition: paths
                for partition, paths in partition_paths.items()
                if partition in selected
            }
        return self._overlay(partition_paths.values(), self._schema(versions))

    def read_change(self, change_id: str) -> DataFrame:
        """Read the rows written by the committed upsert with this change ID."""
        versions = self._versions()
        (commit,) = [version for version in versions if version.change_id == change_id]
        return self._scan(
            [posixpath.join(commit.path, partition) for partition in commit.periods],
            self._schema(versions),
        )

    def write(self, df: DataFrame, folders_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents and read them back. ``folders_by`` sets partition columns for unkeyed tables."""
        path = self._add(df, _SNAPSHOT, folders_by=folders_by)
        return self.read() if self._is_monthly else self._scan([path], df.schema)

    def write_once(self, df: DataFrame, folders_by: Sequence[str] = ()) -> DataFrame:
        """Return the table if it already exists, without evaluating ``df``; otherwise write ``df``."""
        return self.read() if self.exists() else self.write(df, folders_by)

    def upsert(self, df: DataFrame, change_id: str = "") -> None:
        """Upsert ``df``, which must have one row per key. A change ID that has already been applied is skipped.

        ``df`` is evaluated once and stored as a patch. Partitions exceeding ``max_patches`` are then compacted.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        if change_id and self.has_applied(change_id):
            log.info("%s already holds %s", self.path, change_id)
            return
        self._add(df, _PATCH if self.exists() else _SNAPSHOT, change_id)
        versions = self._versions()
        if to_compact := [
            paths
            for paths in _folders_by_partition(versions).values()
            if len(paths) > self.max_patches + 1
        ]:
            self._add(
                self._overlay(to_compact, self._schema(versions)),
                _FOLD if self._is_monthly else _SNAPSHOT,
            )

    @property
    def _is_monthly(self) -> bool:
        return "day" in self.keys

    def _overlay(
        self, partition_paths: Collection[list[str]], schema: StructType
    ) -> DataFrame:
        """Merge each partition's base and patches, keeping the latest row per key. Unpatched ones skip the join."""
        unpatched_df = self._scan(
            [
                base_path
                for base_path, *patch_paths in partition_paths
                if not patch_paths
            ],
            schema,
        )
        if not (
            patched_partitions := [paths for paths in partition_paths if len(paths) > 1]
        ):
            return unpatched_df
        if not self.keys:
            raise ValueError(
                f"{self.path} has been upserted and must be opened with its keys"
            )
        base_df, *patch_dfs = [
            self._scan(list(filter(None, paths)), schema)
            for paths in zip_longest(*patched_partitions)
        ]
        changes_df = stack(
            *[
                patch_df.withColumn("_layer", F.lit(index))
                for index, patch_df in enumerate(patch_dfs)
            ]
        )
        latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_layer"))
        latest_df = changes_df.withColumn(
            "_place", F.row_number().over(latest_first)
        ).filter("_place = 1")
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return stack(unpatched_df, unchanged_df, latest_df.drop("_layer", "_place"))

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(literal_pattern, paths))

    def _schema(self, versions: Sequence[_Version]) -> StructType:
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        snapshot_path = [
            version.path for version in versions if version.kind == _SNAPSHOT
        ][-1]
        schema_path = posixpath.join(snapshot_path, _COLUMNS)
        schema_files = glob_paths(
            self.spark, f"{literal_pattern(schema_path)}/*.parquet"
        )
        return self.spark.read.parquet(
            literal_pattern(schema_files[0] if schema_files else snapshot_path)
        ).schema

    def _add(
        self,
        df: DataFrame,
        kind: str,
        change_id: str = "",
        folders_by: Sequence[str] = (),
    ) -> str:
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        dir_name = "-".join(
            filter(None, [f"{next_version:08d}", kind, uuid.uuid4().hex[:8], change_id])
        )
        path = posixpath.join(self.path, dir_name)
        with overridden(
            self.spark, MICROSECOND_TIMESTAMP_SETTINGS | CONCURRENT_WRITER_SETTINGS
        ):
            if kind == _SNAPSHOT and (folders_by or self._is_monthly):
                # Store the schema separately: an empty partitioned write produces no files to infer it from.
                df.limit(0).write.parquet(posixpath.join(path, _COLUMNS))
            if self._is_monthly:
                df, folders_by = df.withColumn(_PERIOD, _month_partition()), [_PERIOD]
            df.write.options(**_WRITE_OPTIONS).mode("append").partitionBy(
                *folders_by
            ).parquet(path)
        log.info("wrote %s", path)
        return path

    def _versions(self) -> list[_Version]:
        entries_by_dir = defaultdict(list)
        for path in glob_paths(
            self.spark,
            f"{literal_pattern(self.path)}/[0-9]*-*-*/{{_SUCCESS,{_PERIOD}=*}}",
        ):
            entries_by_dir[posixpath.dirname(path)].append(posixpath.basename(path))
        is_partitioned = self._is_monthly or any(
            len(names) > 1 for names in entries_by_dir.values()
        )
        versions = []
        for path, (first_entry, *partitions) in entries_by_dir.items():
            if first_entry == "_SUCCESS":
                number, kind, _attempt_id, *change_id = posixpath.basename(path).split(
                    "-", 3
                )
                versions.append(
                    _Version(
                        path,
                        int(number),
                        kind,
                        "".join(change_id),
                        partitions if is_partitioned else [""],
                    )
                )
        return versions


def _folders_by_partition(versions: Sequence[_Version]) -> dict[str, list[str]]:
    """Map each partition to its active directories, oldest first. Tables without month partitions use key ``""``."""
    partition_paths: dict[str, list[str]] = {}
    for version in versions:
        if version.kind == _SNAPSHOT:
            partition_paths.clear()
        for partition in version.periods:
            previous_paths = (
                partition_paths.get(partition, []) if version.kind == _PATCH else []
            )
            partition_paths[partition] = [
                *previous_paths,
                posixpath.join(version.path, partition),
            ]
    return partition_paths


def _month_partition() -> Column:
    return F.zeroifnull(F.year("day") * 100 + F.month("day"))


class OutputFolder:
    """The root directory for a job's output tables. Defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or posixpath.join(
            get_shared_folder(spark), f"voltsift-{uuid.uuid4().hex}"
        )

    def location(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def table(self, name: str, keys: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.location(name), keys)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents and read them back."""
        return self.table(name).write(df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently and read them back."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs, strict=True))
