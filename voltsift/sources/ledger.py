"""Tracks the files ingested into a table so that none is reread or double-counted."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltsift.session import create_small_dataframe
from voltsift.sources.tables import Table

_ENTRY_SCHEMA = "file string, n_rows bigint, checksum string, deliveries array<string>, change_id string"


class ContentFingerprint(NamedTuple):
    """A row count and sum of row hashes, independent of row order and file layout."""

    n_rows: int
    checksum: int

    @classmethod
    def of_all(cls, fingerprints: Iterable[ContentFingerprint]) -> ContentFingerprint:
        return cls(*map(sum, zip((0, 0), *fingerprints, strict=True)))

    def __str__(self) -> str:
        return f"delivery-{self.n_rows}-{self.checksum % 2**64:016x}"


def file_version() -> Column:
    """Identify a row's source file by path, size and modification time. Filtering on this prunes whole files."""
    mtime_ms = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(
        " ",
        "_metadata.file_path",
        F.col("_metadata.file_size").cast("string"),
        mtime_ms.cast("string"),
    )


class IngestionLedger:
    """A log with one entry per file submitted to ``table``, stored in a sidecar table.

    Entries are written before the merge and take effect only once the table has committed that change, so a failure
    between the two steps loses no data. Like Spark's own file index, the entries are held in memory.
    """

    def __init__(self, table: Table) -> None:
        self._store = Table(table.spark, f"{table.path}_files", ["file"])
        committed_ids = table.applied_changes() | {None}
        entries = self._store.read().collect() if self._store.exists() else []
        self._entries = [entry for entry in entries if entry.change_id in committed_ids]

    def new_paths(self, uris: Iterable[str]) -> list[str]:
        """Return the URIs whose paths have not been ingested yet."""
        ingested_paths = {_normalize_path(entry.file) for entry in self._entries}
        return [uri for uri in uris if _normalize_path(uri) not in ingested_paths]

    def known_files(self, uris: Iterable[str]) -> dict[str, ContentFingerprint]:
        """Return the fingerprints of files already ingested from these paths, keyed by :func:`file_version`."""
        paths = set(map(_normalize_path, uris))
        matching_entries = [
            entry for entry in self._entries if _normalize_path(entry.file) in paths
        ]
        return {
            entry.file: ContentFingerprint(entry.n_rows, int(entry.checksum))
            for entry in matching_entries
        }

    def enter(
        self,
        incoming: Mapping[str, ContentFingerprint],
        existing: Iterable[ContentFingerprint],
    ) -> tuple[list[str], str]:
        """Record ``incoming`` files found alongside ``existing`` ones. Return the files to merge and their change ID.

        Files are skipped as duplicates if their rows match those of an earlier file, an earlier batch of files, or
        an entire earlier directory.
        """
        seen_ids = {
            delivery_id for entry in self._entries for delivery_id in entry.deliveries
        }
        new_files = {
            file: fingerprint
            for file, fingerprint in incoming.items()
            if str(fingerprint) not in seen_ids
        }
        combined_ids = [
            str(ContentFingerprint.of_all(group))
            for group in (new_files.values(), [*incoming.values(), *existing])
        ]
        to_merge = {} if seen_ids.intersection(combined_ids) else new_files
        entries = [
            (
                file,
                fingerprint.n_rows,
                str(fingerprint.checksum),
                [str(fingerprint), *combined_ids],
                combined_ids[0] if to_merge else None,
            )
            for file, fingerprint in incoming.items()
        ]
        if entries:
            self._store.upsert(
                create_small_dataframe(
                    self._store.spark, entries, _ENTRY_SCHEMA
                ).coalesce(1)
            )
        return list(to_merge), combined_ids[0]


def _normalize_path(file: str) -> str:
    """Extract the path from a URI or file version. Spark formats local file URIs with either one or three slashes."""
    return file.partition(" ")[0].partition(":")[2].lstrip("/")
