"""Incrementally updated Parquet tables whose writes can be safely interrupted and retried."""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketflow.session import cached, get_shuffle_partitions
from marketflow.sources.folders import Folder

# Retain the current version, the previous one for retries, and a few more for in-flight readers.
RETAINED_VERSIONS = 5

_VERSION_PREFIX = "version="
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


def _read_parquet(
    folder: Folder, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    return (
        folder.spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
    )


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def hash_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    """Return the hash bucket for a row's keys, or bucket 0 if there are no keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)) if keys else F.lit(0)


class VersionedTable:
    """A table that writes each update to a new version folder, visible to readers only after it is committed.

    ``part`` is an optional coarse, non-null partition expression, such as the month. Each version then stores only
    changed partitions, plus a manifest mapping every partition to its version. An instance retains the last few copies
    of each partition it wrote. It never deletes data from earlier runs; use ``superseded`` to list obsolete folders.
    """

    def __init__(
        self, folder: Folder, schema: str | StructType, part: Column | None = None
    ) -> None:
        self._folder = folder
        self._schema = _to_struct_type(schema)
        self._part = part
        self._written: dict[str, deque[Folder]] = defaultdict(deque)

    @classmethod
    def bucketed(
        cls, folder: Folder, schema: str, keys: Sequence[str]
    ) -> VersionedTable:
        """Open a table hash-bucketed by ``keys``. The shuffle partition count at first open fixes the bucket count."""
        bucket_metadata = folder / "_buckets"
        bucket_metadata.mark_complete(str(get_shuffle_partitions(folder.spark)))
        return cls(
            folder, schema, hash_bucket(keys, int(bucket_metadata.completion_note()))
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return [
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in df.select(self._part).distinct().collect()
        ]

    def parts(self) -> list[str]:
        """Return the names of the table's current partitions."""
        return list(self._contents())

    def read(
        self, before_version: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one before ``before_version``. ``parts`` limits the partitions read."""
        manifest = self._contents(before_version)
        selected_partitions = (
            manifest.keys() if parts is None else manifest.keys() & parts
        )
        return _read_parquet(
            self._folder,
            self._schema,
            [
                _partition_folder(self._folder, manifest[part], part).path
                for part in selected_partitions
            ],
        )

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table, or only the partitions present in ``df``. Skip versions that are already committed."""
        version = self.next_version() if version is None else version
        version_folder = _partition_folder(self._folder, version)
        if version_folder.is_complete():
            return
        df = df.select(*self._schema.fieldNames())
        if self._part is None:
            df.write.mode("overwrite").parquet(version_folder.path)
            parts = [_UNPARTITIONED]
        else:
            # Rebalancing writes one file per small partition while still splitting large ones across tasks.
            rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._part).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced_df.write.mode("overwrite").partitionBy(
                _PARTITION_COLUMN
            ).parquet(version_folder.path)
            parts = version_folder.names(_PARTITION_COLUMN)
        version_folder.mark_complete(
            json.dumps(self._contents(version) | dict.fromkeys(parts, version))
        )

        for part in parts:
            self._written[part].append(_partition_folder(self._folder, version, part))
            if len(self._written[part]) > RETAINED_VERSIONS:
                self._written[part].popleft().discard()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union the updates with existing rows in the affected partitions, apply ``merge_fn``, and write the result."""
        if self._part is None:
            self.write(merge_fn(self.read(version).unionByName(updates_df)), version)
            return
        with cached(updates_df):
            existing_df = self.read(version, self.parts_of(updates_df))
            self.write(merge_fn(existing_df.unionByName(updates_df)), version)

    def next_version(self) -> int:
        """Return the next version number, accounting for both committed and uncommitted versions."""
        return max(_list_versions(self._folder), default=-1) + 1

    def _contents(self, before_version: int | None = None) -> dict[str, int]:
        return next(iter(_iter_committed_manifests(self._folder, before_version)), {})


def superseded(table_folder: Folder) -> list[str]:
    """List the folders that no retained version references, which the table's owner may expire."""
    retained_manifests = list(
        islice(_iter_committed_manifests(table_folder), RETAINED_VERSIONS)
    )
    retained_refs = {
        (version, part)
        for manifest in retained_manifests
        for part, version in manifest.items()
    }
    all_refs = {
        (version, part)
        for manifest in _iter_committed_manifests(table_folder)
        for part, version in manifest.items()
    }
    return [
        folder.path
        for ref in sorted(all_refs - retained_refs)
        if (folder := _partition_folder(table_folder, *ref)).exists()
    ]


def _list_versions(table_folder: Folder) -> list[int]:
    return sorted(
        (
            int(name.removeprefix(_VERSION_PREFIX))
            for name in table_folder.names(_VERSION_PREFIX)
        ),
        reverse=True,
    )


def _iter_committed_manifests(
    table_folder: Folder, before_version: int | None = None
) -> Iterable[dict[str, int]]:
    """Yield each committed version's manifest (a partition-to-version mapping), newest first."""
    for version in _list_versions(table_folder):
        if (before_version is None or version < before_version) and _partition_folder(
            table_folder, version
        ).is_complete():
            yield json.loads(_partition_folder(table_folder, version).completion_note())


def _partition_folder(
    table_folder: Folder, version: int, part: str = _UNPARTITIONED
) -> Folder:
    return table_folder / f"{_VERSION_PREFIX}{version}/{part}".rstrip("/")


class BatchLog:
    """An append-only table with idempotent writes: retrying a batch overwrites its previous attempt."""

    def __init__(self, folder: Folder, schema: str | StructType) -> None:
        self._folder = folder
        self._schema = _to_struct_type(schema)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, keeping only the columns in the table schema, and read it back."""
        df.select(*self._schema.fieldNames()).write.mode("overwrite").parquet(
            self.batch(batch_id).path
        )
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None:
            return _read_parquet(
                self._folder,
                self._schema,
                [self._folder.path] if self._folder.exists() else [],
            )
        return _read_parquet(
            self._folder,
            self._schema,
            [self.batch(batch_id).path for batch_id in batch_ids],
        )

    def batch(self, batch_id: int) -> Folder:
        """Return the folder for a batch."""
        return self._folder / f"batch={batch_id}"

    def next_batch(self) -> int:
        """Return the highest batch ID plus one, or 0 if there are no batches."""
        return (
            max(
                (
                    int(name.removeprefix("batch="))
                    for name in self._folder.names("batch=")
                ),
                default=-1,
            )
            + 1
        )
