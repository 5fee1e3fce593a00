"""Atomic rewrites for tables that cannot be rebuilt if an interrupted write loses a partition."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame

from marketlayers.sources.table import Table

_COMPLETE, _APPLIED = "_COMPLETE", "_APPLIED"


class AtomicTable(Table):
    """A table with atomic partition rewrites.

    Spark overwrites a partition by deleting its directory and then renaming the new one. To avoid
    data loss, the new data is first staged at `<path>.rewrite-<id>` and marked complete. From then
    on readers load those partitions from the staging table, and if the writer fails, the next write
    applies the pending rewrite.
    """

    def exists(self) -> bool:
        return super().exists() or self._unfinished() is not None

    def folders(self) -> list[str]:
        staging = self._unfinished()
        return sorted({*super().folders(), *(staging.folders() if staging else ())})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        staging = self._unfinished()
        if staging is None:
            return self.plain().read(partitions)
        requested = set(self.folders() if partitions is None else partitions)
        return (
            self.plain()
            .read(requested.difference(staging.folders()))
            .unionByName(staging.read(requested))
        )

    def append(self, df: DataFrame, shuffle: bool = True) -> None:
        self._finish(self._unfinished())
        super().append(df, shuffle)

    def overwrite_folders(self, df: DataFrame, shuffle: bool = True) -> None:
        self._swap(df, (), shuffle)

    def _swap(self, df: DataFrame, partitions: Collection[str], shuffle: bool) -> None:
        self._claim("overwrite")
        self._finish(self._unfinished())
        staging = self.plain(f"{self.path}.rewrite-{uuid.uuid4().hex}")
        staging.append(df, shuffle)
        for partition in (
            set(partitions).intersection(self.folders()).difference(staging.folders())
        ):
            self._empty().write.parquet(f"{staging.path}/{partition}")
        self._store.createNewFile(staging._inside(_COMPLETE))
        self._finish(staging)
        # Delete only this call's staging table. Any left by an interrupted run is retained.
        self._store.delete(staging._inside(_COMPLETE), False)
        self._store.delete(staging._inside(_COMPLETE).getParent(), True)

    def _finish(self, staging: Table | None) -> None:
        if staging is not None:
            self.plain()._swap(staging.read(), staging.folders(), shuffle=False)
            self._store.createNewFile(staging._inside(_APPLIED))

    def _unfinished(self) -> Table | None:
        """Return the complete but unapplied staging table, if any. A write leaves at most one."""
        marker_glob = self.plain(f"{self.path}.rewrite-*")._inside(_COMPLETE)
        for marker in self._store.globStatus(marker_glob) or ():
            suffix = marker.getPath().getParent().getName().rpartition(".")[2]
            staging = self.plain(f"{self.path}.{suffix}")
            if not self._store.exists(staging._inside(_APPLIED)):
                return staging
        return None
