"""Merge-on-read silver table, which supports revising quotes without rewriting partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import BooleanType

from marketlayers.operators.keys import MAX_BROADCAST_KEYS, semi_join, anti_join
from marketlayers.operators.revisions import QUOTE_KEY, get_latest_revisions
from marketlayers.schema import TIMESTAMP, build_schema
from marketlayers.sources.table import Table


class MergeOnReadTable(Table):
    """Base Parquet files plus a revision log at `<path>_revisions`, which `read` merges in.

    Each revision appends one row to the log. `fold` compacts the log into the base files. Until
    then, readers that scan the base files directly do not see the revisions.
    """

    @property
    def revisions(self) -> Table:
        """The revision log.

        A quote's latest revision replaces all of its rows, or deletes them if `is_withdrawn`.
        """
        revision_schema = build_schema(
            self.schema, delivered_at=TIMESTAMP, is_withdrawn=BooleanType()
        )
        return replace(self.plain(f"{self.path}_revisions"), schema=revision_schema)

    def exists(self) -> bool:
        return super().exists() or self.revisions.exists()

    def folders(self) -> list[str]:
        return sorted({*super().folders(), *self.revisions.folders()})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table with revisions applied.

        Only partitions with revisions are joined, and a small set of revised keys is broadcast.
        """
        revised_partitions, revisions, revision_count = self._waiting(partitions)
        if not revision_count:
            return self.plain().read(partitions)
        keys = revisions.select(*QUOTE_KEY)
        keys = broadcast(keys) if revision_count <= MAX_BROADCAST_KEYS else keys
        other_partitions = set(
            super().folders() if partitions is None else partitions
        ).difference(revised_partitions)
        unchanged = anti_join(self.plain().read(revised_partitions), keys)
        return unchanged.unionByName(self._winners(revisions)).unionByName(
            self.plain().read(other_partitions)
        )

    def fold(self, partitions: Collection[str] | None = None) -> None:
        """Compact the revisions in `partitions` into the base files. Safe to retry on failure."""
        _, revisions, revision_count = self._waiting(partitions)
        if revision_count:
            self.plain().replace(revisions.select(*QUOTE_KEY), self._winners(revisions))
            self.revisions.rebuild(self._empty(), self.folders_of(revisions))

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> list[str]:
        return self.plain().insert_new(df, key_cols)

    def replace(self, keys: DataFrame, df: DataFrame, shuffle: bool = True) -> None:
        """Replace the rows matching `keys` with `df`.

        Partitions with revisions for `keys` are compacted first, or those would override `df`.
        """
        if self.revisions.exists():
            self.fold(
                self.folders_of(semi_join(self.revisions.read_around(keys), keys))
            )
        self.plain().replace(keys, df, shuffle)

    def _waiting(
        self, partitions: Collection[str] | None
    ) -> tuple[list[str], DataFrame, int]:
        revised_partitions = [
            name
            for name in self.revisions.folders()
            if partitions is None or name in partitions
        ]
        revisions = self.revisions.read(revised_partitions)
        return (
            revised_partitions,
            revisions,
            revisions.count() if revised_partitions else 0,
        )

    def _winners(self, revisions: DataFrame) -> DataFrame:
        return (
            get_latest_revisions(revisions)
            .filter(~col("is_withdrawn"))
            .select(*self.schema.names)
        )
