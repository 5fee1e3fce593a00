"""Table-backed state passed from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlayers.sources.lake import Lake
from marketlayers.sources.table import in_one_folder


class BatchStateStore:
    """State double-buffered across two tables, so a retried batch reads the same initial state.

    Unlike per-key state, these rows can be combined with a batch by any aggregation or window,
    so a hot key's rows need not go to one task. Once written, the state must never become empty.
    """

    def __init__(self, lake: Lake, name: str, columns: StructType):
        self._turns = [
            lake.table(f"{name}/{parity}", columns, in_one_folder, ["id"])
            for parity in ("even", "odd")
        ]

    def taken_over(self, batch_id: int) -> DataFrame:
        return self._turns[(batch_id - 1) % 2].read()

    def hand_on(self, state_df: DataFrame, batch_id: int) -> DataFrame:
        """Write `state_df` for the next batch and read it back."""
        self._turns[batch_id % 2].overwrite_folders(state_df)
        return self.taken_over(batch_id + 1)
