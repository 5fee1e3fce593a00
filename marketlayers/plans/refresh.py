"""Run the full pipeline, from saved responses through bronze and silver to both gold tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlayers.functions.times import TimestampLike
from marketlayers.operators.bronze import add_ingestion_timestamp
from marketlayers.plans.catch_up import catch_up
from marketlayers.plans.ingest import ingest
from marketlayers.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    name: str
    started_at: datetime
    succeeded: bool


class StepFailedError(RuntimeError):
    """Raised when a failed step aborts the run. `steps` lists the steps that were started."""

    def __init__(self, steps: list[StepResult]):
        super().__init__(f"the {steps[-1].name} step failed")
        self.steps = steps


@contextmanager
def _track_step(name: str, steps: list[StepResult]) -> Iterator[None]:
    started_at = datetime.now(timezone.utc)
    log.info("%s started at %s", name, started_at.isoformat())
    try:
        yield
    except Exception as error:
        log.error("%s failed: %s", name, error)
        raise StepFailedError([*steps, StepResult(name, started_at, False)]) from error
    steps.append(StepResult(name, started_at, True))
    log.info("%s succeeded", name)


def refresh_layers(
    responses: DataFrame, lake: Lake, processed_at: TimestampLike = None
) -> list[StepResult]:
    """Ingest `responses`, then transform the pending snapshots for their fetch dates.

    Other day partitions are not read, so the cost of a run is independent of the history's length.
    """
    steps: list[StepResult] = []
    with _track_step("ingest", steps):
        ingest(responses, lake)
    with _track_step("transform", steps):
        fetches = add_ingestion_timestamp(responses, col("fetched_at"))
        catch_up(lake.bronze.read_around(fetches), lake, processed_at)
    return steps
