"""A merge-on-read table that a stream can update without a full rewrite per micro-batch."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from jointstats.operators.rows import union_all
from jointstats.runtime import create_local_dataframe
from jointstats.sources.dataset import Dataset

PARTS_PER_MERGE = 16


class ChangeLog:
    """A table stored as per-batch changes, which `fold` merges at read time.

    `fold` must preserve `schema` and give the same result when applied incrementally, for example
    by keeping the latest row per key or summing increments. A batch normally writes only its own
    rows. Compaction is tiered: by default, every 16th batch writes one part covering the last 16
    batches, every 256th batch one covering the last 256, and so on. This keeps write amplification
    logarithmic and leaves readers few parts to merge. Each part is named `<last>-<first>` after
    its batch range, and a replayed batch overwrites its own part.
    """

    def __init__(
        self,
        dataset: Dataset,
        schema: StructType | str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
        parts_per_merge: int = PARTS_PER_MERGE,
    ) -> None:
        self._dataset = dataset
        self._schema = schema
        self._fold = fold
        self._parts_per_merge = parts_per_merge

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch's changes, compacting earlier parts when due."""
        span = 1
        while (batch_id + 1) % (span * self._parts_per_merge) == 0:
            span *= self._parts_per_merge
        first_id = batch_id
        if span > 1 and (
            to_merge := self._part_names(batch_id - 1, batch_id + 1 - span)
        ):
            changes = self._fold(
                union_all([changes, *(self._dataset[name] for name in to_merge)])
            )
            _, first_id = _parse_batch_range(to_merge[-1])
        self._dataset.write(f"{batch_id:012d}-{first_id:012d}", changes)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        parts = [self._dataset[name] for name in self._part_names()]
        return self._fold(
            union_all(
                parts or [create_local_dataframe(self._dataset.spark, [], self._schema)]
            )
        )

    def superseded(self) -> list[str]:
        """Return the paths of parts that are no longer needed for reads or batch replay."""
        names = self._dataset.folder.names()
        latest_id, _ = max(map(_parse_batch_range, names), default=(0, 0))
        older_parts = {
            name for name in names if _parse_batch_range(name)[0] < latest_id
        }
        unused_parts = older_parts.difference(self._part_names(latest_id - 1))
        return [(self._dataset.folder / name).path for name in sorted(unused_parts)]

    def _part_names(
        self, max_batch_id: float = math.inf, min_batch_id: int = 0
    ) -> list[str]:
        """Return non-overlapping committed parts covering the given batch range, newest first."""
        names = []
        for name in reversed(self._dataset.folder.names()):
            last_id, first_id = _parse_batch_range(name)
            if min_batch_id <= last_id <= max_batch_id and name in self._dataset:
                names.append(name)
                max_batch_id = first_id - 1
        return names


def _parse_batch_range(part: str) -> tuple[int, int]:
    last_id, first_id = part.split("-")
    return int(last_id), int(first_id)
