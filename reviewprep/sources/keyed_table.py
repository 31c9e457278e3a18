"""A merge-on-read Parquet table with upserts, for clusters without a transactional table format.

Each batch of changes is written to its own folder (a part), so upsert cost depends on the batch
size rather than the table size, and replaying a batch overwrites it. Readers merge the committed
parts by key. ``compact`` keeps the number of parts small.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns
from reviewprep.operators.joins import JoinSide, join
from reviewprep.operators.versions import max_row_per_key
from reviewprep.storage import Storage, escape_glob_path, write_with_success_marker

_BATCH = "_batch"
_KEY = "_key"
_PART_NAME = re.compile(r"batches-(\d+)-(\d+)")


class _Part(NamedTuple):
    """A folder with one row per key changed in batches ``first`` through ``last``."""

    first: int
    last: int
    path: str

    def replaces(self, other: "_Part") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class KeyedTable:
    """A single-writer table with one current row per key.

    By default the row from the latest batch is kept. A custom ``merge`` function may instead reduce
    the stored rows to one per key; it must give the same result when applied incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._storage = Storage(spark, folder)
        self._folder = folder
        # Wrapping the keys in a struct makes the join null-safe.
        self._key = F.struct(quoted_columns(keys))
        self._merge = merge or (lambda df: max_row_per_key(df, keys, [_BATCH]))

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df``, which must have one row per key. New batch IDs must increase."""
        self._write(updates_df, batch_id, batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, ignoring in-progress and aborted batches."""
        parts = self._current_parts()
        if not parts:
            raise FileNotFoundError(f"No batch has been written to {self._folder}")
        return self._read(parts)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, if any."""
        return max((part.last for part in self._current_parts()), default=None)

    def compact(self, min_parts: int = 8) -> None:
        """Merge the newest parts, from the oldest that is no larger than all later parts combined.

        A row is therefore rewritten only when the size of its part doubles, so both the number of
        parts and the write amplification grow logarithmically with the table size.
        """
        parts = self._current_parts()
        sizes = [self._storage.size(part.path) for part in parts]
        for start in range(len(parts) - max(min_parts, 2) + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._write(
                    self._read(parts[start:]), parts[start].first, parts[-1].last
                )
                return

    def superseded(self) -> list[str]:
        """Return the paths of the parts replaced by compaction.

        They are left in place, since a reader may still be using them; a retention job can expire
        them.
        """
        current = self._current_parts()
        return [
            old.path
            for old in self._parts()
            if any(new.replaces(old) for new in current)
        ]

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        """Merge parts by key, without shuffling rows whose key is only in the largest part.

        This requires broadcasting the other parts' keys; if they do not fit, all rows are merged.
        """
        *others, largest = sorted(parts, key=lambda part: self._storage.size(part.path))
        if not others:
            return self._scan(parts).drop(_BATCH)
        changed_keys = JoinSide.stored(self._scan(others).select(self._key.alias(_KEY)))
        if not changed_keys.fits_broadcast:
            return self._merge(self._scan(parts)).drop(_BATCH)
        base_df = self._scan([largest]).withColumn(_KEY, self._key)
        unmatched_df, matched_df = (
            join(base_df, changed_keys, [_KEY], how).drop(_KEY)
            for how in ("left_anti", "left_semi")
        )
        merged_df = self._merge(matched_df.unionByName(self._scan(others)))
        return unmatched_df.drop(_BATCH).unionByName(merged_df.drop(_BATCH))

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._spark.read.parquet(
            *[escape_glob_path(part.path) for part in parts]
        )

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        batch_df = df.withColumn(_BATCH, F.lit(last).cast("long"))
        write_with_success_marker(
            batch_df, f"{self._folder}/batches-{first:010d}-{last:010d}"
        )

    def _parts(self) -> list[_Part]:
        """List all parts, newest first, breaking ties by widest batch range."""
        entries = (
            self._storage.entries(self._folder)
            if self._storage.exists(self._folder)
            else []
        )
        matches = [(_PART_NAME.fullmatch(entry.name), entry.path) for entry in entries]
        parts = [
            _Part(int(match[1]), int(match[2]), path)
            for match, path in matches
            if match
        ]
        return sorted(parts, key=lambda part: (-part.last, part.first))

    def _current_parts(self) -> list[_Part]:
        """List the committed parts not superseded by another committed part, oldest first."""
        current: list[_Part] = []
        for part in self._parts():
            if (
                not current or part.last < current[0].first
            ) and self._storage.is_marked(part.path):
                current.insert(0, part)
        return current
