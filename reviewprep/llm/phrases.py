"""Prefix-free parsing: split texts into phrases at trigger strings chosen by a rolling hash.

Follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A trigger is a short
string with a low hash, and each phrase ends with a trigger. Every suffix of the corpus is then a
suffix of a phrase followed by a suffix of the parse.

Only the first ``depth`` bytes of a suffix, its *window*, matter here. Each phrase therefore carries
just enough following bytes, its *lookahead*, to complete the windows that start in it. A window
with no trigger falls back to its lowest-hash substring, which bounds phrase length even in periodic
text. In both cases the cut point depends only on the window, so equal windows split identically.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reviewprep.llm.arrays import to_byte_buffer, is_run_start, concat_ranges

_BLOCK_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Byte ranges ``[start, stop)`` in documents keyed by ``(doc, variant)``."""

    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent ranges within each document."""
        order = np.lexsort((self.start, self.variant, self.doc))
        doc, variant, start, stop = (column[order] for column in self)
        doc_base = np.cumsum(is_run_start(doc, variant)) << 32
        max_stop = np.maximum.accumulate(doc_base + stop)
        first = np.flatnonzero(doc_base + start > np.append(0, max_stop)[:-1])
        return Spans(
            doc[first], variant[first], start[first], np.maximum.reduceat(stop, first)
        )


class Phrases(NamedTuple):
    """Phrase occurrences: the bytes ``[start, cut)``, with the lookahead ``[cut, stop)``.

    Each row of ``context`` holds both, zero-padded so that all cut points align at one column.
    """

    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    cut: np.ndarray
    context: np.ndarray

    @classmethod
    def concat(cls, batches: Iterable["Phrases"]) -> "Phrases":
        return cls(*map(np.concatenate, zip(*batches)))

    @property
    def size(self) -> int:
        return len(self.doc)

    def take(self, indices: np.ndarray) -> "Phrases":
        return Phrases(*(column[indices] for column in self))

    def places(self) -> np.ndarray:
        """Return dense ranks by corpus position. Matching rows of a duplicated document tie."""
        order = np.lexsort((self.cut, self.variant, self.doc))
        ranks = np.empty(self.size, np.int64)
        ranks[order] = np.cumsum(
            is_run_start(self.doc[order], self.variant[order], self.cut[order])
        )
        return ranks

    def without_copies(self) -> tuple["Phrases", Spans]:
        """Deduplicate by phrase and lookahead. Return first occurrences and spans of later ones."""
        hashes = hash_rows(self.context)
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        indices = np.flatnonzero(counts[group_ids] > 1)
        ranks = self.take(indices).places()
        order = np.lexsort((ranks, group_ids[indices]))
        indices, ranks = indices[order], ranks[order]
        is_first = is_run_start(group_ids[indices])
        first = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]

        candidates = self.take(indices)
        is_duplicate = ~is_first & (
            candidates.context == candidates.context[first]
        ).all(axis=1)
        for length in (
            candidates.cut - candidates.start,
            candidates.stop - candidates.cut,
        ):
            is_duplicate &= length == length[first]
        repeats = candidates.take(is_duplicate & (ranks > ranks[first]))
        deduped = self.take(np.delete(np.arange(self.size), indices[is_duplicate]))
        return (
            deduped,
            Spans(repeats.doc, repeats.variant, repeats.start, repeats.stop).merged(),
        )


@dataclass(frozen=True)
class Parsing:
    """A prefix-free parser for windows of ``depth`` bytes.

    Triggers are ``trigger_length`` bytes long and occur every ``spacing`` positions on average.
    """

    depth: int
    trigger_length: int
    spacing: int

    @classmethod
    def for_depth(cls, depth: int) -> "Parsing":
        """Choose triggers long enough to be rare in prose but short enough to keep phrases long."""
        return cls(depth, trigger_length=max(1, depth // 6), spacing=depth)

    @property
    def width(self) -> int:
        """Context width in bytes: the longest phrase and lookahead, rounded up to 64-bit words."""
        return -((self.trigger_length - 2 * self.depth) // 8) * 8

    def parse(self, documents: pa.RecordBatch) -> Iterator[Phrases]:
        """Parse the ``text`` column into phrases, one block of bytes at a time.

        Each window within a document belongs to exactly one phrase. Windows that cross a document
        boundary are excluded.
        """
        data, offsets = to_byte_buffer(documents["text"])
        doc = documents["doc"].to_numpy()
        variant = documents["variant"].to_numpy()
        for block_start in range(0, len(data) - self.depth + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + self.depth - 1]
            cuts = self._cuts(block)
            doc_bounds = offsets - block_start
            is_phrase_start = is_run_start(cuts)
            is_phrase_start[
                doc_bounds[(doc_bounds >= 0) & (doc_bounds < len(cuts))]
            ] = True
            start = np.flatnonzero(is_phrase_start)
            row = np.searchsorted(doc_bounds, start, "right") - 1
            stop = np.minimum(
                np.append(start[1:], len(cuts)) - 1 + self.depth, doc_bounds[row + 1]
            )
            has_full_window = stop - start >= self.depth
            row = row[has_full_window]
            start = start[has_full_window]
            stop = stop[has_full_window]
            cut = cuts[start].astype(np.int64)
            context_view = sliding_window_view(
                np.pad(block, (self.depth, self.width)), self.width
            )
            context = self._trimmed(context_view[cut], cut - start, stop - cut)
            doc_start = doc_bounds[row]
            yield Phrases(
                doc[row],
                variant[row],
                start - doc_start,
                stop - doc_start,
                cut - doc_start,
                context,
            )

    def trigger_hashes(self, phrases: Phrases) -> np.ndarray:
        """Hash each phrase's closing trigger. Phrases that share a window get the same hash."""
        return hash_rows(
            phrases.context[:, self.depth - self.trigger_length : self.depth]
        )

    def single_windows(self, phrases: Phrases) -> Phrases:
        """Explode phrases into one row per window."""
        counts = phrases.stop - phrases.start - self.depth + 1
        start = concat_ranges(phrases.start, counts)
        stop = start + self.depth
        exploded = phrases.take(np.repeat(np.arange(phrases.size), counts))
        context = self._trimmed(
            exploded.context, exploded.cut - start, stop - exploded.cut
        )
        return exploded._replace(start=start, stop=stop, context=context)

    def _cuts(self, block: np.ndarray) -> np.ndarray:
        """Return the end offset of the first trigger in each window."""
        hashes = _rolling_hashes(block, self.trigger_length)
        # All triggers tie for the lowest hash, and the position in the low 32 bits breaks ties.
        min_keys = (
            np.maximum(hashes, (2**32 - 1) // self.spacing).astype(np.uint64) << 32
        )
        min_keys |= np.arange(len(min_keys), dtype=np.uint64)
        covered = 1
        num_positions = self.depth - self.trigger_length + 1
        while step := min(covered, num_positions - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered += step
        return min_keys.astype(np.uint32) + self.trigger_length

    def _trimmed(
        self, context: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Zero all bytes outside ``[cut - before, cut + after)`` in each context row."""
        masks = sliding_window_view(
            np.repeat(np.uint8([255, 0]), self.width), self.width
        )[::-1]
        return context & masks[self.depth + after] & ~masks[self.depth - before]


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a non-negative 63-bit hash of each row of a byte matrix."""
    if rows.shape[1] % 8:
        rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))
    words = np.ascontiguousarray(rows).view(np.uint64)
    mixed = (words ^ (words >> 29)) @ np.cumprod(
        np.full(words.shape[1], _HASH_MULTIPLIER)
    )
    mixed = (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> 32)) >> 1).astype(np.int64)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``length``-byte substring by recursive doubling."""
    if length == 1:
        return (data + np.uint32(1)) * np.uint32(_HASH_BASE)
    tail_len = 1 if length % 2 else length // 2
    heads = _rolling_hashes(data, length - tail_len)
    tails = heads if 2 * tail_len == length else _rolling_hashes(data, tail_len)
    return (
        heads[:-tail_len] * np.uint32(pow(_HASH_BASE, tail_len, 2**32))
        + tails[length - tail_len :]
    )
