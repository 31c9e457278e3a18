"""Sort the suffixes that start in a bucket of phrases to find repeated substrings.

Corpus suffixes are sorted first by their phrase suffix, as ranked by the dictionary's suffix array,
and then by the following suffix of the parse. The suffixes of each phrase are therefore sorted only
once, regardless of how often the phrase occurs.
"""

from typing import NamedTuple

import numpy as np

from reviewprep.llm.arrays import is_run_start, concat_ranges
from reviewprep.llm.phrases import Phrases, Spans


class SortedRows(NamedTuple):
    """Dense ``rank`` of byte rows, with their longest common prefix (LCP) array in ``common``."""

    rank: np.ndarray
    common: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray) -> "SortedRows":
        rows, width = np.ascontiguousarray(rows), rows.shape[1]
        order = np.argsort(rows.view(f"S{width}").ravel())
        sorted_rows = rows[order]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        lcp = mismatches.argmax(axis=1)
        is_new_rank = mismatches[np.arange(len(lcp)), lcp]
        rank = np.zeros(len(rows), np.int64)
        rank[order[1:]] = np.cumsum(is_new_rank)
        return cls(rank, lcp[is_new_rank], width)

    def longest_shared(self) -> np.ndarray:
        """Return each row's maximum LCP length with any other row."""
        max_lcp = np.maximum(np.append(self.common, 0), np.append(0, self.common))
        return np.where(np.bincount(self.rank) > 1, self.width, max_lcp)[self.rank]

    def shared(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the LCP length of each rank pair ``low <= high`` using a range minimum query."""
        lcp = np.full(len(low), self.width)
        range_min = self.common
        range_size = 1
        pairs = np.arange(len(low))
        while len(pairs := pairs[high[pairs] - low[pairs] >= range_size]):
            lcp[pairs] = np.minimum(
                range_min[low[pairs]], range_min[high[pairs] - range_size]
            )
            range_min = np.minimum(range_min[:-range_size], range_min[range_size:])
            range_size = 2 * range_size
        return lcp


def suffix_ranks(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling.

    ``suffix_lengths`` is the number of symbols from each position to the end of its string. Equal
    suffixes of different strings get equal ranks.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < suffix_lengths.max():
        next_ranks = np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        ranks = ranks * (ranks.max() + 1) + next_ranks
        if ranks.max() >= 2**31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        prefix_length *= 2
    return ranks


def find_repeated_windows(phrases: Phrases, depth: int) -> Spans:
    """Return the byte spans of all windows in ``phrases`` that duplicate an earlier window."""
    min_lengths, max_lengths = _candidate_suffix_lengths(phrases, depth)
    candidates = np.flatnonzero(min_lengths <= max_lengths)
    phrases = phrases.take(candidates)
    min_lengths = min_lengths[candidates]
    max_lengths = max_lengths[candidates]
    if not phrases.size:
        return Spans(phrases.doc, phrases.variant, phrases.start, phrases.stop)

    # A corpus suffix is identified by a phrase occurrence and its length within that phrase.
    counts = max_lengths - min_lengths + 1
    occurrence = np.repeat(np.arange(phrases.size), counts)
    length = concat_ranges(min_lengths, counts)
    dictionary_ranks, phrase_end = _sort_dictionary(
        phrases.context[:, :depth], max_lengths
    )
    parse = SortedRows.of(phrases.context[:, depth:])
    head_rank = dictionary_ranks[phrase_end[occurrence] - length]
    tail_rank = parse.rank[occurrence]
    order = np.argsort(head_rank * phrases.size + tail_rank)
    occurrence = occurrence[order]
    length = length[order]
    head_rank = head_rank[order]
    tail_rank = tail_rank[order]

    is_group_start = is_run_start(head_rank)
    ties = np.flatnonzero(~is_group_start)
    is_group_start[ties] = (
        length[ties] + parse.shared(tail_rank[ties - 1], tail_rank[ties]) < depth
    )
    positions = phrases.places()[occurrence]
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
    is_duplicate = positions > first_positions[np.cumsum(is_group_start) - 1]
    duplicates = occurrence[is_duplicate]
    start = phrases.cut[duplicates] - length[is_duplicate]
    return Spans(
        phrases.doc[duplicates], phrases.variant[duplicates], start, start + depth
    ).merged()


def _candidate_suffix_lengths(
    phrases: Phrases, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's minimum and maximum suffix length whose window could be a duplicate.

    Another phrase must end with the same suffix, and another right context must start with the
    rest of the window.
    """
    left_match = SortedRows.of(phrases.context[:, depth - 1 :: -1]).longest_shared()
    right_match = SortedRows.of(phrases.context[:, depth:]).longest_shared()
    return (
        depth - np.minimum(right_match, phrases.stop - phrases.cut),
        np.minimum(left_match, phrases.cut - phrases.start),
    )


def _sort_dictionary(
    phrase_bytes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix ranks of the concatenated distinct phrases and each row's end offset."""
    entry_ids = SortedRows.of(phrase_bytes).rank
    sizes, entry_rows = np.zeros((2, entry_ids.max() + 1), np.int64)
    np.maximum.at(sizes, entry_ids, lengths)
    entry_rows[entry_ids] = np.arange(len(entry_ids))
    suffix_lengths = -concat_ranges(-sizes, sizes)
    symbols = phrase_bytes[np.repeat(entry_rows, sizes), -suffix_lengths]
    return suffix_ranks(symbols, suffix_lengths), np.cumsum(sizes)[entry_ids]
