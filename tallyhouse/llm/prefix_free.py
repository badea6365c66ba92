"""Suffix array construction using prefix-free parsing.

Based on Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-Free Parsing for Building Big
BWTs", 2019. A *trigger* is a short string whose rolling hash is a multiple of a modulus. A *phrase*
runs from the start of one trigger to the end of the next, so identical text yields identical
phrases at any offset. Only the distinct phrases (the *dictionary*) and the sequence of phrase ids
(the *parse*) are suffix-sorted, and for repetitive text both are far shorter than the input.

Texts are concatenated in ``data``, with boundary offsets in ``bounds``. Suffixes never cross a
text boundary.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    RollingHash,
    flatten_bytes,
    range_indices,
    concat_ranges,
    run_starts,
    substrings,
)

# Number of 9-bit symbols (a byte or an end-of-phrase marker) that fit in one int64 sort key.
_PACKED_BYTES = 7

_COMPARISON_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Parser:
    """A prefix-free parser with ``window``-byte triggers, about one per ``modulus`` windows."""

    window: int = 10
    modulus: int = 16

    def is_trigger(self, window_hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the window hashes that are triggers."""
        return window_hashes % np.uint64(self.modulus) == 0

    def phrases(
        self, hashes: RollingHash, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset and end offset of every phrase, in order."""
        triggers = np.flatnonzero(self.is_trigger(hashes.windows(self.window)))
        text_ends = bounds[np.searchsorted(bounds, triggers, "right")]
        is_phrase_start = np.zeros(bounds[-1] + 1, bool)
        is_phrase_start[triggers[triggers + self.window <= text_ends]] = True
        is_phrase_start[bounds] = True
        offsets = np.flatnonzero(is_phrase_start)
        text_ids = np.searchsorted(bounds, offsets[:-1], "right") - 1
        return (
            text_ids,
            offsets[:-1],
            np.minimum(offsets[1:] + self.window, bounds[text_ids + 1]),
        )

    def suffix_keys(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return an integer sort key for the suffix starting at each byte of each text.

        A suffix consists of a phrase suffix followed by whole phrases. A phrase suffix ends in a
        trigger and has no interior trigger, so it is never a proper prefix of another. Suffixes
        can therefore be ordered by the dictionary rank of their phrase suffix, with ties broken
        by the rank of the remaining parse.
        """
        text_ids, starts, ends = self.phrases(RollingHash(data), bounds)
        encoded = substrings(data, starts, ends - starts).dictionary_encode()
        dictionary, entry_bounds = flatten_bytes(encoded.dictionary)
        entry_offsets = entry_bounds[encoded.indices.to_numpy()]
        dictionary_ranks = _byte_suffix_ranks(dictionary, entry_bounds)

        text_ends = np.searchsorted(text_ids, text_ids, "right")
        parse_ranks = _suffix_ranks(dictionary_ranks[entry_offsets], 1, text_ends)
        next_parse_ranks = _lookahead(parse_ranks, np.arange(len(starts)), 1, text_ends)

        phrase_strides = np.diff(starts, append=len(data))
        phrase_suffix_ranks = dictionary_ranks[
            concat_ranges(entry_offsets, phrase_strides)
        ]
        return phrase_suffix_ranks * (len(starts) + 1) + np.repeat(
            next_parse_ranks, phrase_strides
        )

    def repeated_windows(
        self, data: np.ndarray, bounds: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the offsets that start a duplicated ``length``-byte window of a text.

        Identical windows are adjacent in the suffix array, where they are compared byte for byte.
        """
        starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))
        is_repeated = np.zeros(len(data), bool)
        if not len(starts):
            return is_repeated
        suffix_array = starts[np.argsort(self.suffix_keys(data, bounds)[starts])]
        windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
        for batch_start in range(0, len(suffix_array), _COMPARISON_BATCH_SIZE):
            positions = suffix_array[
                batch_start : batch_start + _COMPARISON_BATCH_SIZE + 1
            ]
            contents = windows[positions]
            duplicates = np.flatnonzero(contents[1:] == contents[:-1])
            is_repeated[positions[duplicates]] = is_repeated[
                positions[duplicates + 1]
            ] = True
        return is_repeated


def _byte_suffix_ranks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    positions = np.arange(len(data))
    limits = bounds[1:][range_indices(np.diff(bounds))]
    symbols = data.astype(np.int64)
    packed = np.zeros(len(data), np.int64)
    for offset in range(_PACKED_BYTES):
        packed = packed << 9 | _lookahead(symbols, positions, offset, limits)
    return _suffix_ranks(packed, _PACKED_BYTES, limits)


def _suffix_ranks(keys: np.ndarray, depth: int, limits: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Equal suffixes share their lowest rank.

    ``keys`` orders the suffixes by their first ``depth`` symbols, and ``limits`` holds their end
    offsets. Each pass sorts only the suffixes that are still tied and not yet exhausted.
    """
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = run_starts(keys[order])
        positions = np.arange(len(tied))
        old_group_starts = np.maximum.accumulate(positions * run_starts(ranks[tied]))
        ranks[tied] += (
            np.maximum.accumulate(positions * is_group_start) - old_group_starts
        )
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton & (tied + depth <= limits[tied])]
        keys = ranks[tied] * (len(ranks) + 1) + _lookahead(
            ranks, tied, depth, limits[tied]
        )
        depth *= 2
    return ranks


def _lookahead(
    values: np.ndarray, positions: np.ndarray, offset: int, limits: np.ndarray
) -> np.ndarray:
    """Return ``values[positions + offset] + 1``, or 0 where the index is at or past its limit."""
    return (values.take(positions + offset, mode="clip") + 1) * (
        positions + offset < limits
    )
