"""Approximate string matching within a maximum edit distance, using the q-gram lemma.

If a pattern of m characters occurs with at most k edits, at least m + 1 - q (k + 1) of its q-grams
are intact, and they lie on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; the banded filter
follows Rasmussen, Stoye and Myers, 2006). Aligning only the diagonal bands with that many shared
q-grams therefore misses no matches. To match every window of a longer pattern, the pattern is
indexed once and the bound is applied to a sliding window along each band.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    batch_slices,
    range_indices,
    concat_ranges,
    run_starts,
)

_SPACE = ord(" ")
_PADDING = 0
_MULTIPLIER = np.uint32(0x9E3779B1)

_HITS_AT_ONCE = 2**20
_BAND_BATCH_SIZE = 4096


class Normaliser:
    """Lowercases text and collapses each run of non-alphanumeric characters into one space."""

    def __init__(self) -> None:
        self._folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._folded[:0x10000] = [
            ord(character.lower()[0]) if character.isalnum() else _SPACE
            for character in map(chr, range(0x10000))
        ]

    def text(self, data: bytes) -> str:
        """Normalise a single text."""
        return self.joined([data], 0).tobytes().decode("utf-32-le").strip()

    def joined(self, texts: Iterable[bytes], padding: int) -> np.ndarray:
        """Concatenate the normalised texts as code points, with ``padding`` zeros around each."""
        padded = [
            data.decode(errors="replace") + " " * padding for data in (b"", *texts)
        ]
        symbols = self._folded.take(_code_points("".join(padded)))
        ends = np.cumsum([len(text) for text in padded])
        symbols[concat_ranges(ends - padding, np.full(len(ends), padding))] = _PADDING
        return symbols[run_starts(symbols) | (symbols != _SPACE)]


class QGramIndex:
    """An index of normalised patterns, matching passages within ``error_rate`` edits per character.

    A *passage* is any ``window``-character substring of a pattern, or the whole pattern if it is
    shorter or no window is set. Passage ids are assigned by pattern, then by start offset.
    """

    def __init__(
        self,
        patterns: Sequence[str],
        q: int,
        error_rate: float,
        window: int | None = None,
    ):
        self._q, self._normaliser = q, Normaliser()
        pattern_lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._longest = pattern_lengths.max(initial=q)
        self._lengths = np.minimum(pattern_lengths, window or self._longest)
        self._passage_counts = pattern_lengths - self._lengths + 1
        self.passage_bounds = lengths_to_offsets(self._passage_counts)
        self._budgets = max_edits(self._lengths, error_rate)
        self._needed = min_intact_qgrams(self._lengths, q, error_rate)
        # Strip width in diagonals. A band spans two adjacent strips, so bands overlap by half.
        self._strip = self._budgets.max(initial=1)
        symbols = _code_points(
            "".join(pattern.ljust(self._longest) for pattern in patterns)
        )
        self._patterns = symbols.reshape(-1, self._longest)

        counts = pattern_lengths - q + 1
        pattern_ids = range_indices(counts)
        offsets = concat_ranges(0, counts)
        grams = _gram_hashes(symbols, q)[pattern_ids * self._longest + offsets]
        order = np.argsort(grams)
        self._grams = grams[order]
        self._owner = pattern_ids[order]
        self._offset = offsets[order]
        slot_bits = min(len(grams).bit_length() + 3, 23)
        self._shift = np.uint32(32 - slot_bits)
        sizes = np.bincount(grams >> self._shift, minlength=2**slot_bits)
        self._slot_sizes = sizes.astype(np.int32)
        self._slot_ends = np.cumsum(sizes, dtype=np.int32)

    def find(self, texts: Sequence[bytes]) -> list[dict[int, int]]:
        """Return a mapping from matched passage id to minimum edit distance for each text."""
        padding = 3 * self._strip
        symbols = self._normaliser.joined(texts, padding)
        text_starts = np.flatnonzero(symbols == _PADDING)[padding - 1 :: padding] + 1
        results: list[dict[int, int]] = [{} for _ in texts]
        for pattern_ids, starts, diagonals in self._promising_passages(symbols):
            distances, ends = self._align(symbols, pattern_ids, starts, diagonals)
            passage_ids = self.passage_bounds[pattern_ids] + starts
            matches = np.column_stack(
                [np.searchsorted(text_starts, ends) - 1, passage_ids, distances]
            )
            for text_id, passage_id, distance in matches[
                distances <= self._budgets[pattern_ids]
            ].tolist():
                results[text_id][passage_id] = min(
                    distance, results[text_id].get(passage_id, distance)
                )
        return results

    def _promising_passages(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pattern ids, starts and first diagonals of passages meeting the bound in a band."""
        for pattern_ids, diagonals, hit_mask in self._promising_bands(symbols):
            prefix_sums = np.pad(hit_mask.cumsum(axis=1), ((0, 0), (1, 0)))
            counts = self._passage_counts[pattern_ids]
            bands = range_indices(counts)
            starts = concat_ranges(0, counts)
            ends = starts + self._lengths[pattern_ids[bands]] - self._q + 1
            hit_counts = prefix_sums[bands, ends] - prefix_sums[bands, starts]
            candidates = np.flatnonzero(hit_counts >= self._needed[pattern_ids[bands]])
            for batch_start in range(0, len(candidates), _BAND_BATCH_SIZE):
                batch = candidates[batch_start : batch_start + _BAND_BATCH_SIZE]
                yield pattern_ids[bands[batch]], starts[batch], diagonals[bands[batch]]

    def _promising_bands(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate bands whose total hit count meets the q-gram bound.

        Each band has a pattern id, a first diagonal and a mask of the pattern q-grams it contains.
        """
        strips_per_pattern = (len(symbols) + self._longest) // self._strip + 2
        for entries, positions in self._shared_qgrams(symbols):
            offsets = self._offset[entries]
            hit_strips = (positions - offsets + self._longest) // self._strip
            hit_keys = self._owner[entries] * strips_per_pattern + hit_strips
            sorted_hits = np.sort(hit_keys * self._longest + offsets)
            group_starts = np.flatnonzero(run_starts(sorted_hits // self._longest))
            keys = sorted_hits[group_starts] // self._longest
            hit_counts = np.diff(group_starts, append=len(sorted_hits))
            hit_counts[:-1] += hit_counts[1:] * (np.diff(keys) == 1)
            candidates = np.flatnonzero(
                hit_counts >= self._needed[keys // strips_per_pattern]
            )
            for batch_start in range(0, len(candidates), _BAND_BATCH_SIZE):
                batch = candidates[batch_start : batch_start + _BAND_BATCH_SIZE]
                pattern_ids, strips = np.divmod(keys[batch], strips_per_pattern)
                hit_mask = np.zeros((len(batch), self._longest), bool)
                band_hits = sorted_hits[
                    concat_ranges(group_starts[batch], hit_counts[batch])
                ]
                hit_mask[
                    range_indices(hit_counts[batch]), band_hits % self._longest
                ] = True
                yield pattern_ids, strips * self._strip - self._longest, hit_mask

    def _shared_qgrams(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching index entries and text positions. Batches overlap so no match is split."""
        grams = _gram_hashes(symbols, self._q)
        slots = grams >> self._shift
        sizes = self._slot_sizes.take(slots)
        candidates = np.flatnonzero(sizes)
        for batch in batch_slices(sizes[candidates], _HITS_AT_ONCE):
            overlap_end = candidates[batch.stop - 1] + self._longest + self._strip
            positions = candidates[
                batch.start : np.searchsorted(candidates, overlap_end)
            ]
            counts = sizes[positions]
            entries = concat_ranges(self._slot_ends[slots[positions]] - counts, counts)
            positions = np.repeat(positions, counts)
            is_match = self._grams[entries] == grams[positions]
            yield entries[is_match], positions[is_match]

    def _align(
        self,
        symbols: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance within its band and the match's end position.

        An alignment may extend below the diagonal of its lowest intact q-gram, so the preceding
        strip is included.
        """
        width = 3 * self._strip
        lengths = self._lengths[pattern_ids]
        columns = np.arange(width, dtype=np.int32)
        band_starts = diagonals + starts - self._strip
        rows = np.arange(lengths.max())
        text = symbols.take(
            band_starts[:, None] + np.arange(len(rows) + width), mode="clip"
        )
        costs = np.zeros((len(pattern_ids), width), np.int32)
        for row, pattern_symbols in enumerate(
            self._patterns[pattern_ids[:, None], starts[:, None] + rows].T
        ):
            row_costs = costs + (text[:, row : row + width] != pattern_symbols[:, None])
            np.minimum(row_costs[:, :-1], costs[:, 1:] + 1, out=row_costs[:, :-1])
            row_costs = np.minimum.accumulate(row_costs - columns, axis=1) + columns
            costs = np.where((row < lengths)[:, None], row_costs, costs)
        return costs.min(axis=1), band_starts + lengths + costs.argmin(axis=1)


def max_edits(lengths: np.ndarray, error_rate: float) -> np.ndarray:
    """Return the maximum number of edits allowed for each pattern length."""
    return np.floor(np.round(lengths * error_rate, 9)).astype(np.int64)


def min_intact_qgrams(lengths: np.ndarray, q: int, error_rate: float) -> np.ndarray:
    """Return a lower bound on intact q-grams for each pattern length, for any edit positions."""
    return lengths + 1 - q * (max_edits(lengths, error_rate) + 1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _gram_hashes(symbols: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(symbols) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes
