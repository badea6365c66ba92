"""Segmentation of texts into paragraphs long enough to compare, regardless of line length.

A line of at least ``min_words`` words is a paragraph. Shorter lines are merged into paragraphs,
which may overlap:

- A block of short lines between blank or long lines is a paragraph, as in hard-wrapped prose.
- A run of short lines, with or without blank lines, is split at content-defined line boundaries.
  Two copies of a dialogue or list are therefore split identically, except near their differences.
- A run of fewer than ``min_words`` words is extended with context from the adjacent long line. The
  context is limited so that it cannot cause a match on its own, so a heading is never removed just
  because the paragraph below it is a duplicate.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import run_starts
from tallyhouse.llm.minhash import Similarity


def paragraph_spans(
    rows: np.ndarray,
    lines: np.ndarray,
    shingles: np.ndarray,
    min_words: int,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and word count of each paragraph.

    The arrays have one entry per word: ``rows`` holds its text index, ``lines`` its line number,
    and ``shingles`` the hash of the shingle that starts at it.
    """
    offsets = np.flatnonzero(run_starts(rows, lines))
    counts = np.diff(offsets, append=len(rows))
    is_short = counts < min_words
    spans = set(
        zip(offsets[~is_short].tolist(), (offsets + counts)[~is_short].tolist())
    )

    def iter_short_runs(*group_keys: np.ndarray) -> Iterator[list[int]]:
        """For each run of short lines, yield the word offsets of its line starts and its end."""
        runs = np.flatnonzero(run_starts(rows[offsets], is_short, *group_keys)).tolist()
        bounds = [*offsets.tolist(), len(rows)]
        return (
            bounds[i : end + 1]
            for i, end in pairwise([*runs, len(offsets)])
            if is_short[i]
        )

    spans.update(
        (r[0], r[-1]) for r in iter_short_runs(lines[offsets] - np.arange(len(offsets)))
    )
    for start, *candidates, end in iter_short_runs():
        if end - start >= min_words:
            candidates = [
                pos for pos in candidates if pos + similarity.shingle_words <= end
            ]
            splits = _cuts(candidates, shingles, min_words)
            splits = [
                pos for pos in splits if start + min_words <= pos <= end - min_words
            ]
            spans.update(pairwise([start, *splits, end]))
        elif end < len(rows) and rows[end] == rows[start]:
            adjacent_words = counts[np.searchsorted(offsets, end)]
            spans.add(
                (
                    start,
                    end + _max_context_words(end - start, adjacent_words, similarity),
                )
            )
        elif start > 0 and rows[start - 1] == rows[start]:
            adjacent_words = counts[np.searchsorted(offsets, start) - 1]
            spans.add(
                (
                    start - _max_context_words(end - start, adjacent_words, similarity),
                    end,
                )
            )
    starts, ends = np.array(sorted(spans), np.int64).reshape(-1, 2).T
    is_long_enough = ends - starts >= min_words
    return starts[is_long_enough], (ends - starts)[is_long_enough]


def _cuts(line_starts: list[int], shingles: np.ndarray, distance: int) -> list[int]:
    """Return the line starts whose shingle hash is the local minimum within ``distance`` words."""
    suppressed, nearby = set(), []
    for start in line_starts:
        nearby = [prev for prev in nearby if start - prev < distance]
        suppressed.update(
            start if shingles[prev] <= shingles[start] else prev for prev in nearby
        )
        nearby.append(start)
    return [start for start in line_starts if start not in suppressed]


def _max_context_words(
    run_words: int, adjacent_words: int, similarity: Similarity
) -> int:
    """Return how many adjacent words can extend a run with their share below the threshold."""
    threshold = similarity.threshold
    if threshold >= 1:
        return adjacent_words
    shingles_to_match = math.ceil(round(run_words * threshold / (1 - threshold), 6))
    return min(adjacent_words, shingles_to_match + similarity.shingle_words - 2)
