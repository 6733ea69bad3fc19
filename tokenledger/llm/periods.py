"""Periodic runs in a text, and the maximal repeats within them.

If a prefix occurs again `period` bytes later, the text is periodic for `reach` bytes from the first
occurrence. Within such a run, the suffixes that start with the prefix differ only in how far the
periodicity extends, so a few integers can represent all of them.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tokenledger.llm.suffix_intervals import MIXED_BYTE, common_prefix_length


class OccurrenceSeries(NamedTuple):
    """A series of `times` evenly spaced occurrences of a prefix, beginning at `start`.

    No repeat that starts at one of them extends past `end`. Each is followed by another occurrence
    `period` bytes later. A period of 0 marks a single occurrence with no such successor.
    """

    start: int
    end: int
    times: int = 1
    period: int = 0
    reach: int = 0


class PeriodicRun(NamedTuple):
    """`copies` runs with the same period and length (`reach`), and the bytes `before` and `after` them."""

    reach: int
    before: int
    after: int
    copies: int


def group_into_series(
    text: bytes, end_by_start: Mapping[int, int], prefix_length: int
) -> Iterator[OccurrenceSeries]:
    """Group the occurrences of a prefix of `prefix_length` bytes into evenly spaced series.

    For evenly spaced occurrences in a periodic run, `end_by_start` only needs to contain the first two.
    """
    start, *remaining_starts = sorted(end_by_start)
    end = end_by_start[start]
    for next_start in remaining_starts:
        if next_start <= start:
            continue
        if next_start + prefix_length > end:
            yield OccurrenceSeries(start, end)
            start, end = next_start, end_by_start[next_start]
            continue
        period = next_start - start
        run_length = period + _common_prefix_length(text, start, next_start)
        count = (run_length - prefix_length) // period
        last_start = start + count * period
        end = end_by_start.get(last_start, end)
        yield OccurrenceSeries(start, end, count, period, run_length)
        start = last_start
    yield OccurrenceSeries(start, end)


def repeated(unit: bytes, length: int) -> bytes:
    """Repeat `unit` and truncate the result to `length` bytes."""
    return (unit * (length // len(unit) + 1))[:length] if length else b""


def find_periodic_repeats(
    unit: bytes, min_length: int, runs: Sequence[PeriodicRun]
) -> Iterator[tuple]:
    """Yield the MD5, length and occurrence count of each maximal repeat made up of repetitions of `unit`.

    A repeat is right-maximal at a length where the periodicity of some suffix ends, and left-maximal if
    the suffixes that extend that far are preceded by different bytes. Results are in ascending length order.
    """
    period, longest = len(unit), max(runs)
    left_contexts = [(run.reach, run.before) for run in runs]
    left_contexts.append((longest.reach - period, unit[-1]))
    limit = max(
        (
            reach
            for reach, byte in left_contexts
            if byte == MIXED_BYTE or byte != longest.before
        ),
        default=0,
    )
    if longest.copies == 1 or longest.after != MIXED_BYTE:
        limit = min(limit, longest.reach - 1)
    if limit < min_length:
        return

    counts_by_length = np.zeros(longest.reach + 1, np.int64)
    for run in runs:
        counts_by_length[run.reach : min_length - 1 : -period] += run.copies
    lengths = np.flatnonzero(counts_by_length[: limit + 1])
    cumulative_counts = np.cumsum(counts_by_length[::-1])[::-1]
    text = repeated(unit, limit)
    hasher = hashlib.md5(usedforsecurity=False)
    hashed_length = 0
    for length, occurrences in zip(
        lengths.tolist(), cumulative_counts[lengths].tolist()
    ):
        hasher.update(text[hashed_length:length])
        hashed_length = length
        yield hasher.digest(), length, occurrences


def _common_prefix_length(text: bytes, left: int, right: int) -> int:
    """Return the longest common prefix length of the suffixes at two offsets, in time linear in the result."""
    size = 256
    while (
        match_length := common_prefix_length(
            text[left : left + size], text[right : right + size]
        )
    ) == size:
        size *= 2
    return match_length
