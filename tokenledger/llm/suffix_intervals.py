"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form an LCP (longest common prefix) interval, and these intervals
nest as a tree. An interval's prefix is right-maximal: extending it to the right loses an occurrence. If
its suffixes are preceded by different bytes, it is also left-maximal, and therefore a maximal repeat.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

# Sentinel for suffixes preceded by different bytes. Also marks the start of a text, which matches nothing.
MIXED_BYTE = -1


class Suffix(NamedTuple):
    """A deduplicated suffix with its occurrence count (`copies`) and preceding byte (`before`)."""

    text: bytes
    before: int
    copies: int
    label: Any = None


class LcpInterval(NamedTuple):
    """The suffixes in the range [`first`, `end`), which share a prefix of `length` bytes."""

    first: int
    end: int
    length: int


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def maximal_intervals(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[LcpInterval]:
    """Yield the LCP intervals of the maximal repeats in sorted suffixes, children before parents.

    The stack holds the open intervals as (length, first suffix index, preceding byte).
    """
    lcp_array = [
        common_prefix_length(suffix.text, next_suffix.text)
        for suffix, next_suffix in pairwise(suffixes)
    ]
    stack = [(0, 0, MIXED_BYTE)]
    for idx, (suffix, lcp) in enumerate(zip(suffixes, [*lcp_array, 0])):
        first, prev_byte = idx, suffix.before
        if suffix.copies > 1 and len(suffix.text) > stack[-1][0]:
            stack.append((len(suffix.text), first, prev_byte))
        while stack and stack[-1][0] >= lcp:
            length, first, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else MIXED_BYTE
            if length > lcp and length >= min_length and prev_byte == MIXED_BYTE:
                yield LcpInterval(first, idx + 1, length)
        stack.append((lcp, first, prev_byte))
