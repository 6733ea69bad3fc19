"""Detect credentials in text using known secret patterns and Shannon entropy."""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tokenledger.llm.grams import lengths_to_offsets
from tokenledger.llm.tables import doc_id, text_bytes
from tokenledger.llm.tasks import map_chunks, decode_utf8


class SecretPattern(NamedTuple):
    """A regex rule: a match of `pattern` is a secret if its capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """An entropy rule: flag `window` characters from `alphabet` with at least `min_bits` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Matches assignments to credential-like names, cloud access key ids, and long hexadecimal tokens.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", group=0, min_length=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", group=0, min_length=24),
)

# Ordered from smallest alphabet to largest. Smaller alphabets have lower maximum entropy, so each class
# has its own threshold, which about 95% of random windows pass.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_bits=3.0),
    CharacterClass("entropy_base32", "A-Z2-7", window=20, min_bits=3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, min_bits=4.0),
)

# High-entropy strings that are not secrets: UUIDs, integrity hashes, embedded images, and path
# components that contain placeholders or sequential characters.
ALLOW_LIST = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)-.*",
    r"^(iVBORw0KGgo|/9j/|R0lGOD).*",
    r"(?i)(?<![^/])[^/]*(example|placeholder|changeme|abcdefghij|0123456789)[^/]*",
)

_FIXED_POINT_SCALE = 2**44

_SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long>>, n_allowed long"
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's `secrets` as (kind, start, end) spans, sorted by start and then kind.

    Offsets are in code points, end exclusive. Matches of `SECRET_PATTERNS` are always reported in full.
    In addition, every run of characters from `classes` that contains both a letter and a digit is a
    candidate. Each class scans it with a sliding window, and overlapping high-entropy windows are merged
    into one span, unless a narrower class already covers that span. Windows that overlap an `allow_list`
    match in the candidate are ignored. `n_allowed` counts the candidates with at least one such window.

    Null text is treated as empty and has no secrets. Each input row produces one output row, including
    duplicates and rows with a null id. The scan is linear in text length and requires no shuffle.
    """
    scan_fn = partial(
        _scan_chunk,
        classes=classes,
        allow_list=[re.compile(entry) for entry in allow_list],
    )
    return map_chunks(
        docs.select(doc_id(), text_bytes()), scan_fn, _SECRETS_SCHEMA, carry=["doc_id"]
    )


def window_entropies(text: str, window: int) -> np.ndarray:
    """Return the Shannon entropy of each sliding window, in bits per character.

    The entropy is log2(n) - sum(c * log2(c)) / n over the character counts c. It is updated incrementally,
    since each step changes only the counts of the characters entering and leaving the window.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if len(code_points) < window:
        return np.zeros(0)
    # For each character, count its other occurrences in the window when it enters and when it leaves.
    entry_counts, exit_counts = np.zeros((2, len(code_points)), np.int32)
    for lag in range(1, window):
        is_equal = code_points[lag:] == code_points[:-lag]
        entry_counts[lag:] += is_equal
        exit_counts[:-lag] += is_equal
    counts = np.arange(window + 1)
    # Use fixed-point integers so the running sum does not accumulate rounding error on long texts.
    terms = np.rint(
        counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT_SCALE
    ).astype(np.int64)
    deltas = np.diff(terms)[entry_counts]
    deltas[window:] -= np.diff(terms)[exit_counts[:-window]]
    return np.round(
        (terms[window] - np.cumsum(deltas)[window - 1 :])
        / (window * _FIXED_POINT_SCALE),
        9,
    )


def _high_entropy_windows(text: str, char_class: CharacterClass) -> np.ndarray:
    """Return the start offsets of high-entropy windows in runs of the class that contain a letter and a digit."""
    is_eligible = np.zeros(len(text), bool)
    for run in re.finditer(f"[{char_class.alphabet}]{{{char_class.window},}}", text):
        if re.search("[0-9]", run[0]) and re.search("[A-Za-z]", run[0]):
            is_eligible[run.start() : run.end() - char_class.window + 1] = True
    if not len(starts := np.flatnonzero(is_eligible)):
        return starts
    return starts[
        window_entropies(text, char_class.window)[starts] >= char_class.min_bits
    ]


def _high_entropy_spans(
    candidates: Sequence[str],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[re.Pattern],
) -> tuple[list[tuple[int, str, int, int]], set[int]]:
    """Return (candidate index, kind, start, end) spans and the indices of candidates with an allow-listed window."""
    joined = " ".join(candidates)
    bounds = lengths_to_offsets([len(candidate) + 1 for candidate in candidates])
    is_allowed, is_covered = np.zeros((2, len(joined)), bool)
    for offset, candidate in zip(bounds.tolist(), candidates):
        for match in (
            match for entry in allow_list for match in entry.finditer(candidate)
        ):
            is_allowed[offset + match.start() : offset + match.end()] = True

    spans = []
    allowed_indices = set()
    allowed_cumsum = lengths_to_offsets(is_allowed)
    for char_class in classes:
        starts = _high_entropy_windows(joined, char_class)
        window = char_class.window
        overlaps = allowed_cumsum[starts + window] > allowed_cumsum[starts]
        allowed_indices.update(
            np.unique(np.searchsorted(bounds, starts[overlaps], "right") - 1).tolist()
        )
        starts = starts[~overlaps]
        span_starts = starts[np.diff(starts, prepend=-np.inf) > window]
        span_ends = starts[np.diff(starts, append=np.inf) > window] + window
        for candidate_idx, start, end in zip(
            np.searchsorted(bounds, span_starts, "right") - 1, span_starts, span_ends
        ):
            if not is_covered[start:end].all():
                is_covered[start:end] = True
                spans.append(
                    (
                        candidate_idx,
                        char_class.kind,
                        start - bounds[candidate_idx],
                        end - bounds[candidate_idx],
                    )
                )
    return spans, allowed_indices


def _iter_matches(
    texts: pa.BinaryArray, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering with Arrow's regex engine, which is much faster than `re`."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    for row, text in zip(rows.to_pylist(), decode_utf8(texts.take(rows))):
        yield from ((row, match) for match in re.finditer(pattern, text, re.ASCII))


def _scan_chunk(
    chunk: pa.RecordBatch,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[re.Pattern],
) -> dict:
    secrets = [[] for _ in range(len(chunk))]
    n_allowed = [0] * len(chunk)
    for rule in SECRET_PATTERNS:
        for row, match in _iter_matches(chunk["text"], rule.pattern):
            if len(match[rule.group]) >= rule.min_length:
                secrets[row].append((rule.kind, *match.span()))

    any_class = "|".join(f"[{char_class.alphabet}]" for char_class in classes)
    candidate_pattern = (
        f"(?:{any_class}){{{min(char_class.window for char_class in classes)},}}"
    )
    candidates = list(_iter_matches(chunk["text"], candidate_pattern))
    spans, allowed_indices = _high_entropy_spans(
        [match[0] for _, match in candidates], classes, allow_list
    )
    for candidate_idx, kind, start, end in spans:
        row, match = candidates[candidate_idx]
        secrets[row].append((kind, match.start() + start, match.start() + end))
    for candidate_idx in allowed_indices:
        n_allowed[candidates[candidate_idx][0]] += 1

    # The sort is stable, so spans with the same start keep the order in which their kinds are defined.
    return {
        "secrets": [sorted(spans, key=lambda span: span[1]) for spans in secrets],
        "n_allowed": n_allowed,
    }
