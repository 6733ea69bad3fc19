"""Count tokens per document and per section, encoding each full text once.

Encoding sections separately would miscount, because tokens merge across boundaries. Instead, each
token is mapped to its character span, and the spans are interval-joined to the sections.
"""

import base64
import re
from collections.abc import Sequence
from functools import lru_cache, partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    length,
    lit,
    struct,
    substring_index,
)

from tokenledger.llm.grams import lengths_to_offsets
from tokenledger.llm.tables import doc_id, text_bytes
from tokenledger.llm.tasks import map_chunks, decode_utf8

# Pre-tokenization pattern used by the GPT-2 family of byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A sentence includes its trailing whitespace, whereas a token includes its leading space.
SENTENCE_END = re.compile(r"[.!?\n](?:\s+|(?<=\n))")

# Fraction of a boundary-crossing token allocated to the left, given its character count on each side.
ALLOCATION_RULES = {
    "first": lambda left, right: np.ones_like(left),
    "last": lambda left, right: np.zeros_like(left),
    "majority": lambda left, right: left >= right,
    "proportional": lambda left, right: left / (left + right),
}

_SECTION_FIELDS = ["name", "start", "end"]
_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = """n_chars long, n_tokens long, n_crossing long,
    sections array<struct<name: string, start: long, end: long, tokens: double>>"""


def count_tokens(
    docs: DataFrame,
    ranks_file: str,
    sections: Column | str | re.Pattern = SENTENCE_END,
    rule: str = "majority",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return each row's `n_chars` and `n_tokens`, and its `sections` with the `tokens` allocated to each.

    `ranks_file` is a byte-level vocabulary in tiktoken's format. `sections` is either an array of
    (name, start, end) in code points, end exclusive, or a regex where each match ends a section.

    `n_crossing` counts tokens that cross a section boundary. `rule` allocates such a token to the side
    with its `first` or `last` character, to the side with the `majority` of its characters (left on a
    tie), or to both in `proportional` shares. Under every rule, sections that cover the text without
    gaps or overlaps sum to `n_tokens`. Sections may also nest, overlap or leave gaps.

    Null text is treated as empty. Sections are clipped to the text, and a null start or end defaults
    to the start or end of the text. Reversed sections are empty and null sections are ignored. Each
    input row produces one output row, including duplicates and rows with a null id. No shuffle is needed.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    if isinstance(sections, re.Pattern):
        df, get_sections = docs.select(doc_id(), text_bytes()), partial(
            _split_sections, ending=sections
        )
    else:
        sections_col = array_compact(
            coalesce(sections, array()).cast(_SECTIONS_TYPE)
        ).alias("sections")
        df, get_sections = docs.select(
            doc_id(), text_bytes(), sections_col
        ), itemgetter("sections")
    count = partial(
        _count_chunk,
        ranks=Path(ranks_file).read_bytes(),
        pattern=split_pattern,
        rule=rule,
    )
    return map_chunks(
        df,
        lambda chunk: count(chunk, get_sections(chunk)),
        _COUNTS_SCHEMA,
        carry=["doc_id"],
    )


def title_and_body_sections() -> Column:
    """Split the text into a title section (the first line, without its newline) and a body (the rest)."""
    title_end = length(substring_index("text", "\n", 1))
    return array(
        _section_struct("title", lit(0), title_end),
        _section_struct("body", title_end, length("text")),
    )


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Convert records to documents by concatenating the fields into `text`, with one section per field.

    Null fields are treated as empty. Each separator belongs to the section of the field after it.
    """
    parts, sections, start = [], [], lit(0)
    for field in fields:
        parts.append(concat(lit(separator if parts else ""), coalesce(field, lit(""))))
        sections.append(
            _section_struct(field, start, start := start + length(parts[-1]))
        )
    return records.select(
        "doc_id", concat(*parts).alias("text"), array(*sections).alias("sections")
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


class _Encoder:
    """A byte-level BPE tokenizer that reports the character span of each token."""

    def __init__(self, ranks: bytes, pattern: str) -> None:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._build = partial(
            tiktoken.Encoding, "corpus", mergeable_ranks=merges, special_tokens={}
        )
        self._pattern = pattern
        self._encoding = self._build(pat_str=pattern)
        self._widths = np.zeros(max(merges.values()) + 1, np.int64)
        self._widths[list(merges.values())] = list(map(len, merges))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets in the concatenated texts, and each text's token offsets.

        A character whose bytes are split across several tokens is included in the span of each.
        """
        ids = [self._encode(text) for text in texts]
        byte_offsets = lengths_to_offsets(self._widths[np.concatenate(ids)])
        is_char_start = np.frombuffer("".join(texts).encode(), np.uint8) >> 6 != 0b10
        char_counts = np.cumsum(is_char_start)
        return (
            char_counts[byte_offsets[:-1]] - 1,
            char_counts[byte_offsets[1:] - 1],
            lengths_to_offsets(list(map(len, ids))),
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The tokenizer's regex engine overflows its stack on a million consecutive whitespace characters.
            fallback = self._build(pat_str=r"[\s\S]+")
            pieces = regex.findall(self._pattern, text)
            return np.concatenate(
                [
                    fallback.encode_to_numpy(piece, disallowed_special=())
                    for piece in pieces
                ]
            )


_get_encoder = lru_cache(maxsize=1)(lambda ranks, pattern: _Encoder(ranks, pattern))


def _split_sections(chunk: pa.RecordBatch, ending: re.Pattern) -> pa.ListArray:
    """Split each text into contiguous, unnamed sections after each match of `ending`."""
    starts, ends, counts = [], [], []
    for text in decode_utf8(chunk["text"]):
        boundaries = sorted(
            {0, len(text), *(match.end() for match in ending.finditer(text))}
        )
        starts += boundaries[:-1]
        ends += boundaries[1:]
        counts.append(len(boundaries) - 1)
    fields = (
        pa.nulls(len(starts), pa.string()),
        pa.array(starts, pa.int64()),
        pa.array(ends, pa.int64()),
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), pa.StructArray.from_arrays(fields, _SECTION_FIELDS)
    )


def _count_chunk(
    chunk: pa.RecordBatch, sections: pa.ListArray, ranks: bytes, pattern: str, rule: str
) -> dict:
    texts = decode_utf8(chunk["text"])
    token_starts, token_ends, token_bounds = _get_encoder(ranks, pattern).spans(texts)
    lengths = np.array(list(map(len, texts)))

    section_counts = sections.value_lengths().to_numpy()
    names, section_starts, section_ends = sections.flatten().flatten()
    base = np.repeat(lengths_to_offsets(lengths)[:-1], section_counts)
    limit = np.repeat(lengths, section_counts)
    section_starts = np.clip(section_starts.fill_null(0).to_numpy(), 0, limit)
    section_ends = np.clip(
        section_ends.fill_null(lengths.max()).to_numpy(), section_starts, limit
    )

    # Tokens are sorted, so the join is a binary search per boundary. At most one token crosses each boundary.
    boundaries = np.concatenate([base + section_starts, base + section_ends])
    num_ended = np.searchsorted(token_ends, boundaries, "right")
    is_crossed = np.searchsorted(token_starts, boundaries, "left") > num_ended
    crossing_idx = num_ended[is_crossed]
    tokens_before = num_ended.astype(float)
    tokens_before[is_crossed] += ALLOCATION_RULES[rule](
        boundaries[is_crossed] - token_starts[crossing_idx],
        token_ends[crossing_idx] - boundaries[is_crossed],
    )

    token_counts = (
        tokens_before[len(section_starts) :] - tokens_before[: len(section_starts)]
    )
    section_structs = pa.StructArray.from_arrays(
        [names, section_starts, section_ends, token_counts],
        [*_SECTION_FIELDS, "tokens"],
    )
    return {
        "n_chars": lengths,
        "n_tokens": np.diff(token_bounds),
        "n_crossing": np.diff(np.searchsorted(np.unique(crossing_idx), token_bounds)),
        "sections": pa.ListArray.from_arrays(
            lengths_to_offsets(section_counts), section_structs
        ),
    }
