"""Store a corpus as compressed token ids, in files that support sequential or random access for training.

A dataset is a directory with one file per *shard*, a range of documents. A file holds blocks of
whole documents, each an independently decodable `range_coder` frame. The container is uncompressed
Parquet: it stores the index alongside the frames, and Spark's commit protocol ensures that a
retried task leaves no partial or duplicate shard. The columns are:

    shard, offset     the block's shard, and the number of token ids before it in that shard
    n_ids             the number of token ids in the block
    doc_ids, lengths  the block's documents, and the number of token ids in each
    frame             the encoded token ids
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tokenledger.llm.grams import (
    WHITE_SPACE,
    lengths_to_offsets,
    concat_texts,
    concat_ranges,
    split_words,
)
from tokenledger.llm.range_coder import checksum, decode_block, encode_block
from tokenledger.llm.tables import doc_id, text_bytes
from tokenledger.llm.tasks import map_partitions, release_memory, decode_utf8

IDS_PER_BLOCK = 2**21

# A worker clears its word cache once it exceeds this many words or token ids (about 200 MB).
_REMEMBERED_WORDS = 1_300_000
_REMEMBERED_IDS = 2**23
_LOW_MEMORY_CACHE_WORDS = 300_000

# Normalizer and pre-tokenizer steps, in the tokenizers library's format, that are known to ignore case
# and whitespace type, and to split punctuation from letters.
_WORD_SEPARABLE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Added tokens are matched before those steps. Word splitting or `_normalize_word_variants` could create or
# break a match for one that contains whitespace, starts with a letter, or ends with a comma or period.
_UNSAFE_TOKEN_PATTERN = re.compile(r"\s|\A[A-Za-z]|[.,]\Z")

# Printable ASCII and lowercase Latin and Cyrillic letters, any sequence of which is unchanged by Unicode
# normalization, followed by the equivalent of the split pattern above for these characters.
_PLAIN_CHARACTERS = frozenset(map(chr, range(0x21, 0x7F))) | frozenset(
    filter(str.islower, map(chr, (*range(0xDF, 0x180), *range(0x430, 0x460))))
)
_PLAIN_PIECE_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[\W_]+")

_BLOCKS_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, frame binary"
_DOCUMENTS_SCHEMA = "shard int, doc_id long, offset long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
    shuffle_seed: int | None = None,
    frugal: bool = False,
) -> None:
    """Tokenize every text, append `end_id`, and write the ids to a new dataset, sorted by `doc_id`.

    `tokenizer_file` is in the JSON format of the tokenizers library; no special tokens are added
    during encoding. A block ends with the document that brings it to `block_ids` ids, so texts are
    never split. With `frugal`, workers use a smaller word cache and drop it after each task. This
    trades speed for memory and does not change the output.

    With a `shuffle_seed`, rows are instead shuffled for training, which spreads out duplicate documents.
    The order depends on each row's position in `docs`, which should therefore be read from files.

    Null text is treated as empty and encodes to just `end_id`. Rows with duplicate ids are all
    written, in a deterministic order, and null ids sort first. Empty input produces an empty
    dataset. The write fails if `path` exists.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = partial(_encode_shard, definition, frugal, end_id, block_ids)
    # Salt with the input partition id to avoid skew from identical rows, whose relative order is irrelevant.
    df = docs.select(doc_id(), text_bytes(), spark_partition_id().alias("origin"))
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    if shuffle_seed is not None:
        shuffle_key = xxhash64(lit(shuffle_seed), monotonically_increasing_id())
        df = df.withColumn("origin", shuffle_key)
        sort_keys = ["origin"]
    shards = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    blocks = map_partitions(shards, encode, _BLOCKS_SCHEMA)
    # Rows are large, so the writer must check its buffer size after every row.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    blocks.write.options(**options).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a dataset into each document's `doc_id`, `start`, `n_tokens`, `ids_crc32` and, optionally, `ids`.

    `start` is the total number of token ids in all preceding documents. A corrupt block fails the job.
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    # The shard count is bounded by the writer's shuffle partition count, regardless of data size.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_starts = shard_sizes.select("shard", shard_offset.alias("before"))

    schema = f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA
    return (
        map_partitions(blocks, _decode_blocks, schema)
        .join(broadcast(shard_starts), "shard")
        .selectExpr(
            "doc_id",
            "before + offset AS start",
            "* EXCEPT (shard, doc_id, before, offset)",
        )
    )


class _CachingEncoder:
    """A tokenizer that caches token ids per word when that gives identical output, which is many times faster."""

    def __init__(
        self, definition: str, max_cached_words: int = _REMEMBERED_WORDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._remembered_words = max_cached_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._forget()
        self.is_word_wise = _is_word_separable(json.loads(definition))
        self._encode_word = (
            _build_word_encoder(self._tokenizer) if self.is_word_wise else None
        )

    def encode(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return self._by_word(texts) if self.is_word_wise else self._by_text(texts)

    def _by_text(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in decode_utf8(texts)
        )
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    def _by_word(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        if (
            len(self._numbers) > self._remembered_words
            or len(self._ids) > _REMEMBERED_IDS
        ):
            self._forget()
        words = split_words(_normalize_word_variants(texts), WHITE_SPACE, lower=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, words.vocabulary, repeat(-1)), np.int64
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = self._remember(
            [words.vocabulary[i] for i in cache_misses.tolist()]
        )

        offsets = np.frombuffer(self._edges, np.int64)
        starts = offsets.take(cache_indices)
        counts = (offsets.take(cache_indices + 1) - starts).take(words.codes)
        ids = np.frombuffer(self._ids, np.int32).take(
            concat_ranges(starts.take(words.codes), counts)
        )
        return [
            ids[start:end]
            for start, end in pairwise(lengths_to_offsets(counts)[words.bounds])
        ]

    def _forget(self) -> None:
        """Reset the cache. `_numbers` maps a word to index n, whose ids are `_ids[_edges[n]:_edges[n + 1]]`."""
        self._numbers, self._ids, self._edges = {}, array("i"), array("q", [0])

    def _remember(self, words: list[bytes]) -> range:
        for ids in map(self._encode_word, words):
            self._ids.fromlist(ids)
            self._edges.append(len(self._ids))
        cache_indices = range(len(self._numbers), len(self._numbers) + len(words))
        self._numbers.update(zip(words, cache_indices))
        return cache_indices


def _is_word_separable(definition: dict) -> bool:
    """Return whether the tokenizer definition guarantees that encoding word by word gives the same ids."""
    steps = [
        step
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        )
        for step in (definition.get(stage) or {}).get(
            steps_key, [definition.get(stage)]
        )
    ]
    has_unsafe_token = any(
        _UNSAFE_TOKEN_PATTERN.search(token["content"])
        for token in definition.get("added_tokens", ())
    )
    return (
        steps == _WORD_SEPARABLE_NORMALIZERS
        and not has_unsafe_token
        and not definition["model"].get("dropout")
    )


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[bytes], list[int]]:
    """Build a function that encodes a single word. The tokenizer must satisfy `_is_word_separable`.

    A tokenizer spends most of its time tracking offsets through its pipeline. As a fast path, a word
    of plain characters, none of which could start an added token, is passed directly to the model.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    plain_chars = _PLAIN_CHARACTERS - {
        tokenizer.normalizer.normalize_str(token.content)[:1] for token in added_tokens
    }
    byte_level_map = {
        ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
        for char in plain_chars
    }
    tokenize = tokenizer.model.tokenize

    def encode(word: bytes) -> list[int]:
        decoded = word.decode(errors="replace")
        lowered = decoded.lower()
        if not plain_chars.issuperset(lowered):
            return tokenizer.encode(decoded, add_special_tokens=False).ids
        pieces = (
            (lowered,) if lowered.isalpha() else _PLAIN_PIECE_PATTERN.findall(lowered)
        )
        if not lowered.isascii():
            pieces = [piece.translate(byte_level_map) for piece in pieces]
        return [token.id for piece in pieces for token in tokenize(piece)]

    return encode


def _normalize_word_variants(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Lowercase the first letter of each word, and insert a space before a trailing comma or period.

    Applies only between whitespace and an ASCII letter, where accents and special tokens cannot be affected.
    """
    joined, bounds = concat_texts(texts)
    data = np.frombuffer(joined, np.uint8).copy()
    is_letter = (data | 0x20) - ord("a") < 26
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_word_start = is_whitespace[:-2] & is_letter[1:-1] & is_letter[2:]
    data[1:-1] |= is_word_start * np.uint8(0x20)
    is_punct = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
    punct_positions = np.flatnonzero(is_letter[:-2] & is_punct & is_whitespace[2:]) + 1
    offsets = (bounds + np.searchsorted(punct_positions, bounds)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(data, punct_positions, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


_get_encoder = lru_cache(maxsize=1)(lambda definition: _CachingEncoder(definition))


def _encode_shard(
    definition: str,
    frugal: bool,
    end_id: int,
    block_ids: int,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    if frugal:
        release_memory()
        yield from _encode_blocks(
            _CachingEncoder(definition, _LOW_MEMORY_CACHE_WORDS),
            end_id,
            block_ids,
            chunks,
        )
        release_memory()
    else:
        yield from _encode_blocks(_get_encoder(definition), end_id, block_ids, chunks)


def _encode_blocks(
    encoder: _CachingEncoder,
    end_id: int,
    block_ids: int,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    end_token = np.array([end_id], np.int32)
    offset = 0
    documents = (
        document
        for chunk in chunks
        for document in zip(chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"]))
    )
    while block := _next_block(documents, block_ids):
        ids = np.concatenate(
            [part for _, text_ids in block for part in (text_ids, end_token)]
        )
        yield {
            "shard": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": [[document_id for document_id, _ in block]],
            "lengths": [[len(text_ids) + 1 for _, text_ids in block]],
            "frame": [encode_block(ids, max(encoder.vocabulary, end_id + 1))],
        }
        offset += len(ids)


def _next_block(
    documents: Iterator[tuple[int, np.ndarray]], room: int
) -> list[tuple[int, np.ndarray]]:
    block = []
    for document_id, ids in documents:
        block.append((document_id, ids))
        room -= len(ids) + 1
        if room <= 0:
            break
    return block


def _decode_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in chunks:
        for row_idx in range(len(chunk)):
            (block,) = chunk.slice(row_idx, 1).to_pylist()
            ids, bounds = decode_block(block["frame"]), lengths_to_offsets(
                block["lengths"]
            )
            yield {
                "shard": np.full(len(block["doc_ids"]), block["shard"]),
                "doc_id": block["doc_ids"],
                "offset": block["offset"] + bounds[:-1],
                "n_tokens": block["lengths"],
                "ids_crc32": [
                    checksum(ids[start:end]) for start, end in pairwise(bounds)
                ],
                "ids": pa.ListArray.from_arrays(bounds, ids.view(np.int32)),
            }
