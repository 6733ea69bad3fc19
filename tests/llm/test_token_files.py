"""Round-trip tests for the range coder and token files."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
)
from tokenledger.llm import queries, token_files
from tokenledger.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tokenledger.llm.token_files import read_token_files, write_token_files

pytestmark = pytest.mark.usefixtures("vocabularies")


def bits_per_id(ids: np.ndarray, vocab_size: int) -> float:
    frame = encode_block(ids, vocab_size)
    assert np.array_equal(decode_block(frame), ids)
    return 8 * len(frame) / max(len(ids), 1)


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.integers(0, 2**30), max_size=60),
    st.sampled_from([1, 2, 300, 70_000]),
    st.integers(1, 20),
)
def test_arbitrary_ids_round_trip(values, vocab_size, repeats):
    bits_per_id(np.array(values * repeats, np.int64) % vocab_size, vocab_size)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, MAX_VOCABULARY, 60_000), MAX_VOCABULARY) < 20
    assert bits_per_id(rng.integers(0, 16, 200_000), 50_000) < 4.5
    first, second = rng.integers(0, 32, (2, 100_000))
    # An order-0 model alone would need 6 and 6.6 bits per ID; order 1 alone needs at least 5 in the second case.
    assert bits_per_id(np.stack([first, first + 32], 1).ravel(), 50_000) < 3.5
    assert (
        bits_per_id(
            np.stack([first, second + 32, (first ^ second) + 64], 1).ravel(), 50_000
        )
        < 4.9
    )


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    frame = encode_block(np.arange(1000), 1000)
    for corrupt_frame in (
        b"",
        frame[:-5],
        frame[:99] + bytes([frame[99] ^ 1]) + frame[100:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_frame)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([5]), 5)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_order(spark, cluster_like, tmp_path, name):
    edge_text = "İstanbul ΟΔΟΣ e ́ é x\x1cy z It's 12,5% <|endoftext|>a "
    edge_text += "<|ENDOFTEXT|> J\u030c AJ\u030c O'Re. \x00 日本語🙂\r\n"
    rows = [
        (9, None),
        (3, ""),
        (None, "no id"),
        (5, edge_text),
        (5, edge_text),
        (4, " \n"),
        (-1, generate_text(9000, 0)),
    ]
    rows += [(10 + i, generate_text(40, i)) for i in range(20)]
    path = str(tmp_path / "tokens")
    tokenizer_path = queries.resolve_tokenizer_file(name)
    write_token_files(
        documents(cluster_like, rows), path, tokenizer_path, end_id=1, block_ids=300
    )

    start = 0
    expected = []
    encode = Tokenizer.from_file(tokenizer_path).encode
    for doc_id, text in sorted(rows, key=lambda row: -2 if row[0] is None else row[0]):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    assert (
        sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
        == expected
    )


@pytest.mark.parametrize("special", [True, False])
@pytest.mark.parametrize(
    ("token", "is_word_wise"),
    [
        ("User:", False),
        ("user:", False),
        ("<new turn>", False),
        ("#done.", False),
        ("<|Sep|>", True),
    ],
)
def test_added_tokens_match_full_text_encoding(token, is_word_wise, special):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_file(queries.TRAINING_TOKENIZER)
    )
    (tokenizer.add_special_tokens if special else tokenizer.add_tokens)([token])
    text = "hello User: hi user: <new turn> #done. A<|Sep|>Be <|sep|>, end"
    encoder = token_files._CachingEncoder(tokenizer.to_str())
    assert (
        encoder.encode(pa.array([text.encode()]))[0].tolist()
        == tokenizer.encode(text).ids
    )
    assert encoder.is_word_wise == is_word_wise


def test_fast_path_words_match_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_file(queries.TRAINING_TOKENIZER)
    )
    tokenizer.add_tokens(["Été!", "#7"])
    characters = [*map(chr, range(0x500)), *"\u1e9e\u212a\u212b\u2028\u3000"]
    fragments = [
        *"aZéÉßяЁ09_'.,-<> \n",
        "'s",
        "'LL",
        "'re",
        "<|endoftext|>",
        "ÉTÉ!",
        "#7",
        "\u0301",
    ]
    rng = Random(0)
    texts = [f"{char} a{char}b {char}{char}. '{char}1 É{char}" for char in characters]
    texts += [
        "".join(rng.choices(source, k=9))
        for source in (fragments, characters)
        for _ in range(5000)
    ]
    actual = token_files._CachingEncoder(tokenizer.to_str()).encode(
        pa.array(map(str.encode, texts))
    )
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_seeded_shuffle_is_deterministic_and_separates_duplicates(spark, tmp_path):
    docs_df = spark.range(0, 400, numPartitions=2).selectExpr(
        "id div 2 AS doc_id", "'text' AS text"
    )
    tokenizer_path = queries.resolve_tokenizer_file(queries.TRAINING_TOKENIZER)
    orders = []
    for path in (f"{tmp_path}/first", f"{tmp_path}/again"):
        write_token_files(docs_df, path, tokenizer_path, end_id=1, shuffle_seed=7)
        orders.append(
            [
                row.doc_id
                for row in read_token_files(spark, path).orderBy("start").collect()
            ]
        )
    assert orders[0] == orders[1] and sorted(orders[0]) == [i // 2 for i in range(400)]
    assert np.count_nonzero(np.diff(orders[0]) == 0) < 6


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        queries.resolve_tokenizer_file("word_bpe_49k.json"),
        1,
    )
    write_token_files(*args)
    assert read_token_files(spark, args[1]).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*args)


def test_query_matches_full_text_encoding(spark, sample):
    encode = Tokenizer.from_file(
        queries.resolve_tokenizer_file(queries.TRAINING_TOKENIZER)
    ).encode
    start, expected = 0, []
    for row in sorted(read_table_rows(sample), key=lambda row: row["doc_id"]):
        ids = np.array([*encode(row["text"], add_special_tokens=False).ids, 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_sorted_rows(queries.token_files(spark, sample))) == expected
