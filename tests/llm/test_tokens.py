"""Test byte-level BPE against tiktoken, and sequence packing against the tokenizer's token IDs."""

import itertools
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labelled_documents,
    with_conflicting_columns,
)
from tests.llm.plainly import prose
from tickloom.llm.byte_pairs import SPLIT_PATTERN, BpeVocabulary, decode, encode
from tickloom.llm.packing import (
    assign_windows,
    partition_by_largest_differencing,
    pack_documents,
    build_training_sequences,
)
from tickloom.llm.queries import BYTE_PAIR_RANKS, PACKING_TOKENIZER, tokenizer_file

TRICKY_TEXTS = [
    "It's  they'll\r\n\n 1234567 %%%%% ",
    "日本語のテキスト、ΟΔΟΣ İ é ́x 🙂🙂 \x85end",
    "a" * 700 + " " * 300 + "ab" * 200,
    "<|endoftext|> inside<|endoftext|>words <|ENDOFTEXT|>. Word. WORD, word., Étén. ÿ. x1. . ,",
]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return BpeVocabulary.from_file(tokenizer_file(BYTE_PAIR_RANKS, tokenizer_dir))


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_dir):
    return tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_matches_tiktoken(docs_df, ranks):
    token_ranks = dict(
        zip(
            ranks.vocabulary["bytes"].to_pylist(), ranks.vocabulary["token"].to_pylist()
        )
    )
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )
    texts = [
        (row.doc_id, row.text or "") for row in docs_df.orderBy("doc_id").collect()
    ]
    result = decode(encode(docs_df, ranks), ranks).orderBy("doc_id").collect()
    assert [(row.doc_id, ids_of(row.ids), row.decoded) for row in result] == [
        (doc_id, reference_encoding.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert all(4 * row.n_tokens == len(row.ids) for row in result)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    assert_matches_tiktoken(
        with_conflicting_columns(
            make_documents(
                spark, [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, prose(0, 500, "cc")]
            )
        ),
        ranks,
    )


def test_leftmost_pairs_merge_first_with_random_ranks(spark):
    rng = random.Random(0)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in itertools.product(b"ab", repeat=length)
    ]
    vocabulary = [bytes([value]) for value in range(256)] + rng.sample(tokens, 35)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 150))) for _ in range(300)]
    assert_matches_tiktoken(
        make_documents(spark, texts),
        BpeVocabulary.of({token: rank for rank, token in enumerate(vocabulary)}),
    )


def test_very_long_words_match_tiktoken(spark, ranks):
    long_word = "".join(filter(str.isalpha, prose("glued", 400)))
    texts = [
        "x" * 50_001,
        " " * 50_000,
        "ab" * 20_000,
        "é" * 9_999,
        f"short {'=' * 10_001} {long_word} words",
    ]
    assert_matches_tiktoken(make_documents(spark, texts), ranks)


def test_encode_handles_duplicate_rows_null_ids_and_empty_input(spark, ranks):
    assert_matches_tiktoken(
        make_labelled_documents(
            spark, [(doc_id, "same", None, None) for doc_id in (1, 1, None)]
        ),
        ranks,
    )
    assert encode(make_documents(spark, []), ranks, with_decoded=True).collect() == []


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_tokens(spark, ranks):
    assert (
        decode(spark.createDataFrame([(None,)], "ids binary").coalesce(1), ranks)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode(
            spark.createDataFrame([(b"\xff\xff\xff\x00",)], "ids binary").coalesce(1),
            ranks,
        ).collect()


def test_largest_differencing_matches_known_partitions():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(
        np.bincount(partition_by_largest_differencing(lengths, 2), lengths)
    ) == [14, 16]
    assert sorted(
        np.bincount(partition_by_largest_differencing(lengths, 3), lengths)
    ) == [8, 11, 11]


def test_window_count_increases_to_avoid_overflow():
    lengths = np.array([8, 7, 6, 5, 4])
    assert [
        len(set(assign_windows(lengths, capacity))) for capacity in (30, 16, 15, 10, 8)
    ] == [1, 2, 3, 4, 5]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=80))
def test_no_window_exceeds_its_capacity(lengths):
    assert np.bincount(assign_windows(np.array(lengths), 64), lengths).max() <= 64


def test_every_token_is_packed_once_without_gaps_or_excess_padding(
    spark, word_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, *(prose(n, 3 * n) for n in range(250))]
    chunks_df = pack_documents(
        with_conflicting_columns(make_documents(spark, texts)),
        word_tokenizer,
        pool_bytes=600_000,
    )
    rows = chunks_df.collect()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        doc_chunks = sorted(
            (row.start, row.length, row.doc_tokens, ids_of(row.ids))
            for row in rows
            if row.doc_id == doc_id
        )
        assert [token for *_, ids in doc_chunks for token in ids] == expected
        assert all(
            (total, ids) == (len(expected), expected[start : start + n])
            for start, n, total, ids in doc_chunks
        )
    sequences = {
        row.sequence_id: row for row in build_training_sequences(chunks_df).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    assert all(
        len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 2048
        for sequence in sequences.values()
    )
    assert sum(row.length for row in rows) > 0.98 * 2048 * len(sequences)


def test_packing_is_independent_of_partitioning_and_handles_duplicate_rows_and_null_ids(
    spark, word_tokenizer
):
    docs_df = make_labelled_documents(
        spark,
        [(doc_id, prose(doc_id, 9), None, None) for doc_id in (*range(30), 1, None)],
    )
    baseline_rows, repartitioned_rows = (
        sorted(
            pack_documents(
                df, word_tokenizer, 64, remainder_share=1, pool_bytes=4_000
            ).collect(),
            key=repr,
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert baseline_rows == repartitioned_rows and len(baseline_rows) == 32
    assert pack_documents(make_documents(spark, []), word_tokenizer).collect() == []


def test_packing_rejects_whitespace_preserving_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(
            make_documents(spark, []),
            tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        )
