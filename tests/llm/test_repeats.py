"""Test the run-length index and substring deduplication against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_labelled_documents,
    with_conflicting_columns,
)
from tests.llm.plainly import prose, removed_byte_masks
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.census import ShuffleExchange
from tickloom.llm.repeats import deduplicate_substrings, with_deduplicated_text
from tickloom.llm.run_index import RunLengthIndex, build_suffix_array

PASSAGES = st.lists(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=260).map(bytes), max_size=4
)


def pack_passages(passages):
    return np.frombuffer(b"".join(passages), np.uint8), lengths_to_offsets(
        [len(passage) for passage in passages]
    )


def assert_matches_reference(result, texts, window=50):
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, removed_mask in removed_byte_masks(texts, window).items():
        data, row = (
            np.frombuffer((texts[doc_id] or "").encode(), np.uint8),
            rows_by_id[doc_id],
        )
        expected_spans = (
            np.flatnonzero(np.diff(np.r_[False, removed_mask, False]))
            .reshape(-1, 2)
            .tolist()
        )
        assert (row.n_bytes, row.n_removed, [list(span) for span in row.spans]) == (
            len(data),
            removed_mask.sum(),
            expected_spans,
        )
        assert row.kept_bytes == data[~removed_mask].tobytes()


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([1, 2, 257]), max_size=200))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols, np.uint16)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(PASSAGES, PASSAGES, st.integers(1, 12))
def test_matching_statistics_return_longest_match_lengths_up_to_limit(
    indexed, queries, limit
):
    queries = [*queries, b"?".join(indexed) * 9]
    expected = [
        max(
            (
                n
                for n in range(1, min(limit, len(query) - i) + 1)
                if any(query[i : i + n] in p for p in indexed)
            ),
            default=0,
        )
        for query in queries
        for i in range(len(query))
    ]
    assert (
        RunLengthIndex(*pack_passages(indexed), limit)
        .matching_statistics(*pack_passages(queries))
        .tolist()
        == expected
    )


def test_duplicate_passages_add_at_most_two_runs():
    text = prose(0, 300).encode()
    single_index, duplicated_index = (
        RunLengthIndex(*pack_passages([text] * copies), 50) for copies in (1, 40)
    )
    assert duplicated_index.runs <= single_index.runs + 2


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(50, 2**21), (50, 3_000), (7, 20_000)]
)
def test_dedup_matches_reference_on_spliced_passages(spark, window, block_bytes):
    rng = random.Random(1)
    source = prose(1, 250, "bb")

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 45, 49, 50, 51, 200])]

    ids = rng.sample(range(-(10**15), 10**15), 70)
    texts = {
        doc_id: "".join(
            rng.choice([sample_excerpt(), prose(doc_id + n, 4)]) for n in range(6)
        )
        for doc_id in ids
    }
    assert_matches_reference(
        deduplicate_substrings(make_documents(spark, texts), window, block_bytes),
        texts,
        window,
    )


def test_dedup_handles_frequent_passage_across_shards(spark):
    texts = {n: prose(n, n % 3 * 5) + prose("common", 25) for n in range(400)}
    assert_matches_reference(
        deduplicate_substrings(make_documents(spark, texts), block_bytes=10_000), texts
    )


def test_anchor_hash_collisions_do_not_change_results(spark, monkeypatch):
    original_keys_of = ShuffleExchange.keys_of
    monkeypatch.setattr(
        ShuffleExchange,
        "keys_of",
        lambda self, hashes: original_keys_of(self, hashes) % np.uint64(251),
    )
    texts = {n: prose(n, 12) + prose(n % 2, 11, "bb") for n in range(6)}
    assert_matches_reference(
        deduplicate_substrings(make_documents(spark, texts)), texts
    )


def test_dedup_handles_edge_case_texts_and_conflicting_columns(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "start " + LONG_TEXT[60_000:140_000],
                "ab" * 200,
                "ba" * 30,
            ]
        )
    )
    assert_matches_reference(
        deduplicate_substrings(with_conflicting_columns(make_documents(spark, texts))),
        texts,
    )


def test_dedup_handles_duplicate_rows_and_null_ids(spark):
    text = prose(2, 20)
    rows = [(doc_id, text, None, None) for doc_id in (1, 1, 2, 2, None)]
    result = (
        deduplicate_substrings(make_labelled_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.n_removed) for row in result] == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, len(text)),
        (2, len(text)),
    ]


def test_dedup_preserves_columns_and_character_boundaries(spark):
    shared_passage = "-" * 60
    input_df = with_conflicting_columns(
        make_documents(spark, [f"é{shared_passage}é", f"aĩ{shared_passage}èb", None])
    )
    deduplicated_df = with_deduplicated_text(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [
        (row.text, row.spans) for row in deduplicated_df.orderBy("doc_id").collect()[1:]
    ] == [("ab", "spans!"), ("", "spans!")]


def test_dedup_handles_large_text_with_many_spans(spark):
    rng = random.Random(2)
    passages = [rng.randbytes(25).hex() for _ in range(20_000)]
    deduplicated_df = with_deduplicated_text(
        make_documents(spark, [" ".join(passages), "é".join(passages)])
    )
    assert deduplicated_df.filter("doc_id = 1").first().text == "é" * (
        len(passages) - 1
    )


def test_dedup_handles_empty_input(spark):
    assert deduplicate_substrings(make_documents(spark, [])).collect() == []
