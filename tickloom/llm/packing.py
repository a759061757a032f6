"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
    split_words,
)
from tickloom.llm.blocks import compute_block_count, hash_bucket
from tickloom.llm.word_cache import WordCache

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Per-document overhead added to the text size when sizing pools. It bounds the number of tiny documents per pool.
_DOCUMENT_BYTES = 256
_CACHED_WORDS = 2**20
_WORDS_PER_CALL = 512
_PUNCTUATION = ".,"
_LATIN_WORD = rf"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 1,
    remainder_share: float = 0.25,
    pool_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and pack the ids into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within its document, `doc_tokens`, `sequence_id`, `offset`
    within the sequence, and `ids` as little-endian unsigned 32-bit integers. Sequence ids are unique but have gaps.

    Documents are hash-partitioned by id into pools of about `pool_bytes`, so the result does not depend on input
    partitioning or task retries. A document first fills whole sequences. Its remainder is split into pieces of at most
    `remainder_share` of a sequence, which are bin-packed with the others in its pool: a value of 1 never splits a
    document that fits in a sequence, and smaller values reduce padding. The tokenizer is a `tokenizers` JSON file, read
    only on the driver. It must drop whitespace, and split on whitespace and between a word and its punctuation.

    A null or empty text yields only the EOS token. Every row is packed, including duplicate rows and rows with a null
    id. Ties are broken by id and then text.
    """
    if capacity < 1 or not 0 < remainder_share <= 1:
        raise ValueError(
            "capacity must be positive, and remainder_share above 0 and at most 1"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_word_boundaries(_load_tokenizer(tokenizer_json))
    # A broadcast value persists across tasks in a Python worker, so the word cache stored in it is reused.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        state = worker_state.value
        if "cache" not in state:
            state.update(
                tokenizer=_load_tokenizer(state["definition"]),
                cache=WordCache(_CACHED_WORDS),
            )
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, token_counts = _tokenize_texts(
            pool["text"], state["tokenizer"], state["cache"], eos_token_id
        )
        row_indices, starts, lengths = _split_into_pieces(
            token_counts, capacity, math.ceil(capacity * remainder_share)
        )
        sequence_ids = assign_windows(lengths, capacity)
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
                "sequence_id": (pool["pool"][0].as_py() << 32) + sequence_ids,
                "offset": _offsets_within_sequences(sequence_ids, lengths),
                "ids": binary_array(ids, lengths_to_offsets(lengths)),
            }
        )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_pools = compute_block_count(
        texts, F.zeroifnull(F.octet_length("text")) + _DOCUMENT_BYTES, pool_bytes
    )
    pooled = texts.withColumn(
        "pool", hash_bucket(n_pools, F.coalesce("doc_id", F.xxhash64("text")))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence: `n_tokens`, `boundaries` (piece start offsets), `doc_ids` and `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece to a context window, increasing the window count from its lower bound until none overflows."""
    window_ids = np.empty(len(lengths), np.int64)
    is_partial = lengths < capacity
    partial_lengths = lengths[is_partial]
    n_windows = max(
        math.ceil(partial_lengths.sum() / capacity),
        int((2 * partial_lengths > capacity).sum()),
    )
    while len(partial_lengths):
        window_ids[is_partial] = assignments = partition_by_largest_differencing(
            partial_lengths, n_windows
        )
        overflow = np.maximum(
            np.bincount(assignments, partial_lengths) - capacity, 0
        ).sum()
        if not overflow:
            break
        n_windows += math.ceil(overflow / capacity)
    window_ids[~is_partial] = n_windows + np.arange(len(lengths) - len(partial_lengths))
    return window_ids


def partition_by_largest_differencing(lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Partition items into `n_bins` bins with nearly equal sums, and return each item's bin index.

    Each item starts as a partial partition. The two with the largest spread are merged, pairing the largest bins of one
    with the smallest of the other, until one partition remains. A partition stores only its non-empty bins, in
    descending order of sum, and identifies each by a representative item.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-int(length), item, lengths[item : item + 1], np.array([item]))
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, sums, bins = heapq.heappop(heap)
        _, _, other_sums, other_bins = heapq.heappop(heap)
        n_unpaired = min(len(sums), n_bins - len(other_sums))
        n_other_unpaired = min(len(other_sums), n_bins - len(sums))
        parents[other_bins[n_other_unpaired:][::-1]] = bins[n_unpaired:]
        sums = np.concatenate(
            [
                sums[:n_unpaired],
                sums[n_unpaired:] + other_sums[n_other_unpaired:][::-1],
                other_sums[:n_other_unpaired],
            ]
        )
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        bins = np.concatenate([bins, other_bins[:n_other_unpaired]])[order]
        spread = sums[0] - (sums[-1] if len(sums) == n_bins else 0)
        heapq.heappush(heap, (-int(spread), tiebreaker, sums, bins))
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def _tokenize_texts(
    texts: pa.ChunkedArray, tokenizer: Tokenizer, cache: WordCache, eos_token_id: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated token ids of all texts, and the token count of each text."""
    words, word_counts = split_words(texts)
    ids_per_word = _encode_words_cached(words.dictionary, tokenizer, cache).take(
        words.indices
    )
    offsets = lengths_to_offsets(ids_per_word.value_lengths().to_numpy())[
        lengths_to_offsets(word_counts)
    ]
    return (
        np.insert(ids_per_word.flatten().to_numpy(), offsets[1:], eos_token_id).astype(
            "<u4"
        ),
        np.diff(offsets) + 1,
    )


def _encode_words_cached(
    words: pa.Array, tokenizer: Tokenizer, cache: WordCache
) -> pa.ListArray:
    """Return the token ids of each word, tokenizing only cache misses.

    Tokenization is the main cost, so `Word.` and `word,` are looked up as `word` plus a punctuation mark where that
    yields the same ids.
    """
    ignores_case = (
        tokenizer.normalizer and tokenizer.normalizer.normalize_str("A") == "a"
    )
    stripped = pc.ascii_rtrim(
        pc.ascii_lower(words) if ignores_case else words, _PUNCTUATION
    )
    normalized = pc.if_else(
        pc.match_substring_regex(words, _LATIN_WORD), stripped, words
    )
    has_punctuation = (
        pc.binary_length(normalized).to_numpy() < pc.binary_length(words).to_numpy()
    )
    cache_keys = pa.concat_arrays(
        [normalized, pc.utf8_slice_codeunits(words.filter(has_punctuation), -1)]
    ).dictionary_encode()
    word_codes, punctuation_codes = np.split(
        cache_keys.indices.to_numpy(), [len(words)]
    )
    ids = cache.ids_of(
        cache_keys.dictionary, lambda misses: _encode_words(tokenizer, misses)
    )
    ids = ids.take(
        np.insert(word_codes, np.flatnonzero(has_punctuation) + 1, punctuation_codes)
    )
    return list_array(
        ids.flatten(),
        lengths_to_offsets(ids.value_lengths().to_numpy())[
            lengths_to_offsets(1 + has_punctuation)
        ],
    )


def _split_into_pieces(
    token_counts: np.ndarray, capacity: int, max_partial_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents with the given token counts into pieces, and return each piece's row index, start and length."""
    n_full = token_counts // capacity
    piece_counts = n_full - (-(token_counts % capacity) // max_partial_length)
    row_indices = lengths_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros(len(piece_counts), np.int64), piece_counts)
    starts = piece_indices * max_partial_length + np.minimum(
        piece_indices, n_full[row_indices]
    ) * (capacity - max_partial_length)
    return (
        row_indices,
        starts,
        np.where(
            piece_indices < n_full[row_indices],
            capacity,
            np.minimum(token_counts[row_indices] - starts, max_partial_length),
        ),
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids, token_counts = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        token_counts.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        )
    return list_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(token_counts))
    )


def _require_word_boundaries(tokenizer: Tokenizer) -> None:
    text = "Some words,\n  then\tmore."
    parts = ["Some", "words", ",", "then", "more", "."]
    pretokenized = tokenizer.encode(
        parts, is_pretokenized=True, add_special_tokens=False
    )
    if pretokenized.ids != tokenizer.encode(text, add_special_tokens=False).ids:
        raise ValueError(
            "the tokenizer must drop white space, and split there and before punctuation"
        )


def _offsets_within_sequences(
    sequence_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    order = np.argsort(sequence_ids, kind="stable")
    prefix_sums = lengths_to_offsets(lengths[order])[:-1]
    starts, counts = run_bounds(sequence_ids[order])
    offsets = np.empty(len(order), np.int64)
    offsets[order] = prefix_sums - np.repeat(prefix_sums[starts], counts)
    return offsets
