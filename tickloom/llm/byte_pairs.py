"""Byte-level BPE implemented as SQL queries that run on an in-process DuckDB within each Spark partition."""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tickloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slices_by_bytes,
    as_contiguous_array,
)
from tickloom.llm.blocks import sanitize_utf8
from tickloom.llm.word_cache import WordCache

# GPT-2 style pre-tokenization pattern. It splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each step joins a word's adjacent tokens to the merge table and merges the leftmost lowest-rank pair. `choice` packs
# that pair's rank and position into one integer, and is null once the word has reached its fixpoint.
MERGE_TO_FIXPOINT_SQL = """
WITH RECURSIVE steps(word, position, token, is_final) AS (
    SELECT word, position, token, false FROM letters
    UNION ALL
    SELECT word, position,
           CASE WHEN position = choice & 4294967295 THEN choice >> 32 ELSE token END::INTEGER,
           choice IS NULL
    FROM (
        SELECT word, position, token, previous,
               min((merged::BIGINT << 32) + position) OVER (PARTITION BY word) AS choice
        FROM (
            SELECT word, position, token, lead(token) OVER along AS following, lag(position) OVER along AS previous
            FROM steps WHERE NOT is_final
            WINDOW along AS (PARTITION BY word ORDER BY position)
        ) LEFT JOIN merges ON token = left_token AND following = right_token
    )
    WHERE choice IS NULL OR previous IS DISTINCT FROM choice & 4294967295
)
SELECT position, token FROM steps WHERE is_final
"""

# Merging one pair per step is quadratic in word length. This query gives the same tokens in fewer but costlier steps,
# about log n for a run of n identical bytes: `pair` omits the position when its other occurrences are guaranteed to
# merge next, so all merge in one step. In a run of identical tokens, every second token merges into the previous one.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE steps(word, position, token, is_final) AS (
    SELECT word, position, token, false FROM letters
    UNION ALL
    SELECT word, position, CASE WHEN pair = choice THEN choice >> 32 ELSE token END::INTEGER, choice IS NULL
    FROM (
        SELECT word, position, token,
               (merged::BIGINT << 32) + CASE WHEN enables_lower_rank THEN position ELSE 0 END AS pair,
               lag(pair) OVER along AS pair_before,
               min(pair) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS choice,
               place - last_value(run_start IGNORE NULLS) OVER (along ROWS UNBOUNDED PRECEDING) AS place_in_run
        FROM (
            SELECT word, position, token, lead(token) OVER within AS following, row_number() OVER within AS place,
                   CASE WHEN token IS DISTINCT FROM lag(token) OVER within THEN place END AS run_start
            FROM steps WHERE NOT is_final
            WINDOW within AS (PARTITION BY word ORDER BY position)
        ) LEFT JOIN merges ON token = left_token AND following = right_token
        WINDOW along AS (PARTITION BY word ORDER BY position)
    )
    WHERE (pair_before = choice AND (place_in_run = 0 OR place_in_run % 2 = 1)) IS NOT TRUE
)
SELECT position, token FROM steps WHERE is_final
"""

JOIN_TOKENS_SQL = """
SELECT piece, list(bytes ORDER BY position) AS parts
FROM occurrences JOIN vocabulary USING (token)
GROUP BY piece ORDER BY piece
"""

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 2**22
_ROWS_PER_QUERY = 2**17
_CACHED_WORDS = 600_000
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class BpeVocabulary:
    """A BPE vocabulary table (`token`, `bytes`) and a merge table mapping each token pair to its `merged` token.

    `enables_lower_rank` is true if the merged token is itself an input to a merge with a lower rank.
    """

    vocabulary: pa.Table
    merges: pa.Table

    @classmethod
    def from_file(cls, path: str) -> BpeVocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> BpeVocabulary:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs all 256 single bytes")
        merge_rules = [
            (*pair, rank)
            for token, rank in ranks.items()
            if (pair := _find_last_merge(token, ranks))
        ]
        left, right, merged = np.array(merge_rules, np.int32).reshape(-1, 3).T
        enables_lower_rank = np.isin(
            merged, np.r_[left[left > merged], right[right > merged]]
        )
        merges = {
            "left_token": left,
            "right_token": right,
            "merged": merged,
            "enables_lower_rank": enables_lower_rank,
        }
        return cls(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
            ),
            pa.table(merges),
        )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the IDs of the two tokens that merge into `token`, or an empty list if no merge produces it.

    The pair is the same in every word, because merges within a token's bytes don't depend on the surrounding bytes.
    """
    parts = [bytes([value]) for value in token]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(itertools.pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts] if len(parts) == 2 else []


def encode(
    documents: DataFrame,
    vocab: BpeVocabulary,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, matching tiktoken's `encode_ordinary`, and return `doc_id`, `n_tokens` and `ids`.

    Token IDs are little-endian unsigned 32-bit integers. `with_decoded` adds the output of `decode` in the same task.
    Null or empty text yields no tokens. Every row is encoded, including duplicates and rows with a null `doc_id`.
    When a pair repeats within a word, the leftmost occurrence merges first. Words are never truncated.
    """
    # Python workers reuse broadcast values across tasks, so the word cache stored in this one is reused too.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"tables": (vocab.vocabulary, vocab.merges)}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        pretokenize = regex.compile(pattern).findall
        if "engine" not in state:
            state.update(
                engine=_DuckDBEngine(*state["tables"]), cache=WordCache(_CACHED_WORDS)
            )
        engine, cache = state["engine"], state["cache"]
        for batch in slices_by_bytes(batches, "text", _SLICE_BYTES):
            doc_words = [
                pa.array(pretokenize(text.as_py()), pa.string())
                for text in batch["text"]
            ]
            words = pa.concat_arrays(doc_words).dictionary_encode()
            word_tokens = cache.ids_of(words.dictionary, engine.encode_words).take(
                words.indices
            )
            offsets = lengths_to_offsets(word_tokens.value_lengths().to_numpy())[
                lengths_to_offsets([len(doc) for doc in doc_words])
            ]
            ids = binary_array(
                word_tokens.flatten().to_numpy().astype(_TOKEN_ID_DTYPE), offsets
            )
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": ids}
            )
            yield from engine.with_decoded(encoded) if with_decoded else [encoded]

    input_df = documents.select(F.col("doc_id").cast("long"), sanitize_utf8())
    schema = "doc_id long, n_tokens long, ids binary"
    return input_df.mapInArrow(
        encode_partition, f"{schema}, decoded binary" if with_decoded else schema
    )


def decode(encoded_df: DataFrame, vocab: BpeVocabulary) -> DataFrame:
    """Decode `ids` to bytes, adding or replacing `decoded`. Null gives empty bytes; an unknown ID raises an error."""
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(
        (vocab.vocabulary, vocab.merges.schema.empty_table())
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        engine = _DuckDBEngine(*vocab_bc.value)
        for batch in batches:
            yield from engine.with_decoded(batch)

    input_df = encoded_df.drop("decoded")
    return input_df.mapInArrow(
        decode_partition, StructType(list(input_df.schema)).add("decoded", BinaryType())
    )


class _DuckDBEngine:
    """A private in-memory DuckDB database holding a vocabulary. Single-threaded because its Spark task has one core."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._database = duckdb.connect(config={"threads": 1})
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.from_arrow(merges).create("merges")
        self._tokens = vocabulary["token"].to_numpy()
        self._spellings = as_contiguous_array(vocabulary["bytes"])
        single_bytes = pa.array([bytes([value]) for value in range(256)])
        self._byte_tokens = self._tokens[
            pc.index_in(single_bytes, self._spellings).to_numpy()
        ]
        data, offsets = flatten_bytes(self._spellings)
        pair_starts = np.flatnonzero(
            np.diff(lengths_to_parent_indices(np.diff(offsets))) == 0
        )
        self._can_join = np.zeros((256, 256), bool)
        self._can_join[data[pair_starts], data[pair_starts + 1]] = True

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. As in tiktoken, a word in the vocabulary maps directly to its token."""
        words = words.cast(pa.binary())
        vocab_indices = pc.index_in(words, self._spellings).fill_null(-1).to_numpy()
        known = np.flatnonzero(vocab_indices >= 0)
        unknown = np.flatnonzero(vocab_indices < 0)
        results = [
            list_array(self._tokens[vocab_indices[known]], np.arange(len(known) + 1))
        ]
        for chunk in slices_by_bytes(
            [pa.record_batch({"word": words.take(unknown)})], "word", _ROWS_PER_QUERY
        ):
            results.append(self._merge(*flatten_bytes(chunk["word"])))
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([known, unknown]))
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        # A merge cannot span a byte pair that occurs in no token, so split words there into short independent segments.
        word_indices = lengths_to_parent_indices(np.diff(offsets))
        is_segment_start = np.r_[
            True,
            (word_indices[1:] != word_indices[:-1])
            | ~self._can_join[data[:-1], data[1:]],
        ]
        segment_ids = np.cumsum(is_segment_start, dtype=np.int32) - 1
        positions = np.arange(len(data), dtype=np.int32)
        byte_table = pa.table(
            {
                "word": segment_ids,
                "position": positions,
                "token": self._byte_tokens[data],
            }
        )
        is_long = np.bincount(segment_ids)[segment_ids] > _LONG_WORD_BYTES
        queries = ((MERGE_TO_FIXPOINT_SQL, ~is_long), (MERGE_LONG_WORDS_SQL, is_long))
        results = (
            self._query(sql, "letters", byte_table.filter(mask))
            for sql, mask in queries
            if mask.any()
        )
        merged = pa.concat_tables(results).sort_by("position")
        token_counts = np.bincount(
            word_indices[merged["position"].to_numpy()], minlength=len(offsets) - 1
        )
        return list_array(merged["token"].to_numpy(), lengths_to_offsets(token_counts))

    def with_decoded(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slices_by_bytes(
            [batch], "ids", _ROWS_PER_QUERY * _TOKEN_ID_DTYPE.itemsize
        ):
            data, offsets = flatten_bytes(chunk["ids"])
            tokens = data.view(_TOKEN_ID_DTYPE).astype(np.int32)
            offsets = offsets // _TOKEN_ID_DTYPE.itemsize
            occurrences = {
                "piece": lengths_to_parent_indices(np.diff(offsets)),
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
            parts = as_contiguous_array(
                self._query(JOIN_TOKENS_SQL, "occurrences", pa.table(occurrences))[
                    "parts"
                ]
            ).flatten()
            if len(parts) != len(tokens):
                raise ValueError("some ids are not in the vocabulary")
            decoded = pc.binary_join(
                list_array(parts.cast(pa.binary()), offsets), pa.scalar(b"")
            )
            yield chunk.append_column("decoded", decoded)

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        return self._database.sql(sql).to_arrow_table()
