"""Exact substring deduplication across documents, using sharded run-length indexes.

A corpus does not fit in one index, so each byte window is routed by its anchor (minimizer): its n-gram with the
smallest hash. Equal windows have equal anchors. The earliest document containing an anchor is its owner, and the
owner's windows around the anchor are added to a shard's index. Windows from later documents are streamed through that
index, and full matches are duplicates. Unmatched windows may still duplicate one another, so they go through further
passes with longer anchors until all are resolved. Hashes only determine partitioning; a collision costs an extra pass
but never affects correctness.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
)
from tickloom.llm.blocks import compute_block_count, hash_bucket, materialize
from tickloom.llm.census import ShuffleExchange, lookup_sorted
from tickloom.llm.expressions import let
from tickloom.llm.run_index import RunLengthIndex

_REQUEST_DTYPE = np.dtype([("tag", "<u4"), ("documents", "<u2"), ("doc_id", "<i8")])
_RESPONSE_DTYPE = np.dtype(
    [("tag", "<u4"), ("home", "<i4"), ("shards", "<i4"), ("is_first", "?")]
)
_FRAGMENTS_SCHEMA = (
    "shard int, is_indexed boolean, doc_id long, start long, bytes binary"
)
# A span of a document: a confirmed duplicate if `bytes` is null, otherwise windows that are still unresolved.
_MATCHES_SCHEMA = "doc_id long, start long, end long, bytes binary"

# An anchor found in more documents than this is salted across shards, with the owner's windows replicated to each.
_DOCUMENTS_PER_SHARD = 32
_PIECES_PER_BLOCK = 32
# Target number of anchors per shuffle exchange bucket.
_BUCKET_ANCHORS = 2**20


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = 2**21
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs in a document with a smaller `doc_id`.

    Returns each row's `doc_id`, `n_bytes`, `n_removed`, `spans` (maximal removed ranges as `start` and exclusive `end`)
    and `kept_bytes`.

    Substrings are matched against the original input and never cross document boundaries. Duplicates within a single
    document are kept. A null text is treated as empty. Among identical texts, the one with the smallest id is kept
    intact. Duplicate rows with the same id count as one document and each get its result. A row with a null id is left
    unchanged and causes no removals. Long texts are searched in overlapping pieces, and `block_bytes` sets how much
    text a task holds in memory; neither affects the result.
    """
    data, spans = F.col("bytes"), F.col("spans")
    return _with_duplicate_spans(
        documents.select("doc_id", "text"), min_bytes, block_bytes
    ).select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_removed"),
        "spans",
        let(
            data,
            lambda doc_bytes: _remove_spans(doc_bytes, spans["start"], spans["end"]),
        )
        .cast("binary")
        .alias("kept_bytes"),
    )


def with_deduplicated_text(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = 2**21
) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_substrings`, preserving all other columns.

    A character that is partly covered by a span is removed entirely, so the text remains valid UTF-8.
    """

    def remove_duplicate_text(data: Column) -> Column:
        starts = F.transform(
            "spans", lambda span: _find_char_boundary(data, span.start, -1)
        )
        ends = F.transform("spans", lambda span: _find_char_boundary(data, span.end, 1))
        return _remove_spans(data, starts, ends)

    updated_row = F.col("row").withField(
        "text", let(F.col("bytes"), remove_duplicate_text)
    )
    return (
        _with_duplicate_spans(documents, min_bytes, block_bytes)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _with_duplicate_spans(
    documents: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    other_columns = F.struct("*").withField("text", F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long"), data.alias("bytes"), other_columns.alias("row")
    )
    duplicate_spans = find_duplicate_spans(texts, min_bytes, block_bytes)
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("stretches")
    )
    joined = texts.join(
        spans_by_doc.select("doc_id", _merge_spans(F.col("stretches")).alias("spans")),
        "doc_id",
        "left",
    )
    return joined.withColumn(
        "spans", F.coalesce("spans", F.array().cast(joined.schema["spans"].dataType))
    )


def find_duplicate_spans(
    texts: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) that cover exactly the duplicates in `bytes`. Spans may overlap."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    passages = _split_into_pieces(
        texts, min_bytes, max(1, block_bytes // _PIECES_PER_BLOCK)
    )
    duplicate_spans = []
    ngram_sizes = itertools.chain(
        [(min_bytes + 1) // 2, min_bytes - min_bytes // 5], itertools.repeat(min_bytes)
    )
    for seed, ngram_size in enumerate(ngram_sizes):
        # At high anchor density, anchors rather than text bytes dominate a task's memory use.
        density = 2 / (min_bytes - ngram_size + 2)
        estimated_anchors = (F.length("bytes") - min_bytes) * density + 1
        n_blocks = compute_block_count(
            passages, F.greatest(F.length("bytes"), 8 * estimated_anchors), block_bytes
        )
        n_buckets = max(
            1, int(n_blocks * block_bytes * min(density, 1 / 8) / _BUCKET_ANCHORS)
        )
        results = materialize(
            _DeduplicationPass(
                min_bytes,
                ngram_size,
                seed,
                n_blocks,
                ShuffleExchange(n_buckets, _REQUEST_DTYPE, _RESPONSE_DTYPE),
            ).run(passages)
        )
        duplicate_spans.append(results.filter(F.col("bytes").isNull()).drop("bytes"))
        passages = results.filter(F.col("bytes").isNotNull()).drop("end")
        if passages.isEmpty():
            return reduce(DataFrame.unionByName, duplicate_spans)


@dataclass(frozen=True)
class _DeduplicationPass:
    """A single pass over the unresolved passages, each of which represents all the windows it contains."""

    window: int
    gram: int
    seed: int
    blocks: int
    census: ShuffleExchange

    def run(self, passages: DataFrame) -> DataFrame:
        partitioned = passages.withColumn(
            "block", hash_bucket(self.blocks, "doc_id", "start")
        )
        fragments = self.census.run(
            partitioned, self._report, self._name_owners, self._route, _FRAGMENTS_SCHEMA
        )
        return fragments.groupBy("shard").applyInArrow(
            lambda shard: self._match(shard), _MATCHES_SCHEMA
        )

    def _anchored(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group consecutive windows by anchor. Return each run's key, passage index, first window and window count."""
        hashes = _sliding_minimum(
            _hash_ngrams(data, self.gram, self.seed), self.window - self.gram + 1
        )
        limits = offsets[1:] - self.window + 1
        is_run_start = np.r_[True, hashes[1:] != hashes[:-1]]
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        passage_indices = lengths_to_parent_indices(
            np.diff(np.searchsorted(run_starts, offsets))
        )
        counts = (
            np.minimum(np.append(run_starts[1:], len(hashes)), limits[passage_indices])
            - run_starts
        )
        in_bounds = counts > 0
        return (
            self.census.keys_of(mix64(hashes[run_starts[in_bounds]])),
            passage_indices[in_bounds],
            run_starts[in_bounds],
            counts[in_bounds],
        )

    def _report(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Build one request per anchor, with its smallest `doc_id` and document count within the block."""
        block = block.sort_by("doc_id")
        keys, passage_indices, _, _ = self._anchored(*flatten_bytes(block["bytes"]))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        doc_ids = block["doc_id"].to_numpy()[passage_indices[order]]
        key_doc_starts, _ = run_bounds(keys, doc_ids)
        starts, doc_counts = run_bounds(keys[key_doc_starts])
        requests = np.zeros(len(starts), _REQUEST_DTYPE)
        requests["doc_id"], requests["documents"] = doc_ids[
            key_doc_starts[starts]
        ], np.minimum(doc_counts, 0xFFFF)
        return keys[key_doc_starts[starts]], requests

    def _name_owners(
        self, requests: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Respond to each request for a shared anchor with an ownership flag and the anchor's shard assignment."""
        starts, lengths = run_bounds(requests["tag"])
        doc_counts = np.add.reduceat(requests["documents"].astype(np.int64), starts)
        is_shared = doc_counts > 1
        request_indices = concat_ranges(starts[is_shared], lengths[is_shared])
        lengths = lengths[is_shared]
        responses = np.zeros(len(request_indices), _RESPONSE_DTYPE)
        if len(request_indices):
            starts = lengths_to_offsets(lengths)[:-1]
            doc_ids = requests["doc_id"][request_indices]
            responses["is_first"] = doc_ids == np.repeat(
                np.minimum.reduceat(doc_ids, starts), lengths
            )
            base_shards = np.minimum.reduceat(
                np.where(
                    responses["is_first"], block_ids[request_indices], self.blocks
                ),
                starts,
            )
            # Round up to a power of four so adjacent anchors tend to share a shard count, keeping a passage together.
            shard_counts = 4 ** np.ceil(
                np.log2(np.maximum(doc_counts[is_shared] / _DOCUMENTS_PER_SHARD, 1)) / 2
            )
            responses["home"] = np.repeat(base_shards, lengths)
            responses["shards"] = np.repeat(
                np.minimum(shard_counts, self.blocks), lengths
            )
        return request_indices, responses

    def _route(
        self, block: pa.Table, shared_keys: np.ndarray, responses: np.ndarray
    ) -> pa.Table:
        """Route windows with shared anchors: replicate the owner's to all assigned shards, and send others to one."""
        data, offsets = flatten_bytes(block["bytes"])
        doc_ids = block["doc_id"].to_numpy()
        keys, *runs = self._anchored(data, offsets)
        matched, response_indices = lookup_sorted(shared_keys, keys)
        passage_indices, run_starts, counts = (column[matched] for column in runs)
        min_doc_ids = np.full(len(responses), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, response_indices, doc_ids[passage_indices])
        is_owner = responses["is_first"][response_indices] & (
            doc_ids[passage_indices] == min_doc_ids[response_indices]
        )
        base_shards = responses["home"][response_indices]
        shard_counts = responses["shards"][response_indices]

        window_offsets = lengths_to_offsets(counts)
        starts, lengths = run_bounds(
            passage_indices,
            run_starts - window_offsets[:-1],
            is_owner,
            base_shards,
            shard_counts,
        )
        sizes = (
            window_offsets[starts + lengths] - window_offsets[starts] + self.window - 1
        )
        salts = (
            mix64(doc_ids[passage_indices[starts]].astype(np.uint64)) >> np.uint64(33)
        ).astype(np.int64) % shard_counts[starts]
        replica_counts = np.where(is_owner[starts], shard_counts[starts], 1)
        salts = concat_ranges(np.where(is_owner[starts], 0, salts), replica_counts)
        starts = np.repeat(starts, replica_counts)
        sizes = np.repeat(sizes, replica_counts)
        passage_indices = passage_indices[starts]
        run_starts = run_starts[starts]
        return pa.table(
            {
                "shard": ((base_shards[starts] + salts) % self.blocks).astype(np.int32),
                "is_indexed": is_owner[starts],
                "doc_id": doc_ids[passage_indices],
                "start": block["start"].to_numpy()[passage_indices]
                + run_starts
                - offsets[passage_indices],
                "bytes": binary_array(
                    data[concat_ranges(run_starts, sizes)], lengths_to_offsets(sizes)
                ),
            }
        )

    def _match(self, shard: pa.Table) -> pa.Table:
        """Index the owners' fragments and probe the index with the fragments of later documents.

        An indexed window that equals a probe window has the same anchor, so it must come from an earlier document.
        """
        is_indexed = shard["is_indexed"].to_numpy()
        index = RunLengthIndex(
            *flatten_bytes(shard["bytes"].filter(is_indexed).unique()), self.window
        )
        probes = shard.filter(~is_indexed)
        encoded = probes["bytes"].combine_chunks().dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        # State of the window starting at each position: 1 = duplicate, 0 = unresolved, -1 = no full window fits.
        states = (index.matching_statistics(data, offsets) == self.window).astype(
            np.int8
        )
        states[
            concat_ranges(
                offsets[1:] - self.window + 1,
                np.full(len(offsets) - 1, self.window - 1),
            )
        ] = -1
        run_starts, counts = run_bounds(
            states, lengths_to_parent_indices(np.diff(offsets))
        )
        run_starts, sizes = (
            run_starts[states[run_starts] >= 0],
            counts[states[run_starts] >= 0] + self.window - 1,
        )

        codes = encoded.indices.to_numpy()
        run_offsets = np.searchsorted(run_starts, offsets)
        run_indices = concat_ranges(run_offsets[codes], np.diff(run_offsets)[codes])
        row_indices = lengths_to_parent_indices(np.diff(run_offsets)[codes])
        is_unresolved = states[run_starts] == 0
        unresolved_bytes = binary_array(
            data[concat_ranges(run_starts, sizes * is_unresolved)],
            lengths_to_offsets(sizes * is_unresolved),
        )
        starts = (
            probes["start"].to_numpy()[row_indices]
            + run_starts[run_indices]
            - offsets[codes[row_indices]]
        )
        return pa.table(
            {
                "doc_id": probes["doc_id"].to_numpy()[row_indices],
                "start": starts,
                "end": starts + sizes[run_indices],
                "bytes": unresolved_bytes.take(
                    pa.array(run_indices, mask=~is_unresolved[run_indices])
                ),
            }
        )


def _hash_ngrams(data: np.ndarray, ngram_size: int, seed: int) -> np.ndarray:
    """Hash the `ngram_size` bytes at each position, reading eight bytes at a time."""
    n_ngrams = len(data) - ngram_size + 1
    words = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(7, np.uint8)]), strides=(1,)
    )
    words = words & np.uint64(2 ** (8 * min(ngram_size, 8)) - 1)
    hashes = np.full(n_ngrams, seed + 1, np.uint64) * GOLDEN_RATIO_64
    for shift in sorted({*range(0, ngram_size - 7, 8), max(ngram_size - 8, 0)}):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[shift : shift + n_ngrams]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_pieces(
    texts: DataFrame, window_size: int, windows_per_piece: int
) -> DataFrame:
    """Split texts into overlapping pieces so that each window is contained in exactly one piece."""
    eligible = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("bytes") >= window_size)
    )
    starts = F.sequence(
        F.lit(0), F.length("bytes") - window_size, F.lit(windows_per_piece)
    )

    def extract_piece(start: Column) -> Column:
        data = F.substring("bytes", start + 1, windows_per_piece + window_size - 1)
        return F.struct(start.cast("long").alias("start"), data.alias("bytes"))

    return eligible.select("doc_id", F.inline(F.transform(starts, extract_piece)))


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. No two share a window, so their ends are sorted too."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.end < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Return the bytes outside the given spans, as a string that may not be valid UTF-8."""
    kept_segments = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("long")),
        F.array_append(starts, F.length(data).cast("long")),
        lambda start, end: F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return F.concat_ws("", kept_segments)


def _find_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in `direction` that is not a UTF-8 continuation byte."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        is_continuation = F.substring(data, (candidate + 1).cast("int"), 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation, boundary).otherwise(candidate)
    return boundary
