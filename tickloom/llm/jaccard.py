"""Exact near-duplicate clustering by the Jaccard similarity of word shingles, using count-vector R-trees.

A corpus does not fit in one tree, so documents are first partitioned into cells with a lossless prefix filter.
Shingles are ordered by ascending document frequency. If two sets are similar, a short prefix of the smaller one must
overlap a longer prefix of the other. A shingle's leader is the document with the minimum id among those that have it
in their short prefix, and each document is assigned to the cell of the leader of every shingle in its long prefix.
Within a cell, R-trees find and verify the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
    as_contiguous_array,
    split_words,
)
from tickloom.llm.blocks import (
    compute_block_count,
    hash_bucket,
    map_groups,
    materialize,
    split_into_tiles,
)
from tickloom.llm.census import ShuffleExchange, lookup_sorted
from tickloom.llm.components import smallest_reachable, with_component_id
from tickloom.llm.count_tree import CountTree, TokenSets
from tickloom.operators.skew import join_lookup, salted_join

_REQUEST_DTYPE = np.dtype([("tag", "<u4"), ("documents", "u1")])
_RESPONSE_DTYPE = np.dtype([("tag", "<u4"), ("frequency_class", "u1")])
_PROFILES_SCHEMA = "doc_id long, n_shingles long, shared array<long>, prefix array<long>, short_prefix int"
_BLOCKS_PER_BUCKET = 4
# Fixed per-set overhead added to the shingle count, to limit the number of tiny sets in a tile.
_SET_WEIGHT = 128


class SimilarityJoinResult(NamedTuple):
    """The connected components and edges found by a similarity join.

    `groups` has each input row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its component).

    `links` has verified edges (`one`, `other`) with their `jaccard` similarity. The edges span every component but
    omit redundant pairs, whose number is quadratic in the component size. Use `count_neighbours` to count all matches.
    """

    groups: DataFrame
    links: DataFrame


def similarity_join(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    block_bytes: int = 2**21,
    tile_shingles: int = 2**18,
) -> SimilarityJoinResult:
    """Group exact and near-duplicate documents into connected components.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of
    `shingle_size`-word shingles, or by a single shingle if it has fewer words. Two documents match when their Jaccard
    similarity is at least `threshold_pct` percent. The only approximation is that shingles are compared by 64-bit hash.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Duplicate rows with the same id
    each get that document's result. Rows with a null id never match and have no component.
    `block_bytes` and `tile_shingles` control memory use per task. They don't affect `groups`, but can affect
    which `links` are chosen to connect a group.
    """
    profiles = _build_profiles(documents, shingle_size, threshold_pct, block_bytes)
    candidates = profiles.filter(F.col("doc_id").isNotNull() & (F.size("prefix") > 0))
    sets = candidates.select("doc_id", "n_shingles", "shared")
    roots, edges = _find_components_and_edges(
        _assign_cells(candidates), sets, threshold_pct, tile_shingles
    )
    return SimilarityJoinResult(
        with_component_id(profiles.select("doc_id", "n_shingles"), "doc_id", roots),
        edges.distinct(),
    )


def count_neighbours(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    block_bytes: int = 2**21,
    tile_shingles: int = 2**18,
) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the exact number of other documents that it matches.

    Matches are defined as in `similarity_join`. Rows with the same id and text count as one document. Sets with the
    same size and the same shared shingles (those found in more than one document) are compared once, through a
    representative. For other near-duplicates, the cost is quadratic in the group size and is distributed across tiles.
    `block_bytes` and `tile_shingles` don't affect the result.
    """
    is_candidate = F.col("doc_id").isNotNull() & (F.size("prefix") > 0)
    profiles = _build_profiles(documents, shingle_size, threshold_pct, block_bytes)
    profiles = profiles.withColumn(
        "set_id", F.when(is_candidate, F.xxhash64("n_shingles", "shared"))
    )
    doc_set_ids = materialize(profiles.select("doc_id", "set_id"))
    copy_counts = (
        doc_set_ids.dropna()
        .distinct()
        .groupBy("set_id")
        .agg(F.count("*").alias("copies"))
    )
    representatives = (
        profiles.filter(is_candidate)
        .drop("doc_id")
        .dropDuplicates(["set_id"])
        .join(copy_counts, "set_id")
    )
    sets = materialize(representatives.withColumnRenamed("set_id", "doc_id"))
    overlap = F.size("shared").cast("long")
    self_matching = sets.filter(
        100 * overlap >= threshold_pct * (2 * F.col("n_shingles") - overlap)
    )
    partial_counts = _partial_neighbour_counts(
        sets, threshold_pct, tile_shingles
    ).union(self_matching.select("doc_id", F.col("copies") - 1))
    totals = materialize(
        partial_counts.groupBy(F.col("doc_id").alias("set_id")).agg(
            F.sum("n_links").alias("n_links")
        )
    )
    return join_lookup(doc_set_ids, totals, "set_id", "left").select(
        "doc_id", F.zeroifnull("n_links").alias("n_links")
    )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and their row indices, sorted by hash."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad short texts to one full shingle, using zero as the padding token.
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[shift : shift + offsets[-1]])
    shingle_counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    hashes = hashes[concat_ranges(offsets[:-1], shingle_counts)]
    rows = lengths_to_parent_indices(shingle_counts)
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    distinct_indices, _ = run_bounds(hashes, rows)
    return hashes[distinct_indices], rows[distinct_indices]


@dataclass(frozen=True)
class _ShingleProfiler:
    """Computes shingle document frequencies and reduces each document to the shingles that can produce a match."""

    width: int
    percent: int
    census: ShuffleExchange

    def run(self, texts: DataFrame) -> DataFrame:
        return self.census.run(
            texts, self._report, self._classify, self._profile, _PROFILES_SCHEMA
        )

    def _report(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(
            self.census.keys_of(shingle_sets(block["text"], self.width)[0]),
            return_counts=True,
        )
        requests = np.zeros(len(keys), _REQUEST_DTYPE)
        requests["documents"] = np.minimum(counts, 0xFF)
        return keys, requests

    @staticmethod
    def _classify(
        requests: np.ndarray, _blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the requests for shared shingles, and responses with their log2 document frequency."""
        starts, lengths = run_bounds(requests["tag"])
        doc_frequencies = np.add.reduceat(
            requests["documents"].astype(np.int64), starts
        )
        is_shared = doc_frequencies > 1
        request_indices = concat_ranges(starts[is_shared], lengths[is_shared])
        responses = np.zeros(len(request_indices), _RESPONSE_DTYPE)
        responses["frequency_class"] = np.repeat(
            np.log2(doc_frequencies[is_shared]), lengths[is_shared]
        )
        return request_indices, responses

    def _profile(
        self, block: pa.Table, shared_keys: np.ndarray, responses: np.ndarray
    ) -> pa.Table:
        """Compute each document's shared shingles and prefixes.

        Shingles unique to a document sort first and are not stored, so many prefixes end up empty.
        """
        hashes, rows = shingle_sets(block["text"], self.width)
        sizes = np.bincount(rows, minlength=len(block))
        shared_indices, response_indices = lookup_sorted(
            shared_keys, self.census.keys_of(hashes)
        )
        shared_counts = np.bincount(rows[shared_indices], minlength=len(block))
        long_prefix_len = np.maximum(
            shared_counts + (-self.percent * sizes) // 100 + 1, 0
        ) * (sizes > 0)
        short_prefix_len = np.maximum(
            shared_counts + (-2 * self.percent * sizes) // (100 + self.percent) + 1, 0
        ) * (sizes > 0)
        has_prefix = long_prefix_len[rows[shared_indices]] > 0
        hashes = hashes[shared_indices[has_prefix]].view(np.int64)
        rows = rows[shared_indices[has_prefix]]
        offsets = lengths_to_offsets(shared_counts * (long_prefix_len > 0))
        rarest_first = hashes[
            np.lexsort(
                (responses["frequency_class"][response_indices[has_prefix]], rows)
            )
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "shared": list_array(hashes[np.lexsort((hashes, rows))], offsets),
                "prefix": list_array(
                    rarest_first[concat_ranges(offsets[:-1], long_prefix_len)],
                    lengths_to_offsets(long_prefix_len),
                ),
                "short_prefix": short_prefix_len.astype(np.int32),
            }
        )


def _build_profiles(
    documents: DataFrame, shingle_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "shingle_words must be positive and percent must be from 1 to 100"
        )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    num_blocks = compute_block_count(
        texts, F.zeroifnull(F.octet_length("text")) + _SET_WEIGHT, block_bytes
    )
    exchange = ShuffleExchange(
        max(1, num_blocks // _BLOCKS_PER_BUCKET), _REQUEST_DTYPE, _RESPONSE_DTYPE
    )
    blocked_texts = texts.withColumn(
        "block", hash_bucket(num_blocks, F.coalesce("doc_id", F.xxhash64("text")))
    )
    return materialize(
        _ShingleProfiler(shingle_size, threshold_pct, exchange).run(blocked_texts)
    )


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Return (`cell`, `doc_id`, `weight`) assignments such that any two matching documents share a cell."""
    short_prefixes = candidates.select(
        "doc_id",
        F.explode(F.slice("prefix", 1, F.col("short_prefix"))).alias("shingle"),
    )
    leaders = materialize(
        short_prefixes.groupBy("shingle").agg(F.min("doc_id").alias("cell"))
    )
    weight = (F.col("n_shingles") + _SET_WEIGHT).alias("weight")
    prefixes = candidates.select("doc_id", weight, F.explode("prefix").alias("shingle"))
    return materialize(
        salted_join(prefixes, leaders, "shingle")
        .select("cell", "doc_id", "weight")
        .distinct()
    )


def _find_components_and_edges(
    members: DataFrame, sets: DataFrame, threshold_pct: int, tile_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Find connected components and edges in two passes, keeping the cost linear for huge near-duplicate groups.

    The first pass splits each cell into tiles and replicates its leader to every tile. The second pass covers only
    multi-tile cells, and compares the members outside the largest component with the whole cell.
    """
    cell_sizes = members.groupBy("cell").agg(
        F.count("*").alias("size"), F.ceil(F.sum("weight") / tile_weight).alias("tiles")
    )
    cell_sizes = materialize(cell_sizes.filter(F.col("size") > 1).drop("size"))
    members = join_lookup(members, cell_sizes, "cell")
    hashed_tile = F.array(hash_bucket(F.col("tiles"), "doc_id").cast("long"))
    tile_ids = F.when(
        F.col("doc_id") == F.col("cell"), F.sequence(F.lit(0), F.col("tiles") - 1)
    ).otherwise(hashed_tile)
    tiled_members = members.select(
        "cell",
        "doc_id",
        F.explode(tile_ids).alias("tile"),
        F.col("doc_id").alias("component_id"),
    )
    self_join_tiles = tiled_members.withColumns(
        {"is_probe": F.lit(True), "is_indexed": F.lit(True)}
    )
    edges = _find_edges(self_join_tiles, sets, threshold_pct)
    roots = smallest_reachable(edges.drop("jaccard"))
    if cell_sizes.filter(F.col("tiles") > 1).isEmpty():
        return roots, edges

    split_members = materialize(
        with_component_id(
            members.filter(F.col("tiles") > 1).drop("tiles"), "doc_id", roots
        )
    )
    component_sizes = split_members.groupBy("cell", "component_id").count()
    largest = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest")
    )
    outside_largest = join_lookup(split_members, materialize(largest), "cell").filter(
        F.col("component_id") != F.col("largest")
    )
    indexed = outside_largest.drop("largest").withColumn("is_probe", F.lit(False))
    join_sides = materialize(
        split_members.withColumn("is_probe", F.lit(True)).unionByName(indexed)
    )
    second_pass_tiles = split_into_tiles(
        join_sides, "cell", "doc_id", F.col("weight"), tile_weight
    ).withColumn("is_indexed", ~F.col("is_probe"))
    second_pass_edges = _find_edges(
        second_pass_tiles.drop("weight"), sets, threshold_pct
    )
    if not second_pass_edges.isEmpty():
        roots = smallest_reachable(second_pass_edges.drop("jaccard").union(roots))
    return roots, edges.union(second_pass_edges)


def _find_edges(tiles: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    def join_tile(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        indexed_rows, probe_rows = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_indexed", "is_probe")
        )
        if len(indexed_rows) and len(probe_rows):
            token_sets = _to_token_sets(tile, "shared")
            tree = CountTree(token_sets, indexed_rows, threshold_pct)
            edges = np.array(
                list(tree.spanning_links(probe_rows, tile["component_id"].to_numpy())),
                np.int64,
            ).reshape(-1, 3)
            pairs, overlaps = edges[:, :2], edges[:, 2]
            src, dst = np.sort(tile["doc_id"].to_numpy()[pairs], axis=1).T
            union_sizes = token_sets.sizes[pairs].sum(axis=1) - overlaps
            yield pa.record_batch(
                {"one": src, "other": dst, "jaccard": overlaps / union_sizes}
            )

    schema = "one long, other long, jaccard double"
    return materialize(
        map_groups(tiles.join(sets, "doc_id"), ["cell", "tile"], join_tile, schema)
    )


def _partial_neighbour_counts(
    sets: DataFrame, threshold_pct: int, tile_weight: int
) -> DataFrame:
    """Return partial `n_links` counts for each set, weighted by the `copies` of the other sets that it matches.

    To avoid double counting, a pair is counted only in its lowest-numbered common cell.
    """

    def count_tile_matches(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, copy_counts, is_probe = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "is_probe")
        )
        if is_probe.all() or ids.min() == ids.max():
            return
        cells = _to_token_sets(tile, "cells")
        counts = np.zeros(len(tile), np.int64)

        def deduplicate_pairs(indexed_row: int, probe_rows: np.ndarray) -> np.ndarray:
            higher_id_rows = probe_rows[ids[probe_rows] > ids[indexed_row]]
            return higher_id_rows[cells.overlaps(indexed_row, higher_id_rows) == 1]

        tree = CountTree(
            _to_token_sets(tile, "shared"), np.flatnonzero(~is_probe), threshold_pct
        )
        for indexed_row, matched_rows in tree.all_links(
            np.flatnonzero(is_probe), deduplicate_pairs
        ):
            counts[indexed_row] += copy_counts[matched_rows].sum()
            counts[matched_rows] += copy_counts[indexed_row]
        yield pa.record_batch(
            {"doc_id": ids[counts > 0], "n_links": counts[counts > 0]}
        )

    members = _assign_cells(sets)
    cell_lists = members.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("cell")).alias("cells")
    )
    sets_with_cells = sets.select("doc_id", "n_shingles", "shared", "copies").join(
        cell_lists, "doc_id"
    )
    join_sides = members.withColumn("is_probe", F.explode(F.lit([True, False])))
    tiles = split_into_tiles(
        join_sides, "cell", "doc_id", F.col("weight"), tile_weight
    ).join(sets_with_cells, "doc_id")
    pruned_tiles = tiles.withColumn(
        "cells", F.filter("cells", lambda cell: cell <= F.col("cell"))
    )
    return map_groups(
        pruned_tiles, ["cell", "tile"], count_tile_matches, "doc_id long, n_links long"
    )


def _to_token_sets(tile: pa.Table, column: str) -> TokenSets:
    token_lists = as_contiguous_array(tile[column])
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    return TokenSets(
        token_lists.flatten().to_numpy(), offsets, tile["n_shingles"].to_numpy()
    )
