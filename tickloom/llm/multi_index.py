"""Near-duplicate detection for embeddings using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantized with its own codebook, and the two codes identify its cell in a product grid.
Each vector probes as many cells as the target recall requires, nearest first, and the candidates in those cells are
verified by cosine similarity.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import list_array, run_bounds, as_contiguous_array
from tickloom.llm.blocks import is_sampled, map_groups, materialize, split_into_tiles
from tickloom.llm.census import lookup_sorted
from tickloom.llm.components import smallest_reachable, with_component_id
from tickloom.operators.skew import join_lookup

_MATCHES_SCHEMA = "first_id long, linked_id long, links long"

_VECTORS_PER_CELL = 16
_MIN_SAMPLE = 64
# Lower-dimensional vectors count as this many values, to limit the number of rows in a tile.
_MIN_WEIGHT = 64
_SAMPLES_PER_CENTROID = 16
_K_MEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 2000
# Maximum number of entries in a distance or cosine similarity matrix.
_MATRIX_ENTRIES = 2**20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Cell `i * size + j` holds the vectors whose halves quantize to codes i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, codes: int, rng: np.random.Generator
    ) -> MultiIndex:
        return cls(
            *(
                _k_means(half, codes, rng)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell at each step, using a vectorized multi-sequence algorithm."""
        first_dists, second_dists = map(
            _centroid_distances,
            np.array_split(unit_vectors, 2, axis=1),
            (self.first, self.second),
        )
        first_codes = first_dists.argsort(axis=1, kind="stable")
        second_codes = second_dists.argsort(axis=1, kind="stable")
        first_dists = np.sort(first_dists, axis=1)
        second_dists = np.column_stack(
            [np.sort(second_dists, axis=1), np.full(len(unit_vectors), np.inf)]
        )
        # The frontier holds the distance to the nearest unvisited cell in each row of the grid.
        frontier = first_dists + second_dists[:, :1]
        visited = np.zeros(first_dists.shape, np.int32)
        vector_indices = np.arange(len(unit_vectors))
        for step in range(self.size**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[vector_indices, row]
            yield first_codes[vector_indices, row] * self.size + second_codes[
                vector_indices, column
            ]
            visited[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                first_dists[vector_indices, row]
                + second_dists[vector_indices, column + 1]
            )

    def visits_for(
        self,
        unit_vectors: np.ndarray,
        threshold: float,
        target_recall: float,
        rng: np.random.Generator,
    ) -> int:
        """How many cells it takes to find that share of neighbours placed exactly at the threshold, the worst case."""
        if target_recall >= 1 or unit_vectors.shape[1] < 2:
            return self.size**2
        queries = unit_vectors[rng.integers(len(unit_vectors), size=_CALIBRATION_PAIRS)]
        # Offset half the neighbours towards other vectors, since cells are narrowest where the data varies most.
        directions = rng.normal(size=queries.shape) * 1e-6
        directions[::2] += unit_vectors[
            rng.integers(len(unit_vectors), size=len(directions[::2]))
        ]
        directions = _l2_normalize(
            directions - (directions * queries).sum(axis=1, keepdims=True) * queries
        )
        neighbours = threshold * queries + math.sqrt(1 - threshold**2) * directions
        query_cells = next(self.traverse(queries))
        neighbour_cells = next(self.traverse(neighbours))
        is_found = np.zeros(len(queries), bool)
        for num_probes, (query_probes, neighbour_probes) in enumerate(
            zip(self.traverse(queries), self.traverse(neighbours)), 1
        ):
            is_found |= (query_probes == neighbour_cells) | (
                neighbour_probes == query_cells
            )
            if is_found.mean() >= target_recall:
                break
        return num_probes


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.97,
    sample_values: int = 2**22,
    tile_values: int = 2**19,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (the minimum id in its connected component) and `kept`.

    Two vectors match when either probes the other's cell and their cosine similarity, in double precision, is at least
    `threshold`. The codebooks are trained on about `sample_values` scalar values, but every vector is indexed and
    searched. Regardless of cell skew, a task holds about `tile_values` values from each side of the join and emits
    match counts and a spanning forest.

    Identical vectors are deduplicated before the search and always match. A vector never matches if it is null, empty
    or zero, contains a null or non-finite element, or has a null id. Vectors of different dimensions never match.
    Duplicate rows with the same id count as one vector and each get its result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    vectors = materialize(_valid_vectors(input_df))
    distinct_vectors = materialize(
        vectors.groupBy("digest").agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )

    matches_per_dim = []
    for dim, num_vectors in (
        distinct_vectors.groupBy(F.size("embedding")).count().collect()
    ):
        same_dim_vectors = distinct_vectors.filter(F.size("embedding") == dim).drop(
            "digest"
        )
        sample = _sample_vectors(
            same_dim_vectors, max(sample_values / dim, _MIN_SAMPLE) / num_vectors, seed
        )
        matches_per_dim.append(
            _VectorSelfJoin.plan(
                sample, num_vectors, threshold, target_recall, tile_values, seed
            ).run(same_dim_vectors)
        )
    matches = materialize(
        reduce(
            DataFrame.union,
            matches_per_dim
            or [input_df.sparkSession.createDataFrame([], _MATCHES_SCHEMA)],
        )
    )

    degrees = matches.groupBy("first_id").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(matches.drop("links"))
    results_by_digest = with_component_id(
        distinct_vectors.join(degrees, "first_id", "left"), "first_id", roots
    )
    results_by_digest = results_by_digest.select(
        "digest",
        "component_id",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    results_by_id = join_lookup(
        vectors.select("vec_id", "digest"), materialize(results_by_digest), "digest"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        input_df.select("vec_id")
        .join(results_by_id, "vec_id", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.9,
    every: int = 50,
    tile_values: int = 2**17,
) -> float:
    """Return the recall of a `find_near_duplicates` result, or 1 if there are no true matches.

    The ground truth comes from a tiled brute-force search, using vectors whose id is divisible by `every` as queries.
    """
    vectors = _valid_vectors(embeddings).select(
        "vec_id", "embedding", F.size("embedding").alias("length")
    )
    is_query = F.col("vec_id") % every == 0
    join_sides = materialize(
        vectors.withColumn(
            "is_probe", F.explode(F.array_distinct(F.array(F.lit(False), is_query)))
        )
    )

    def count_tile_matches(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        unit_vectors = _to_unit_vectors(tile["embedding"])
        ids = tile["vec_id"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        is_match = (unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= threshold) & (
            ids[is_probe, None] != ids[~is_probe]
        )
        yield pa.record_batch({"n_links": [is_match.sum()]})

    tiles = split_into_tiles(
        join_sides,
        "length",
        "vec_id",
        F.greatest("length", F.lit(_MIN_WEIGHT)),
        tile_values,
    )
    exact_counts = map_groups(
        tiles, ["length", "tile"], count_tile_matches, "n_links long"
    )
    found, expected = (
        df.agg(F.sum("n_links")).first()[0]
        for df in (groups.filter(is_query).distinct(), exact_counts)
    )
    return found / expected if expected else 1.0


def _valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with a finite, non-zero vector, plus a 128-bit `digest` for exact deduplication."""
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    representative = F.min(F.struct(digest.alias("digest"), "embedding"))
    return (
        valid_df.groupBy("vec_id")
        .agg(representative.alias("own"))
        .select("vec_id", "own.*")
    )


def _sample_vectors(vectors: DataFrame, fraction: float, seed: int) -> np.ndarray:
    sample = vectors.filter(is_sampled(fraction, "first_id", F.lit(seed)))
    return _to_unit_vectors(sample.toArrow().sort_by("first_id")["embedding"])


@dataclass(frozen=True)
class _VectorSelfJoin:
    """A similarity self-join of distinct vectors with the same dimension, sharded by cell range."""

    index: MultiIndex
    visits: int
    cells_per_shard: int
    tile_rows: int
    threshold: float

    @classmethod
    def plan(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        target_recall: float,
        tile_values: int,
        seed: int,
    ) -> _VectorSelfJoin:
        """Plan a join of `num_vectors` vectors, fitting the index to a normalized sample of them."""
        rng = np.random.default_rng(seed)
        num_centroids = max(
            1,
            min(
                round(math.sqrt(num_vectors / _VECTORS_PER_CELL)),
                len(sample) // _SAMPLES_PER_CENTROID,
            ),
        )
        index = MultiIndex.fit(sample, num_centroids, rng)
        tile_rows = max(1, tile_values // max(sample.shape[1], _MIN_WEIGHT))
        cells_per_shard = max(1, num_centroids**2 * tile_rows // num_vectors)
        return cls(
            index,
            index.visits_for(sample, threshold, target_recall, rng),
            cells_per_shard,
            tile_rows,
            threshold,
        )

    def run(self, vectors: DataFrame) -> DataFrame:
        schema = f"{vectors.schema.toDDL()}, home long, shard long, cells array<long>, is_probe boolean"
        join_sides = materialize(vectors.mapInArrow(self._address, schema))
        tiles = split_into_tiles(
            join_sides, "shard", "first_id", F.lit(1), self.tile_rows
        )
        return map_groups(tiles, ["shard", "tile"], self._verify, _MATCHES_SCHEMA)

    def _address(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each vector to its own cell's shard for indexing, and emit one probe row per shard that it probes."""
        chunk_size = max(1, _MATRIX_ENTRIES // max(self.index.size, self.visits))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                traversal = self.index.traverse(_to_unit_vectors(chunk["embedding"]))
                probed_cells = np.column_stack(
                    list(itertools.islice(traversal, self.visits))
                )
                chunk = chunk.append_column("home", pa.array(probed_cells[:, 0]))
                rows = np.repeat(np.arange(len(chunk)), self.visits)
                cells = np.sort(probed_cells, axis=1).ravel()
                yield _with_routing_columns(
                    chunk,
                    probed_cells[:, 0] // self.cells_per_shard,
                    cells,
                    run_bounds(rows)[0],
                    False,
                )
                starts, _ = run_bounds(rows, cells // self.cells_per_shard)
                yield _with_routing_columns(
                    chunk.take(rows[starts]),
                    cells[starts] // self.cells_per_shard,
                    cells,
                    starts,
                    True,
                )

    def _verify(self, tile: pa.Table) -> Iterator[pa.RecordBatch]:
        """Verify a tile's candidate pairs and yield each matched vector's component root and match count.

        If two vectors probe each other's cells, only the probe from the smaller id counts, to avoid double counting.
        """
        ids, nodes = np.unique(tile["first_id"].to_numpy(), return_inverse=True)
        is_probe, copy_counts, assigned_cells = (
            tile[name].to_numpy() for name in ("is_probe", "copies", "home")
        )
        cell_lists = as_contiguous_array(tile["cells"])
        parent_rows = cell_lists.value_parent_indices().to_numpy()
        probed_cells = cell_lists.flatten().to_numpy()
        row_cell_keys = parent_rows * self.index.size**2 + probed_cells
        probe_mask = is_probe[parent_rows]
        unit_vectors = _to_unit_vectors(tile["embedding"])
        indexed_rows = np.flatnonzero(~is_probe)
        match_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for probe_rows, candidate_rows in _candidate_batches(
            parent_rows[probe_mask],
            probed_cells[probe_mask],
            indexed_rows,
            assigned_cells[indexed_rows],
        ):
            is_similar = (
                unit_vectors[probe_rows] @ unit_vectors[candidate_rows].T
                >= self.threshold
            )
            src, dst = np.nonzero(
                is_similar & (nodes[probe_rows, None] != nodes[candidate_rows])
            )
            if len(src):
                src, dst = probe_rows[src], candidate_rows[dst]
                should_count = np.ones(len(src), bool)
                mutual, _ = lookup_sorted(
                    row_cell_keys, dst * self.index.size**2 + assigned_cells[src]
                )
                should_count[mutual] = nodes[src[mutual]] < nodes[dst[mutual]]
                src, dst = src[should_count], dst[should_count]
                np.add.at(match_counts, nodes[src], copy_counts[dst])
                np.add.at(match_counts, nodes[dst], copy_counts[src])
                roots = _merge_components(roots, nodes[src], nodes[dst])
        has_matches = match_counts > 0
        yield pa.record_batch(
            {
                "first_id": ids[has_matches],
                "linked_id": ids[roots[has_matches]],
                "links": match_counts[has_matches],
            }
        )


def _with_routing_columns(
    batch: pa.RecordBatch,
    shards: np.ndarray,
    cells: np.ndarray,
    starts: np.ndarray,
    is_probe: bool,
) -> pa.RecordBatch:
    return (
        batch.append_column("shard", pa.array(shards))
        .append_column("cells", list_array(cells, np.append(starts, len(cells))))
        .append_column("is_probe", pa.repeat(is_probe, len(batch)))
    )


def _candidate_batches(
    probe_rows: np.ndarray,
    probed_cells: np.ndarray,
    indexed_rows: np.ndarray,
    assigned_cells: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each non-empty cell, yield size-limited batches of its probe rows, each paired with its indexed rows."""
    probe_order = np.argsort(probed_cells)
    indexed_order = np.argsort(assigned_cells)
    probe_rows, probed_cells, indexed_rows, assigned_cells = (
        probe_rows[probe_order],
        probed_cells[probe_order],
        indexed_rows[indexed_order],
        assigned_cells[indexed_order],
    )
    starts, sizes = run_bounds(assigned_cells)
    probe_starts, probe_ends = (
        np.searchsorted(probed_cells, assigned_cells[starts], side)
        for side in ("left", "right")
    )
    for start, size, probe_start, probe_end in zip(
        starts, sizes, probe_starts, probe_ends
    ):
        batch_size = max(1, _MATRIX_ENTRIES // size)
        for batch_start in range(probe_start, probe_end, batch_size):
            yield probe_rows[
                batch_start : min(batch_start + batch_size, probe_end)
            ], indexed_rows[start : start + size]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges (union-find) and return the minimum node in each node's component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        as_contiguous_array(column)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(column), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring huge or tiny elements.
    return _l2_normalize(
        np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centroid_distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid, minus the point's squared norm."""
    return (codes**2).sum(axis=1) - 2 * points @ codes.T


def _k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    chunks = np.array_split(
        points, math.ceil(len(points) * num_centroids / _MATRIX_ENTRIES)
    )
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = np.concatenate(
            [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sizes = np.bincount(assignments, minlength=num_centroids)
        for axis, values in enumerate(points.T):
            centroids[sizes > 0, axis] = (
                np.bincount(assignments, values, num_centroids)[sizes > 0]
                / sizes[sizes > 0]
            )
    return centroids
