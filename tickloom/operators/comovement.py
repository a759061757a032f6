"""Group symbols by signal co-occurrence.

A market-wide move makes every symbol signal in the same window, so enumerating the pairs per window would be
quadratic. Symbols with too few signals are therefore filtered out, and those with identical signals are deduplicated.
The rest are hashed into bands of a few hundred, which partition the co-occurrence matrix into tiles. Each task computes
one tile by matrix multiplication, one batch of windows at a time, and emits only each symbol's best partner in it.
The result is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.skew import join_lookup
from tickloom.session import core_count
from tickloom.sources.storage import checkpoint_dataframe

MIN_COINCIDENCES = 2
_SYMBOLS_PER_BAND = 512


def find_best_partners(
    signals: DataFrame, min_cooccurrences: int = MIN_COINCIDENCES
) -> DataFrame:
    """For each signalling symbol, find the `partner` that most often signals in the same window and direction.

    Ties go to the symbol that sorts first. The partner is null if none co-occurs at least `min_cooccurrences` times.
    """
    moves = checkpoint_dataframe(
        signals.select(
            "symbol", "window_start", (F.col("price_change_pct") > 0).alias("up")
        )
    )
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "window_start", "up")).alias(f"digest_{seed}")
        for seed in range(2)
    )
    pattern = F.struct(F.count("*").alias("signals"), *digests)
    patterns = checkpoint_dataframe(
        moves.groupBy("symbol").agg(pattern.alias("pattern"))
    )
    # Among symbols with identical signals, only the first two in sort order can be selected as a partner.
    rank = F.row_number().over(Window.partitionBy("pattern").orderBy("symbol"))
    eligible_patterns = patterns.filter(F.col("pattern.signals") >= min_cooccurrences)
    candidates = checkpoint_dataframe(
        eligible_patterns.withColumn("rank", rank).filter(F.col("rank") <= 2)
    )
    symbols = candidates.select("symbol")
    best_partners = _select_best_partners(
        moves.join(symbols, "symbol", "left_semi"), symbols, min_cooccurrences
    )
    representatives = (
        candidates.filter(F.col("rank") == 1)
        .join(best_partners, "symbol")
        .withColumnRenamed("symbol", "leader")
    )
    partner = F.when(F.col("symbol") == F.col("leader"), F.col("partner")).otherwise(
        F.least("leader", "partner")
    )
    return join_lookup(
        patterns, checkpoint_dataframe(representatives), "pattern", "left"
    ).select("symbol", partner.alias("partner"))


def _select_best_partners(
    moves: DataFrame, symbols: DataFrame, min_cooccurrences: int
) -> DataFrame:
    num_bands = max(
        math.ceil(symbols.count() / _SYMBOLS_PER_BAND),
        math.isqrt(2 * core_count(moves.sparkSession)),
    )
    band_members = (
        moves.withColumn("band", F.pmod(F.xxhash64("symbol"), F.lit(num_bands)))
        .groupBy("window_start", "up", "band")
        .agg(F.collect_list("symbol").alias("members"))
    )
    other_band_members = band_members.withColumnsRenamed(
        {"band": "other_band", "members": "other_members"}
    )
    band = F.col("band")
    other_band = F.col("other_band")
    has_pair = (band < other_band) | ((band == other_band) & (F.size("members") > 1))

    def find_tile_partners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbols, other_symbols, counts = _count_tile_cooccurrences(batches)
        yield _best_partner_per_row(symbols, other_symbols, counts)
        yield _best_partner_per_row(other_symbols, symbols, counts.T)

    candidates = (
        band_members.join(other_band_members, ["window_start", "up"])
        .filter(has_pair)
        .drop("window_start", "up")
        .groupBy("band", "other_band")
        .applyInArrow(
            find_tile_partners, "symbol string, partner string, coincidences bigint"
        )
    )
    sort_key = F.when(
        F.col("coincidences") >= min_cooccurrences,
        F.struct(-F.col("coincidences"), "partner"),
    )
    return (
        candidates.unionByName(symbols, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(F.min(sort_key).getField("partner").alias("partner"))
    )


def assign_partner_groups(partners: DataFrame) -> DataFrame:
    """Add the minimum symbol and the size of each connected component in the output of `find_best_partners`.

    Co-occurrence is symmetric and tie-breaking is consistent, so every chain of partners ends in a mutual pair.
    Uses pointer jumping: each iteration doubles the distance traversed, until every symbol reaches its root.
    """
    is_root = F.col("partner").isNull() | (F.col("symbol") == F.col("next.ahead"))
    initial_links = checkpoint_dataframe(
        partners.withColumns(
            {"ahead": F.coalesce("partner", "symbol"), "arrived": F.lit(False)}
        )
    )
    links = checkpoint_dataframe(
        _with_next_state(initial_links, initial_links).select(
            "symbol",
            "partner",
            F.when(is_root, F.least("symbol", "partner"))
            .otherwise(F.col("next.ahead"))
            .alias("ahead"),
            is_root.alias("arrived"),
        )
    )
    previous_unresolved_count = None
    while (unresolved_count := links.filter(~F.col("arrived")).count()) > 0:
        if unresolved_count == previous_unresolved_count:
            raise ValueError("some partners form a ring, which best partners cannot")
        previous_unresolved_count = unresolved_count
        updated_links = _with_next_state(links.filter(~F.col("arrived")), links).select(
            "symbol", "partner", "next.*"
        )
        links = checkpoint_dataframe(links.filter("arrived").unionByName(updated_links))
    groups = links.groupBy("ahead").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return join_lookup(links, groups, "ahead").select(
        "symbol", "partner", "group_symbol", "group_size"
    )


def _with_next_state(source_links: DataFrame, links: DataFrame) -> DataFrame:
    """Add `next`, the state of the symbol that each source link points to."""
    targets = links.select(
        F.col("symbol").alias("ahead"), F.struct("ahead", "arrived").alias("next")
    )
    return source_links.join(targets, "ahead")


def _count_tile_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the symbols of a tile's two bands and their co-occurrence matrix, with self-pairs set to zero."""
    symbols = other_symbols = pa.array([], pa.string())
    counts = np.zeros((0, 0), np.int64)
    for batch in batches:
        symbols, indicators = _build_indicator_matrix(batch["members"], symbols)
        other_symbols, other_indicators = _build_indicator_matrix(
            batch["other_members"], other_symbols
        )
        previous_counts = counts
        counts = (indicators.T @ other_indicators).astype(np.int64)
        counts[
            : previous_counts.shape[0], : previous_counts.shape[1]
        ] += previous_counts
    counts[np.equal.outer(np.asarray(symbols), np.asarray(other_symbols))] = 0
    return symbols, other_symbols, counts


def _build_indicator_matrix(
    symbol_lists: pa.ListArray, vocabulary: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return `vocabulary` extended with unseen symbols, and a 0/1 matrix with a row per list and column per symbol."""
    members = symbol_lists.flatten().cast(pa.string())
    vocabulary = pc.unique(pa.concat_arrays([vocabulary, members]))
    matrix = np.zeros((len(symbol_lists), len(vocabulary)), np.float32)
    matrix[
        pc.list_parent_indices(symbol_lists).to_numpy(),
        pc.index_in(members, vocabulary).to_numpy(),
    ] = 1
    return vocabulary, matrix


def _best_partner_per_row(
    symbols: pa.Array, partners: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    sorted_indices = pc.sort_indices(partners).to_numpy()
    best_indices = sorted_indices[counts[:, sorted_indices].argmax(axis=1)]
    return pa.record_batch(
        {
            "symbol": symbols,
            "partner": partners.take(best_indices),
            "coincidences": counts.max(axis=1),
        }
    )
