"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved, with one
bit per language in each slot, so a few lookups return a bitmask of all languages that contain an n-gram.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_parent_indices,
    slices_by_bytes,
)
from tickloom.llm.blocks import is_sampled, materialize, sanitize_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLICE_BYTES = 2**19
_SLICE_ROWS = 2048
_SEPARATOR = ord(" ")
_NUM_HASHES = 3
_BITS_OF_MASK = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit b of `planes[p, slot]` belongs to language 8p + b, so size depends on the number of languages, not the corpus.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(
        self, texts: list[str], letter_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated fraction of each text's n-grams found in each language, and its n-gram count."""
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        ngram_counts = np.zeros(len(texts))
        for hashes, rows in _hash_ngrams(texts, self.orders, letter_table):
            slots_per_hash = _bloom_slots(hashes, self.planes.shape[1])
            ngram_counts += np.bincount(rows, minlength=len(texts))
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(
                    [plane[slots] for slots in slots_per_hash]
                )
                histogram = np.bincount(
                    rows * 256 + masks, minlength=len(texts) * 256
                ).reshape(-1, 256)
                hits[:, 8 * plane_index : 8 * plane_index + 8] += (
                    histogram @ _BITS_OF_MASK
                )
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return (
            np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1),
            ngram_counts,
        )


def fit_language_filters(
    labelled_documents: DataFrame,
    orders: tuple[int, ...] = (3, 5),
    slot_bits: int = 20,
    sample_bytes: int = 2**24,
    min_count: int = 2,
    min_relative_frequency: float = 0.25,
) -> LanguageBloomFilters:
    """Build a Bloom filter for each non-null `lang` from a sample of about `sample_bytes` of its `text`.

    Texts are sampled by hash and deduplicated within each language. Labels are noisy and texts mix languages, so an
    n-gram is added to a language's filter only if it occurs at least `min_count` times and its frequency is at least
    `min_relative_frequency` times its highest frequency in any language. Null texts are ignored. Supports up to
    `MAX_LANGUAGES` languages, with `2 ** slot_bits` bits each.
    """
    if not 1 <= slot_bits <= 64 // _NUM_HASHES:
        raise ValueError(f"slot_bits must be from 1 to {64 // _NUM_HASHES}")
    texts = labelled_documents.select(
        F.col("lang").cast("string"), sanitize_utf8()
    ).filter("lang IS NOT NULL AND text != ''")
    distinct_texts = texts.select(
        "lang", F.xxhash64("text"), F.octet_length("text").alias("bytes")
    ).distinct()
    language_sizes = distinct_texts.groupBy("lang").agg(F.sum("bytes").alias("bytes"))
    language_sizes = (
        language_sizes.orderBy(F.desc("bytes"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_sizes) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = tuple(row.lang for row in language_sizes)
    planes = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    if languages:
        language_id_col = (
            F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        ).cast("int")
        fraction = F.get(
            F.lit([sample_bytes / max(row.bytes, 1) for row in language_sizes]),
            language_id_col,
        )
        sample = (
            texts.filter(is_sampled(fraction, "text"))
            .select(language_id_col.alias("language"), "text")
            .distinct()
        )
        ngram_counts = materialize(_count_ngrams(sample, orders))
        totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
        frequency = F.col("count") / F.col("total")
        scored_ngrams = ngram_counts.join(F.broadcast(totals), "language").withColumn(
            "relative", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        selected_ngrams = scored_ngrams.filter(
            (F.col("count") >= min_count)
            & (F.col("relative") >= min_relative_frequency)
        )
        for language_id, slots in _collect_occupied_slots(selected_ngrams, slot_bits):
            planes[language_id // 8, slots] |= 1 << language_id % 8
            fill_ratios[language_id] = len(slots) / 2**slot_bits
    return LanguageBloomFilters(
        languages, tuple(orders), planes, fill_ratios**_NUM_HASHES
    )


def predict_languages(documents: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Predict each row's language from its full `text` alone, returning `doc_id`, `lang_pred` and `score`.

    The score is the fraction of the text's n-grams found in the predicted language's filter, corrected for false
    positives. Ties go to the language with more training text. The result is `und` with a score of 0 if the text is
    null or has no letters, or if `filters` has no languages. Duplicate rows and rows with a null id are also scored.
    """
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        (filters.planes, _build_letter_table())
    )
    filter_metadata = replace(filters, planes=filters.planes[:0])
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, letter_table = broadcast_tables.value
        model = replace(filter_metadata, planes=planes)
        for batch in _slice_batches(batches):
            scores, ngram_counts = model.shares(batch["text"].to_pylist(), letter_table)
            scores = np.column_stack([scores, np.zeros(len(batch))])
            label_indices = np.where(
                ngram_counts > 0, scores.argmax(axis=1), len(labels) - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores.max(axis=1),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_utf8())
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "text", _SLICE_BYTES):
        yield from (
            batch.slice(start, _SLICE_ROWS)
            for start in range(0, len(batch), _SLICE_ROWS)
        )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to the separator."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, _SEPARATOR
    ).astype(np.uint32)


def _hash_ngrams(
    texts: list[str], orders: tuple[int, ...], letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hashes and row indices of the lowercased n-grams centred on a letter."""
    max_order = max(orders)
    padded = [" " * max_order + text.lower() for text in texts]
    code_points = letter_table[
        np.frombuffer(
            ("".join(padded) + " " * 2 * max_order).encode("utf-32-le"), np.uint32
        )
    ]
    rows = lengths_to_parent_indices([len(text) for text in padded])
    letter_positions = np.flatnonzero(code_points != _SEPARATOR)
    hashes = np.zeros(len(rows), np.uint64)
    for order in range(1, max_order + 1):
        hashes += code_points[order - 1 : order - 1 + len(rows)]
        hashes *= GOLDEN_RATIO_64
        if order in orders:
            yield mix64(hashes[letter_positions - order // 2]), rows[letter_positions]


def _bloom_slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Derive each n-gram's Bloom filter slots from disjoint bit ranges of its hash."""
    return [
        (hashes.view(np.int64) >> (i * (num_slots.bit_length() - 1))) & (num_slots - 1)
        for i in range(_NUM_HASHES)
    ]


def _count_ngrams(sample: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    broadcast_letters = sample.sparkSession.sparkContext.broadcast(
        _build_letter_table()
    )

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            language_ids = batch["language"].to_numpy()
            for language_id in np.unique(language_ids):
                for hashes, _ in _hash_ngrams(
                    batch["text"].filter(language_ids == language_id).to_pylist(),
                    orders,
                    broadcast_letters.value,
                ):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": np.full(len(ngrams), language_id),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_batch_ngrams, "language int, gram long, count long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _collect_occupied_slots(
    ngrams: DataFrame, slot_bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each language id with its occupied slots.

    Slots are packed into 64-bit words, so the data collected to the driver is bounded by the filter size.
    """
    slot_cols = [
        F.shiftright("gram", i * slot_bits).bitwiseAND(2**slot_bits - 1)
        for i in range(_NUM_HASHES)
    ]
    slots = ngrams.select("language", F.explode(F.array(*slot_cols)).alias("slot"))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int")
    )
    words = (
        slots.groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    language_ids, word_indices, bits = (
        words[name].to_numpy() for name in ("language", "word", "bits")
    )
    for language_id in np.unique(language_ids):
        in_language = language_ids == language_id
        word_rows, bit_positions = np.nonzero(
            (bits[in_language, None] >> np.arange(64)) & 1
        )
        yield int(language_id), word_indices[in_language][
            word_rows
        ] * 64 + bit_positions
