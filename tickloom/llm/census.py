"""Compute corpus-wide fingerprint statistics and return them to each block without shuffling a row per fingerprint.

Each block reports its distinct fingerprints once, so a fingerprint that occurs in most documents costs one entry per
block. Entries are shuffled as packed arrays, one per (block, bucket) pair. A bucket receives all entries for its
fingerprints and answers only the relevant ones. The bucket count scales with the block count, so both stay bounded
in size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import binary_array, flatten_bytes, run_bounds

_MESSAGES_SCHEMA = "block int, bucket int, entries binary"
_TAG_BITS = np.uint64(32)


@dataclass(frozen=True)
class ShuffleExchange:
    """A shuffle round trip of reports and answers. Both are NumPy records with a 32-bit `tag` set by the exchange."""

    buckets: int
    report_type: np.dtype
    answer_type: np.dtype

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to keys with the bucket in the high bits and the tag in the low bits. Collisions are rare."""
        buckets = ((hashes >> _TAG_BITS) * np.uint64(self.buckets)) >> _TAG_BITS
        return (buckets << _TAG_BITS) | (hashes & np.uint64(0xFFFFFFFF))

    def run(
        self,
        df: DataFrame,
        report_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        answer_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        apply_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the report, answer and apply stages on a DataFrame with an integer `block` column.

        `report_fn(block)` returns sorted distinct keys and one record per key. `answer_fn(records, block_ids)` receives
        one bucket sorted by tag and returns the indices it answers, with one record per index.
        `apply_fn(block, keys, answers)` receives the answered keys in ascending order and returns rows matching `schema`.
        """

        def build_reports(block: pa.Table) -> pa.Table:
            keys, records = report_fn(block)
            records["tag"] = keys
            bucket_ids = (keys >> _TAG_BITS).astype(np.int32)
            return _pack_messages(
                np.full(len(keys), block["block"][0].as_py(), np.int32),
                bucket_ids,
                records,
            )

        def build_answers(bucket: pa.Table) -> pa.Table:
            records, block_ids = _unpack_messages(bucket, self.report_type, "block")
            order = np.argsort(records["tag"], kind="stable")
            records = records[order]
            block_ids = block_ids[order]
            answered_indices, answers = answer_fn(records, block_ids)
            answers["tag"] = records["tag"][answered_indices]
            order = np.argsort(block_ids[answered_indices], kind="stable")
            bucket_ids = np.full(len(order), bucket["bucket"][0].as_py(), np.int32)
            return _pack_messages(
                block_ids[answered_indices][order], bucket_ids, answers[order]
            )

        def apply_answers(block: pa.Table, messages: pa.Table) -> pa.Table:
            answers, bucket_ids = _unpack_messages(
                messages.sort_by("bucket"), self.answer_type, "bucket"
            )
            return apply_fn(
                block,
                (bucket_ids.astype(np.uint64) << _TAG_BITS) | answers["tag"],
                answers,
            )

        blocks_df = df.repartition("block")
        reports_df = blocks_df.groupBy("block").applyInArrow(
            build_reports, _MESSAGES_SCHEMA
        )
        answers_df = reports_df.groupBy("bucket").applyInArrow(
            build_answers, _MESSAGES_SCHEMA
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(answers_df.groupBy("block"))
            .applyInArrow(apply_answers, schema)
        )


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_keys`, and their matching indices in `sorted_keys`."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    matched_indices = np.flatnonzero(sorted_keys[positions] == keys)
    return matched_indices, positions[matched_indices]


def _pack_messages(
    block_ids: np.ndarray, bucket_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    starts, _ = run_bounds(block_ids, bucket_ids)
    entries = binary_array(records, np.append(starts, len(records)))
    return pa.table(
        {"block": block_ids[starts], "bucket": bucket_ids[starts], "entries": entries}
    )


def _unpack_messages(
    messages: pa.Table, record_type: np.dtype, sender_column: str
) -> tuple[np.ndarray, np.ndarray]:
    if not len(messages):
        return np.zeros(0, record_type), np.zeros(0, np.int32)
    data, offsets = flatten_bytes(messages["entries"])
    return data.view(record_type), np.repeat(
        messages[sender_column].to_numpy(), np.diff(offsets) // record_type.itemsize
    )
