"""Per-worker cache that avoids tokenizing the same word repeatedly."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """LFU cache of token ids for the `capacity` words seen in the most batches. Evicted words are re-encoded on use."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each word, calling `encode` for cache misses. `words` must be distinct."""
        # Hashing the batch and probing it with the cache keeps the hash table small.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        self._uses[hits] += 1
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays([self._ids, encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        ids = self._ids.take(cache_indices)
        if len(self._words) > self._capacity:
            top_k = np.sort(np.argsort(self._uses, kind="stable")[-self._capacity :])
            self._words, self._ids, self._uses = (
                self._words.take(top_k),
                self._ids.take(top_k),
                self._uses[top_k],
            )
        return ids
