"""Cached tokenization that avoids re-encoding repeated chunks of text.

A tokenizer never merges across certain boundaries, such as the start of a word. Texts are split into chunks at
these boundaries. Most chunks repeat, so only a few percent miss the cache and reach the tokenizer.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import to_binary_array, flatten_bytes

register_pickle_by_value(__name__)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MEMO_BYTES = 32 * 2**20


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class CachedChunkEncoder:
    """Text encoder with a chunk cache that is cleared when it exceeds ``MEMO_BYTES``.

    ``find_boundaries`` takes concatenated text bytes and a mask of text starts, and returns a mask of valid chunk
    starts. ``encode_chunks`` takes a list of chunks and returns an Arrow array with the token ids of each.
    The cache is stored in flat arrays with a hash-sorted index, using a third of the memory of a dict.
    """

    def __init__(self, find_boundaries: Callable, encode_chunks: Callable):
        self._find_cuts = find_boundaries
        self._encode_chunks = encode_chunks
        self._forget()

    def _forget(self) -> None:
        # The empty chunk is a sentinel at the end of the index, which keeps every binary search in bounds.
        self._chunks, self._ids = pa.array([""]), pa.array([[]], TOKEN_IDS_TYPE)
        self._hashes, self._numbers = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct chunks, encoding and caching any misses."""
        texts = chunks.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, texts), np.int64, len(texts))
        positions = np.searchsorted(self._hashes, hashes)
        cache_indices = self._numbers[positions]
        misses = np.flatnonzero(pc.not_equal(self._chunks.take(cache_indices), chunks))
        misses = misses[hashes[misses].argsort()]
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(texts[misses].tolist())]
        )
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._numbers = np.insert(
            self._numbers, positions[misses], cache_indices[misses]
        )
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if (
            sum(
                array.nbytes
                for array in (self._chunks, self._ids, self._hashes, self._numbers)
            )
            > MEMO_BYTES
        ):
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[:-1] |= self._find_cuts(data, is_boundary[:-1])
        chunk_offsets = np.flatnonzero(is_boundary)

        dict_encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )


def framed(
    ids: np.ndarray, offsets: np.ndarray, bos_id: int | None, eos_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``bos_id`` and append ``eos_id`` to each text's token ids, skipping either if it is None."""
    for token_id, positions in ((bos_id, slice(None, -1)), (eos_id, slice(1, None))):
        if token_id is not None:
            ids = np.insert(ids, offsets[positions], token_id)
            offsets = offsets + np.arange(len(offsets))
    return ids, offsets


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of token ids per text."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )
