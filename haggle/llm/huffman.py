"""Length-limited canonical Huffman coding, vectorized over batches of documents."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import sizes_to_offsets, concat_ranges

register_pickle_by_value(__name__)

# A code must fit in the 32-bit window that starts at its first byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not max(len(used_ids) - 1, 1).bit_length() <= max_bits <= MAX_CODE_BITS:
        raise ValueError(
            f"{max_bits} bits must be enough for {len(used_ids)} ids, and at most {MAX_CODE_BITS}"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_frequency].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order[:-1:2]] + items[order[1::2]]

    lengths = np.zeros(len(counts), np.uint8)
    # A single-symbol alphabet still needs a one-bit code.
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanBlockCodec:
    """Canonical Huffman codec defined by its code lengths. Codes are assigned in order of length, then token id.

    Codes are written most significant bit first, and each document is byte-aligned. A checkpoint records the bit
    offset of every ``block_ids``-th token within its document, so each block can be decoded independently.
    """

    lengths: np.ndarray
    block_ids: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Token ids in code order, and the number of maximum-length bit patterns prefixed by each id's code."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each token id, left-aligned in a 64-bit word."""
        ids, pattern_counts = self._ranges
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = sizes_to_offsets(pattern_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit pattern to the token id whose code is its prefix."""
        ids, pattern_counts = self._ranges
        return np.resize(np.repeat(ids, pattern_counts), 1 << self._width).astype(
            np.int32
        )

    def blocks(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each document, given its token count."""
        return -(-sizes // self.block_ids)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode concatenated token ids, returning the bytes, per-document byte offsets and all block checkpoints."""
        sizes = np.diff(offsets)
        bit_offsets = sizes_to_offsets(self.lengths[ids])
        doc_bit_offsets = bit_offsets[offsets]
        byte_offsets = sizes_to_offsets((np.diff(doc_bit_offsets) + 7) // 8)
        block_counts = self.blocks(sizes)
        block_starts = np.repeat(
            offsets[:-1], block_counts
        ) + self.block_ids * concat_ranges(block_counts)
        checkpoints = bit_offsets[block_starts] - np.repeat(
            doc_bit_offsets[:-1], block_counts
        )

        # Add each code to the 64-bit window starting at its 32-bit word. The low half overflows into the next word.
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_bit_offsets[:-1], sizes
        )
        windows = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            windows,
            bit_positions >> 5,
            self._codes[ids] >> (bit_positions & 31).astype(np.uint8),
        )
        words = (windows >> np.uint64(32)).astype(np.uint32)
        words[1:] |= windows[:-1].astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at ``bit_offsets`` into concatenated token ids, vectorizing table lookups across blocks."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        ids = np.empty((sizes.max(initial=0), len(bit_offsets)), np.int32)
        bit_positions = bit_offsets.astype(np.int64)
        for row in ids:
            lookahead = windows.take(bit_positions >> 3, mode="clip") << (
                bit_positions & 7
            ).astype(np.uint32)
            row[:] = self._table.take(lookahead >> np.uint32(32 - self._width))
            bit_positions += self.lengths.take(row)
        return ids.T[np.arange(len(ids)) < sizes[:, None]]

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of ``encode``, given each document's token count."""
        block_counts = self.blocks(sizes)
        remaining_tokens = np.repeat(
            sizes, block_counts
        ) - self.block_ids * concat_ranges(block_counts)
        bit_offsets = 8 * np.repeat(offsets[:-1], block_counts) + checkpoints
        return self.decode_blocks(
            data, bit_offsets, np.minimum(remaining_tokens, self.block_ids)
        )
