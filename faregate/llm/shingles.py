"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faregate.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sum_segments,
    flatten_text_bytes,
    find_word_spans,
)

_WHITESPACE = b" \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words produces one shingle; a text that is null or has no words produces none.
    """
    data, text_offsets = flatten_text_bytes(pc.ascii_lower(texts))
    starts, lengths, word_counts = find_word_spans(data, text_offsets, _WHITESPACE)

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = _hash_words(
        data, starts, lengths
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)].view(
        np.int64
    )

    shingle_offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(shingle_offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[shingle_offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], sum_segments(
        is_first_occurrence.astype(np.int64), shingle_counts
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words of any length, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        uint64_windows[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return sum_segments(
        mix64(blocks + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER),
        block_counts,
    )
