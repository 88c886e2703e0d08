"""Vectorised word shingling, MinHash signatures and exact shingle overlap counts."""

from collections.abc import Sequence

import numpy as np

from streamtable.llm.words import (
    TokenizedTexts,
    is_not_space,
    ranks_within_groups,
    mix_hash64,
)

# The 64-bit golden ratio.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_MATMUL = 2**22


def shingle_hashes(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles in text order, and the count per text.

    Texts are lowercased and split on whitespace. A text with at least one word but fewer than
    ``width`` yields a single shingle.
    """
    words = TokenizedTexts(texts, is_not_space)
    n_words = np.diff(words.first_word)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    text_offsets = words.first_word + (width - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[np.repeat(text_offsets[:-1], n_words) + ranks_within_groups(n_words)] = (
        words.hashes()
    )
    starts = np.repeat(text_offsets[:-1], counts) + ranks_within_groups(counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * _STRIDE + padded[offset:].take(starts)
    return mix_hash64(hashes), counts


def minhash_signatures(
    hashes: np.ndarray, counts: np.ndarray, n_functions: int
) -> np.ndarray:
    """Return the MinHash signature of each text, indexed as ``[function, text]``."""
    multipliers = (
        mix_hash64(np.arange(1, n_functions + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes32 = hashes.astype(np.uint32)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    signatures = np.zeros((n_functions, len(counts)), np.uint64)
    signatures[:, counts > 0] = [
        np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in multipliers
    ]
    return signatures


def count_shingle_overlaps(
    hashes: np.ndarray, counts: np.ndarray, n_first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's distinct shingles and its overlap with each of the first ``n_first`` texts."""
    order = hashes.argsort(kind="stable")
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(counts)), counts)[order]
    is_new_shingle = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_shingle | np.append(
        True, text_indices[1:] != text_indices[:-1]
    )
    is_new_shingle = is_new_shingle[is_distinct]
    text_indices = text_indices[is_distinct]
    set_sizes = np.bincount(text_indices, minlength=len(counts))

    # The incidence matrix only needs shingles that one of the first n_first texts shares with another.
    shingle_ids = np.cumsum(is_new_shingle) - 1
    needs_column = (
        (np.bincount(shingle_ids) > 1) & (text_indices[is_new_shingle] < n_first)
    )[shingle_ids]
    columns = np.cumsum(is_new_shingle[needs_column]) - 1
    text_indices = text_indices[needs_column]
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_CELLS_PER_MATMUL // len(counts), 1)
    overlaps = np.zeros((len(counts), n_first))
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*columns.searchsorted([start, start + chunk_size]))
        incidence = np.zeros(
            (len(counts), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence[:n_first].T
    return set_sizes, overlaps
