"""Vectorized parity sketches of the shingle sets for a batch of texts.

Each shingle hash is XORed into a sketch bucket selected by that hash. Shingles common to both sets
cancel out, and every other shingle changes one bucket. The Hamming distance between two sketches
is therefore a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartsift.llm.buffers import changes, sliding_uint64, mix64, find_run_boundaries

# Band b holds sets of up to 2**b shingles. The smallest sets share a single band with a very large block count.
_LOWEST_BAND = 4
_LOWEST_BAND_BLOCKS = 2**20
_SPARE_BLOCKS = 16


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for a batch of texts, sorted within each text, with the text index of each hash."""

    hashes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray


class BlockKeys(NamedTuple):
    """One join key per non-empty block of a text's sketch in a band, and how many blocks may differ in a match."""

    keys: np.ndarray
    owners: np.ndarray
    bands: np.ndarray
    tolerances: np.ndarray


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, summed over its 8-byte chunks, and the word count of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    chunk_counts = (stops - starts + 7) >> 3
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = np.repeat(starts - 8 * chunk_offsets, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = (np.repeat(stops, chunk_counts) - byte_offsets).astype(np.uint64)
    values = sliding_uint64(data)[byte_offsets] << 64 - 8 * np.minimum(
        remaining_bytes, 8
    )
    word_counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    return (
        np.add.reduceat(mix64(mix64(values) + remaining_bytes), chunk_offsets),
        word_counts,
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _LOWEST_BAND).astype(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` percent."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 50 and at most 100 percent"
            )

    def allowed_difference(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text. If it has too few words, they form a single shorter shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def hash_shingles(self, column: pa.Array) -> ShingleSets:
        """Compute ``shingles`` as 64-bit hashes for a binary column without nulls."""
        word_hashes, word_counts = _word_hashes(column.to_pylist())
        row_indices = np.arange(len(word_counts))
        padding = self.words - 1
        # Zero-pad each text so that a short text's only shingle does not include words from the next text.
        padded_hashes = np.zeros(
            len(word_hashes) + padding * (len(word_counts) + 1), np.uint64
        )
        padded_hashes[
            np.arange(len(word_hashes)) + np.repeat(row_indices * padding, word_counts)
        ] = word_hashes
        rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for offset in range(self.words):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]

        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        text_starts = np.cumsum(shingle_counts) - shingle_counts
        text_ids = np.repeat(row_indices, shingle_counts)
        shift = (
            np.cumsum(word_counts) - word_counts + row_indices * padding - text_starts
        )
        hashes = mix64(
            rolling_hashes[np.arange(len(text_ids)) + np.repeat(shift, shingle_counts)]
        )
        for text_hashes in np.split(hashes, text_starts[1:]):
            text_hashes.sort()
        distinct = changes(text_ids, hashes)
        return ShingleSets(
            hashes[distinct],
            text_ids[distinct],
            np.bincount(text_ids[distinct], minlength=len(row_indices)),
        )

    def block_keys(self, sets: ShingleSets) -> BlockKeys:
        """Build the pigeonhole join keys: sketches with more blocks than allowed differences must agree on one.

        A pair is joined in the band of its smaller set, so each text is sketched for its own band and,
        if needed, the one below. Empty blocks would match everything, so they produce no key. A sketch
        with too few non-empty blocks to guarantee a match also gets its band number as a fallback key.
        """
        size_bands = _size_band(sets.sizes)
        min_bands = _size_band(-(-sets.sizes * self.percent // 100))
        band_keys = [
            self._keys_in_band(
                sets, sets.sizes > 0, size_bands, sets.sizes * 100 // self.percent
            ),
            self._keys_in_band(sets, min_bands < size_bands, min_bands, 1 << min_bands),
        ]
        return BlockKeys(*map(np.concatenate, zip(*band_keys)))

    def _keys_in_band(
        self,
        sets: ShingleSets,
        text_mask: np.ndarray,
        bands: np.ndarray,
        max_match_sizes: np.ndarray,
    ) -> BlockKeys:
        tolerances = self.allowed_difference(sets.sizes, max_match_sizes)
        block_counts = (1 << bands) * (100 - self.percent) // (
            2 * self.percent - 100
        ) + _SPARE_BLOCKS
        block_counts = np.where(
            bands == _LOWEST_BAND, _LOWEST_BAND_BLOCKS, block_counts
        ).astype(np.uint64)
        hash_mask = text_mask[sets.owners]
        hashes = sets.hashes[hash_mask]
        text_ids = sets.owners[hash_mask]
        blocks = (hashes >> 32) * block_counts[text_ids] >> 32
        block_starts, _ = find_run_boundaries(text_ids, blocks)
        text_ids = text_ids[block_starts]
        keys = (
            mix64(np.bitwise_xor.reduceat(hashes, block_starts))
            + (blocks[block_starts] << 8)
            + bands[text_ids].astype(np.uint64)
        )
        sparse_ids = np.flatnonzero(
            text_mask & (np.bincount(text_ids, minlength=len(text_mask)) <= tolerances)
        )
        text_ids = np.append(text_ids, sparse_ids)
        return BlockKeys(
            np.append(keys.view(np.int64), bands[sparse_ids]),
            text_ids,
            bands[text_ids],
            tolerances[text_ids],
        )


def bit_sketches(sets: ShingleSets) -> np.ndarray:
    """Build one row of 64-bit words per text, with at least four bits per shingle. Each shingle flips one bit."""
    width = np.uint64(sets.sizes.max() // 16 + 1)
    sketches = np.zeros((len(sets.sizes), width), np.uint64)
    np.bitwise_xor.at(
        sketches, (sets.owners, (sets.hashes >> 6) % width), 1 << (sets.hashes & 63)
    )
    return sketches


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
