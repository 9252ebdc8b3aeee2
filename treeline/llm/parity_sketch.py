"""Word shingle sets and their parity sketches.

Each shingle flips one bit of a sketch, selected by its hash. Shingles shared by two sets cancel
out, so the Hamming distance between two sketches is at most the size of the sets' symmetric
difference. If sketches are split into more blocks than the maximum size of that difference, the
sketches of similar sets must match in at least one block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from treeline.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    run_start_mask,
    mix64,
    lengths_to_offsets,
)

_MIN_BAND = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in `words`, and the Jaccard similarity threshold in `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 51 to 100"
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than the shingle size has one shingle, and a text without words has none.
        """
        words = Words.of([text.lower() for text in texts])
        hashes = words.hashes()
        offsets = lengths_to_offsets(words.per_text).tolist()
        shingles = _hash_windows(hashes, self.words)
        for start, stop in zip(offsets, offsets[1:]):
            if stop - start < self.words:
                yield _hash_windows(hashes[start:stop], max(stop - start, 1))
            else:
                text_shingles = np.sort(shingles[start : stop - self.words + 1])
                yield text_shingles[run_start_mask(text_shingles)]

    def bands(self, size: int) -> Iterator[int]:
        """Yield the upper bounds of a set's size band and of bands that may hold a larger match."""
        upper_bound = _MIN_BAND
        while True:
            if upper_bound >= size:
                yield upper_bound
            if upper_bound >= size * 100 // self.percent:
                return
            upper_bound += upper_bound // 2

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def blocks_needed(self, size: int, upper_bound: int) -> int:
        """Return how many of a set's blocks guarantee a match with each similar set in the band."""
        return (
            self.max_difference(size, min(upper_bound, size * 100 // self.percent)) + 1
        )

    def blocks(self, upper_bound: int) -> int:
        """Return the 64-bit block count of a band's sketches, with slack to skip frequent blocks."""
        return self.max_difference(upper_bound, upper_bound) * 3 // 2 + 8

    def accepts(self, intersection_size: int, union_size: int) -> bool:
        """Return whether the intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size


def compute_parity_sketch(shingles: np.ndarray, num_blocks: int) -> np.ndarray:
    """Compute the parity sketch of a sorted shingle set."""
    block_ids, _, bits = _non_empty_blocks(shingles, num_blocks)
    sketch = np.zeros(num_blocks, np.uint64)
    sketch[block_ids] = bits
    return sketch


def block_keys(shingles: np.ndarray, num_blocks: int, seed: int) -> np.ndarray:
    """Return a join key for each sketch block that contains a shingle.

    The key combines the block's bits with an XOR checksum of its shingles. Blocks with no
    differing shingles match on both, while blocks that share the same few bits by chance do not.
    """
    _, starts, bits = _non_empty_blocks(shingles, num_blocks)
    checksums = np.bitwise_xor.reduceat(shingles, starts)
    return (mix64(bits + np.uint64(seed)) ^ checksums).view(np.int64)


def _non_empty_blocks(shingles: np.ndarray, num_blocks: int) -> tuple[np.ndarray, ...]:
    block_ids = (shingles >> 32) * np.uint64(num_blocks) >> 32
    starts = np.flatnonzero(run_start_mask(block_ids))
    return (
        block_ids[starts],
        starts,
        np.bitwise_xor.reduceat(np.uint64(1) << (shingles & 63), starts),
    )


def _hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, window_size):
        combined = (combined ^ combined >> 29) * GOLDEN_GAMMA + hashes[
            offset : offset + num_windows
        ]
    return mix64(combined)
