"""Array helpers for the work inside tasks: hashing, ragged ranges and splitting into words."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each of some consecutive pieces begins, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `[start, start + length)`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal values."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.Table]:
    """Regroup rows so that each portion's bytes or list items in `column` just reach `size`."""
    held, room = [], size
    for batch in batches:
        values = batch.column(column)
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(measure(values).to_numpy() + 1)
        start = 0
        while (stop := np.searchsorted(offsets, offsets[start] + room)) < len(offsets):
            yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
            held, room, start = [], size, stop
        if start < batch.num_rows:
            held.append(batch.slice(start))
            room -= offsets[-1] - offsets[start]
    if held:
        yield pa.Table.from_batches(held)


class Words(NamedTuple):
    """The words of some texts, as spans of one buffer. ASCII white space parts words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Split UTF-8 `texts`."""
        data = np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8)
        starts, stops = find_true_runs((data != 32) & (data - np.uint8(9) > 4))
        first_words = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, stops - starts, np.diff(first_words))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed from all its bytes, eight at a time."""
        hashes = (
            self._cells(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) >> 3
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(1, further)
        cells = self._cells(self.starts[word] + skipped, self.lengths[word] - skipped)
        np.add.at(hashes, word, mix64(cells + skipped.view(np.uint64)))
        return hashes

    def _cells(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        surplus_bits = np.maximum(64 - 8 * lengths, 0).view(np.uint64)
        return mix64(eight_bytes[starts] << surplus_bits)
