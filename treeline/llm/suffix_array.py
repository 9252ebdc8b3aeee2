"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one shard.

Both require an integer text terminated by a unique sentinel, 0. The algorithms follow
Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array".
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from treeline.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

# Below this many suffixes, inducing in a scalar loop is faster than vectorized operations.
_SHORT_RUN = 96
_RUN_BITS = 15
_LONG_RUN = 1 << _RUN_BITS


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    lms_ranks = _rank_lms_substrings(text, is_s_type, lms_positions)
    lms_order = (
        suffix_array(lms_ranks)
        if lms_ranks.max() + 1 < len(lms_ranks)
        else np.argsort(lms_ranks)
    )
    sentinel_pos = len(text) - 1
    return np.append(
        sentinel_pos,
        _induced_sort(text, is_s_type, lms_positions[lms_order], sentinel_pos),
    )


def compute_permuted_lcp(
    text: np.ndarray, sa: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array and their LCP length, in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position. Only the remaining (irreducible) pairs are compared, and their LCPs sum to O(n log n).
    """
    predecessors = np.empty(len(text), np.int64)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(text, 1)
    positions = np.arange(len(text))
    pending = np.flatnonzero(prev_symbols != prev_symbols[predecessors])

    match_ends = positions.copy()
    padded = np.concatenate([text, np.zeros(len(text) + 8, text.dtype)])
    matched_length, width = 0, 8
    while len(pending):
        windows = sliding_window_view(padded[matched_length:], width)
        mismatches = windows[pending] != windows[predecessors[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending] = pending + matched_length + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        matched_length = width = matched_length + width
    return predecessors, np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The last one is S-type."""
    run_starts = np.flatnonzero(run_start_mask(text))
    is_s_type_run = np.append(np.diff(text[run_starts]) > 0, True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _rank_lms_substrings(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring.

    Most LMS substrings occur many times, so they are deduplicated before sorting.
    """
    lms_ranks = np.zeros(len(lms_positions), np.int32)
    if len(lms_positions) == 1:
        return lms_ranks
    substring_ids = _assign_substring_ids(text, lms_positions)
    representatives = np.empty(substring_ids.max() + 1, np.int64)
    representatives[substring_ids] = np.arange(len(substring_ids))
    lengths = lms_positions[representatives + 1] - lms_positions[representatives] + 1
    positions = concat_ranges(lms_positions[representatives], lengths)
    offsets = lengths_to_offsets(lengths)

    symbols, ends = text[positions], offsets[1:] - 1
    order = _induced_sort(
        symbols, is_s_type[positions], ends[np.argsort(symbols[ends])], ends
    )
    ranks = np.zeros(len(symbols), np.int32)
    ranks[offsets[:-1]] = 1
    ranks[order] = np.cumsum(ranks[order])
    lms_ranks[:-1] = ranks[offsets[:-1]][substring_ids]
    return lms_ranks


def _assign_substring_ids(text: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Dictionary-encode the substrings between consecutive boundaries, including both endpoints."""
    # Representing the text as pairs of adjacent symbols makes the substrings non-overlapping.
    pairs = np.stack([text[:-1], text[1:]], axis=1).ravel()
    buffers = [None, pa.py_buffer(boundaries * 2 * text.itemsize), pa.py_buffer(pairs)]
    substrings = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return substrings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
    ends: np.ndarray | int,
) -> np.ndarray:
    """Induce L-type suffixes from `lms_positions` in a forward pass, then S-type in a backward pass.

    The positions in `ends` are terminators and are excluded from the result.
    """
    forward_order = _induce(text, lms_positions, ~is_s_type)
    induce_mask = is_s_type.copy()
    induce_mask[ends] = False
    return _induce(
        text.max() - text,
        forward_order.compress(~is_s_type[forward_order])[::-1],
        induce_mask,
    )[::-1]


def _induce(text: np.ndarray, seeds: np.ndarray, induce_mask: np.ndarray) -> np.ndarray:
    """Return the combined order of the sorted `seeds` and the suffixes selected by `induce_mask`.

    For each suffix i scanned, suffix i - 1 is inserted at the head of its bucket if it is selected.
    Entries up to the first empty slot are processed as one batch.
    """
    # Bucket IDs start at 1, so 0 means no bucket. The dtype reserves bits for an index within a run.
    num_buckets = int(text.max()) + 2
    key_dtype = np.int32 if num_buckets << _RUN_BITS <= 1 << 31 else np.int64
    prev_buckets = np.zeros(len(text) + 1, key_dtype)
    prev_buckets[1:] = text
    prev_buckets[1:] += 1
    prev_buckets[1:] *= induce_mask

    counts = np.bincount(prev_buckets, minlength=num_buckets)
    seed_symbols = text[seeds]
    induced_offsets = np.cumsum(counts) - counts[0]
    heads = np.append(
        0,
        induced_offsets
        + lengths_to_offsets(np.bincount(seed_symbols, minlength=num_buckets - 1)),
    )
    size = int(heads[-1])
    sa = np.full(size + 1, -1)
    sa[induced_offsets[1:].take(seed_symbols) + np.arange(len(seeds))] = seeds

    sa_view = sa.data
    heads_view = heads.data
    prev_buckets_view = prev_buckets.data
    cursor, num_ready = 0, 0
    while cursor < size:
        lookahead = sa[cursor : cursor + min(4 * num_ready + _SHORT_RUN, _LONG_RUN)]
        min_index = int(lookahead.argmin())
        num_ready = min_index if lookahead[min_index] < 0 else len(lookahead)
        if num_ready >= _SHORT_RUN:
            _append_to_buckets(
                sa, heads, prev_buckets.take(lookahead[:num_ready]), lookahead
            )
            cursor += num_ready
            continue
        for slot in range(cursor, min(cursor + _SHORT_RUN, size)):
            if bucket := prev_buckets_view[sa_view[slot]]:
                sa_view[heads_view[bucket]] = sa_view[slot] - 1
                heads_view[bucket] += 1
        cursor += _SHORT_RUN
    return sa[:size]


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, buckets: np.ndarray, run: np.ndarray
) -> None:
    """For each suffix i in `run`, append suffix i - 1 to its bucket, in order. Skip bucket 0."""
    (run_indices,) = (buckets != 0).nonzero()
    keys = buckets.take(run_indices) << _RUN_BITS | run_indices.astype(buckets.dtype)
    keys.sort()
    buckets = (keys >> _RUN_BITS).astype(np.int64)
    ranks = np.arange(len(keys))
    # Buckets never overflow, so the running maximum of head - rank is set by each bucket's first entry.
    slots = np.maximum.accumulate(heads.take(buckets) - ranks) + ranks
    sa[slots] = run.take(keys & (_LONG_RUN - 1)) - 1
    np.add.at(heads, buckets, 1)
