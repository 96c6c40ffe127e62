"""Minimizers: one k-mer selected from each sliding window, based only on that window's bytes.

Identical windows select the same minimizer, and adjacent windows usually share one. A run of
consecutive windows can therefore be shuffled as a single row to the partition that receives all of
their duplicates.
"""

from collections.abc import Iterable

import numpy as np
import xxhash

_POSITION_BITS = 24
_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_minimizer_runs(
    texts: Iterable[bytes], window_size: int, kmer_size: int
) -> np.ndarray:
    """Group consecutive ``window_size``-byte windows into runs that share a ``kmer_size``-byte minimizer.

    Returns an array with one column per run and four rows: the text index, the start and stop of the
    run's window offsets, and the minimizer hash.
    """
    run_batches = [np.empty((4, 0), np.int64)]
    for text_index, text in enumerate(texts):
        for offset in range(0, len(text) - window_size + 1, _WINDOW_BATCH_SIZE):
            chunk = text[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
            minimizers = _select_minimizers(chunk, window_size, kmer_size)
            bounds = np.flatnonzero(
                np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
            )
            positions = (minimizers[bounds[:-1]] & (1 << _POSITION_BITS) - 1).tolist()
            runs = np.empty((4, len(positions)), np.int64)
            runs[0], runs[1], runs[2] = (
                text_index,
                offset + bounds[:-1],
                offset + bounds[1:],
            )
            runs[3] = [
                xxhash.xxh3_64_intdigest(chunk[pos : pos + kmer_size]) >> 1
                for pos in positions
            ]
            run_batches.append(runs)
    return np.concatenate(run_batches, axis=1)


def _select_minimizers(text: bytes, window_size: int, kmer_size: int) -> np.ndarray:
    """Return each window's minimum k-mer key, ordered by the k-mer's prefix hash, then by position."""
    kmer_count = len(text) - kmer_size + 1
    prefixes = (
        np.ndarray(kmer_count, "<u8", text + bytes(8), strides=1)
        & (1 << 8 * min(kmer_size, 8)) - 1
    )
    keys = prefixes * _HASH_MULTIPLIER >> _POSITION_BITS << _POSITION_BITS | np.arange(
        kmer_count, dtype=np.uint64
    )
    kmers_covered = 1
    kmers_per_window = window_size - kmer_size + 1
    while kmers_covered < kmers_per_window:
        step = min(kmers_covered, kmers_per_window - kmers_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        kmers_covered += step
    return keys
