"""Vectorized XXH64 hashing of short buffer slices, avoiding a Python call per slice."""

from itertools import pairwise

import numpy as np
from xxhash import xxh64_intdigest

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# XXH64 processes inputs of at least this length in stripes; those are delegated to `xxhash`.
_STRIPE_BYTES = 32


def hash_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each `data[start:end]`, batching short slices by length."""
    buffer = data.tobytes()
    hashes = np.empty(len(starts), np.uint64)
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    sort_order = np.argsort(lengths, kind="stable")
    group_offsets = np.searchsorted(
        lengths[sort_order], np.arange(_STRIPE_BYTES + 1, dtype=np.uint8)
    )
    for length, (group_start, group_end) in enumerate(pairwise(group_offsets)):
        if len(indices := sort_order[group_start:group_end]):
            hashes[indices] = _hash_short(buffer, starts[indices], length, seed)
    long_indices = sort_order[group_offsets[-1] :]
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxh64_intdigest(buffer[start:end], seed) for start, end in spans), np.uint64
    )
    return hashes


def _hash_short(
    buffer: bytes, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uints(offset: int, num_bytes: int) -> np.ndarray:
        values = np.ndarray(
            len(buffer) - offset - num_bytes + 1, f"<u{num_bytes}", buffer, offset, (1,)
        )
        return values[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(read_uints(offset, 8) * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    if length & 4:
        state = _rotate_left(state ^ read_uints(length & ~7, 4) * _P1, 23) * _P2 + _P3
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ read_uints(offset, 1) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
