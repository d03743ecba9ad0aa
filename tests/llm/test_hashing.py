"""Test vectorized slice hashing against per-slice calls to the xxhash library."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ratebook.llm.hashing import hash_slices


@pytest.mark.parametrize("size", [0, 5, 70])
def test_matches_xxhash_for_every_slice_length_and_offset(size):
    data = np.random.default_rng(0).integers(0, 256, size, np.uint8)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxh64_intdigest(data[start:end].tobytes(), 42)
        for start, end in zip(starts, ends)
    ]
    assert hash_slices(data, starts, ends, 42).tolist() == expected
