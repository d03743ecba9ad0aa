"""Variable-byte encoding of 32-bit integers, with lengths stored in separate control bytes.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each value takes one to four little-endian
data bytes. A control byte stores `length - 1` for four values, the first in its lowest two bits.
Each sequence is zero-padded to a multiple of four values so that it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from ratebook.llm.batches import lengths_to_offsets, pack_bytes, unpack_bytes

# Lookup tables by control byte: the lengths of its values, and which of their 16 bytes are stored.
_LENGTHS_BY_CONTROL_BYTE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_MASKS_BY_CONTROL_BYTE = (np.arange(4) < _LENGTHS_BY_CONTROL_BYTE[..., None]).reshape(
    256, 16
)


def encode(
    values: np.ndarray, counts: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Encode concatenated sequences with lengths `counts` into control bytes and data bytes."""
    group_offsets, is_value = _compute_group_layout(counts)
    padded = np.zeros(len(is_value), "<u4")
    padded[is_value] = values
    length_codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(
        _MASKS_BY_CONTROL_BYTE.take(control, axis=0).ravel()
    )
    data_offsets = lengths_to_offsets(
        _LENGTHS_BY_CONTROL_BYTE.sum(axis=1).take(control)
    )[group_offsets]
    return pack_bytes(control, group_offsets), pack_bytes(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode the output of `encode` back into the original values."""
    byte_indices = np.flatnonzero(
        _MASKS_BY_CONTROL_BYTE.take(unpack_bytes(control)[0], axis=0)
    )
    _, is_value = _compute_group_layout(counts)
    padded = np.zeros(len(is_value), "<u4")
    padded.view(np.uint8)[byte_indices] = unpack_bytes(data)[0]
    return padded[is_value]


def _compute_group_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence offsets in groups of four, and a mask of the non-padding positions."""
    run_lengths = np.column_stack([counts, -counts % 4]).ravel()
    return lengths_to_offsets((counts + 3) // 4), np.repeat(
        np.tile([True, False], len(counts)), run_lengths
    )
