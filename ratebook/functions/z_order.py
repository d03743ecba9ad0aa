"""Z-order (Morton code) sort key for clustering rows by multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def z_value(coordinates: Sequence[str], bits: int) -> Column:
    """Interleave the lowest `bits` bits of each coordinate, most significant bits first.

    A range of Z-values maps to a few boxes in coordinate space, so a file or row group that
    covers one range has tight min/max statistics in every dimension.
    """
    num_dims = len(coordinates)
    if num_dims * bits > 63:
        raise ValueError(
            f"{num_dims} coordinates of {bits} bits do not fit into one number"
        )
    shifted_bits = (
        f"shiftleft({name} & {1 << bit}L, {bit * (num_dims - 1) + dim})"
        for dim, name in enumerate(reversed(coordinates))
        for bit in range(bits)
    )
    return expr(" | ".join(shifted_bits))
