"""Prefilter a large table by the keys of a small batch without shuffling the table.

This is a split-block Bloom filter stored as a DataFrame: each key hashes to one block of eight
words and one bit per word. The blocks are broadcast, so membership is tested map-side.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from ratebook.sources.scratch import Scratch

_WORDS_PER_BLOCK = 8
# This load factor gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# Caps the filter at 128 MB. It is used at up to 3x the normal load (false positive rate of 1 in 7).
MAX_BLOCKS = 2**21
_MAX_KEYS_PER_BLOCK = 3 * _KEYS_PER_BLOCK


class BloomFilter:
    """A Bloom filter over the `keys` of `batch`, which is counted and read eagerly.

    There are no false negatives, and null is treated as a regular key value. If the batch is too
    large for `max_blocks`, no filter is built and every row is treated as a possible match.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        scratch: Scratch,
        max_blocks: int = MAX_BLOCKS,
    ):
        self.batch_rows = batch.count()
        key_sql = ", ".join(keys)
        num_blocks = min(math.ceil(self.batch_rows / _KEYS_PER_BLOCK), max_blocks)
        block_sql = f"pmod(hash({key_sql}), {num_blocks})"
        bit_masks = {
            f"_word{i}": f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key_sql}), {6 * i}) & 63))"
            for i in range(_WORDS_PER_BLOCK)
        }
        bit_checks = (f"{word} & {mask} != 0" for word, mask in bit_masks.items())
        self._has_key = expr(" AND ".join([f"_block = {block_sql}", *bit_checks]))
        self._blocks = None
        if 0 < self.batch_rows <= max_blocks * _MAX_KEYS_PER_BLOCK:
            word_aggs = (
                expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
            )
            blocks = batch.groupBy(expr(f"{block_sql} AS _block")).agg(*word_aggs)
            self._blocks = broadcast(scratch.keep(blocks))

    def concerned(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the batch, plus any false positives."""
        if self._blocks is None:
            return df.filter(lit(self.batch_rows > 0))
        return df.join(self._blocks, self._has_key, "left_semi")

    def unconcerned(self, df: DataFrame) -> DataFrame:
        """Return the rows the filter rules out, the complement of `concerned`."""
        if self._blocks is None:
            return df.filter(lit(self.batch_rows == 0))
        return df.join(self._blocks, self._has_key, "left_anti")
