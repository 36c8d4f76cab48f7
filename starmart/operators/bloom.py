"""Bloom filter for pre-filtering a large table by a set of keys without a shuffle.

The filter is a table of 64-bit words. Each key sets a few bits in one of them (a blocked Bloom filter; Putze,
Sanders and Singler, 2007). Spark's built-in runtime filters require a selective predicate and a small size estimate
on the build side, and cannot return the rows they exclude.
"""

from __future__ import annotations

from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

# The filter has at most two million rows regardless of key count, so it can always be broadcast. The false positive
# rate is low up to about twenty million keys. Beyond that it rises, but there are never false negatives.
_WORD_BITS = 21
_BITS_PER_KEY = 4


class KeyFilter:
    """Bloom filter over the rows of `keys_df`. Probe columns must have the same types in the same order."""

    def __init__(self, keys_df: DataFrame, word_bits: int = _WORD_BITS) -> None:
        self._word_bits = word_bits
        word_index, mask = self._probe(keys_df.columns)
        self._words = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )

    def stored(self) -> KeyFilter:
        """Return an eagerly materialized copy of the filter, so it is not rebuilt by every job that uses it."""
        materialized = copy(self)
        materialized._words = materialize(self._words, "filter")
        return materialized

    def possible(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._joined(df, key_cols, "left_semi")

    def ruled_out(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Return the rows whose key is definitely absent: the exact complement of `possible`."""
        return self._joined(df, key_cols, "left_anti")

    def _joined(
        self, df: DataFrame, key_cols: tuple[Column | str, ...], how: str
    ) -> DataFrame:
        word_index, mask = self._probe(key_cols)
        words_df = F.broadcast(self._words.toDF("_word", "_bits"))
        return df.join(
            words_df,
            (words_df["_word"] == word_index)
            & (words_df["_bits"].bitwiseAND(mask) == mask),
            how,
        )

    def _probe(
        self, key_cols: tuple[Column | str, ...] | list[str]
    ) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key_cols)
        positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return F.shiftrightunsigned(key_hash, 64 - self._word_bits), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )
