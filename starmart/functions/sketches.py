"""Bounded-size sketches for approximate distinct counts and quantiles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retains the 2**14 lowest hashes in at most 128 kB: exact up to that many values, then a standard error of 0.8%.
_THETA_LG_NOM_ENTRIES = 14
# Gives a rank error of about 0.1% in about 50 kB.
_QUANTILE_SKETCH_SIZE = 2048


def distinct_sketch(value: str) -> Column:
    """Build a mergeable theta sketch of a group's distinct values. The estimate is independent of row order."""
    return F.expr(f"theta_sketch_agg({value}, {_THETA_LG_NOM_ENTRIES})")


def merge_distinct_sketches(sketch: str) -> Column:
    """Merge a group's `distinct_sketch` results into a single sketch."""
    return F.expr(f"theta_union_agg({sketch}, {_THETA_LG_NOM_ENTRIES})")


def quantile_sketch(scaled_value: str) -> Column:
    """Build a mergeable KLL quantile sketch of a group's bigint values.

    Pass decimals as scaled integers (see `to_scaled_integer`). `percentile_approx` would convert them to doubles,
    and could then return a value that is not in the input.
    """
    return F.expr(f"kll_sketch_agg_bigint({scaled_value}, {_QUANTILE_SKETCH_SIZE})")


def to_scaled_integer(value: str, scale: int) -> Column:
    """Convert a number with at most `scale` decimal places to a bigint by multiplying it by `10**scale`."""
    return F.expr(f"cast({value} * {10**scale} AS bigint)")


def from_scaled_integer(scaled_value: Column, scale: int, result_type: str) -> Column:
    """Convert a scaled integer back to `result_type`. This is the inverse of `to_scaled_integer`."""
    return (scaled_value * F.lit(Decimal(1).scaleb(-scale))).cast(result_type)


def sketch_quantile(
    sketch: Column, probability: float, scale: int, result_type: str
) -> Column:
    """Return the approximate quantile at `probability` from a `quantile_sketch`, or null if the sketch is empty."""
    scaled_value = F.when(
        F.kll_sketch_get_n_bigint(sketch) > 0,
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability)),
    )
    return from_scaled_integer(scaled_value, scale, result_type)
