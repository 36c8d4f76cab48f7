"""Range lookups of integer values in a band table.

A band table has three columns: key, lower bound and upper bound. Bounds are inclusive, and null means unbounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup

MAX_BANDS = 10_000

_NUM_BINS = 1024


def lookup_band(
    df: DataFrame, value_col: str, bands_df: DataFrame, domain: range
) -> DataFrame:
    """Add the key of the band containing `value_col`, or null if the value is null, in a gap or outside `domain`.

    The domain is split into about a thousand bins, and each band is exploded into the bins it overlaps. This turns the
    range join into an equi-join against at most one row per band and bin, which Spark broadcasts if small enough.
    Overlapping bands would duplicate rows, so validate them with `count_band_violations` first.
    """
    (key, low, high), bin_width = bands_df.columns, math.ceil(len(domain) / _NUM_BINS)
    clipped_df = bands_df.selectExpr(
        key,
        f"greatest({low}, {domain[0]}) AS _low",
        f"least({high}, {domain[-1]}) AS _high",
    )
    bins_sql = f"explode(sequence(_low div {bin_width}, _high div {bin_width})) AS _bin"
    join_condition = F.expr(
        f"{value_col} div {bin_width} = _bin AND {value_col} >= _low AND {value_col} <= _high"
    )
    binned_df = clipped_df.filter("_low <= _high").selectExpr("*", bins_sql)
    return lookup(df.drop(key), binned_df, join_condition, "left").drop(
        "_low", "_high", "_bin"
    )


def count_band_violations(bands_df: DataFrame) -> dict[str, int]:
    """Count reversed bands and bands that start inside another. Exceeding `MAX_BANDS` is a separate violation."""
    bands = bands_df.take(MAX_BANDS + 1)
    if len(bands) > MAX_BANDS:
        return {"too many bands": bands_df.count()}
    bounds = sorted(
        (-math.inf if low is None else low, math.inf if high is None else high)
        for _, low, high in bands
    )
    overlap_count, max_high = 0, None
    for low, high in bounds:
        overlap_count += max_high is not None and low <= min(max_high, high)
        max_high = high if max_high is None else max(max_high, high)
    counts = {
        "reversed band": sum(low > high for low, high in bounds),
        "overlapping band": overlap_count,
    }
    return {violation: count for violation, count in counts.items() if count}
