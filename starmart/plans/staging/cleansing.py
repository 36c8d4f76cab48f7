"""Standardize staged text. Cleansing is idempotent and does not parse values or drop or merge rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import COUNT, MONEY, RATE
from starmart.functions.text import decimal_point, upper_trimmed
from starmart.sources.feeds import ORDERS, Feed, Field

_CODE_COLUMNS = ("sexo", "uf", "transportadora")


def cleanse(df: DataFrame, feed: Feed) -> DataFrame:
    """Trim the feed's fields, upper-case its codes and replace decimal commas with points.

    The feed's key and the order id are left unchanged so that each row can be traced back to its source file.
    """
    fields = (
        field
        for field in feed.fields
        if field.name not in (feed.key.name, ORDERS.key.name)
    )
    return df.withColumns({field.name: _standardize_field(field) for field in fields})


def _standardize_field(field: Field) -> Column:
    if field.name in _CODE_COLUMNS:
        return upper_trimmed(field.name)
    if field.kind in (COUNT, MONEY, RATE):
        return decimal_point(field.name)
    return F.trim(field.name)
