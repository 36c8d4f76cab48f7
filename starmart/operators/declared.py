"""Table schema declarations: columns, types, maximum lengths, defaults and keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.screening import not_null_rules, too_long


@dataclass(frozen=True)
class Attribute:
    """A column definition. `default` is a SQL expression used when the input lacks the column."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    width: int | None = None
    parent: Table | None = None
    default: str | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Foreign keys reference its first column. A `large` table is too big to broadcast."""

    name: str
    attributes: tuple[Attribute, ...]
    large: bool = False

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def key(self) -> str:
        return self.attributes[0].name

    @property
    def types(self) -> dict[str, str]:
        return {attribute.name: attribute.type for attribute in self.attributes}

    @property
    def parents(self) -> dict[str, Table]:
        return {
            attribute.name: attribute.parent
            for attribute in self.attributes
            if attribute.parent
        }

    @property
    def widths(self) -> dict[str, int]:
        return {
            attribute.name: attribute.width
            for attribute in self.attributes
            if attribute.width
        }

    def faults(self, columns: Collection[str]) -> dict[str, str]:
        """Return the not-null and max-length rules for `columns`, mapping each reason to its violation condition."""
        selected = [
            attribute for attribute in self.attributes if attribute.name in columns
        ]
        required = (attribute.name for attribute in selected if attribute.required)
        return not_null_rules(*required) | too_long(
            {attribute.name: attribute.width for attribute in selected}
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to the declared schema, filling missing columns with defaults and appending `extra_exprs`."""
        missing = (
            attribute
            for attribute in self.attributes
            if attribute.name not in df.columns
        )
        defaults = {
            attribute.name: attribute.default
            for attribute in missing
            if attribute.default
        }
        casts = (
            f"cast({defaults.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in self.types.items()
        )
        return df.selectExpr(*casts, *extra_exprs)

    def resolve(self, stored: Mapping[str, DataFrame], *columns: str) -> DataFrame:
        """Select `columns` from the stored table, left joining parent tables through its foreign keys.

        Each entry is a column of this table or `<foreign key>.<parent column>`, optionally followed by `AS <name>`.
        A null foreign key yields null. Large parents are joined first, so their shuffles do not carry the other
        parents' string columns.
        """
        df = stored[self.name].alias("own")
        fk_cols = dict.fromkeys(
            column.partition(".")[0] for column in columns if "." in column
        )
        for fk_col in sorted(fk_cols, key=lambda name: not self.parents[name].large):
            parent = self.parents[fk_col]
            join_condition = F.expr(f"own.{fk_col} = {fk_col}.{parent.key}")
            df = lookup(df, stored[parent.name].alias(fk_col), join_condition, "left")
        return df.selectExpr(
            *(column if "." in column else f"own.{column}" for column in columns)
        )


def key(name: str, data_type: str, width: int | None = None) -> Attribute:
    """Declare a unique, not-null key column."""
    return Attribute(name, data_type, required=True, unique=True, width=width)


def text(name: str, width: int, required: bool = False) -> Attribute:
    """Declare a string column of at most `width` code points."""
    return Attribute(name, "string", required=required, width=width)


def foreign_key(name: str, parent: Table, required: bool = False) -> Attribute:
    """Declare a foreign key referencing `parent`."""
    return Attribute(name, parent.attributes[0].type, required=required, parent=parent)
