"""Row-level validation that splits rows into accepted and quarantined, recording the rejection reasons."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import sql_literal

REASON_COLUMN = "reason"
_REASON_SEPARATOR = "; "

# Maps each rejection reason to the SQL condition that triggers it. A row passes if the condition is null.
RejectionRules = Mapping[str, str]


@dataclass(frozen=True)
class ValidationResult:
    """Accepted rows, plus rejected rows with their `reason`, built lazily as most callers do not need them."""

    accepted: DataFrame
    quarantined: Callable[[], DataFrame]

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> ValidationResult:
        """Apply `transform` to the accepted rows."""
        return ValidationResult(transform(self.accepted), self.quarantined)

    def then(
        self, validator: Callable[[DataFrame], ValidationResult]
    ) -> ValidationResult:
        """Chain another validation on the accepted rows. Both steps' rejected rows use the first step's schema."""
        next_result = validator(self.accepted)

        def union_quarantined() -> DataFrame:
            rejected_df = self.quarantined()
            casts = (
                f"cast({name} AS {data_type}) AS {name}"
                for name, data_type in rejected_df.dtypes
            )
            return rejected_df.union(next_result.quarantined().selectExpr(*casts))

        return ValidationResult(next_result.accepted, union_quarantined)


def validate_rows(df: DataFrame, rules: RejectionRules) -> ValidationResult:
    """Quarantine rows that match any of the rejection `rules` and accept the rest."""
    is_invalid = (
        " OR ".join(f"({condition}) IS TRUE" for condition in rules.values()) or "false"
    )
    return ValidationResult(
        df.filter(f"NOT ({is_invalid})"),
        lambda: add_rejection_reasons(df.filter(is_invalid), rules),
    )


def add_rejection_reasons(df: DataFrame, rules: RejectionRules) -> DataFrame:
    """Add a `reason` column listing all of a row's rejection reasons, or null if the row is valid."""
    reason_args = "".join(
        f", if({condition}, {sql_literal(reason)}, NULL)"
        for reason, condition in rules.items()
    )
    return df.selectExpr(
        "*",
        f"nullif(concat_ws('{_REASON_SEPARATOR}'{reason_args}), '') AS {REASON_COLUMN}",
    )


def split_reasons() -> Column:
    """Split the `reason` column into an array of rejection reasons."""
    return F.split(REASON_COLUMN, _REASON_SEPARATOR)


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build rules that reject a null in any of `columns`."""
    return {f"missing {column}": f"{column} IS NULL" for column in columns}


def too_long(max_lengths: Mapping[str, int | None]) -> dict[str, str]:
    """Build rules that reject strings exceeding their column's maximum length, measured in code points."""
    return {
        f"over-long {column}": f"length({column}) > {limit}"
        for column, limit in max_lengths.items()
        if limit
    }
