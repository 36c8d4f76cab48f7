"""Constraint validation for stored tables. Parquet does not enforce key, not-null or length constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import to_sql_list
from starmart.operators.declared import Table
from starmart.operators.joins import lookup
from starmart.operators.rows import union_all
from starmart.operators.screening import REASON_COLUMN, add_rejection_reasons


class Violation(NamedTuple):
    """A violated constraint and the number of rows that violate it."""

    table: str
    fault: str
    rows: int


class ConstraintError(Exception):
    """Raised when tables about to be published violate their declared constraints."""

    def __init__(self, violations: Sequence[Violation]) -> None:
        super().__init__(
            "; ".join(
                f"{table}: {rule} on {row_count} rows"
                for table, rule, row_count in violations
            )
        )
        self.violations = violations


def enforce_constraints(
    stored: Mapping[str, DataFrame], tables: Sequence[Table]
) -> None:
    """Raise `ConstraintError` if any of `tables` violates its declared constraints."""
    if violations := find_violations(stored, tables):
        raise ConstraintError(violations)


def find_violations(
    stored: Mapping[str, DataFrame], tables: Sequence[Table]
) -> list[Violation]:
    """Check not-null, length, unique and foreign key constraints without any joins.

    Each check emits one value per row, or null if there is nothing to verify. Partial aggregation before the shuffle
    leaves about one row per key. A unique check fails when it emits a value more than once. Any other check fails
    when no unique key in its domain emits the same value. For parents outside `tables`, only the key column is read,
    and it is not shuffled if the keys are contiguous.
    """
    table_dfs = {table: stored[table.name] for table in tables}
    external_parents = dict.fromkeys(
        parent
        for table in tables
        for parent in table.parents.values()
        if parent not in table_dfs
    )
    parent_dfs = {
        Table(parent.name, parent.attributes[:1]): stored[parent.name]
        for parent in external_parents
    }
    key_ranges = _find_contiguous_key_ranges(table_dfs | parent_dfs)
    table_dfs |= {
        parent: df for parent, df in parent_dfs.items() if parent.name not in key_ranges
    }
    checks = [
        check for table in table_dfs for check in _build_checks(table, key_ranges)
    ]
    counts_df = union_all(
        _count_check_values(table_dfs, checks, dtype)
        for dtype in sorted({check.value_type for check in checks})
    )
    is_unique_sql = f"array({to_sql_list(check.defines for check in checks)})[test]"
    domain_sql = f"array({to_sql_list(check.domain for check in checks)})[test]"
    flagged_df = counts_df.selectExpr(
        "*", f"max({is_unique_sql}) OVER (PARTITION BY value, {domain_sql}) AS defined"
    )
    failed_df = (
        flagged_df.filter(f"if({is_unique_sql}, count > 1, NOT defined)")
        .groupBy("test")
        .sum("count")
    )
    return sorted(
        Violation(checks[i].table.name, checks[i].fault, row_count)
        for i, row_count in failed_df.collect()
    )


def get_violating_rows(
    stored: Mapping[str, DataFrame], table: Table, violations: Sequence[Violation]
) -> DataFrame:
    """Return the rows of `table` that cause `violations`, each with a `reason`. Only key violations need a join."""
    failed_rules = {
        violation.fault for violation in violations if violation.table == table.name
    }
    df = flagged_df = stored[table.name]
    rules = table.faults(table.columns)
    for name in table.columns:
        if f"repeated {name}" in failed_rules:
            duplicates_df = (
                df.groupBy(name)
                .agg(F.count("*").alias(f"_rows_{name}"))
                .filter(f"_rows_{name} > 1")
            )
            flagged_df, rules[f"repeated {name}"] = (
                lookup(flagged_df, duplicates_df, name, "left"),
                f"_rows_{name} > 1",
            )
        if f"unknown {name}" in failed_rules:
            parent = table.parents[name]
            keys_df = (
                stored[parent.name]
                .selectExpr(f"{parent.key} AS {name}", f"true AS _known_{name}")
                .distinct()
            )
            flagged_df = lookup(flagged_df, keys_df, name, "left")
            rules[f"unknown {name}"] = f"{name} IS NOT NULL AND _known_{name} IS NULL"
    return (
        add_rejection_reasons(flagged_df, rules)
        .dropna(subset=REASON_COLUMN)
        .select(*df.columns, REASON_COLUMN)
    )


def plainly_sound(stored: Mapping[str, DataFrame], table: Table) -> Column:
    """Build a join-free predicate that only rows satisfying the not-null, length and foreign key constraints pass.

    Assumes parent keys are unique. The predicate is conservative: a non-null foreign key passes only if the parent's
    keys are contiguous.
    """
    key_ranges = _find_contiguous_key_ranges(
        {parent: stored[parent.name] for parent in set(table.parents.values())}
    )
    predicates = [
        f"({condition}) IS NOT TRUE"
        for condition in table.faults(table.columns).values()
    ]
    for name, parent in table.parents.items():
        min_key, max_key = key_ranges.get(parent.name, (1, 0))
        predicates.append(
            f"({name} IS NULL OR {name} >= {min_key} AND {name} <= {max_key})"
        )
    return F.expr(" AND ".join(predicates))


class _Check(NamedTuple):
    table: Table
    fault: str
    value: str
    value_type: str
    domain: str = ""
    defines: bool = False


def _find_contiguous_key_ranges(
    table_dfs: Mapping[Table, DataFrame],
) -> dict[str, tuple[int, int]]:
    """Return the min and max key of each table whose int keys are contiguous, as surrogate keys are."""
    key_dfs = [
        df.selectExpr(f"'{table.name}' AS name", f"{table.key} AS key")
        for table, df in table_dfs.items()
        if table.attributes[0].unique and table.types[table.key] == "int"
    ]
    if not key_dfs:
        return {}
    key_stats = (
        union_all(key_dfs)
        .dropna()
        .groupBy("name")
        .agg(F.min("key"), F.max("key"), F.count("*"))
        .collect()
    )
    return {
        name: (min_key, max_key)
        for name, min_key, max_key, count in key_stats
        if max_key - min_key + 1 == count
    }


def _build_checks(
    table: Table, key_ranges: Mapping[str, tuple[int, int]]
) -> Iterator[_Check]:
    for rule, condition in table.faults(table.columns).items():
        yield _Check(table, rule, f"if({condition}, 0L, NULL)", "bigint")
    for attribute in table.attributes:
        name, parent = attribute.name, attribute.parent
        value_sql = {"string": name, "date": f"bigint(unix_date({name}))"}.get(
            attribute.type, f"bigint({name})"
        )
        value_type = "string" if attribute.type == "string" else "bigint"
        if attribute.unique:
            yield _Check(
                table,
                f"repeated {name}",
                value_sql,
                value_type,
                f"{table.name}.{name}",
                defines=True,
            )
        if parent:
            if parent.name in key_ranges:
                # Every key in the range exists, so a valid fact table on surrogate keys emits nothing to shuffle.
                min_key, max_key = key_ranges[parent.name]
                value_sql = (
                    f"if({name} BETWEEN {min_key} AND {max_key}, NULL, {value_sql})"
                )
            yield _Check(
                table,
                f"unknown {name}",
                value_sql,
                value_type,
                f"{parent.name}.{parent.key}",
            )


def _count_check_values(
    table_dfs: Mapping[Table, DataFrame], checks: Sequence[_Check], value_type: str
) -> DataFrame:
    """Count how often each check of `value_type` emits each value. The `test` column is its index in `checks`."""
    checks_of_type = {
        i: check for i, check in enumerate(checks) if check.value_type == value_type
    }
    value_dfs = []
    for table, df in table_dfs.items():
        if value_exprs := {
            i: check.value
            for i, check in checks_of_type.items()
            if check.table is table
        }:
            values_sql = ", ".join(value_exprs.values())
            exploded_df = df.filter(f"coalesce({values_sql}) IS NOT NULL").selectExpr(
                f"posexplode(array({values_sql}))"
            )
            value_dfs.append(
                exploded_df.selectExpr(
                    f"array({to_sql_list(value_exprs)})[pos] AS test", "col AS value"
                )
            )
    return (
        union_all(value_dfs)
        .dropna()
        .groupBy("test", "value")
        .count()
        .selectExpr("test", "string(value)", "count")
    )
