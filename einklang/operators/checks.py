"""Declarative data quality checks for any table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from einklang.functions.conversions import full_match
from einklang.functions.missing import null_if_missing
from einklang.functions.sql import literal, literals
from einklang.operators.frames import constant_table, union_by_name
from einklang.operators.skew import join_dimension
from einklang.storage.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A named check on ``value``, which is a column name or any SQL expression.

    ``only`` restricts the check to specific scopes, such as sources.
    """

    name: str
    value: str
    only: tuple[str, ...] = field(default=(), kw_only=True)

    def applies_to(self, scope: str) -> bool:
        """Return whether the check applies to rows in the given scope."""
        return not self.only or scope in self.only


@dataclass(frozen=True)
class RowCheck(Check, ABC):
    """A check evaluated on each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a condition that is true for rows that fail the check."""


@dataclass(frozen=True)
class KeyCheck(Check, ABC):
    """A check on a string key whose result depends on other rows."""

    @abstractmethod
    def key_fails(self) -> Column:
        """Return a condition on ``key``, ``n_rows`` and ``is_known`` that is true for invalid keys."""

    def known_keys(self, scope_col: str) -> list[DataFrame]:
        """Return the reference tables of scope and ``key`` used to compute ``is_known``."""
        return []


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the value is not null."""

    def fails(self) -> Column:
        return expr(self.value).isNull()


@dataclass(frozen=True)
class Present(RowCheck):
    """Check that the string is neither null nor a missing-value marker."""

    def fails(self) -> Column:
        return expr(null_if_missing(self.value)).isNull()


@dataclass(frozen=True)
class InSet(RowCheck):
    """Check that the string is one of ``allowed``. Nulls fail."""

    allowed: tuple[str, ...]

    def fails(self) -> Column:
        return expr(f"({self.value} IN ({literals(self.allowed)})) IS NOT TRUE")


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that the value is between ``low`` and ``high``, inclusive. Nulls pass."""

    low: float
    high: float

    def fails(self) -> Column:
        return ~expr(self.value).between(self.low, self.high)


@dataclass(frozen=True)
class Matches(RowCheck):
    """Check that the entire string matches ``pattern``. Missing values pass."""

    pattern: str

    def fails(self) -> Column:
        return ~expr(full_match(null_if_missing(self.value), self.pattern))


@dataclass(frozen=True)
class Unique(KeyCheck):
    """Check that the key is unique within its scope. Missing values pass."""

    def key_fails(self) -> Column:
        return expr(f"n_rows > 1 AND {null_if_missing('key')} IS NOT NULL")


@dataclass(frozen=True)
class ForeignKey(KeyCheck):
    """Check that the key exists in ``parent_column`` of ``parents`` within the same scope. Nulls fail."""

    parents: DataFrame
    parent_column: str

    def key_fails(self) -> Column:
        return ~col("is_known")

    def known_keys(self, scope_col: str) -> list[DataFrame]:
        return [
            self.parents.select(
                scope_col, col(self.parent_column).alias("key")
            ).dropna()
        ]


class CheckResults(NamedTuple):
    """Failing rows, once per failed check (``rule_name``), and row counts (``n_rows``) per scope."""

    failures: DataFrame
    sizes: DataFrame


def apply_checks(
    df: DataFrame, checks: Sequence[RowCheck | KeyCheck], scope_col: str
) -> CheckResults:
    """Validate a table in two passes, regardless of the number of checks.

    The first pass counts rows and evaluates key checks using only the keys. There are usually few
    invalid keys, so once Spark knows their size, the second pass finds their rows without shuffling
    the table.
    """
    key_checks = [check for check in checks if isinstance(check, KeyCheck)]
    key_counts = materialize(_count_invalid_keys(df, key_checks, scope_col), "bad-keys")
    flagged = df
    for check in key_checks:
        invalid_keys = key_counts.filter(col("rule_name") == check.name)
        flags = invalid_keys.selectExpr(
            scope_col, *_null_safe_join_keys("key"), f"true AS _fails_{check.name}"
        )
        key_exprs = _null_safe_join_keys(check.value)
        join_keys = [scope_col, "_key", "_no_key"]
        flagged = join_dimension(
            flagged.selectExpr("*", *key_exprs),
            flags,
            join_keys,
            keys_like=df.selectExpr(scope_col, *key_exprs),
        )
        flagged = flagged.drop("_key", "_no_key")

    violations = []
    for check in checks:
        fails = (
            check.fails()
            if isinstance(check, RowCheck)
            else col(f"_fails_{check.name}")
        )
        violations.append(
            when(
                fails & col(scope_col).isin(*check.only) if check.only else fails,
                check.name,
            )
        )
    exploded = flagged.select(
        explode(array(*violations)).alias("rule_name"), *df.columns
    )
    row_counts = key_counts.filter("rule_name IS NULL").select(scope_col, "n_rows")
    return CheckResults(exploded.filter("rule_name IS NOT NULL"), row_counts)


def summarize(
    results: CheckResults,
    checks: Sequence[Check],
    scope_col: str,
    scopes: Iterable[str],
) -> DataFrame:
    """Return one summary row per scope and applicable check, including scopes with no rows."""
    failures, row_counts = results
    scope_checks = constant_table(
        row_counts.sparkSession,
        [
            (scope, check.name)
            for scope in scopes
            for check in checks
            if check.applies_to(scope)
        ],
        f"{scope_col} STRING, rule_name STRING",
    )
    failure_counts = failures.groupBy(scope_col, "rule_name").agg(
        count("*").alias("n_failed")
    )
    summary = scope_checks.join(row_counts, scope_col, "left").join(
        failure_counts, [scope_col, "rule_name"], "left"
    )
    return summary.fillna(0).selectExpr(
        "*", "try_divide(n_failed, n_rows) AS failed_share", "n_failed = 0 AS passed"
    )


def _count_invalid_keys(
    df: DataFrame, checks: Sequence[KeyCheck], scope_col: str
) -> DataFrame:
    """Count rows per scope, ``rule_name`` and invalid ``key``. A null ``rule_name`` marks the scope total."""
    pairs = [
        "string(NULL), string(NULL)",
        *(f"{literal(c.name)}, string({c.value})" for c in checks),
    ]
    stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (rule_name, key)"
    key_dfs = [df.selectExpr(scope_col, stack_expr, "false AS known")]
    condition = isnull("rule_name")
    for check in checks:
        tag_cols = {"rule_name": lit(check.name), "known": lit(True)}
        key_dfs += [keys.withColumns(tag_cols) for keys in check.known_keys(scope_col)]
        condition |= (col("rule_name") == check.name) & check.key_fails()
    aggs = [count_if(~col("known")).alias("n_rows"), bool_or("known").alias("is_known")]
    return (
        union_by_name(key_dfs)
        .groupBy(scope_col, "rule_name", "key")
        .agg(*aggs)
        .filter(condition)
    )


def _null_safe_join_keys(key_expr: str) -> list[str]:
    """Build SQL expressions for join keys that treat two nulls as equal."""
    return [f"coalesce({key_expr}, '') AS _key", f"({key_expr}) IS NULL AS _no_key"]
