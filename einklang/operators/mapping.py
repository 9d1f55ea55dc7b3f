"""Declarative mappings from raw columns to target fields, with their conversions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from einklang.functions.conversions import CONVERSIONS, Conversion
from einklang.functions.sql import quote


class MappingRule(NamedTuple):
    """A rule that maps the raw ``column`` to ``field`` using the named conversion."""

    field: str
    column: str
    conversion: str = "copy"


def field_expressions(
    rules: Iterable[MappingRule],
    columns: Collection[str],
    conversions: Mapping[str, Conversion] = CONVERSIONS,
) -> dict[str, str]:
    """Build the SQL expression for each field. Invalid rules raise ``ValueError`` before any job runs."""
    expressions = {}
    for rule in rules:
        if rule.column not in columns:
            raise ValueError(
                f"rule for {rule.field} names unknown column {rule.column!r}"
            )
        if rule.conversion not in conversions:
            raise ValueError(
                f"rule for {rule.field} names unknown conversion {rule.conversion!r}"
            )
        if rule.field in expressions:
            raise ValueError(f"there is more than one rule for {rule.field}")
        expressions[rule.field] = conversions[rule.conversion](quote(rule.column))
    return expressions


def select_list(expressions: Mapping[str, str]) -> list[str]:
    """Format field expressions as aliased ``SELECT`` items."""
    return [
        f"{expression} AS {quote(field)}" for field, expression in expressions.items()
    ]


def apply_mapping(
    raw_df: DataFrame, rules: Iterable[MappingRule], target_schema: StructType
) -> DataFrame:
    """Project raw rows to the target schema. Unmapped fields are null."""
    expressions = field_expressions(rules, raw_df.columns)
    unknown_fields = sorted(set(expressions) - set(target_schema.names))
    if unknown_fields:
        raise ValueError(f"rules name unknown target field {', '.join(unknown_fields)}")
    cast_exprs = {
        field.name: f"CAST({expressions.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in target_schema
    }
    return raw_df.selectExpr(*select_list(cast_exprs))
