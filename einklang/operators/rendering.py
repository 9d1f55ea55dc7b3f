"""Render clean records in a feed's source format, the inverse of staging."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    when,
)

from einklang import feeds
from einklang.feeds import Feed
from einklang.functions.conversions import GERMAN_STATUS, NUMERIC_STATUS
from einklang.functions.formats import (
    format_german_amount,
    format_german_date,
    map_labels,
)

# Category codes used by the CRM and partner feeds.
CRM_CATEGORIES = {"Typ A": "TYPA", "Typ B": "TYPB", "Typ C": "TYPC"}
PARTNER_CATEGORIES = {"Typ A": "type_a", "Typ B": "type_b", "Typ C": "type_c"}

# Makes Spark's CSV writer quote exactly as csv_line does.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "comment": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def render(feed: Feed) -> list[Column]:
    """Return expressions that map clean customers or contracts to the feed's formats and header names."""
    columns = _LAYOUTS[feed]()
    if feed.printed_titles:
        columns = [coalesce(column, lit("n/a")) for column in columns]
    return [
        column.alias(name) for column, name in zip(columns, feed.titles, strict=True)
    ]


def csv_line(fields: Sequence[Column]) -> Column:
    """Join string fields into a CSV record, quoting only where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), regexp_replace(field, '"', '""'), lit('"'))
        return when(field.rlike(r'[;"\r\n]'), quoted).otherwise(field)

    return array_join(array(*map(quote_if_needed, fields)), ";", "")


def _status_code(status_by_code: Mapping[str, str]) -> Column:
    return map_labels(
        col("status"), {status: code for code, status in status_by_code.items()}
    )


_LAYOUTS: Mapping[Feed, Callable[[], list[Column]]] = {
    feeds.CORE_CUSTOMERS: lambda: [
        col("customer_id"),
        col("last_name"),
        col("first_name"),
        format_german_date("date_of_birth"),
        col("postal_code"),
        col("city"),
        col("street"),
    ],
    feeds.CRM_CUSTOMERS: lambda: [
        col("customer_id"),
        concat("last_name", lit(", "), "first_name"),
        col("date_of_birth").cast("string"),
        col("postal_code"),
        col("city"),
        col("email"),
    ],
    feeds.PARTNER_CUSTOMERS: lambda: [
        col("customer_id"),
        concat("first_name", lit(" "), "last_name"),
        format_german_date("date_of_birth"),
        concat("street", lit(", "), "postal_code", lit(" "), "city"),
    ],
    feeds.CORE_CONTRACTS: lambda: [
        col("contract_id"),
        col("customer_id"),
        format_german_date("start_date"),
        col("category"),
        format_german_amount("amount"),
        _status_code(GERMAN_STATUS),
    ],
    feeds.CRM_CONTRACTS: lambda: [
        col("contract_id"),
        col("customer_id"),
        col("start_date").cast("string"),
        map_labels(col("category"), CRM_CATEGORIES),
        col("amount"),
        col("status"),
    ],
    feeds.PARTNER_CONTRACTS: lambda: [
        col("contract_id"),
        col("customer_id"),
        format_german_date("start_date"),
        map_labels(col("category"), PARTNER_CATEGORIES),
        concat(format_german_amount("amount"), lit(" EUR")),
        _status_code(NUMERIC_STATUS),
    ],
}
