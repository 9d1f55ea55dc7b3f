"""Format typed values using the source systems' conventions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    format_number,
    format_string,
    lit,
    translate,
    when,
)


def format_german_date(date: Column | str) -> Column:
    """Format a date in German notation, e.g. ``05.03.1980``."""
    return date_format(date, "dd.MM.yyyy")


def format_german_amount(amount: Column | str) -> Column:
    """Format an amount in German notation, e.g. ``-1.234,50``."""
    return translate(format_number(amount, 2), ",.", ".,")


def map_labels(value: Column, labels: Mapping[str, str]) -> Column:
    """Map a value to its label, or to null if it is not in ``labels``."""
    return coalesce(*(when(value == key, label) for key, label in labels.items()))


def format_id(prefix: str, number: Column | str, digits: int) -> Column:
    """Format a zero-padded id such as ``MC-000042``. Numbers longer than ``digits`` are not truncated."""
    return concat(lit(prefix), format_string(f"%0{digits}d", number))
