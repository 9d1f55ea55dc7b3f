"""Helpers for building SQL strings."""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column or table name so that names such as ``Cust.No.`` are valid identifiers."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(texts: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(text) for text in texts)


def alias_without_pushdown(expression: str, name: str) -> str:
    """Alias an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression once
    per reference. Wrapping the expression in a generator blocks the pushdown.
    """
    return f"explode(array({expression})) AS {name}"
