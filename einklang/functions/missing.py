"""SQL expressions for detecting and normalizing missing values."""

from __future__ import annotations

from collections.abc import Sequence

from einklang.functions.sql import literals

# Placeholders that spreadsheet and DataFrame tools write for missing values.
MISSING_TOKENS = (
    "n/a",
    "N/A",
    "NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Check whether a string is null, empty or exactly one of ``tokens``. Never evaluates to null."""
    return f"({text} IS NULL OR {text} IN ({literals(['', *tokens])}))"


def null_if_missing(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace empty strings and missing-value tokens with null."""
    return f"CASE WHEN {text} NOT IN ({literals(['', *tokens])}) THEN {text} END"
