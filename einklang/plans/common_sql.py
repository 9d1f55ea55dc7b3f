"""SQL expression builders shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from einklang.functions.missing import MISSING_TOKENS

GERMAN_AMOUNT_PATTERN = r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?( *EUR)?"


def texts(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def union_all(queries: Iterable[str]) -> str:
    """Union queries by column name, keeping duplicates."""
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def is_missing(text: str) -> str:
    """Check whether a string is null, empty or a missing-value placeholder."""
    return f"list_contains({texts(['', *MISSING_TOKENS])}, coalesce({text}, ''))"


def present(text: str) -> str:
    """Replace empty strings and missing-value placeholders with null."""
    return f"CASE WHEN NOT {is_missing(text)} THEN {text} END"


def _parse_date(text: str, pattern: str, date_format: str) -> str:
    parsed_date = f"CAST(try_strptime({text}, '{date_format}') AS DATE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed_date}) > 0 THEN {parsed_date} END"


def german_date(text: str) -> str:
    """Parse a day.month.year string as a date."""
    return _parse_date(text, r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y")


def iso_date(text: str) -> str:
    """Parse a year-month-day string as a date."""
    return _parse_date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def german_amount(text: str) -> str:
    """Parse a German-formatted amount as a decimal."""
    return f"""CASE WHEN regexp_full_match({text}, '{GERMAN_AMOUNT_PATTERN}')
        THEN TRY_CAST(translate({text}, ',. EUR', '.') AS DECIMAL(18,2)) END"""


def rounded_amount(number: str) -> str:
    """Round a double to cents using its shortest decimal representation."""
    return f"TRY_CAST(TRY_CAST(CAST({number} AS VARCHAR) AS DECIMAL(38,20)) AS DECIMAL(18,2))"


def characters(text: str) -> str:
    """Split a string into a list of code points."""
    return f"regexp_extract_all({text}, '(?s).')"


def trigrams(text: str) -> str:
    """List all substrings of three code points."""
    return f"[substr({text}, i, 3) FOR i IN range(1, length({text}) - 1)]"


def name_key(name: str) -> str:
    """Build a typo-tolerant match key for a surname."""
    normalized = f"translate(lower({name}), 'ey', 'ai')"
    return f"list_aggregate(list_sort({characters(normalized)}), 'string_agg', '')"


def street_key(street: str) -> str:
    """Build a match key that normalizes a street's spelling variants."""
    return rf"regexp_replace(lower({street}), 'str\.|strasse|straße', 'str', 'g')"


def day_number(file_name: str) -> str:
    """Extract the delivery day from a file name."""
    return rf"TRY_CAST(regexp_extract({file_name}, '_day(\d\d)', 1) AS INTEGER)"


def edit_distance(left: str, right: str) -> str:
    """Compute the Levenshtein distance in code points. DuckDB counts bytes, so inputs are mapped to ASCII."""
    distinct_chars = f"list_sort(list_distinct({characters(f'{left} || {right}')}))"
    alphabet = f"coalesce(list_aggregate({distinct_chars}, 'string_agg', ''), '')"
    ascii_chars = "list_aggregate([chr(CAST(c AS INTEGER)) FOR c IN range(1, 128)], 'string_agg', '')"
    mapped = [f"translate({text}, {alphabet}, {ascii_chars})" for text in (left, right)]
    return f"CAST(levenshtein({', '.join(mapped)}) AS INTEGER)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if the denominator is zero."""
    return f"CAST({numerator} AS DOUBLE) / nullif({denominator}, 0)"


def total(value: str) -> str:
    """Sum counts, returning 0 for empty input."""
    return f"CAST(coalesce(sum({value}), 0) AS BIGINT)"


def desc_nulls_last(columns: str) -> str:
    """Build an ORDER BY list that sorts each column in descending order with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns.split(", "))
