"""Conversions from raw values to typed, canonical values.

Each conversion takes and returns a SQL expression. Expressions are strings rather than ``Column``
objects so that the same definition works for DataFrames, streams and catalog views. Invalid values
convert to null regardless of the session's ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from einklang.functions.missing import is_missing, null_if_missing
from einklang.functions.sql import literal, literals

Conversion = Callable[[str], str]

# Formats of dates, amounts and categories in the feeds.
GERMAN_DATE = r"[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
GERMAN_AMOUNT = r"-?(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]+)(?:,[0-9]{1,2})?(?: *EUR)?"
CATEGORY_PREFIXES = ("typ", "typ ", "type_", "type_ ")

# Patterns for surname particles and for the surname at the end of a "First Last" name.
SURNAME_PARTICLE = "(?:von|van|de|der|zu|ter|vom)"
TRAILING_SURNAME = rf"(?:^| )((?:{SURNAME_PARTICLE} )*[^ ]+(?: {SURNAME_PARTICLE})*)\z"

# Captures the postal code and city of a "street number, postal code city" address.
LOCALITY = r"(?s), ([0-9]{5}) (.*)"

# Mappings from source status codes to canonical statuses.
GERMAN_STATUS = {"aktiv": "active", "gekuendigt": "cancelled"}
ENGLISH_STATUS = {"active": "active", "cancelled": "cancelled"}
NUMERIC_STATUS = {"1": "active", "0": "cancelled"}

CATEGORIES = ("Typ A", "Typ B", "Typ C")
STATUSES = ("active", "cancelled")
MONEY = "DECIMAL(18,2)"
MONEY_TOTAL = "DECIMAL(38,2)"


def full_match(text: str, pattern: str) -> str:
    """Check whether the regular expression matches the entire string."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def german_date(text: str) -> str:
    """Parse a German date such as ``5.3.1980`` or ``05.03.1980``."""
    year_first = f"array_join(reverse(split({text}, r'\\.')), '-')"
    return f"CASE WHEN {full_match(text, GERMAN_DATE)} THEN try_cast({year_first} AS DATE) END"


def iso_date(text: str) -> str:
    """Parse a date in exact ``yyyy-MM-dd`` format, such as ``1980-03-05``."""
    return f"CASE WHEN {full_match(text, ISO_DATE)} THEN try_cast({text} AS DATE) END"


def german_amount(text: str) -> str:
    """Parse an amount such as ``1.234,56`` or ``1.234,56 EUR`` into a decimal with scale 2."""
    normalized = (
        f"replace(replace(trim(TRAILING ' EUR' FROM {text}), '.', ''), ',', '.')"
    )
    return f"CASE WHEN {full_match(text, GERMAN_AMOUNT)} THEN try_cast({normalized} AS {MONEY}) END"


def rounded_amount(number: str) -> str:
    """Cast a floating-point amount to a decimal with scale 2, rounding half away from zero."""
    return f"try_cast({number} AS {MONEY})"


def category(text: str) -> str:
    """Normalize a category label, e.g. ``typ a``, ``TYPA`` or ``type_a`` to ``Typ A``."""
    cases = []
    for name in CATEGORIES:
        variants = literals(prefix + name[-1].lower() for prefix in CATEGORY_PREFIXES)
        cases.append(f"WHEN lower({text}) IN ({variants}) THEN {literal(name)}")
    return f"CASE {' '.join(cases)} END"


def make_decoder(mapping: Mapping[str, str]) -> Conversion:
    """Build a conversion that maps codes to labels and returns null for unknown codes."""
    cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in mapping.items()
    )
    return lambda text: f"CASE {text} {cases} END"


def before_comma(text: str) -> str:
    """Extract the text before the first comma-space delimiter, such as a surname or street."""
    return f"substring_index({text}, ', ', 1)"


def after_comma(text: str) -> str:
    """Extract the second comma-space-delimited field, or an empty string if there is none."""
    return f"split_part({text}, ', ', 2)"


def surname(name: str) -> str:
    """Extract the last word of a "First Last" name, including adjacent surname particles."""
    return f"nullif(regexp_extract({name}, {literal(TRAILING_SURNAME)}, 1), '')"


def given_names(name: str) -> str:
    """Extract the text before the surname in a "First Last" name, or null if there is no surname."""
    return f"trim(left({name}, length({name}) - length({surname(name)})))"


def address_postal_code(address: str) -> str:
    """Extract the five-digit postal code that follows the street in a single-line address."""
    return f"nullif(regexp_extract({address}, {literal(LOCALITY)}, 1), '')"


def address_city(address: str) -> str:
    """Extract the text after the postal code in a single-line address, or null without a postal code."""
    city = f"regexp_extract({address}, {literal(LOCALITY)}, 2)"
    return f"CASE WHEN {address_postal_code(address)} IS NOT NULL THEN {city} END"


def repair_mojibake(text: str) -> str:
    """Repair UTF-8 that was decoded once as Latin-1, so that ``GrÃ¼lk`` becomes ``Grülk``.

    The value is only changed if the entire string is consistent with this decoding error.
    """
    utf_8_sequence = r"r'[\xC2-\xF4][\x80-\xBF]'"
    non_latin_1 = r"r'[^\x00-\xFF]'"
    is_candidate = f"{text} RLIKE {utf_8_sequence} AND {text} NOT RLIKE {non_latin_1}"
    # encode() fails on non-Latin-1 characters, and the optimizer may evaluate it before the guard.
    as_bytes = f"encode(regexp_replace({text}, {non_latin_1}, '?'), 'ISO-8859-1')"
    return f"coalesce(CASE WHEN {is_candidate} THEN try_validate_utf8(string({as_bytes})) END, {text})"


def make_strict(conversion: Conversion, type_name: str) -> Conversion:
    """Wrap a conversion so that it fails the job if a non-missing value cannot be converted."""

    def convert(text: str) -> str:
        error_expr = f"raise_error(concat({literal(f'invalid {type_name}: ')}, {text}))"
        return f"CASE WHEN NOT {is_missing(text)} THEN coalesce({conversion(text)}, {error_expr}) END"

    return convert


CONVERSIONS: Mapping[str, Conversion] = {
    "copy": lambda value: value,
    "null_if_missing": null_if_missing,
    "german_date": german_date,
    "iso_date": iso_date,
    "german_amount": german_amount,
    "rounded_amount": rounded_amount,
    "category": category,
    "german_status": make_decoder(GERMAN_STATUS),
    "english_status": make_decoder(ENGLISH_STATUS),
    "numeric_status": make_decoder(NUMERIC_STATUS),
    "before_comma": before_comma,
    "after_comma": after_comma,
    "surname": surname,
    "given_names": given_names,
    "address_postal_code": address_postal_code,
    "address_city": address_city,
    "repair_mojibake": repair_mojibake,
}

STRICT_CONVERSIONS: Mapping[str, Conversion] = {
    **CONVERSIONS,
    "german_date": make_strict(german_date, "date"),
    "iso_date": make_strict(iso_date, "date"),
}
