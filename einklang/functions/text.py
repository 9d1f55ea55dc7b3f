"""Match keys and similarity measures for names, addresses and other text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    try_divide,
    when,
)


def name_key(name: Column | str) -> Column:
    """Build a match key ignoring case, letter order and e/a and i/y variants: ``Meyer`` gives ``aaimr``."""
    normalized = translate(lower(name), "ey", "ai")
    return array_join(sort_array(split(normalized, "")), "")


def street_display(street: Column | str) -> Column:
    """Normalize ``str.`` and word-final ``strasse`` to ``straße`` for display."""
    return regexp_replace(street, r"([Ss])tr(?:\.|asse(?!\p{L}))", "$1traße")


def street_key(street: Column | str) -> Column:
    """A key on which ``Bergstr. 3``, ``Bergstrasse 3`` and ``bergstraße 3`` are equal."""
    return regexp_replace(lower(street), r"str(?:\.|asse|aße)", "str")


def street_name(street: Column | str) -> Column:
    """Return the part of the street key before the house number, or null if it is empty."""
    return nullif(trim(regexp_extract(street_key(street), r"\A[^0-9]*", 0)), lit(""))


def edit_similarity(left: Column, right: Column) -> Column:
    """Compute ``1 - Levenshtein distance / max length``, or null if either input is null."""
    max_length = greatest(length(left), length(right))
    distance = try_divide(levenshtein(left, right), max_length)
    return when(left == right, 1.0).otherwise(1 - distance)


def char_bitmask(text: Column | str) -> Column:
    """Build a 64-bit mask with one bit set per character. Different characters may share a bit."""

    def set_char_bit(mask: Column, char: Column) -> Column:
        # The offset prevents collisions between digits and lowercase letters.
        position = F.ascii(char) + when(F.ascii(char) < ord("a"), 27).otherwise(0)
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), position % 64)
        )

    chars = regexp_extract_all(text, lit("(?s)."), 0)
    return aggregate(chars, lit(0).cast("long"), set_char_bit)


def value_pattern(text: Column | str) -> Column:
    """Replace each run of letters with ``A`` and each digit with ``9``."""
    return translate(regexp_replace(text, r"\p{L}+", "A"), "012345678", "999999999")


def trigrams(text: Column | str) -> Column:
    """Extract all substrings of three code points, preserving order and duplicates."""
    return regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1)


def extract_delivery_day(file_name: Column | str) -> Column:
    """Extract the two-digit day from the first ``_dayNN`` as an integer, or null if there is no match."""
    return nullif(regexp_extract(file_name, "_day([0-9]{2})", 1), lit("")).cast("int")
