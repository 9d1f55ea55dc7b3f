"""Tests for scalar conversions, text repair and formatting. Names and corrupted text are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from einklang.functions import formats, text
from einklang.functions.conversions import CONVERSIONS
from einklang.functions.missing import MISSING_TOKENS, is_missing
from einklang.functions.sql import literal, quote
from tests.support import evaluate_expression

EXAMPLES = {
    "null_if_missing": {
        "": None,
        "n/a": None,
        "NA": None,
        " NA": " NA",
        "na": "na",
        " ": " ",
    },
    "german_date": {
        "05.03.1980": date(1980, 3, 5),
        "5.3.1980": date(1980, 3, 5),
        "29.02.2000": date(2000, 2, 29),
        "1.1.0001": date(1, 1, 1),
        **dict.fromkeys(
            [
                "29.02.1900",
                "31.02.1980",
                "1.1.0000",
                "5.3.80",
                "1980-03-05",
                "5.3.1980\n",
            ]
        ),
    },
    "iso_date": {
        "1980-03-05": date(1980, 3, 5),
        **dict.fromkeys(
            ["1980-3-5", "1980-13-01", "1980-03-05T00:00", " 1980-03-05", "1980", ""]
        ),
    },
    "german_amount": {
        "1.234,56": Decimal("1234.56"),
        "1.234,56 EUR": Decimal("1234.56"),
        "-1234,5EUR": Decimal("-1234.50"),
        "1.234": Decimal("1234.00"),
        **dict.fromkeys(
            ["1,234.56", "12.34", "1.234,56 €", "1,234", "EUR", "1" + "0" * 16, ""]
        ),
    },
    "category": {
        "typ b": "Typ B",
        "TYPC": "Typ C",
        "type_a": "Typ A",
        "Typ D": None,
        "x": None,
    },
    "german_status": {
        "aktiv": "active",
        "gekuendigt": "cancelled",
        "Aktiv": None,
        "1": None,
    },
    "numeric_status": {"1": "active", "0": "cancelled", "n/a": None, "01": None},
    "before_comma": {"Müller, Anna": "Müller", "Müller,Anna": "Müller,Anna", "": ""},
    "after_comma": {
        "Müller, Anna": "Anna",
        "Müller, Anna, Dr.": "Anna",
        "Müller": "",
        "": "",
    },
    "surname": {
        "Anna Müller": "Müller",
        "Hans Peter von der Heide": "von der Heide",
        "Jan ter Horst zu": "ter Horst zu",
        "Maria de Souza Silva": "Silva",
        "Peter van": "Peter van",
        "zu zu zu": "zu zu zu",
        " Foo": "Foo",
        "Anna Müller ": None,
        "": None,
    },
    "given_names": {
        "Hans Peter von der Heide": "Hans Peter",
        "Maria de Souza Silva": "Maria de Souza",
        "Anna  Müller": "Anna",
        "von Foo": "",
        "Anna Müller ": None,
    },
    "address_postal_code": {
        "Weg 3, 01234 Halle": "01234",
        "Weg 3, 1234 Halle": None,
        "x": None,
    },
    "address_city": {
        "Weg 1, 12345 Ort, 54321 Zweit": "Ort, 54321 Zweit",
        "Weg 1, 12345 Zwei\nZeilen\n": "Zwei\nZeilen\n",
        "Weg 1, 12345 ": "",
        "kaputt": None,
    },
}


def assert_examples(spark, expression, examples, data_type="STRING"):
    assert evaluate_expression(spark, expression, [*examples, None], data_type) == [
        *examples.values(),
        None,
    ]


@pytest.mark.parametrize("name", EXAMPLES)
def test_conversion(spark, name):
    assert_examples(spark, CONVERSIONS[name]("value"), EXAMPLES[name])


def test_rounded_amount_rounds_decimal_representation_half_away_from_zero(spark):
    examples = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e16: None,
        float("nan"): None,
    }
    assert_examples(spark, CONVERSIONS["rounded_amount"]("value"), examples, "DOUBLE")


def test_is_missing_supports_default_and_custom_tokens(spark):
    assert all(
        evaluate_expression(spark, is_missing("value"), [None, "", *MISSING_TOKENS])
    )
    assert evaluate_expression(spark, is_missing("value", ["-"]), ["-", "NA"]) == [
        True,
        False,
    ]


def test_sql_quoting_preserves_special_characters(spark):
    special_text = "it's a \\ `Cust.No.`"
    assert spark.sql(
        f"SELECT {literal(special_text)} AS {quote(special_text)}"
    ).first().asDict() == {special_text: special_text}


def test_repair_mojibake_restores_utf8_decoded_as_latin1(spark):
    rng = random.Random(1)
    originals = [
        "".join(rng.choices("aZ ;äßÃ¼ł€😀\n", k=rng.randrange(12))) for _ in range(500)
    ]
    corrupted = [original.encode().decode("latin-1") for original in originals]
    assert (
        evaluate_expression(spark, CONVERSIONS["repair_mojibake"]("value"), corrupted)
        == originals
    )


def test_repair_mojibake_leaves_valid_text_unchanged(spark):
    valid_texts = ["Müller", "Wałęsa €", "MÃ¼ller Ł", "MÃ¼ller ü", "Ã", "", None]
    assert (
        evaluate_expression(spark, CONVERSIONS["repair_mojibake"]("value"), valid_texts)
        == valid_texts
    )


def test_name_key_ignores_case_spelling_variants_and_transpositions(spark):
    name = "Meyer-Lüdi"
    transposed = [
        name[:i] + name[i + 1] + name[i] + name[i + 2 :] for i in range(len(name) - 1)
    ]
    variants = [name, name.upper(), "Mayer-Lüdi", "Meier-Lüdy", *transposed]
    assert set(evaluate_expression(spark, text.name_key("value"), variants)) == {
        "-aadiilmrü"
    }


def test_normalizes_street_spellings(spark):
    spellings = ["Bergstr. 3", "Bergstrasse 3", "Bergstraße 3"]
    display_examples = {
        "Lange Str. 1": "Lange Straße 1",
        "Strasser Weg 1": "Strasser Weg 1",
    }
    assert_examples(
        spark,
        text.street_display("value"),
        dict.fromkeys(spellings, "Bergstraße 3") | display_examples,
    )
    assert_examples(
        spark, text.street_key("value"), dict.fromkeys(spellings, "bergstr 3")
    )
    assert_examples(
        spark,
        text.street_name("value"),
        dict.fromkeys(spellings, "bergstr") | {" 3a": None},
    )


def test_extracts_value_patterns_trigrams_and_delivery_days(spark):
    assert_examples(
        spark,
        text.value_pattern("value"),
        {"1.234,56 EUR": "9.999,99 A", "tÿpe_ł": "A_A"},
    )
    assert_examples(
        spark, text.trigrams("value"), {"a😀\nb": ["a😀\n", "😀\nb"], "ab": []}
    )
    assert_examples(
        spark,
        text.extract_delivery_day("value"),
        {"x_day07_1": 7, "_day1_day123": 12, "day07": None},
    )


def test_edit_similarity_counts_code_points(spark):
    similarity = text.edit_similarity(col("value"), lit("😀bcd"))
    assert_examples(
        spark, similarity, {"😀bcd": 1.0, "äbcd": 0.75, "😀bdc": 0.5, "": 0.0}
    )


def test_formatted_amounts_and_dates_round_trip(spark):
    amounts = [Decimal(n) / 100 for n in (0, -50, 99999, 100000, -123450, 10**18 - 1)]
    formatted = evaluate_expression(
        spark, formats.format_german_amount("value"), amounts, "DECIMAL(18,2)"
    )
    assert formatted[:5] == ["0,00", "-0,50", "999,99", "1.000,00", "-1.234,50"]
    assert (
        evaluate_expression(spark, CONVERSIONS["german_amount"]("value"), formatted)
        == amounts
    )
    dates = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    formatted = evaluate_expression(
        spark, formats.format_german_date("value"), dates, "DATE"
    )
    assert (
        evaluate_expression(spark, CONVERSIONS["german_date"]("value"), formatted)
        == dates
    )


def test_format_id_pads_without_truncating(spark):
    ids = evaluate_expression(
        spark, formats.format_id("MC-", "value", 6), [42, 12345678], "BIGINT"
    )
    assert ids == ["MC-000042", "MC-12345678"]
