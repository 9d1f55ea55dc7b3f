"""Test inferred column mappings against the known mappings."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from einklang import feeds
from einklang.functions.missing import MISSING_TOKENS
from einklang.operators.column_matching import ColumnPairs, select_best_match
from einklang.operators.frames import constant_table
from einklang.operators.mapping import MappingRule
from einklang.plans import schema_matching
from einklang.plans.inferred_staging import schema_match_to_staging
from einklang.plans.staging import staged_customers
from einklang.sources.vectors import read_word_vectors
from tests.support import assert_same_rows, to_sorted_rows, run_sql, write_input_tables

CONTRACT_FIELDS = [
    f"contract_{n}" for n in "id customer_ref start_date category amount status".split()
]
EXPECTED_FIELDS = {
    feeds.CRM_CUSTOMERS: [
        "customer_id",
        "name",
        "date_of_birth",
        "address",
        "address",
        None,
    ],
    feeds.PARTNER_CUSTOMERS: ["customer_id", "name", "date_of_birth", "address"],
    feeds.CRM_CONTRACTS: CONTRACT_FIELDS,
    feeds.PARTNER_CONTRACTS: CONTRACT_FIELDS,
}
COLUMN_ALIASES = {
    "kundennr": "kunden_nr KDNR",
    "nachname": "familienname NAME1",
    "vorname": "rufname NAME2",
    "geburtsdatum": "geb_datum GEBDAT",
    "plz": "postleitzahl PLZ5",
    "ort": "wohnort STADT",
    "strasse": "strasse_nr ANSCHR",
    "vertragsnr": "vertrag_nr POLICE",
    "beginn": "vertragsbeginn GUELTIG_AB",
    "typ": "vertragstyp TARIF",
    "betrag": "betrag_eur PRAEMIE",
    "status": "vertragsstatus ZUSTAND",
    None: "filiale",
}


@pytest.mark.parametrize("anonymous", [False, True])
def test_schema_match_maps_original_and_anonymized_columns(
    spark, small, tmp_path, anonymous
):
    expected = []
    for feed in feeds.FEEDS:
        table = pq.read_table(f"{small}/{feed.table}.parquet")
        if feed in EXPECTED_FIELDS:
            column_names = (
                [f"x{n}" for n in range(len(feed.columns))]
                if anonymous
                else feed.columns
            )
            table = table.rename_columns(
                dict(zip(feed.columns, column_names, strict=True))
            )
            expected += [
                (feed.table, *pair)
                for pair in zip(column_names, EXPECTED_FIELDS[feed], strict=True)
            ]
        pq.write_table(table, tmp_path / f"{feed.table}.parquet")
    matches_df = schema_matching.schema_match(spark, str(tmp_path))
    assert_same_rows(
        matches_df.filter("confidence BETWEEN 0 AND 1").drop("confidence"), expected
    )


def test_inferred_staging_of_anonymized_columns_matches_declared_staging(
    spark, medium, warehouse, tmp_path
):
    for feed in (feeds.CRM_CUSTOMERS, feeds.PARTNER_CUSTOMERS):
        table = pq.read_table(f"{medium}/{feed.table}.parquet")
        renamed_table = table.rename_columns(
            [f"x{n}" for n in range(table.num_columns)]
        )
        pq.write_table(renamed_table, tmp_path / f"{feed.table}.parquet")
    staged_df = schema_match_to_staging(spark, f"{tmp_path}|{medium}", warehouse)
    assert_same_rows(
        staged_df, staged_customers(spark, medium).select(staged_df.columns)
    )
    expected_gaps = [
        ("source_b", "street", None),
        ("source_b", None, "x5"),
        ("source_c", None, "x4"),
    ]
    assert_same_rows(warehouse.table("mapping/gaps").read(), expected_gaps)


def test_rule_overrides_are_persisted_and_invalid_rules_rejected(
    spark, small, empty, warehouse
):
    schema_match_to_staging(
        spark, small, warehouse, {"source_b": [MappingRule("city", "customer_id")]}
    )
    with pytest.raises(ValueError, match="unknown conversion"):
        schema_match_to_staging(
            spark,
            small,
            warehouse,
            {"source_b": [MappingRule("city", "city", "guess")]},
        )
    rerun_df = schema_match_to_staging(spark, small, warehouse).filter(
        "source = 'source_b'"
    )
    assert_same_rows(
        rerun_df.selectExpr("left(city, 2)", "last_name").distinct(), [("B-", None)]
    )
    assert schema_match_to_staging(spark, empty).isEmpty()


def test_empty_columns_are_not_mapped(spark, empty):
    matches_df = schema_matching.schema_match(spark, empty).select(
        "canonical_field", "confidence"
    )
    assert_same_rows(matches_df, [(None, 0.0)] * 22)


def test_embeddings_match_columns_without_lexical_overlap(spark, tmp_path):
    # Synthetic word vectors that give translations similar embeddings.
    lines = [
        "6 3",
        "Rot 1 0 0",
        "red 0.9 0.1 0",
        "hund 0 1 0",
        "dog 0.1 0.9 0",
        "ort 0 0 1",
        "city 0 0 1",
    ]
    (tmp_path / "aligned.vec").write_text("\n".join(lines))
    tables = {
        "de": constant_table(
            spark, [("rot", "Hund", "Aue")], "a STRING, b STRING, ort STRING"
        ),
        "en": constant_table(
            spark, [("dog", "Hull", "red")], "x STRING, city STRING, z STRING"
        ),
    }
    pairs_df = ColumnPairs(tables, {"en": "de"}).by_meaning(
        read_word_vectors(spark, str(tmp_path))
    )
    best_matches_df = select_best_match(pairs_df, "confidence").select(
        "column_name", "known_column"
    )
    assert_same_rows(best_matches_df, [("x", "b"), ("city", "ort"), ("z", "a")])


def test_renamed_headers_are_matched_to_known_columns(spark, medium):
    suggestions = schema_matching.match_renamed_columns(spark, medium).collect()
    assert len(suggestions) > 10
    assert all(
        row.title in COLUMN_ALIASES[row.suggested_column].split() for row in suggestions
    )


def test_recovered_records_match_records_parsed_with_correct_headers(spark, medium):
    column_by_alias = {
        alias: column
        for column, aliases in COLUMN_ALIASES.items()
        for alias in aliases.split()
    }
    recovered_df = schema_matching.recover_renamed_files(spark, medium).drop(
        "dataset", "other_cells"
    )
    expected = []
    for file_name, content in to_sorted_rows(
        run_sql("SELECT file_name, content FROM source_a_files", medium)
    ):
        header, *records = [
            r for r in csv.reader(io.StringIO(content), delimiter=";") if r
        ] or [[]]
        for record_no, record in enumerate(
            records if column_by_alias.keys() & header else [], 1
        ):
            cells = zip(header, record, strict=False)
            values = {
                column_by_alias.get(name, name): value
                for name, value in cells
                if value and value not in MISSING_TOKENS
            }
            if len(record) <= len(header):
                expected.append(
                    (file_name, record_no, *map(values.get, recovered_df.columns[2:]))
                )
    assert len(expected) > 100
    assert_same_rows(recovered_df, expected)


def test_every_line_of_a_file_with_renamed_headers_is_recovered_or_quarantined(
    spark, small, warehouse, tmp_path
):
    contents = [
        "kunden_nr;ort;§\nA-00001;Halle;§§\nA-00002;Halle;§;§\n",
        "KDNR;ort;ort\nA-00003;a;b\n",
        "§;§§\n§;§\n",
        "A-00004;Meyer\nA-00005;Meier\n",
    ]
    files = [
        (f"kunden_export{n}", datetime(2026, 3, 20), text)
        for n, text in enumerate(contents)
    ]
    input_location = (
        f"{write_input_tables(tmp_path, {'source_a_files': files})}|{small}"
    )
    recovered_df = schema_matching.recover_renamed_files(
        spark, input_location, warehouse
    )
    assert_same_rows(
        recovered_df.selectExpr("dataset", "kundennr", "ort", "other_cells['§']"),
        [("customers", "A-00001", "Halle", "§§")],
    )
    assert_same_rows(
        warehouse.table("recovered/raw_source_a_customers")
        .quarantine()
        .drop("source_file"),
        [
            ("4 fields under a header of 3", "A-00002;Halle;§;§"),
            ("repeated title", contents[1]),
            ("no column for kundennr", contents[2]),
            ("no header", contents[3]),
        ],
    )


def test_no_column_is_suggested_twice_or_without_evidence(spark, small, tmp_path):
    for feed in feeds.feeds_of(feeds.CORE):
        (tmp_path / f"{feed.table}.parquet").symlink_to(
            Path(small) / f"{feed.table}.parquet"
        )
    contents = [
        "x;y;z;typ\naktiv;aktiv;§§§;\ngekuendigt;alt;§§;\naktiv;neu",
        "betrag_eur;?\n",
    ]
    files = [
        (f"vertraege_export{n}", datetime(2026, 3, 20), text)
        for n, text in enumerate(contents)
    ]
    suggestions_df = schema_matching.match_renamed_columns(
        spark, write_input_tables(tmp_path, {"source_a_files": files})
    )
    assert_same_rows(
        suggestions_df.drop("file_name"),
        [
            (1, "x", "status"),
            (2, "y", None),
            (3, "z", None),
            (1, "betrag_eur", "betrag"),
            (2, "?", None),
        ],
    )
