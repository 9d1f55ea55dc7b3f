"""Check reports on small synthetic inputs against hand-computed results: ties, nulls and division by zero."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from einklang.jobs import all_jobs
from einklang.sources.inputs import SCHEMAS
from tests.support import assert_same_rows, write_input_tables

JOBS = all_jobs()
NOON = datetime(2026, 3, 20, 12)

# A-1 and A-2 have a match score of 12 with each other and 10 with B-1. A-3 scores 6 with all three.
# A-4 shares no blocking key with any other record.
PERSONS = {
    "raw_source_a_customers": [
        ("A-1", "Meyer", "Anna", "5.3.1980", "01234", "Brück", "Weg 1"),
        ("A-2", "Meyer", "Anna", "5.3.1980", "01234", "Brück", "Weg 1"),
        ("A-3", "Meyer", "Anna", "6.6.1966", "99999", "Aue", "Markt 2"),
        ("A-4", "Lang", "Anna", None, None, None, None),
    ],
    "raw_source_b_customers": [
        ("B-1", "Mayer, Anna", "1980-03-05", "01234", None, None)
    ],
    "customer_labels": [
        ("A-1", "source_a", "MC-1"),
        ("A-2", "source_a", "MC-2"),
        ("A-3", "source_a", "MC-3"),
        ("A-4", "source_a", "MC-1"),
        ("B-1", "source_b", "MC-1"),
        ("B-9", "source_b", "MC-1"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    empty_tables = dict.fromkeys(SCHEMAS, ())
    return lambda name, **tables: JOBS[name](
        spark, write_input_tables(tmp_path, empty_tables | tables)
    )


def test_fill_postal_codes_prefers_street_over_city_and_breaks_ties_by_lowest_code(run):
    addresses = [
        ("22222", "Aue", "Bergstr. 1"),
        ("11111", "AUE", "Bergstraße 7"),
        ("33333", "Aue", "Markt 1"),
        ("33333", "Aue", None),
        ("999", "Hof", "Weg 1"),
        (None, "aue", "Bergstrasse 9"),
        ("n/a", "Aue", None),
        (None, "Hof", "Weg 2"),
        (None, None, "Markt 1"),
    ]
    customers = [
        (f"A-{n}", None, None, None, *address) for n, address in enumerate(addresses)
    ]
    assert_same_rows(
        run("fill_postal_codes", raw_source_a_customers=customers),
        [
            ("source_a:A-5", "11111", "street", 1),
            ("source_a:A-6", "33333", "city", 2),
            ("source_a:A-7", None, None, 0),
            ("source_a:A-8", None, None, 0),
        ],
    )


def test_daily_quality_alerts_only_above_twice_the_trailing_seven_day_rate(run):
    statuses = {
        "x_day01_a": "11",
        "x_day01_b": "0?",
        "x_day02": "1?",
        "x_day09": "?",
        "x": "?",
    }
    statuses |= {"x_day17": "1", "x_day18": "111?"}
    rows = [
        ("V", "C", "1.2.2019", None, "3,00", code, file)
        for file, codes in statuses.items()
        for code in codes
    ]
    assert_same_rows(
        run("daily_quality", raw_source_c_contracts=rows),
        [
            (1, 2, 4, 1, 0.25, None, False),
            (2, 1, 2, 1, 0.5, 0.25, False),
            (9, 1, 1, 1, 1.0, 0.5, False),
            (17, 1, 1, 0, 0.0, None, False),
            (18, 1, 4, 1, 0.25, 0.0, True),
        ],
    )


def test_header_drift_keeps_duplicate_unknown_columns_and_skips_headerless_files(run):
    files = [
        ("vertraege_export_2", NOON, "typ;x;beginn;x\n"),
        ("vertraege_export_1", NOON, "typ;x;beginn;x"),
    ]
    cells = [
        ("partner_export_day1", 2, 1, ["Name", None, "Adresse", "Name"]),
        ("partner_export_day2", 1, 0, None),
    ]
    drift_df = run(
        "header_drift",
        source_a_files=[*files, ("kunden_export", NOON, "")],
        paged_cells=cells,
    )
    assert_same_rows(
        drift_df.drop("source", "dataset", "header"),
        [
            (
                2,
                "vertraege_export_1",
                ["vertragsnr", "kundennr", "betrag", "status"],
                ["x", "x"],
                True,
            ),
            (1, "partner_export_day1", ["Cust.No.", "Geb.-Dat."], [""], False),
        ],
    )


def test_customer_changes_use_last_record_of_max_file_name_and_distinguish_null_from_empty(
    run,
):
    records_by_file = {
        "customers_2": [
            {"customer_id": "B-1", "city": "Hof"},
            {"customer_id": "B-1", "email": ""},
            {},
        ],
        "customers_1": [
            {"customer_id": "B-1", "city": "Ulm"},
            {"customer_id": "B-2", "city": "Ulm"},
        ],
    }
    changes_df = run(
        "crm_customer_changes",
        raw_source_b_customers=[
            ("B-1", None, None, None, "Aue", None),
            ("B-3", *["x"] * 5),
        ],
        source_b_files=[
            (name, NOON, json.dumps({"customers": rows}))
            for name, rows in records_by_file.items()
        ],
    )
    assert_same_rows(
        changes_df,
        [
            ("B-1", "city", "Aue", None, False, "customers_2"),
            ("B-1", "email", None, "", False, "customers_2"),
            ("B-2", "city", None, "Ulm", True, "customers_1"),
        ],
    )


def test_contract_range_checks_are_inclusive_and_allow_nulls(run):
    contracts = [
        ("V-1", "A-1", "1.1.2015", "Typ A", "150,00", "aktiv"),
        ("V-1", "A-1", "1.1.2015", "Typ A", "150,00", "aktiv"),
        ("V-2", "A-9", "31.12.2026", "typ b", "5.000,01", "aktiv"),
        (None, None, "31.12.2014", "Typ D", "5.000,00", "aktiv"),
        ("n/a", "A-1", None, "Typ C", None, "gekuendigt"),
    ]
    report = run(
        "contract_checks", raw_source_a_contracts=contracts, **PERSONS
    ).collect()
    assert {row.rule_name: row[3:] for row in report if row.source == "source_a"} == {
        "id_present": (2, 0.4, False),
        "id_unique": (2, 0.4, False),
        "category_in_set": (1, 0.2, False),
        "status_in_set": (0, 0.0, True),
        "customer_known": (2, 0.4, False),
        "start_range": (1, 0.2, False),
        "amount_range": (1, 0.2, False),
    }
    assert [row[2:] for row in report if row.source != "source_a"] == [
        (0, 0, None, True)
    ] * 14


def test_crosswalk_breaks_ties_by_lowest_id_and_flags_them_as_ambiguous(run):
    assert_same_rows(run("legacy_crm_crosswalk", **PERSONS), [("A-1", "B-1", 10, True)])


def test_duplicate_contracts_match_across_records_and_ignore_repeated_rows_and_null_terms(
    run,
):
    terms = ("1.2.2019", "Typ A", "10,00")
    core_rows = [
        *[("V-1", "A-1", *terms, "aktiv")] * 2,
        ("V-2", "A-2", *terms, "gekuendigt"),
        *[("V-3", "A-3", *terms, "aktiv")] * 2,
        *((f"V-{n}", "A-9", *terms, "aktiv") for n in (4, 5)),
        *((f"V-{n}", "A-4", "1.2.2019", None, "10,00", "aktiv") for n in (6, 7)),
    ]
    crm_rows = [("V-1", "B-1", "2019-02-01", "TYPA", 9.999, None)]
    duplicates_df = run(
        "duplicate_contracts",
        raw_source_a_contracts=core_rows,
        raw_source_b_contracts=crm_rows,
        **PERSONS,
    )
    refs = ["source_a:V-1", "source_a:V-2", "source_b:V-1"]
    group_key = ("source_a:A-1", date(2019, 2, 1), "Typ A", Decimal(10))
    assert_same_rows(duplicates_df, [(*group_key, refs, 2, Decimal(20))])


def test_review_queue_reports_highest_scoring_borderline_pair(run):
    near_match = [
        (
            "C-1",
            "Berta Meyer",
            "5.3.1980",
            "Hof 3, 01234 Brück",
            "partner_export_day01.pdf",
        )
    ]
    assert_same_rows(
        run("match_review_queue", raw_source_c_customers=near_match, **PERSONS),
        [("source_a:A-1", "source_c:C-1", 3, "source_a:A-1", "source_c:C-1", 8)],
    )


def test_blocking_recall_counts_true_pairs_missed_by_all_keys(run):
    selective_metrics = [
        (key, 3, 1, 3, 1 / 3, 1 / 3)
        for key in ("name_birth", "name_postal", "birth_postal")
    ]
    broad_metrics = [(key, 6, 1, 3, 1 / 6, 1 / 3) for key in ("full_name", "any")]
    assert_same_rows(
        run("blocking_evaluation", **PERSONS), selective_metrics + broad_metrics
    )


def test_score_threshold_is_inclusive(run):
    expected = [
        *((threshold, 1, 5, 2, 1 / 6, 1 / 3, 2 / 9) for threshold in range(7)),
        *((threshold, 1, 2, 2, 1 / 3, 1 / 3, 1 / 3) for threshold in range(7, 11)),
        *((threshold, 0, 1, 3, 0.0, 0.0, 0.0) for threshold in (11, 12)),
    ]
    assert_same_rows(run("threshold_sweep", **PERSONS), expected)


def test_cluster_evaluation_reports_pairwise_metrics_within_and_across_sources(run):
    assert_same_rows(
        run("cluster_evaluation", **PERSONS),
        [
            ("within_source", 0, 1, 1, 0.0, 0.0, 0.0),
            ("across_sources", 1, 1, 1, 0.5, 0.5, 0.5),
            ("all", 1, 2, 2, 1 / 3, 1 / 3, 1 / 3),
        ],
    )


def test_value_similarity_matches_only_columns_with_overlapping_values(run):
    scores_df = run(
        "schema_match_evaluation",
        raw_source_a_customers=[("1", "Meyer", None, None, None, "Halle", None)],
        raw_source_b_customers=[("2", None, None, None, "Halle", "Meyer")],
    )
    assert_same_rows(
        scores_df.filter("measure_name = 'value_sim'"),
        [("value_sim", 2, 1, 0.5, 1 / 21)],
    )


def test_drift_excludes_nulls_when_comparing_distributions(run):
    baseline_rows = [
        (f"V-{n}", None, None, "Typ A", f"{n},00", "aktiv") for n in (1, 2, 3, 4)
    ]
    content = (
        "typ;betrag;status\nTyp A;3,00;aktiv\nTyp B;9,00;aktiv\nTyp B;;aktiv\nTyp C;?;"
    )
    files = [("vertraege_export", NOON, content)]
    drift_df = run(
        "delivery_drift", raw_source_a_contracts=baseline_rows, source_a_files=files
    )
    empty_source_metrics = [
        (name, 0, 0, None, None, None)
        for name in ("start_date", "amount", "category", "status")
    ]
    assert_same_rows(
        drift_df.drop("source"),
        [
            ("start_date", 4, 4, 1.0, 1.0, None),
            ("amount", 4, 4, 0.0, 0.5, 0.5),
            ("category", 4, 4, 0.0, 0.0, 0.75),
            ("status", 4, 4, 0.0, 0.25, 0.0),
            *empty_source_metrics * 2,
        ],
    )
