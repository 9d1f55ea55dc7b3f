"""Tests for the side outputs written by the staging, cleaning, quality, export and resolution jobs."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from einklang import feeds
from einklang.operators.mapping import MappingRule
from einklang.operators.staging import stage
from einklang.plans import (
    cleaning,
    consolidation,
    entities,
    exports,
    overlap,
    pairs,
    quality,
    staging,
)
from einklang.plans.cleaning_sql import CLEAN_CONTRACTS
from einklang.plans.staging_sql import STAGED_CUSTOMERS
from einklang.sources.bulk import read_csv_export
from tests.awkward_tables import build_empty_tables
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    stages_run,
    write_input_tables,
)


def get_current_release_path(warehouse, name):
    return Path(warehouse.releases(name).current_folder().removeprefix("file:"))


def read_json_records(folder):
    return [
        json.loads(line)
        for file in folder.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def test_strict_staging_raises_on_invalid_dates_but_allows_missing_dates(
    spark, tmp_path
):
    def stage_with_birth_dates(*dates):
        rows = [
            ("A-1", None, None, birth_date, None, None, None) for birth_date in dates
        ]
        input_location = write_input_tables(tmp_path, {"raw_source_a_customers": rows})
        return staging.stage_a_customers(spark, input_location, strict=True).collect()

    assert len(stage_with_birth_dates("5.3.1980", None, "", "n/a")) == 4
    with pytest.raises(Exception, match="invalid date: 31.02.1980"):
        stage_with_birth_dates("31.02.1980")


def test_accepted_and_rejected_row_counts_reconcile_with_input(
    spark, warehouse, awkward
):
    staging.staging_rejects(spark, awkward, warehouse)
    for feed in feeds.FEEDS:
        table = warehouse.table(f"accepted/{feed.view}")
        rejected_df = table.quarantine().select("raw.*")
        assert rejected_df.schema == feed.schema
        n_raw = run_sql(f"FROM {feed.table}", awkward).num_rows
        assert 0 < rejected_df.count() == n_raw - table.read().count()


def test_new_source_requires_only_mapping_rules(spark, tmp_path):
    raw_df = spark.sql("SELECT 'DV-1' AS `Pol.-Nr.`, '1.200,5' AS summe")
    raw_df.write.parquet(str(tmp_path / "raw_broker_contracts.parquet"))
    lines = ["source,field,column,conversion", "broker,contract_id,Pol.-Nr.,copy"]
    rules = staging.parse_rules([*lines, "broker,amount,summe,german_amount"])
    row = staging.mapped_contracts(spark, str(tmp_path), rules).first()
    assert (row.source, row.contract_id, row.amount, row.start_date) == (
        "broker",
        "DV-1",
        1200.5,
        None,
    )


def test_staged_customers_include_new_source(spark, small, tmp_path):
    # Synthetic customer.
    raw_df = spark.sql("SELECT 7 AS `Kd.-Nr.`, 'Anna von Berg' AS inhaber")
    raw_df.write.parquet(str(tmp_path / "raw_broker_customers.parquet"))
    rules = {
        "broker": [
            MappingRule("customer_id", "Kd.-Nr."),
            MappingRule("last_name", "inhaber", "surname"),
        ]
    }
    expected = [
        *to_sorted_rows(run_sql(STAGED_CUSTOMERS, small)),
        ("broker", "7", "von Berg", *[None] * 7),
    ]
    assert_same_rows(
        staging.staged_customers(spark, f"{small}|{tmp_path}", rules), expected
    )


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ([MappingRule("amount", "summe")], "unknown column"),
        ([MappingRule("amount", "betrag", "guess")], "unknown conversion"),
        ([MappingRule("premium", "betrag")], "unknown target field"),
        ([MappingRule("amount", "betrag")] * 2, "more than one rule"),
    ],
)
def test_invalid_mapping_rules_are_rejected(spark, small, rules, complaint):
    with pytest.raises(ValueError, match=complaint):
        staging.mapped_contracts(spark, small, {"source_a": rules})


def test_cleaning_quarantines_header_rows_and_rows_without_id(
    spark, warehouse, awkward
):
    cleaning.clean_customers(spark, awkward, warehouse)
    cleaning.clean_contracts(spark, awkward, warehouse)
    customers_df, contracts_df = (
        warehouse.table(f"clean/{n}").quarantine() for n in ("customers", "contracts")
    )
    reason_pivot = (
        customers_df.union(contracts_df)
        .groupBy("table_name")
        .pivot("reason", ["no id", "header row"])
    )
    reconciliation_df = quality.feed_reconciliation(spark, awkward)
    expected = to_sorted_rows(
        reconciliation_df.select("table_name", "n_without_id", "n_header_rows")
    )
    assert_same_rows(reason_pivot.count().fillna(0), expected)


def test_quality_checks_store_failed_rows_and_run_history(
    spark, warehouse, awkward, small
):
    quality.customer_checks(spark, small, warehouse)
    results_df = quality.customer_checks(spark, awkward, warehouse)
    failures_df = warehouse.table("quality/customers_failures").read()
    expected = to_sorted_rows(
        results_df.filter("NOT passed").select("source", "rule_name", "n_failed")
    )
    assert_same_rows(failures_df.groupBy("source", "rule_name").count(), expected)
    runs_df = (
        warehouse.table("quality/customers_results")
        .read()
        .groupBy("checked_at")
        .count()
    )
    assert [run["count"] for run in runs_df.collect()] == [19, 19]


def test_csv_export_contains_exactly_the_returned_lines(
    spark, warehouse, awkward, small
):
    exports.export_legacy_csv(spark, small, warehouse)
    returned_rows = exports.export_legacy_csv(spark, awkward, warehouse).collect()
    for feed in feeds.feeds_of(feeds.CORE):
        header, written_text = ";".join(feed.columns) + "\n", "\n"
        for file in (
            get_current_release_path(warehouse, "exports/legacy_csv") / feed.dataset
        ).glob("*.csv"):
            content = file.read_bytes().decode()
            assert content.startswith(header)
            written_text += content.removeprefix(header)
        lines = [row.line for row in returned_rows if row.dataset == feed.dataset]
        assert [line for line in lines if f"\n{line}\n" not in written_text] == []
        assert len(written_text) == 1 + sum(len(line) + 1 for line in lines)


def test_csv_export_round_trips_through_staging(spark, warehouse, awkward):
    exports.export_legacy_csv(spark, awkward, warehouse)
    folder = get_current_release_path(warehouse, "exports/legacy_csv")
    feed = feeds.CORE_CONTRACTS
    restaged_df = stage(feed, read_csv_export(spark, str(folder / feed.dataset), feed))
    assert_same_rows(
        restaged_df, run_sql(CLEAN_CONTRACTS, awkward).select(restaged_df.columns)
    )


def test_json_export_writes_nulls_and_numbers(spark, warehouse, awkward):
    exports.export_crm_json(spark, awkward, warehouse)
    contracts = read_json_records(
        get_current_release_path(warehouse, "exports/crm_json") / "contracts"
    )
    assert {tuple(record) for record in contracts} == {feeds.CRM_CONTRACTS.columns}
    assert {type(record["amount"]) for record in contracts} == {float, type(None)}
    assert {record["category"] for record in contracts} == {
        "TYPA",
        "TYPB",
        "TYPC",
        None,
    }


def test_partner_batches_are_written_in_row_order_with_pdf_headers(
    spark, warehouse, awkward
):
    returned_rows = sorted(
        exports.export_partner_batches(spark, awkward, warehouse).collect()
    )
    for feed in feeds.feeds_of(feeds.PARTNER):
        written_rows = []
        for batch_no in range(1, 19):
            folder = (
                get_current_release_path(warehouse, "exports/partner_batches")
                / feed.dataset
                / f"batch_no={batch_no}"
            )
            for file in sorted(folder.glob("part=*/*.csv")):
                with file.open(encoding="utf-8", newline="") as csv_file:
                    header, *rows = csv.reader(csv_file, delimiter=";")
                assert tuple(header) == feed.titles
                written_rows += [(batch_no, cells) for cells in rows]
        assert written_rows == [
            (row.batch_no, row.cells)
            for row in returned_rows
            if row.dataset == feed.dataset
        ]


def test_partner_batches_clean_each_row_once_without_leaking_cached_rdds(
    spark, warehouse, tmp_path
):
    # Synthetic contracts.
    contracts = [
        (f"BV-{n}", "B-1", "2020-01-01", "TYPA", 1.0, "active") for n in range(2_000)
    ]
    input_location = write_input_tables(
        tmp_path, build_empty_tables() | {"raw_source_b_contracts": contracts}
    )
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with stages_run(spark) as stages:
        exports.export_partner_batches(spark, input_location, warehouse)
    # Raw rows are read once; numbered rows are read twice, for the count and for the write.
    assert sum(stage.inputRecords() for stage in stages) < 3.5 * len(contracts)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * len(contracts)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


def test_partner_batches_sort_ids_lexicographically_and_drop_duplicate_and_missing_ids(
    spark, warehouse, tmp_path
):
    # Synthetic contracts with only the ID populated.
    ids = ["z", "V-10", None, "V-9", "", "n/a", "V-10", "ü", "m"]
    core_rows = [(contract_id, *[None] * 5) for contract_id in ids]
    crm_rows = [("A", *[None] * 5)]
    tables = build_empty_tables() | {
        "raw_source_a_contracts": core_rows,
        "raw_source_b_contracts": crm_rows,
    }
    batches_df = exports.export_partner_batches(
        spark, write_input_tables(tmp_path, tables), warehouse, n_batches=2
    )
    ordered_ids = enumerate(["V-10", "V-9", "m", "z", "ü", "A"])
    expected = [
        ("contracts", n // 3 + 1, n % 3 + 1, [contract_id, *["n/a"] * 5])
        for n, contract_id in ordered_ids
    ]
    assert_same_rows(batches_df, expected)


def test_person_index_maps_sources_to_ids(spark, warehouse, tmp_path):
    labels = [
        ("B-1", "source_b", "MC-1"),
        ("A-2", "source_a", "MC-1"),
        ("A-10", "source_a", "MC-1"),
    ]
    overlap.person_occurrences(
        spark, write_input_tables(tmp_path, {"customer_labels": labels}), warehouse
    )
    (person,) = read_json_records(
        get_current_release_path(warehouse, "exports/person_occurrences")
    )
    assert person["occurrences"] == {"source_a": ["A-10", "A-2"], "source_b": ["B-1"]}


def test_oversize_blocks_are_reported_with_key_and_size(spark, warehouse, awkward):
    pairs.candidate_pairs(spark, awkward, warehouse)
    oversize_blocks = to_sorted_rows(
        warehouse.table("resolution/oversize_blocks").read()
    )
    assert ("full_name", ["aabknnntu", "kunde"], 21) in oversize_blocks


def test_entity_merge_caused_by_new_record_is_logged_once(spark, warehouse, tmp_path):
    # Synthetic records: the partner record matches both core records, which do not match each other.
    core_rows = [
        ("A-1", "Kette", "Anna", "1.1.1950", "11111", "X", "Weg 1"),
        ("A-2", "Kette", "Berta", "1.1.1951", "11111", "X", "Weg 1"),
    ]
    partner_rows = [
        ("C-1", "Anna Kette", "1.1.1951", "Weg 1, 11111 X", "f"),
        ("C-2", "Li", None, None, "f"),
    ]
    tables = dict(
        zip(
            (feed.table for feed in feeds.CUSTOMER_FEEDS),
            (core_rows, [], partner_rows),
            strict=True,
        )
    )
    input_location = write_input_tables(tmp_path, tables)
    first_id = "source_a:A-1"
    second_id = "source_a:A-2"
    for _ in range(2):
        assert_same_rows(
            entities.incremental_entities(spark, input_location, warehouse),
            [
                (first_id, first_id, first_id),
                (second_id, first_id, second_id),
                ("source_c:C-1", first_id, None),
                ("source_c:C-2", "source_c:C-2", None),
            ],
        )
        merges_df = warehouse.table("resolution/entity_merges").read()
        assert_same_rows(merges_df, [(second_id, first_id)])


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        (
            lambda persons_df: persons_df.union(persons_df.filter("n_contracts = 0")),
            "describe",
        ),
        (lambda persons_df: persons_df.filter("n_contracts != 1"), "are held"),
    ],
)
def test_failed_validation_preserves_previous_release(
    spark, warehouse, small, monkeypatch, fault, complaint
):
    consolidation.consolidated_view(spark, small, warehouse)
    previous_release = get_current_release_path(warehouse, "consolidated")
    original_person_summaries = consolidation.person_summaries
    monkeypatch.setattr(
        consolidation,
        "person_summaries",
        lambda *args: fault(original_person_summaries(*args)),
    )
    with pytest.raises(consolidation.ConsolidationError, match=complaint):
        consolidation.consolidated_view(spark, small, warehouse)
    assert get_current_release_path(warehouse, "consolidated") == previous_release
    contracts_df = spark.read.parquet(str(previous_release / "contracts"))
    outcomes_df = contracts_df.selectExpr("outcome", "entity_id IS NULL").distinct()
    assert_same_rows(outcomes_df, [("assigned", False), ("quarantined", True)])
