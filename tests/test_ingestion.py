"""Tests for the state ingestion and update jobs persist across runs and failures. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from einklang import feeds
from einklang.plans import ingestion, staging, transfers, updates, updates_sql
from einklang.plans.consolidation import deliveries_to_persons
from einklang.streaming import intake
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    draw_pdf_table,
    make_pdf,
    run_sql,
    write_input_tables,
)

NOON = datetime(2026, 3, 20, 12)


def write_drop_files(folder, city="Brück"):
    """Write drop files for every source, each with the same person and a different contract."""
    customer = {
        "customer_id": "B-1",
        "full_name": "Mayer, Anna",
        "date_of_birth": "1980-03-05",
    }
    contract = {
        "contract_id": "BV-1",
        "customer_id": "B-1",
        "amount": 20.5,
        "status": "active",
    }
    pdf_customer = ["C-1", "Anna Meyre", "05.03.1980", "Bergstr. 3, 01234 Brück"]
    pdf_contract = ["CV-1", "C-1", "01.02.2019", "type_a", "300,00 EUR", "1"]
    files = {
        "source_a/kunden_export.csv": f"kundennr;nachname;vorname;geburtsdatum;ort\r\n"
        f"A-1;Meyer;Anna;5.3.1980;{city}\r\n",
        "source_a/vertraege_export.csv": "vertragsnr;kundennr;betrag;status\nAV-1;A-1;1.000,00;aktiv",
        "source_b/customers.json": json.dumps({"customers": [customer]}, indent=2),
        "source_b/contracts.json": json.dumps({"contracts": [contract]}),
        "source_c/partner_export_day01.pdf": make_pdf(
            draw_pdf_table([feeds.PARTNER_CUSTOMERS.titles]),
            draw_pdf_table([pdf_customer]),
        ),
        "source_c/partner_contracts_day01.pdf": make_pdf(
            draw_pdf_table([feeds.PARTNER_CONTRACTS.titles, pdf_contract])
        ),
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return f"drop:{folder}"


def test_drop_files_of_all_formats_consolidate_into_one_person(
    spark, warehouse, tmp_path
):
    persons_df = deliveries_to_persons(
        spark, write_drop_files(tmp_path / "drop"), warehouse
    )
    expected_person = (
        "source_a:A-1",
        "Mayer",
        "Anna",
        date(1980, 3, 5),
        "01234",
        "Brück",
        3,
    )
    assert_same_rows(
        persons_df, [(*expected_person, 3, 3, Decimal("1320.50"), date(2019, 2, 1))]
    )


def test_streams_read_directly_from_drop_folder(spark, tmp_path):
    drop_location = write_drop_files(tmp_path)
    assert intake.stream_csv_intake(spark, drop_location).first().city == "Brück"
    assert intake.stream_partner_intake(spark, drop_location).first().amount == 300


def test_catalog_table_can_use_pdf_headers_as_column_names(spark, warehouse):
    contracts_df = spark.sql(
        "VALUES ('CV-1', 'C-1', '1.2.2019', 'type_a', '3,00', '1', 'f')"
    )
    table = feeds.PARTNER_CONTRACTS.table
    warehouse.table(f"legacy/{table}").replace(
        contracts_df.toDF(*feeds.PARTNER_CONTRACTS.titles, "source_file")
    )
    warehouse.expose("legacy", table)
    input_location = f"catalog:{warehouse.schema('legacy')}"
    assert staging.stage_c_contracts(spark, input_location).first().customer_id == "C-1"
    assert (
        updates.partner_contract_history(spark, input_location).first().contract_id
        == "CV-1"
    )


def test_full_exports_and_deliveries_refresh_the_same_tables(
    spark, warehouse, tmp_path
):
    drop_location = write_drop_files(tmp_path)
    counts_df = transfers.load_full_exports(
        spark, str(tmp_path), warehouse, ["source_a"]
    )
    assert_same_rows(
        counts_df, [("raw_source_a_customers", 1), ("raw_source_a_contracts", 1)]
    )
    full_export_df = warehouse.table("raw/raw_source_a_customers").read()
    assert_same_rows(
        ingestion.ingest_a_customers(spark, drop_location, warehouse), full_export_df
    )


def test_copy_from_database_reads_every_row_once(
    spark, warehouse, awkward, monkeypatch
):
    def fake_jdbc_read(_reader, _url, table, predicates=("true",)):
        partitions = [
            run_sql(f"SELECT * FROM {table} WHERE {predicate}", awkward)
            for predicate in predicates
        ]
        return spark.createDataFrame(pa.concat_tables(partitions))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    transfers.copy_from_database(spark, "jdbc:none", warehouse, ["source_c"])
    copied_df = (
        warehouse.table("raw/raw_source_c_customers").read().drop("page_no", "row_no")
    )
    assert_same_rows(copied_df, run_sql("FROM raw_source_c_customers", awkward))


def test_copy_to_database_overwrites_each_raw_table(spark, small, monkeypatch):
    write_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, *args, mode, **__: write_calls.append((*args, mode)),
    )
    transfers.copy_to_database(spark, small, "jdbc:none", ["source_b"])
    assert write_calls == [
        ("jdbc:none", feed.table, "overwrite") for feed in feeds.feeds_of("source_b")
    ]


def test_staging_views_reflect_refreshed_raw_tables(spark, warehouse, tmp_path):
    ingestion.files_to_staging(spark, write_drop_files(tmp_path / "first"), warehouse)
    ingestion.ingest_a_customers(
        spark, write_drop_files(tmp_path / "second", "Halle"), warehouse
    )
    staged_df = spark.table(f"{warehouse.schema('staging')}.stg_source_a_customers")
    assert_same_rows(staged_df.select("customer_id", "city"), [("A-1", "Halle")])


def test_landing_a_file_again_overwrites_only_that_file(spark, warehouse, tmp_path):
    def land_files(folder, **contents):
        files = [(name, NOON, content) for name, content in contents.items()]
        tables = {"source_a_files": files, "source_b_files": [], "paged_cells": []}
        return ingestion.land_raw_files(
            spark, write_input_tables(tmp_path / folder, tables), warehouse
        )

    land_files("first", kunden_export_1="a", kunden_export_2="b")
    listing_df = land_files(
        "second", kunden_export_2="bü", kunden_export_3="", stray="x"
    )
    assert_same_rows(
        listing_df.selectExpr("right(object_key, 1)", "n_bytes"),
        [("1", 1), ("2", 3), ("3", 0)],
    )


def test_load_without_matching_files_fails_and_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    ingestion.ingest_a_customers(spark, write_drop_files(tmp_path / "drop"), warehouse)
    unmatched_input = write_input_tables(
        tmp_path / "nothing", {"source_a_files": [("stray.txt", NOON, "")]}
    )
    with pytest.raises(FileNotFoundError, match="kunden_export"):
        ingestion.ingest_a_customers(spark, unmatched_input, warehouse)
    assert spark.table(f"{warehouse.schema('raw')}.raw_source_a_customers").count() == 1


def test_failed_source_leaves_its_tables_unchanged_without_blocking_other_sources(
    spark, warehouse, tmp_path
):
    ingestion.ingest_a_customers(spark, write_drop_files(tmp_path / "first"), warehouse)
    incomplete_input = write_drop_files(tmp_path / "second", "Halle")
    (tmp_path / "second/source_a/vertraege_export.csv").unlink()
    with pytest.raises(FileNotFoundError, match="vertraege_export"):
        ingestion.ingest_all_sources(spark, incomplete_input, warehouse)
    assert warehouse.table("raw/raw_source_a_customers").read().first().ort == "Brück"
    assert warehouse.table("raw/raw_source_c_contracts").read().count() == 1

    report_df = ingestion.ingest_all_sources(
        spark, write_drop_files(tmp_path / "third"), warehouse
    )
    assert_same_rows(report_df, [(feed.table, 1, 1) for feed in feeds.FEEDS])


def test_rejected_files_and_records_with_extra_fields_are_quarantined(
    spark, warehouse, tmp_path
):
    files = [
        ("kunden_export_1", NOON, "ort\na\nb;c"),
        ("kunden_export_2", NOON, "zweig\nx"),
    ]
    ingestion.ingest_a_customers(
        spark, write_input_tables(tmp_path, {"source_a_files": files}), warehouse
    )
    quarantine_df = (
        warehouse.table("raw/raw_source_a_customers").quarantine().drop("reason")
    )
    assert_same_rows(
        quarantine_df, [("kunden_export_1", "b;c"), ("kunden_export_2", "zweig\nx")]
    )


def test_merge_contract_deliveries_is_order_independent_and_idempotent(
    spark, warehouse, awkward, tmp_path
):
    tables = awkward_tables.build_tables()
    files = sorted(tables["source_a_files"], reverse=True)
    for batch_index, batch in enumerate([files[:12], files[12:], files[:12]]):
        delivery = {
            "raw_source_a_contracts": tables["raw_source_a_contracts"],
            "source_a_files": batch,
        }
        input_location = write_input_tables(tmp_path / str(batch_index), delivery)
        merged_df = updates.merge_contract_deliveries(spark, input_location, warehouse)
    assert_same_rows(merged_df, run_sql(updates_sql.MERGE_CONTRACT_DELIVERIES, awkward))
    quarantine_df = warehouse.table("delivered/raw_source_a_contracts").quarantine()
    assert not quarantine_df.filter("reason = 'no contract number'").isEmpty()


def test_replace_resent_files_is_idempotent(spark, warehouse, awkward):
    updates.replace_resent_files(spark, awkward, warehouse)
    rerun_df = updates.replace_resent_files(spark, awkward, warehouse)
    assert_same_rows(rerun_df, run_sql(updates_sql.REPLACE_RESENT_FILES, awkward))
