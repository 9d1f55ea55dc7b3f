"""Incremental job runs against the same warehouse after new deliveries. All data is synthetic."""

from __future__ import annotations
from decimal import Decimal
from functools import partial

import pytest

from einklang import feeds
from einklang.jobs import all_jobs
from einklang.plans import entities, ingestion, register, updates
from einklang.plans.consolidation import deliveries_to_persons
from einklang.session import run_concurrently
from einklang.sources.inputs import SCHEMAS, read_table
from einklang.streaming import partner_sql
from tests import awkward_tables
from tests.support import assert_same_rows, to_sorted_rows, run_sql, write_input_tables
from tests.test_ingestion import NOON, write_drop_files

JOBS = all_jobs()
PARTNER_STREAMS = [
    name.lower() for name in vars(partner_sql) if name.startswith("STREAM_")
]
EMPTY_TABLES = dict.fromkeys(SCHEMAS, ())
ANNA = ("Meyer", "Anna", "5.3.1980", "01234", "Brück", "Bergstr. 3")


def test_partner_streams_resume_after_raw_table_refresh(spark, warehouse, tmp_path):
    tables = awkward_tables.build_tables()
    cells = tables.pop("paged_cells")
    for day, daily_cells in enumerate(
        [[row for row in cells if "day03" in row[0]], cells]
    ):
        input_path = write_input_tables(
            tmp_path / str(day), tables | {"paged_cells": daily_cells}
        )
        ingestion.ingest_all_sources(spark, input_path, warehouse)
        raw = ingestion.get_raw_layer_location(warehouse)
        results = run_concurrently(
            spark, *(partial(JOBS[n], spark, raw, warehouse) for n in PARTNER_STREAMS)
        )

    raw_tables = {
        feed.table: to_sorted_rows(
            read_table(spark, raw, feed.table).select(*feed.schema.names)
        )
        for feed in feeds.feeds_of(feeds.PARTNER)
    }
    batch_path = write_input_tables(tmp_path / "batch", EMPTY_TABLES | raw_tables)
    for name, result in zip(PARTNER_STREAMS, results, strict=True):
        if name == "stream_known_customers":
            assert_same_rows(result, JOBS[name](spark, raw))
        else:
            assert_same_rows(
                result, run_sql(getattr(partner_sql, name.upper()), batch_path)
            )


def test_landing_preserves_pdf_bytes_and_lists_empty_files(spark, warehouse, tmp_path):
    drop_location = write_drop_files(tmp_path / "drop")
    (tmp_path / "drop/source_a/kunden_export_0.csv").touch()
    (tmp_path / "drop/source_c/partner_export_day02.pdf").write_bytes(b"\xff not a PDF")
    (tmp_path / "drop/source_c/partner_export_day03.pdf").touch()
    listing = {
        row.object_key: row
        for row in ingestion.land_raw_files(spark, drop_location, warehouse).collect()
    }
    assert len(listing) == 9 and listing["source_a/kunden_export_0.csv"].n_bytes == 0
    originals_df = (
        warehouse.table("landing/source_c_originals")
        .read()
        .select("file_name", "content")
    )
    source_files = (tmp_path / "drop/source_c").iterdir()
    assert_same_rows(
        originals_df, [(file.name, file.read_bytes()) for file in source_files]
    )


def test_quarantined_rows_persist_across_runs(spark, warehouse, tmp_path):
    for day, content in enumerate(
        ["vertragsnr;betrag\n;1,00\nAV-1;2,00", "vertragsnr\nAV-2"]
    ):
        files = {"source_a_files": [(f"vertraege_export_{day}", NOON, content)]}
        input_path = write_input_tables(tmp_path / str(day), EMPTY_TABLES | files)
        updates.merge_contract_deliveries(spark, input_path, warehouse)
    quarantine_df = (
        warehouse.table("delivered/raw_source_a_contracts").quarantine().drop("content")
    )
    assert_same_rows(quarantine_df, [("vertraege_export_0", "no contract number")])


def test_new_contract_joins_existing_customer_with_corrected_amount(spark, tmp_path):
    content = "vertragsnr;kundennr;betrag;status\nAV-2;A-1;900,00;aktiv\nAV-2;A-1;100,00;aktiv"
    tables = {
        "raw_source_a_customers": [("A-1", *ANNA)],
        "raw_source_a_contracts": [("AV-1", "A-1", None, None, "5,00", "aktiv")],
        "source_a_files": [("vertraege_export_day19.csv", NOON, content)],
    }
    persons_df = deliveries_to_persons(
        spark, write_input_tables(tmp_path, EMPTY_TABLES | tables)
    )
    assert_same_rows(
        persons_df.select("n_contracts", "active_amount"), [(2, Decimal("105.00"))]
    )


def test_incremental_run_links_corrected_partner_record_to_existing_entity(
    spark, warehouse, tmp_path
):
    unmatched = ("C-1", "Otto Lang", "1.1.1950", None, "partner_export_day01.pdf")
    first_batch = {
        "raw_source_a_customers": [("A-1", *ANNA)],
        "raw_source_c_customers": [unmatched],
    }
    entities.incremental_entities(
        spark, write_input_tables(tmp_path, EMPTY_TABLES | first_batch), warehouse
    )
    corrected = ("C-1", "Anna Meyer", "5.3.1980", None, "partner_export_day02.pdf")
    second_batch = {
        "raw_source_a_customers": [("A-2", *[None] * 6)],
        "raw_source_c_customers": [corrected],
    }
    assert_same_rows(
        entities.incremental_entities(
            spark, write_input_tables(tmp_path, second_batch), warehouse
        ),
        [
            ("source_a:A-1", "source_a:A-1", "source_a:A-1"),
            ("source_a:A-2", "source_a:A-2", None),
            ("source_c:C-1", "source_a:A-1", "source_c:C-1"),
        ],
    )


def test_master_ids_are_stable_and_retired_ids_are_not_reused(
    spark, warehouse, tmp_path
):
    def build_delivery(day: int, *records: tuple) -> dict:
        content = "\n".join(
            ";".join(row) for row in (feeds.CORE_CUSTOMERS.columns, *records)
        )
        return {"source_a_files": [(f"kunden_export_day{day}", NOON, content)]}

    def update_master_ids(tables: dict) -> list[tuple]:
        changes_df = register.carry_master_ids(
            spark, write_input_tables(tmp_path, tables), warehouse
        )
        last_digit_exprs = ("right(previous_master_id, 1)", "right(master_id, 1)")
        return to_sorted_rows(
            changes_df.selectExpr("customer_id", *last_digit_exprs, "change_type")
        )

    otto = ("Lang", "Otto", "1.2.1950")
    ida = ("Kurz", "Ida", "3.4.1960")
    uwe = ("Roth", "Uwe", "5.6.1970")
    file_name = "partner_export_day01.pdf"
    initial_tables = {
        "raw_source_a_customers": [
            ("A-1", *ANNA),
            ("A-2", *ANNA),
            ("A-3", *otto, None, None, None),
        ],
        "raw_source_c_customers": [("C-1", "Eva Groß", None, None, file_name)],
        "paged_cells": [(file_name, 1, 1, ["Cust.No."]), (file_name, 1, 2, [""])],
    }
    assert update_master_ids(
        EMPTY_TABLES
        | initial_tables
        | build_delivery(19, ("A-2", *ida), ("A-3", *ANNA))
    ) == [
        ("A-1", "0", "0", "kept"),
        ("A-2", "0", "3", "split"),
        ("A-3", "1", "0", "merged"),
        ("C-1", "2", None, "removed"),
    ]
    assert update_master_ids(build_delivery(20, ("A-2", *ANNA)))[1] == (
        "A-2",
        "3",
        "0",
        "merged",
    )
    assert update_master_ids(build_delivery(21, ("A-0", *uwe)))[0] == (
        "A-0",
        None,
        "4",
        "added",
    )
    folder = warehouse.releases("resolution/master_register").current_folder()
    assert_same_rows(
        spark.read.parquet(f"{folder}/retired"), [(1, 0), (2, None), (3, 0)]
    )


def deliveries(ids: range, day: int) -> dict[str, list]:
    """Build the input tables for the incremental jobs, with one customer and one contract per ID."""
    contracts = [
        (f"V-{n:06d}", f"C-{n:06d}", "1.2.2019", "type_a", "3,00", "1") for n in ids
    ]
    header = list(feeds.PARTNER_CONTRACTS.titles)
    return {
        "raw_source_c_customers": [
            (row[1], "A B", None, None, f"x_day{day}") for row in contracts
        ],
        "raw_source_c_contracts": [(*row, f"x_day{day}") for row in contracts],
        "paged_cells": [
            (f"partner_contracts_day{day}_{start:06d}", 1, row_no, list(row))
            for start in range(0, len(contracts), 100)
            for row_no, row in enumerate([header, *contracts[start : start + 100]], 1)
        ],
        "raw_source_a_contracts": contracts,
        "source_a_files": [
            (f"vertraege_export_day{day}", NOON, f"vertragsnr\n{contracts[0][0]}")
        ],
    }


def get_row_io_since_stage(spark, since_stage_id: int) -> tuple[int, int]:
    """Return the total file rows read and written after the given stage, and the latest stage ID."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
    last_stage_id = stages.head().stageId()
    recent = [
        stages.apply(n)
        for n in range(min(last_stage_id - since_stage_id, stages.size()))
    ]
    return (
        sum(
            s.inputRecords() + s.outputRecords()
            for s in recent
            if s.stageId() > since_stage_id
        ),
        last_stage_id,
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_upsert",
        "stream_portfolio_totals",
        "stream_waiting_contracts",
        "stream_partner_intake",
        "merge_contract_deliveries",
    ],
)
def test_single_row_batch_reads_and_writes_small_fraction_of_stored_rows(
    spark, warehouse, tmp_path, name
):
    stored_count = 100_000
    JOBS[name](
        spark,
        write_input_tables(tmp_path, deliveries(range(stored_count), 10)),
        warehouse,
    )
    _, last_stage_id = get_row_io_since_stage(spark, 2**31)
    JOBS[name](
        spark,
        write_input_tables(tmp_path, deliveries(range(54_321, 54_322), 11)),
        warehouse,
    )
    row_io_count, _ = get_row_io_since_stage(spark, last_stage_id)
    assert 0 < row_io_count < stored_count / 10
