"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest

from einklang import feeds
from einklang.jobs import all_jobs
from einklang.sources.inputs import SCHEMAS
from einklang.storage.warehouse import Warehouse
from einklang.streaming import intake, intake_sql, partner_sql
from tests import awkward_tables
from tests.support import assert_same_rows, run_sql, write_input_tables

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
SQL_DEFINITIONS = vars(intake_sql) | vars(partner_sql)
STATIC_TABLES = ("raw_source_a_customers", "raw_source_b_customers")


def delete_last_commit(root: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    (commits_dir,) = root.glob("**/_checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_in_instalments(spark, job, folder: Path):
    tables = awkward_tables.build_tables()
    input_path = write_input_tables(
        folder / "in", {name: tables.pop(name) for name in STATIC_TABLES}
    )
    warehouse = Warehouse(spark, str(folder / "out"))
    for rows in tables.values():
        random.Random(6).shuffle(rows)
    for batch_index in range(3):
        write_input_tables(
            folder / "in", {name: rows[batch_index::3] for name, rows in tables.items()}
        )
        job(spark, input_path, warehouse)
        if batch_index == 1:
            delete_last_commit(folder / "out")
    return job(spark, input_path, warehouse).toArrow()


@pytest.fixture(scope="module")
def final_results(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        yield {
            name: pool.submit(
                run_in_instalments, spark, job, tmp_path_factory.mktemp(name)
            )
            for name, job in STREAMING_JOBS.items()
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_incremental_runs_with_replay_match_batch_result(name, final_results, awkward):
    assert_same_rows(
        final_results[name].result(), run_sql(SQL_DEFINITIONS[name.upper()], awkward)
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_without_input_returns_empty_result(spark, name, tmp_path):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert STREAMING_JOBS[name](spark, str(tmp_path)).isEmpty()


def test_late_invalid_header_quarantines_already_staged_file(
    spark, warehouse, tmp_path
):
    file_name = "partner_contracts_day01.pdf"
    header = list(feeds.PARTNER_CONTRACTS.titles)
    input_path = write_input_tables(
        tmp_path,
        {"paged_cells": [(file_name, 2, 1, header), (file_name, 2, 2, ["CV-1"])]},
    )
    assert intake.stream_partner_intake(spark, input_path, warehouse).count() == 1
    write_input_tables(tmp_path, {"paged_cells": [(file_name, 1, 1, ["Police"])]})
    assert intake.stream_partner_intake(spark, input_path, warehouse).isEmpty()
    quarantine_df = warehouse.table("intake/partner_contracts").quarantine()
    assert_same_rows(quarantine_df.select("reason"), [("unknown title: Police",)] * 3)


def test_rejected_file_is_quarantined_without_stopping_stream(
    spark, warehouse, tmp_path
):
    received_at = datetime(2026, 3, 20)
    files = [
        ("kunden_export_1", received_at, "zweig\nx"),
        ("kunden_export_2", received_at, "kundennr\nA-1"),
    ]
    staged_df = intake.stream_csv_intake(
        spark, write_input_tables(tmp_path, {"source_a_files": files}), warehouse
    )
    assert_same_rows(staged_df.select("customer_id"), [("A-1",)])
    quarantine_df = spark.read.parquet(warehouse.path("intake/core_customers")).filter(
        "quarantined = 'true'"
    )
    assert_same_rows(
        quarantine_df.select("rejection.source_file"), [("kunden_export_1",)]
    )


def test_lateness_is_measured_in_utc_and_session_config_is_preserved(spark, tmp_path):
    for source, hour in (("source_a", 23), ("source_b", 24)):
        file = tmp_path / source / "x_day20"
        file.parent.mkdir()
        file.write_text("x")
        arrival_time = datetime(2026, 3, 20, tzinfo=UTC).timestamp() + 3600 * hour
        os.utime(file, (arrival_time, arrival_time))
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    report_df = intake.stream_delivery_monitor(tokyo_session, f"drop:{tmp_path}")
    assert_same_rows(
        report_df.select("source", "n_late"), [("source_a", 0), ("source_b", 1)]
    )
    assert tokyo_session.conf.get("spark.sql.shuffle.partitions") == "8"
