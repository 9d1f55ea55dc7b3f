"""Check that every job with a DuckDB reference query returns the same rows as that query."""

from __future__ import annotations

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from einklang.jobs import all_jobs
from einklang.plans.deliveries import delivery_audit
from einklang.plans.deliveries_sql import DELIVERY_VERDICTS
from tests.support import assert_same_rows, run_sql

JOBS = all_jobs()
REFERENCE_QUERIES = {
    name: query
    for name, job in JOBS.items()
    if importlib.util.find_spec(f"{job.__module__}_sql")
    and (
        query := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
SKEW_SENSITIVE = [
    "assign_master_ids",
    "consolidated_view",
    "contract_checks",
    "contracts_with_customers",
    "decode_contract_codes",
    "entity_clusters",
    "fill_postal_codes",
    "fuzzy_name_join",
    "incremental_entities",
    "ingest_c_contracts",
    "orphan_contracts",
    "partner_contract_history",
    "replace_resent_files",
    "stream_known_customers",
    "stream_waiting_contracts",
]


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def start(pool, spark, job_names, tables):
    """Submit the jobs concurrently, since query planning dominates runtime on tables this small."""
    return {
        name: pool.submit(lambda n=name: JOBS[n](spark, tables).toArrow())
        for name in job_names
    }


@pytest.fixture(scope="module")
def results(request, spark, tables):
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_job_equals_its_restatement"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield start(pool, spark, dict.fromkeys(selected_jobs), tables)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_equals_its_restatement(name, tables, results):
    assert_same_rows(results[name].result(), run_sql(REFERENCE_QUERIES[name], tables))


def test_audit_matches_reference_query_and_reports_reason_for_files_not_loaded(
    spark, tables
):
    audit = delivery_audit(spark, tables).toArrow()
    assert_same_rows(audit.drop_columns("reason"), run_sql(DELIVERY_VERDICTS, tables))
    assert all(
        (row["reason"] is None) == (row["verdict"] == "loaded")
        for row in audit.to_pylist()
    )


def test_splitting_hot_keys_preserves_results(spark, awkward, as_if_large):
    with ThreadPoolExecutor(6) as pool:
        futures = start(pool, spark, SKEW_SENSITIVE, awkward)
    for name, future in futures.items():
        assert_same_rows(future.result(), run_sql(REFERENCE_QUERIES[name], awkward))
