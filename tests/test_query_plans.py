"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from einklang import feeds
from einklang.operators.cleaning import current_contracts
from einklang.plans import pairs, portfolio, profiling, staging
from einklang.sources.deliveries import parse_deliveries
from einklang.sources.inputs import read_deliveries, read_raw


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffle_keys(plan):
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))


def test_filters_and_projections_are_pushed_down_through_staging_view(
    spark, small, plan_of
):
    plan = plan_of(
        staging.stage_a_customers(spark, small)
        .filter("city = 'Halle'")
        .select("customer_id")
    )
    assert "EqualTo(ort,Halle)" in plan
    assert get_scanned_columns(plan) == {"kundennr", "ort"}


def test_reports_prune_unused_columns(spark, small, plan_of):
    id_columns = {
        column
        for feed in feeds.FEEDS
        for column in (feed.id_column, feed.customer_column)
    }
    assert (
        get_scanned_columns(plan_of(portfolio.contracts_per_customer(spark, small)))
        == id_columns
    )
    amounts_df = current_contracts(
        read_raw(spark, small, [feeds.CORE_CONTRACTS]), ["amount"]
    )
    assert get_scanned_columns(plan_of(amounts_df)) == {"vertragsnr", "betrag"}


def test_table_with_unique_ids_is_cleaned_without_shuffle(spark, small, plan_of):
    assert (
        get_shuffle_keys(
            plan_of(current_contracts(read_raw(spark, small, [feeds.CRM_CONTRACTS])))
        )
        == []
    )


@pytest.mark.parametrize(
    ("feed", "parser"),
    [
        (feeds.CORE_CUSTOMERS, "regexp_extract_all(content"),
        (feeds.CRM_CONTRACTS, "from_json("),
    ],
)
def test_file_filter_is_pushed_down_and_files_are_parsed_once_in_jvm(
    spark, small, plan_of, feed, parser
):
    plan = plan_of(
        parse_deliveries(feed, read_deliveries(spark, small, feed.source)).filter(
            "rejection IS NULL"
        )
    )
    assert f"StringStartsWith(file_name,{feed.file_prefix})" in plan
    assert plan.count(parser) == 1
    assert "Python" not in plan and get_shuffle_keys(plan) == []


def test_score_pairs_truncates_oversize_blocks_before_shuffle_and_avoids_joins(
    spark, small, plan_of
):
    plan = plan_of(pairs.score_pairs(spark, small))
    assert plan.index("row_number(), 21, Partial") < plan.index(
        "hashpartitioning(block_high"
    )
    assert "Join" not in plan


def test_sketch_jobs_shuffle_only_by_column_number(spark, small, plan_of):
    for job in (profiling.approx_column_distincts, profiling.approx_frequent_values):
        assert set(get_shuffle_keys(plan_of(job(spark, small)))) == {"column_no"}
