"""Jobs that consolidate persons and their contracts across all sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from einklang.feeds import CONTRACT_FEEDS, FEEDS, RawTables
from einklang.functions.conversions import MONEY_TOTAL
from einklang.jobs import job
from einklang.operators.cleaning import CONTRACT_FIELDS, current_contracts
from einklang.operators.skew import (
    repartition_by_key,
    join_dimension,
    estimate_partitions,
)
from einklang.operators.staging import stage_all
from einklang.operators.survivorship import build_golden_records
from einklang.plans.entities import entity_members, linked_records
from einklang.plans.updates import apply_deliveries
from einklang.session import run_concurrently
from einklang.sources.inputs import read_raw
from einklang.storage.scratch import write_and_read
from einklang.storage.warehouse import Warehouse

PERSON_FIELDS = ("last_name", "first_name", "date_of_birth", "postal_code", "city")


class ConsolidationError(RuntimeError):
    """The consolidated tables failed validation and were not published."""


@job
def consolidated_view(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Consolidate the six raw tables into one validated row per person with a contract summary.

    The ``consolidated`` release contains ``persons`` and ``contracts``. The latter is partitioned by
    ``outcome``: ``assigned`` contracts have an entity id, ``quarantined`` ones have no known
    customer. Both tables are published atomically, and only if validation passes.
    """
    raw_tables = read_raw(spark, data, CONTRACT_FEEDS)
    records_df, n_contracts = run_concurrently(
        spark,
        partial(linked_records, spark, data, PERSON_FIELDS),
        current_contracts(raw_tables, []).count,
    )
    resolved_df = records_df.withColumn("entity_id", coalesce("entity_id", "record_id"))
    with (warehouse or Warehouse.temporary(spark)).releases(
        "consolidated"
    ).publishing() as release_dir:
        contracts_df = _contracts_with_entity(raw_tables, resolved_df).withColumn(
            "outcome", expr("if(entity_id IS NULL, 'quarantined', 'assigned')")
        )
        contracts_df = write_and_read(
            contracts_df, f"{release_dir}/contracts", "outcome"
        )
        golden_df = build_golden_records(records_df, PERSON_FIELDS)
        persons_df = person_summaries(
            golden_df, contracts_df.filter("outcome = 'assigned'")
        )
        persons_df = write_and_read(persons_df, f"{release_dir}/persons")
        check_consolidation(
            persons_df,
            n_contracts - contracts_df.filter("outcome = 'quarantined'").count(),
        )
    return persons_df


@job
def deliveries_to_persons(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the delivered files from all sources to the raw tables, then build the consolidated view."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return consolidated_view(
        spark, apply_deliveries(spark, data, warehouse, FEEDS), warehouse
    )


def check_consolidation(persons_df: DataFrame, n_expected: int) -> None:
    """Raise ``ConsolidationError`` unless entity ids are unique and the contract count is ``n_expected``."""
    n_rows, n_persons, n_contracts = persons_df.selectExpr(
        "count(*)", "count(DISTINCT entity_id)", "coalesce(sum(n_contracts), 0)"
    ).first()
    if n_rows != n_persons:
        raise ConsolidationError(f"{n_rows} rows describe {n_persons} persons")
    if n_contracts != n_expected:
        raise ConsolidationError(
            f"{n_contracts} contracts are held, but {n_expected} have a customer"
        )


@job
def duplicate_contracts(spark: SparkSession, data: str) -> DataFrame:
    """Find each person's contracts that are duplicated under several ids, and the overcounted amount."""
    match_cols = ["start_date", "category", "amount"]
    raw_tables = read_raw(spark, data, CONTRACT_FEEDS)
    group_cols = ["entity_id", *match_cols]
    contracts_df = _contracts_with_entity(
        raw_tables, entity_members(spark, data), match_cols
    )
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in group_cols)
    return (
        repartition_by_key(
            contracts_df.filter(not_null_filter),
            group_cols,
            estimate_partitions(*raw_tables.values()),
        )
        .groupBy(*group_cols)
        .agg(
            expr(
                "sort_array(collect_list(source || ':' || contract_id)) AS contract_refs"
            )
        )
        .filter("size(contract_refs) > 1")
        .selectExpr(
            "*",
            "size(array_distinct(transform(contract_refs, c -> substring_index(c, ':', 1)))) AS n_sources",
            f"CAST(amount * (size(contract_refs) - 1) AS {MONEY_TOTAL}) AS excess_amount",
        )
    )


def _contracts_with_entity(
    raw_tables: RawTables,
    resolved_df: DataFrame,
    fields: Sequence[str] = CONTRACT_FIELDS,
) -> DataFrame:
    """Return current contracts with their customer's ``entity_id``, which is null for unknown customers."""
    join_keys = ["source", "customer_id"]
    contracts_df = current_contracts(
        raw_tables, list(dict.fromkeys(["customer_id", *fields]))
    )
    lookup_df = resolved_df.select(*join_keys, "entity_id")
    n_partitions = estimate_partitions(lookup_df, *raw_tables.values())
    return join_dimension(
        contracts_df,
        lookup_df,
        join_keys,
        keys_like=stage_all(raw_tables),
        tasks=n_partitions,
    )


def person_summaries(golden: DataFrame, contracts: DataFrame) -> DataFrame:
    """Enrich each golden record with its contract counts, total active amount and earliest start date."""
    is_active = col("status") == "active"
    contract_stats_df = contracts.groupBy("entity_id").agg(
        count("*").alias("n_contracts"),
        count_if(is_active).alias("n_active"),
        F.sum(when(is_active, col("amount"))).cast(MONEY_TOTAL).alias("active_amount"),
        F.min("start_date").alias("first_start"),
    )
    joined_df = golden.select("entity_id", *PERSON_FIELDS, "n_sources").join(
        contract_stats_df, "entity_id", "left"
    )
    return joined_df.fillna(0, ["n_contracts", "n_active", "active_amount"])
