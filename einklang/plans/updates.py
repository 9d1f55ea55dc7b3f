"""Apply daily deliveries to stored tables and track the changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from einklang import feeds
from einklang.feeds import Feed
from einklang.jobs import job
from einklang.operators.cleaning import CONTRACT_FIELDS, filter_identified_rows
from einklang.operators.frames import constant_table
from einklang.operators.staging import stage
from einklang.operators.versions import (
    build_version_history,
    get_latest_records,
    exclude_replaced_rows,
    drop_exact_duplicates,
)
from einklang.plans.ingestion import land_deliveries
from einklang.session import run_concurrently
from einklang.sources.deliveries import filter_accepted, parse_deliveries
from einklang.sources.inputs import (
    CATALOG_PREFIX,
    has_table,
    read_deliveries,
    read_table,
)
from einklang.storage.tables import Table
from einklang.storage.warehouse import Warehouse


@job
def merge_contract_deliveries(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the core system's contract files into the stored contracts, without a full reload.

    The file whose name sorts last takes precedence regardless of arrival order, as does the last record
    within a file. The first run bootstraps the target table from the raw table.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    feed = feeds.CORE_CONTRACTS
    target = warehouse.table("current/core_contracts", key=[feed.id_column])
    parsed = _parse_with_required_id(feed, read_deliveries(spark, data, feed.source))
    _, incoming = run_concurrently(
        spark,
        lambda: _bootstrap_table(
            target, _deduplicate_raw(feed, read_table(spark, data, feed.table))
        ),
        lambda: _store_delivery(warehouse, feed, parsed),
    )
    latest = get_latest_records(
        incoming, target.key, ["source_file", "record_no"]
    ).drop("record_no")
    target.merge(latest, ["source_file"])
    return target.read()


@job
def replace_resent_files(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the partner's customer files by file name, so a re-sent file replaces only its own rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    feed = feeds.PARTNER_CUSTOMERS
    target = warehouse.table("current/partner_customer_files", key=["source_file"])
    parsed = parse_deliveries(feed, read_deliveries(spark, data, feed.source))
    _, incoming = run_concurrently(
        spark,
        lambda: _bootstrap_table(
            target, read_table(spark, data, feed.table).select(*feed.schema.names)
        ),
        lambda: _store_delivery(warehouse, feed, parsed),
    )
    target.upsert(incoming.select(*feed.schema.names))
    return target.read()


@job
def crm_customer_changes(spark: SparkSession, data: str) -> DataFrame:
    """Return a field-level diff between the CRM's existing customers and its latest delivered records."""
    feed = feeds.CRM_CUSTOMERS
    fields = feed.columns[1:]
    incoming = filter_accepted(
        parse_deliveries(feed, read_deliveries(spark, data, feed.source))
    )
    latest = get_latest_records(incoming, ["customer_id"], ["source_file", "record_no"])
    existing = read_table(spark, data, feed.table).select(
        "customer_id", struct(*fields).alias("old")
    )
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(f"old.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in fields
    ]
    return (
        latest.filter("customer_id IS NOT NULL")
        .join(existing, "customer_id", "left")
        .select(
            "customer_id",
            inline(array(*comparisons)),
            col("old").isNull().alias("is_new"),
            "source_file",
        )
        .filter("NOT old_value <=> new_value")
    )


@job
def partner_contract_history(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the partner's contract history (SCD Type 2), with validity ranges defined by source file."""
    feed = feeds.PARTNER_CONTRACTS
    staged = stage(
        feed, filter_identified_rows(feed, read_table(spark, data, feed.table))
    )
    snapshots = get_latest_records(
        staged, ["contract_id", "source_file"], CONTRACT_FIELDS
    )
    versions = build_version_history(
        snapshots, "contract_id", "source_file", keys_like=staged
    ).selectExpr(
        "contract_id",
        "version_no",
        *CONTRACT_FIELDS,
        "source_file AS from_file",
        "superseded_at AS to_file",
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.table("history/partner_contracts").replace(versions)


def apply_deliveries(
    spark: SparkSession, data: str, warehouse: Warehouse, target_feeds: Sequence[Feed]
) -> str:
    """Land the deliveries, apply all landed files to the raw tables, and store the results.

    Core-system and CRM records are upserted by ID, keeping the last record from the file whose name
    sorts last. Partner files replace existing rows with the same file name.
    A raw table missing from the input is treated as empty.

    Returns the location to pass as any job's ``data`` argument to read the updated tables.
    """

    def update_feed(feed: Feed, landed: DataFrame) -> None:
        existing = constant_table(spark, [], feed.schema.toDDL())
        if has_table(spark, data, feed.table):
            existing = read_table(spark, data, feed.table)
        if feed.printed_titles:
            key = "source_file"
            incoming = _store_delivery(warehouse, feed, parse_deliveries(feed, landed))
        else:
            key = feed.id_column
            existing = _deduplicate_raw(feed, existing)
            records = _store_delivery(
                warehouse, feed, _parse_with_required_id(feed, landed)
            )
            incoming = get_latest_records(records, [key], ["source_file", "record_no"])
        unchanged = exclude_replaced_rows(existing, incoming, key)
        merged = unchanged.select(*feed.schema.names).union(
            incoming.select(*feed.schema.names)
        )
        warehouse.table(f"updated/{feed.table}").replace(merged)

    def update_source(source: str) -> None:
        landed = land_deliveries(warehouse, data, source)
        run_concurrently(
            spark,
            *(
                partial(update_feed, feed, landed)
                for feed in target_feeds
                if feed.source == source
            ),
        )

    run_concurrently(
        spark,
        *(
            partial(update_source, source)
            for source in dict.fromkeys(feed.source for feed in target_feeds)
        ),
    )
    for feed in target_feeds:
        warehouse.expose("updated", feed.table)
    return CATALOG_PREFIX + warehouse.schema("updated")


def _parse_with_required_id(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Parse the deliveries, additionally rejecting records with a null ID."""
    missing_id_rejection = struct(
        "source_file",
        lit(f"no {feed.dataset.removesuffix('s')} number").alias("reason"),
        to_json(struct(*feed.columns)).alias("content"),
    )
    rejection = coalesce(
        "rejection", when(col(feed.id_column).isNull(), missing_id_rejection)
    )
    return parse_deliveries(feed, deliveries).withColumn("rejection", rejection)


def _bootstrap_table(target: Table, raw_df: DataFrame) -> None:
    """If the table does not exist, initialize it with the rows loaded before deliveries were tracked."""
    if not target.exists():
        target.replace(raw_df)


def _deduplicate_raw(feed: Feed, raw_df: DataFrame) -> DataFrame:
    if "source_file" in raw_df.columns:
        return get_latest_records(
            filter_identified_rows(feed, raw_df), [feed.id_column], ["source_file"]
        )
    return drop_exact_duplicates(raw_df, feed.id_column).withColumn(
        "source_file", lit(None).cast("string")
    )


def _store_delivery(warehouse: Warehouse, feed: Feed, parsed: DataFrame) -> DataFrame:
    """Upsert the parsed files and their rejects by file name, and return this batch's accepted rows."""
    return warehouse.table(f"delivered/{feed.table}", key=["source_file"]).upsert(
        parsed.drop("outcome")
    )
