"""Ingest delivered files into the landing zone and load them into raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from einklang import feeds
from einklang.feeds import PARTNER, SOURCES, Feed, feeds_of
from einklang.jobs import job
from einklang.operators.cleaning import CUSTOMER_FIELDS
from einklang.operators.frames import union_by_name
from einklang.operators.staging import with_source
from einklang.plans.staging import create_staging_view
from einklang.session import run_concurrently
from einklang.sources.deliveries import (
    DELIVERY_TABLES,
    FILE_NAME_COLUMNS,
    infer_dataset,
    parse_deliveries,
    require_files,
)
from einklang.sources.drops import read_files
from einklang.sources.inputs import (
    CATALOG_PREFIX,
    DROP_PREFIX,
    locate_table,
    read_deliveries,
)
from einklang.sources.pdf import extract_tables
from einklang.storage.releases import Release
from einklang.storage.warehouse import Warehouse


def land_deliveries(
    warehouse: Warehouse, data: str, source: str, *, only_pdf: bool = False
) -> DataFrame:
    """Store a source's files unchanged in the landing zone and return all of its landed deliveries.

    Lands files that match a feed's prefix, plus all partner PDFs regardless of dataset.
    With ``only_pdf``, other partner files are skipped. Files are upserted by file name.
    Each file is stored as rows in a Parquet table to avoid creating millions of small objects.
    """
    spark = warehouse.spark
    location = locate_table(warehouse.spark, data, DELIVERY_TABLES[source])
    needs_pdf_extraction = source == PARTNER and location.startswith(DROP_PREFIX)
    if needs_pdf_extraction:
        landing_table = warehouse.table(
            f"landing/{source}_originals", key=["file_name"]
        )
        deliveries = read_files(spark.read, location.removeprefix(DROP_PREFIX), source)
    else:
        landing_table = warehouse.table(
            f"landing/{source}", key=[FILE_NAME_COLUMNS[source]]
        )
        deliveries = read_deliveries(spark, location, source)

    file_name = col(landing_table.key[0])
    should_land = infer_dataset(source, file_name).isNotNull()
    if source == PARTNER:
        should_land = (
            file_name.endswith(".pdf")
            if only_pdf
            else file_name.endswith(".pdf") | should_land
        )
    landing_table.upsert(deliveries.filter(should_land))
    return (
        extract_tables(landing_table.read())
        if needs_pdf_extraction
        else landing_table.read()
    )


def refresh_raw_tables(
    warehouse: Warehouse, source_feeds: Sequence[Feed], deliveries: DataFrame
) -> dict[Feed, str]:
    """Replace the raw tables for the given feeds of one source and return their catalog names.

    Nothing is published until every table has been written, so a failed load leaves existing rows
    unchanged. Rejected files and records go to each table's quarantine.
    """
    tables = {feed: warehouse.table(f"raw/{feed.table}") for feed in source_feeds}

    def prepare_release(feed: Feed) -> Release:
        require_files(feed, deliveries)
        return tables[feed].prepare(
            parse_deliveries(feed, deliveries).drop("record_no", "outcome")
        )

    releases = run_concurrently(
        warehouse.spark, *(partial(prepare_release, feed) for feed in source_feeds)
    )
    for feed, release in zip(source_feeds, releases, strict=True):
        tables[feed].releases.publish(release)
    return {feed: warehouse.expose("raw", feed.table) for feed in source_feeds}


def ingest(
    spark: SparkSession, data: str, warehouse: Warehouse, selected_feeds: Sequence[Feed]
) -> dict[Feed, str]:
    """Land the sources of the given feeds and refresh the feeds' raw tables from the landing zone.

    Sources run concurrently. If one fails, the others finish before its error is raised.
    """

    def ingest_source(source: str) -> dict[Feed, str]:
        landed = land_deliveries(warehouse, data, source)
        return refresh_raw_tables(
            warehouse,
            [feed for feed in selected_feeds if feed.source == source],
            landed,
        )

    sources = dict.fromkeys(feed.source for feed in selected_feeds)
    refreshed = run_concurrently(
        spark, *(partial(ingest_source, source) for source in sources)
    )
    return {feed: table for tables in refreshed for feed, table in tables.items()}


def get_raw_layer_location(warehouse: Warehouse) -> str:
    """Register a warehouse's raw tables in the catalog and return the ``data`` argument for reading them."""
    for feed in feeds.FEEDS:
        if warehouse.table(f"raw/{feed.table}").exists():
            warehouse.expose("raw", feed.table)
    return CATALOG_PREFIX + warehouse.schema("raw")


@job
def land_raw_files(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land all three sources and list the landed files with size and checksum, or page count."""
    warehouse = warehouse or Warehouse.temporary(spark)

    def land_and_list_files(source: str) -> DataFrame:
        landed = land_deliveries(warehouse, data, source, only_pdf=True)
        file_name_column = FILE_NAME_COLUMNS[source]
        if source == PARTNER:
            pdfs = landed.filter(col(file_name_column).endswith(".pdf"))
            files = pdfs.groupBy(file_name_column).agg(
                count_distinct("page_no").alias("n_pages")
            )
        else:
            files = landed.selectExpr(
                file_name_column,
                "bigint(octet_length(content)) AS n_bytes",
                "sha2(content, 256) AS sha256",
            )
        return files.select(
            concat(lit(f"{source}/"), file_name_column).alias("object_key"),
            infer_dataset(source, col(file_name_column)).alias("dataset"),
            *files.columns[1:],
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(land_and_list_files, source) for source in SOURCES)
        )
    )


@job
def ingest_a_customers(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the raw table of the core system's customers from its CSV exports."""
    return _ingest_feed(spark, data, warehouse, feeds.CORE_CUSTOMERS)


@job
def ingest_a_contracts(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the raw table of the core system's contracts from its CSV exports."""
    return _ingest_feed(spark, data, warehouse, feeds.CORE_CONTRACTS)


@job
def ingest_b_customers(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the raw table of the CRM's customers from its JSON documents."""
    return _ingest_feed(spark, data, warehouse, feeds.CRM_CUSTOMERS)


@job
def ingest_b_contracts(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the raw table of the CRM's contracts from its JSON documents."""
    return _ingest_feed(spark, data, warehouse, feeds.CRM_CONTRACTS)


@job
def ingest_c_customers(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the raw table of the partner's customers from its daily PDF exports."""
    return _ingest_feed(spark, data, warehouse, feeds.PARTNER_CUSTOMERS)


@job
def ingest_c_contracts(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the raw table of the partner's contracts from its daily PDF exports."""
    return _ingest_feed(spark, data, warehouse, feeds.PARTNER_CONTRACTS)


@job
def ingest_all_sources(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Land the given sources, refresh their raw tables and return row and file counts per table."""
    tables = ingest(
        spark, data, warehouse or Warehouse.temporary(spark), feeds_of(*sources)
    )
    return union_by_name(
        spark.table(table).agg(
            lit(feed.table).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct("source_file").alias("n_files"),
        )
        for feed, table in tables.items()
    )


@job
def files_to_staging(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest all customer feeds, create their staging views and union them with a common schema."""
    warehouse = warehouse or Warehouse.temporary(spark)
    tables = ingest(spark, data, warehouse, feeds.CUSTOMER_FEEDS)
    staged = union_by_name(
        with_source(feed, create_staging_view(warehouse, feed, table))
        for feed, table in tables.items()
    )
    return staged.select("source", "customer_id", *CUSTOMER_FIELDS, "source_file")


def _ingest_feed(
    spark: SparkSession, data: str, warehouse: Warehouse | None, feed: Feed
) -> DataFrame:
    deliveries = read_deliveries(spark, data, feed.source)
    return spark.table(
        refresh_raw_tables(warehouse or Warehouse.temporary(spark), [feed], deliveries)[
            feed
        ]
    )
