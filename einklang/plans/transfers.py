"""Bulk import and export of raw tables, separate from the daily deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from einklang.feeds import CRM, SOURCES, Feed, RawTables, feeds_of
from einklang.jobs import job
from einklang.operators.frames import union_by_name
from einklang.session import run_concurrently
from einklang.sources.bulk import read_csv_export, read_json_lines
from einklang.sources.headers import rejection
from einklang.sources.inputs import get_first_location, read_raw
from einklang.sources.jdbc import read_database_table, refresh_database_table
from einklang.sources.large_documents import read_document
from einklang.storage.warehouse import Warehouse


@job
def load_full_exports(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Refresh raw tables from exports of any size in ``data/<source>``, bypassing the landing zone.

    CRM exports are JSON Lines and all others are CSV. Files are selected by their feed's prefix. For a CRM
    export that is a single JSON document, see :func:`load_crm_documents`.
    """
    exports = {}
    for feed in feeds_of(*sources):
        read_export = read_json_lines if feed.source == CRM else read_csv_export
        exports[feed] = read_export(
            spark, f"{get_first_location(data)}/{feed.source}/{feed.file_prefix}*", feed
        )
    return _overwrite_raw_tables(warehouse, exports)


@job
def load_crm_documents(
    spark: SparkSession, data: str, warehouse: Warehouse
) -> DataFrame:
    """Refresh the CRM's raw tables from ``customers.json`` and ``contracts.json``, of any size.

    A missing or refused document raises its reason and leaves its own table as it was.
    """

    def load_feed(feed: Feed) -> DataFrame:
        _overwrite_raw_tables(
            warehouse,
            {
                feed: read_document(
                    spark, f"{get_first_location(data)}/{feed.dataset}.json", feed
                )
            },
        )
        stored = warehouse.table(f"raw/{feed.table}").read()
        return stored.select(lit(feed.dataset).alias("dataset"), *feed.columns)

    return union_by_name(
        run_concurrently(spark, *(partial(load_feed, feed) for feed in feeds_of(CRM)))
    )


@job
def copy_from_database(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Refresh raw tables from a relational database. ``data`` is the JDBC URL."""
    raw_tables = {}
    for feed in feeds_of(*sources):
        df = read_database_table(spark, get_first_location(data), feed.table)
        raw_tables[feed] = df.toDF(*feed.raw_names(df.columns))
    return _overwrite_raw_tables(warehouse, raw_tables)


@job
def copy_to_database(
    spark: SparkSession, data: str, jdbc_url: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Refresh the raw tables in a relational database for use by downstream tools."""
    raw_tables = read_raw(spark, data, feeds_of(*sources))
    for feed, df in raw_tables.items():
        refresh_database_table(df, jdbc_url, feed.table)
    return _count_rows(raw_tables)


def _overwrite_raw_tables(warehouse: Warehouse, raw_tables: RawTables) -> DataFrame:
    """Overwrite raw tables, adding the columns required for later refreshes from deliveries."""
    stored = {}
    for feed, df in raw_tables.items():
        lineage_types = {"source_file": "string"}
        if feed.printed_titles:
            lineage_types |= {"page_no": "int", "row_no": "int"}
        null_columns = [
            f"{dtype}(NULL) AS {name}"
            for name, dtype in lineage_types.items()
            if name not in df.columns
        ]
        with_metadata = df.selectExpr("*", *null_columns).selectExpr(
            "*", rejection("string(NULL)", "string(NULL)")
        )
        stored[feed] = warehouse.table(f"raw/{feed.table}").replace(with_metadata)
        warehouse.expose("raw", feed.table)
    return _count_rows(stored)


def _count_rows(raw_tables: RawTables) -> DataFrame:
    return union_by_name(
        df.agg(lit(feed.table).alias("table_name"), count("*").alias("n_rows"))
        for feed, df in raw_tables.items()
    )
