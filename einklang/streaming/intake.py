"""Streaming ingestion of delivered files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_add,
    datediff,
    lit,
    octet_length,
    to_date,
)

from einklang import feeds
from einklang.functions.text import extract_delivery_day
from einklang.jobs import job
from einklang.operators.frames import union_by_name
from einklang.operators.staging import staging_select
from einklang.session import clone_session
from einklang.sources.deliveries import (
    DELIVERY_TABLES,
    filter_feed_files,
    parse_deliveries,
)
from einklang.sources.inputs import read_stream
from einklang.storage.warehouse import Warehouse
from einklang.streaming.runs import run_available_now, maintain_table, maintain_summary

# Delivery day numbers are offsets from this business date.
BASE_DATE = date(2026, 2, 28)
SUMMARY_STATE_PARTITIONS = 4


@job
def stream_csv_intake(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each of the core system's customer files exactly once.

    Staged and rejected rows are written to two partitions of one file sink, whose metadata log
    commits them atomically.
    """
    feed = feeds.CORE_CUSTOMERS
    parsed_df = parse_deliveries(
        feed, read_stream(spark, data, DELIVERY_TABLES[feed.source])
    )
    staged_df = parsed_df.selectExpr(
        *staging_select(feed),
        "source_file",
        "rejection",
        "string(isnotnull(rejection)) AS quarantined",
    )
    path = (warehouse or Warehouse.temporary(spark)).path("intake/core_customers")
    writer = (
        staged_df.writeStream.format("parquet")
        .partitionBy("quarantined")
        .option("path", path)
    )
    run_available_now(writer, f"{path}/_checkpoint")
    stored_df = spark.read.schema(staged_df.schema).parquet(path)
    return stored_df.filter("quarantined = 'false'").drop("rejection", "quarantined")


@job
def stream_partner_intake(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reassemble and stage the partner's contract files incrementally as their pages arrive.

    Files have no completion marker, and the actual header may arrive last. Cells are therefore
    persisted, and each batch reassembles the affected files and replaces their rows and rejections.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    feed = feeds.PARTNER_CONTRACTS
    cells_table = warehouse.table("intake/partner_contract_cells", key=["source_file"])
    staged_table = warehouse.table("intake/partner_contracts", key=["source_file"])

    def process_batch(cells_df: DataFrame) -> None:
        if cells_table.exists():
            cells_df = cells_df.unionByName(cells_table.matching(cells_df))
        # Deduplicate because a replayed batch's cells are already stored.
        parsed_df = parse_deliveries(feed, cells_table.upsert(cells_df.distinct()))
        staged_table.upsert(
            parsed_df.selectExpr(
                *staging_select(feed), "page_no", "row_no", "rejection"
            )
        )

    stream_df = filter_feed_files(
        feed, read_stream(spark, data, DELIVERY_TABLES[feed.source])
    )
    return maintain_table(staged_table, stream_df, process_batch)


@job
def stream_delivery_monitor(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the volume and lateness of incoming files per source and business date.

    Day numbers have two digits, so the state stays small and is published in full after each batch.
    """
    # A streaming query keeps one state store per shuffle partition of its session.
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(SUMMARY_STATE_PARTITIONS)}
    )
    files_df = union_by_name(
        read_stream(session, data, DELIVERY_TABLES[source]).withColumn(
            "source", lit(source)
        )
        for source in (feeds.CORE, feeds.CRM)
    )
    delay_days = datediff(to_date("received_at"), "business_date")
    daily_stats_df = (
        files_df.withColumn(
            "business_date", date_add(lit(BASE_DATE), extract_delivery_day("file_name"))
        )
        .filter("business_date IS NOT NULL")
        .groupBy("source", "business_date")
        .agg(
            count("*").alias("n_files"),
            F.sum(octet_length("content")).alias("n_bytes"),
            count_if(delay_days > 0).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    report_table = (warehouse or Warehouse.temporary(spark)).table(
        "monitoring/deliveries"
    )
    return maintain_summary(report_table, daily_stats_df)
