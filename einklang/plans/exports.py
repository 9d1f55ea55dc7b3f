"""Export clean customers and contracts in the layout of each source system.

An export is one release with a ``customers`` and a ``contracts`` folder. It replaces the previous
export only once both are complete. Use ``warehouse.releases(name).current_folder()`` to locate it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from einklang import feeds
from einklang.feeds import Feed, feeds_of
from einklang.functions.sql import quote
from einklang.jobs import job
from einklang.operators.cleaning import current_contracts, current_customers
from einklang.operators.frames import union_by_name
from einklang.operators.numbering import assign_batches
from einklang.operators.rendering import CSV_OPTIONS, csv_line, render
from einklang.session import run_concurrently
from einklang.sources.inputs import read_raw
from einklang.storage.scratch import materialize
from einklang.storage.warehouse import Warehouse

PARTNER_BATCHES = 18


@job
def export_legacy_csv(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export both datasets as CSV in the core system's layout and return each record's CSV line."""

    def write_csv(feed: Feed, clean_df: DataFrame, path: str) -> DataFrame:
        rendered = materialize(
            clean_df.select("source", "local_id", *render(feed)), "rendered"
        )
        rendered.select(*feed.columns).write.options(**CSV_OPTIONS).csv(path)
        line = csv_line([col(name) for name in feed.columns]).alias("line")
        return rendered.select(
            lit(feed.dataset).alias("dataset"), "source", "local_id", line
        )

    return union_by_name(
        _export_datasets(spark, data, warehouse, "legacy_csv", feeds.CORE, write_csv)
    )


@job
def export_crm_json(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export both datasets as JSON Lines in the CRM's layout and read back the exported customers."""

    def write_json(feed: Feed, clean_df: DataFrame, path: str) -> DataFrame:
        clean_df.select(*render(feed)).write.json(path, ignoreNullFields=False)
        return spark.read.json(path, feed.schema)

    customers, _ = _export_datasets(
        spark, data, warehouse, "crm_json", feeds.CRM, write_json
    )
    return customers


@job
def export_partner_batches(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    n_batches: int = PARTNER_BATCHES,
) -> DataFrame:
    """Export both datasets as daily batches in the partner's layout and return each row's cells.

    Each batch is a ``batch_no=N`` partition. Reading its ``part`` subfolders in name order preserves row order.
    """

    def write_batches(feed: Feed, clean_df: DataFrame, path: str) -> DataFrame:
        batched = _render_batches(feed, clean_df, n_batches)
        output_columns = [quote(title) for title in feed.titles]
        partition_columns = ["batch_no", "part"]
        sorted_df = batched.sortWithinPartitions(*partition_columns, "row_no").select(
            *partition_columns, *output_columns
        )
        sorted_df.write.partitionBy(*partition_columns).options(**CSV_OPTIONS).csv(path)
        cells = array(*output_columns).alias("cells")
        return batched.select(
            lit(feed.dataset).alias("dataset"), "batch_no", "row_no", cells
        )

    return union_by_name(
        _export_datasets(
            spark, data, warehouse, "partner_batches", feeds.PARTNER, write_batches
        )
    )


def _render_batches(feed: Feed, clean_df: DataFrame, n_batches: int) -> DataFrame:
    """Render rows in the partner's layout and assign ``batch_no``, ``row_no`` and ``part`` by source and id.

    A sort reads its input twice, first to sample the range boundaries. To avoid cleaning or rendering rows twice,
    the exported columns are persisted to disk until they are numbered, and rendered only after range partitioning.
    """
    # The first column is the id, which is never null in clean rows.
    id_column, *other_columns = render(feed)
    persisted_df = clean_df.drop("local_id", "email", "source_file").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        rendered = persisted_df.repartitionByRange("source", id_column).select(
            "source", id_column, *other_columns
        )
        return assign_batches(
            rendered, ["source", quote(feed.titles[0])], n_batches, run="part"
        )
    finally:
        persisted_df.unpersist()


def _export_datasets(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None,
    export_name: str,
    target_system: str,
    write_dataset: Callable[[Feed, DataFrame, str], DataFrame],
) -> list[DataFrame]:
    """Write both clean datasets to one release and return the result of ``write_dataset`` for each."""
    customers = current_customers(read_raw(spark, data, feeds.CUSTOMER_FEEDS))
    contracts = current_contracts(read_raw(spark, data, feeds.CONTRACT_FEEDS))
    datasets = {
        "customers": customers.withColumn("local_id", col("customer_id")),
        "contracts": contracts.withColumn("local_id", col("contract_id")),
    }
    releases = (warehouse or Warehouse.temporary(spark)).releases(
        f"exports/{export_name}"
    )
    with releases.publishing() as folder:
        tasks = [
            partial(
                write_dataset, feed, datasets[feed.dataset], f"{folder}/{feed.dataset}"
            )
            for feed in feeds_of(target_system)
        ]
        return run_concurrently(spark, *tasks)
