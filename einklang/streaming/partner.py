"""Incrementally maintained tables over the partner's daily customer and contract rows.

The state these jobs need is unbounded and never expires. It is therefore kept in queryable tables
that each micro-batch merges into, rather than in the streaming state store.
Each batch limits its reads and writes to the parts of those tables that cover its keys.
"""

from __future__ import annotations

import hashlib
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from einklang import feeds
from einklang.feeds import Feed
from einklang.functions.conversions import MONEY_TOTAL
from einklang.functions.text import extract_delivery_day
from einklang.jobs import job
from einklang.operators.cleaning import (
    CONTRACT_FIELDS,
    CUSTOMER_FIELDS,
    current_customers,
    filter_identified_rows,
    repair_customers,
)
from einklang.operators.frames import union_by_name
from einklang.operators.matching import IDENTITY, IDENTITY_FIELDS, select_identities
from einklang.operators.skew import join_many_to_many, join_dimension, scanned_bytes
from einklang.operators.staging import stage
from einklang.plans.portfolio import UNKNOWN
from einklang.sources.inputs import read_raw
from einklang.storage.scratch import materialized
from einklang.storage.tables import Table
from einklang.storage.warehouse import Warehouse
from einklang.streaming.runs import arrivals, maintain_table


@job
def stream_customer_upsert(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each partner customer's latest record. Late-arriving files never overwrite newer data."""
    warehouse = warehouse or Warehouse.temporary(spark)
    customers_table = warehouse.table("live/partner_customers", key=["customer_id"])
    stream_df = _read_staged_stream(customers_table, data, feeds.PARTNER_CUSTOMERS)
    order_cols = [
        "source_file",
        *(name for name in CUSTOMER_FIELDS if name in stream_df.columns),
    ]
    return maintain_table(
        customers_table,
        stream_df,
        lambda batch_df: customers_table.merge(batch_df, order_cols),
    )


@job
def stream_portfolio_totals(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the partner's contract totals after each batch, counting current versions only.

    The totals record which version of the contracts table they aggregate. Each batch subtracts its
    contracts' values at that version and adds their current values, which makes replays idempotent.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    contracts_table = warehouse.table("live/partner_contracts", key=["contract_id"])
    totals_table = warehouse.table("live/partner_portfolio")
    group_cols = ["category", "status"]

    def to_deltas(contracts_df: DataFrame, sign: int) -> DataFrame:
        return contracts_df.fillna(UNKNOWN, group_cols).selectExpr(
            *group_cols,
            f"{sign}L AS n_contracts",
            f"{sign} * coalesce(amount, 0) AS total_amount",
        )

    def process_batch(batch_df: DataFrame) -> None:
        contracts_table.merge(batch_df, ["source_file", *CONTRACT_FIELDS])
        if totals_row := totals_table.exists() and totals_table.read().first():
            key_filter = contracts_table.near(batch_df)
            old_df = contracts_table.read(key_filter, totals_row.version)
            new_df = contracts_table.read(key_filter)
            contributions_df = union_by_name(
                [totals_table.read(), to_deltas(old_df, -1), to_deltas(new_df, 1)]
            )
        else:
            contributions_df = to_deltas(contracts_table.read(), 1)
        totals_df = contributions_df.groupBy(*group_cols).agg(
            F.sum("n_contracts").alias("n_contracts"),
            F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
        totals_table.replace(
            totals_df.filter("n_contracts > 0").withColumn(
                "version", lit(contracts_table.releases.version())
            )
        )

    return maintain_table(
        totals_table,
        _read_staged_stream(totals_table, data, feeds.PARTNER_CONTRACTS),
        process_batch,
    ).drop("version")


@job
def stream_known_customers(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit one alert per pair of incoming partner customer and matching core or CRM record."""
    warehouse = warehouse or Warehouse.temporary(spark)
    alerts_table = warehouse.table(
        "live/known_customer_alerts", key=["customer_id", "known_record_id"]
    )
    get_known_table = cache(partial(_load_known_identities, warehouse, data))

    def process_batch(batch_df: DataFrame) -> None:
        identities_df = select_identities(
            repair_customers(batch_df), "customer_id"
        ).distinct()
        with materialized(identities_df, "arrivals") as incoming_df:
            matches_df = join_many_to_many(
                incoming_df,
                get_known_table().read(get_known_table().near(incoming_df)),
                IDENTITY,
            ).select(*alerts_table.key)
            if alerts_table.exists():
                matches_df = matches_df.join(
                    alerts_table.read(alerts_table.near(incoming_df)),
                    alerts_table.key,
                    "left_anti",
                )
            alerts_table.upsert(matches_df)

    stream_df = _read_staged_stream(alerts_table, data, feeds.PARTNER_CUSTOMERS)
    return maintain_table(
        alerts_table, stream_df.select("customer_id", *IDENTITY_FIELDS), process_batch
    )


@job
def stream_waiting_contracts(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track partner contracts whose customer record was delivered later or is still missing.

    The stored table also retains contracts whose customer arrived on time, with ``is_waiting`` false.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    customer_days_table = warehouse.table(
        "live/partner_customer_days", key=["customer_id"]
    )
    waiting_table = warehouse.table(
        "live/waiting_contracts", key=["customer_id", "contract_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        with materialized(
            batch_df.groupBy(*waiting_table.key).agg(F.min("day").alias("day")),
            "arrivals",
        ) as incoming_df:
            merge_first_seen_days(incoming_df)

    def merge_first_seen_days(batch_df: DataFrame) -> None:
        customers_df = batch_df.filter("contract_id IS NULL").selectExpr(
            "customer_id", "day AS customer_day"
        )
        contracts_df = batch_df.filter("contract_id IS NOT NULL").withColumnRenamed(
            "day", "contract_day"
        )
        key_filter = waiting_table.near(batch_df)

        customer_days_table.upsert(
            _get_first_seen_days(
                customer_days_table, key_filter, customers_df, "customer_day"
            )
        )
        if waiting_table.exists():
            # Re-evaluate stored contracts when their customer record arrives.
            affected_df = join_dimension(
                waiting_table.read(key_filter),
                customers_df,
                ["customer_id"],
                "left_semi",
            )
            contracts_df = contracts_df.unionByName(
                affected_df.select(*contracts_df.columns)
            )
        contracts_df = _get_first_seen_days(
            waiting_table, key_filter, contracts_df, "contract_day"
        )
        joined_df = join_dimension(
            contracts_df, customer_days_table.read(key_filter), ["customer_id"]
        )
        waiting_table.upsert(
            joined_df.withColumn(
                "is_waiting", expr("(customer_day > contract_day) IS NOT FALSE")
            )
        )

    stream_df = (
        union_by_name(
            _read_staged_stream(waiting_table, data, feed)
            for feed in feeds.feeds_of(feeds.PARTNER)
        )
        .select(
            "contract_id",
            "customer_id",
            extract_delivery_day("source_file").alias("day"),
        )
        .filter("customer_id IS NOT NULL AND day IS NOT NULL")
    )
    waiting_df = maintain_table(waiting_table, stream_df, process_batch).filter(
        "is_waiting"
    )
    days_waited_expr = "customer_day - contract_day AS days_waited"
    return waiting_df.selectExpr(
        "contract_id", "customer_id", "contract_day", "customer_day", days_waited_expr
    )


def _load_known_identities(warehouse: Warehouse, data: str) -> Table:
    """Return the table of core and CRM identities, reusing it while the input files are unchanged."""
    raw_dfs = read_raw(
        warehouse.spark, data, [feeds.CORE_CUSTOMERS, feeds.CRM_CUSTOMERS]
    )
    input_files = sorted(name for df in raw_dfs.values() for name in df.inputFiles())
    fingerprint = hashlib.sha256(
        repr((input_files, [*map(scanned_bytes, raw_dfs.values())])).encode()
    ).hexdigest()
    known_table = warehouse.table(
        f"live/known_identities/{fingerprint[:16]}", key=IDENTITY
    )
    if not (input_files and known_table.exists()):
        identities_df = select_identities(
            current_customers(raw_dfs, IDENTITY_FIELDS), "record_id"
        )
        known_table.replace(
            identities_df.withColumnRenamed("record_id", "known_record_id")
        )
    return known_table


def _get_first_seen_days(
    table: Table, key_filter: Column, incoming_df: DataFrame, day_col: str
) -> DataFrame:
    """Return the earliest day for each incoming key across incoming and stored rows."""
    key_cols = table.key
    if table.exists():
        stored_df = table.read(key_filter).join(incoming_df, key_cols, "left_semi")
        incoming_df = incoming_df.unionByName(stored_df.select(*key_cols, day_col))
    return incoming_df.groupBy(*key_cols).agg(F.min(day_col).alias(day_col))


def _read_staged_stream(output: Table, data: str, feed: Feed) -> DataFrame:
    return stage(feed, filter_identified_rows(feed, arrivals(output, data, feed)))
