"""Contract-to-customer joins within each source, and portfolio summary reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    trunc,
    try_divide,
    when,
)

from einklang.feeds import CONTRACT_FEEDS, CUSTOMER_FEEDS, Feed
from einklang.functions.conversions import MONEY, MONEY_TOTAL
from einklang.jobs import job
from einklang.operators.cleaning import (
    CONTRACT_FIELDS,
    current_contracts,
    current_customers,
    filter_identified_rows,
)
from einklang.operators.frames import union_by_name
from einklang.operators.skew import group_by_salted_key, join_dimension
from einklang.operators.staging import stage_all
from einklang.sources.inputs import read_raw

UNKNOWN = "unknown"
PERCENTILES = (1, 25, 50, 75, 99)
# Size of the KLL quantile sketch; its rank error is below 0.1%.
QUANTILE_SKETCH_SIZE = 8192

_CUSTOMER_KEY = ["source", "customer_id"]


@job
def contracts_with_customers(spark: SparkSession, data: str) -> DataFrame:
    """Left join current contracts to their customers within the same source."""
    attributes = ["last_name", "first_name", "date_of_birth", "postal_code", "city"]
    raw = read_raw(spark, data, CONTRACT_FEEDS)
    customers = current_customers(read_raw(spark, data, CUSTOMER_FEEDS), attributes)
    customers = customers.select(*_CUSTOMER_KEY, *attributes, lit(True).alias("found"))
    return join_dimension(
        current_contracts(raw), customers, _CUSTOMER_KEY, keys_like=stage_all(raw)
    ).selectExpr(
        "source",
        "contract_id",
        *CONTRACT_FIELDS,
        "found IS NOT NULL AS customer_found",
        *attributes,
    )


@job
def customers_without_contract(spark: SparkSession, data: str) -> DataFrame:
    """List customers not referenced by any contract version in their source."""
    customers, contracts = _load_customer_and_contract_ids(spark, data)
    combined = union_by_name([customers, contracts])
    reference_counts = combined.groupBy(*_CUSTOMER_KEY).agg(
        count("contract_id").alias("n_mentions")
    )
    return reference_counts.filter("n_mentions = 0").select(*_CUSTOMER_KEY)


@job
def orphan_contracts(spark: SparkSession, data: str) -> DataFrame:
    """List contracts with any version whose customer id is null or not found in their source."""
    customers, contracts = _load_customer_and_contract_ids(spark, data)
    orphans = join_dimension(
        contracts, customers.distinct(), _CUSTOMER_KEY, "left_anti"
    ).distinct()
    reason = "if(customer_id IS NULL, 'no_reference', 'unknown_customer') AS reason"
    return orphans.selectExpr("source", "contract_id", "customer_id", reason)


@job
def contracts_per_customer(spark: SparkSession, data: str) -> DataFrame:
    """Count customers by source and number of contracts, including customers with none."""
    customers, contracts = _load_customer_and_contract_ids(spark, data)
    # Union and aggregate customers and contracts to avoid a skewed join.
    per_customer = (
        union_by_name([customers, contracts.distinct()])
        .groupBy(*_CUSTOMER_KEY)
        .agg(count("contract_id").alias("n_contracts"), count("*").alias("n_mentions"))
        .filter("n_mentions > n_contracts")
    )
    counts = per_customer.groupBy("source", "n_contracts").agg(
        count("*").alias("n_customers")
    )
    source_total = F.sum("n_customers").over(Window.partitionBy("source"))
    return counts.withColumn("customer_share", col("n_customers") / source_total)


@job
def portfolio_summary(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate current contract counts and amounts by source, category and status."""
    raw = read_raw(spark, data, CONTRACT_FEEDS)
    summary = (
        current_contracts(raw, ["category", "amount", "status"])
        .groupBy("source", "category", "status")
        .agg(
            count("*").alias("n_contracts"),
            count("amount").alias("n_amounts"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .fillna(UNKNOWN, ["category", "status"])
    )
    source_total = F.sum("n_contracts").over(Window.partitionBy("source"))
    return summary.select(
        "source",
        "category",
        "status",
        "n_contracts",
        (col("n_contracts") / source_total).alias("contract_share"),
        "n_amounts",
        "total_amount",
        "min_amount",
        "max_amount",
        try_divide(col("total_amount").cast("double"), "n_amounts").alias("avg_amount"),
    )


@job
def new_business_by_month(spark: SparkSession, data: str) -> DataFrame:
    """Count contracts by category and start month, with a running total of active amounts."""
    raw = read_raw(spark, data, CONTRACT_FEEDS)
    status = col("status")
    active_amount = coalesce(F.sum(when(status == "active", col("amount"))), lit(0))
    monthly_totals = (
        current_contracts(raw, ["start_date", "category", "amount", "status"])
        .groupBy("category", trunc("start_date", "month").alias("start_month"))
        .agg(
            count("start_date").alias("n_contracts"),
            count_if(status == "cancelled").alias("n_cancelled"),
            active_amount.cast(MONEY_TOTAL).alias("active_amount"),
        )
        .filter("n_contracts > 0")
        .fillna(UNKNOWN, ["category"])
    )
    cumulative_window = Window.partitionBy("category").orderBy("start_month")
    return monthly_totals.withColumn(
        "running_active_amount", F.sum("active_amount").over(cumulative_window)
    )


@job
def approx_amount_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate amount quantiles per source and category with a mergeable KLL sketch.

    The sketch stores integer cents, so every quantile is an amount present in the data.
    """
    contracts = current_contracts(
        read_raw(spark, data, CONTRACT_FEEDS), ["category", "amount"]
    )
    cents = (col("amount") * 100).cast("bigint")
    partial_sketches = group_by_salted_key(contracts, "source", "category").agg(
        count("amount").alias("n"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    sketches = (
        partial_sketches.groupBy("source", "category")
        .agg(
            F.sum("n").alias("n_amounts"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .filter("n_amounts > 0")
        .fillna(UNKNOWN, ["category"])
    )
    ranks = lit([percentile / 100 for percentile in PERCENTILES])
    quantiles = map_from_arrays(
        lit(list(PERCENTILES)), kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return sketches.select(
        "*", explode(quantiles).alias("percent_point", "cents")
    ).selectExpr(
        "source",
        "category",
        "percent_point",
        "n_amounts",
        f"CAST(cents * 0.01BD AS {MONEY}) AS amount",
    )


def _load_customer_and_contract_ids(
    spark: SparkSession, data: str
) -> tuple[DataFrame, DataFrame]:
    """Load the key columns of the customer feeds and the contract feeds, without deduplicating."""

    def load_staged(input_feeds: Iterable[Feed]) -> DataFrame:
        raw = read_raw(spark, data, input_feeds)
        return stage_all(
            {feed: filter_identified_rows(feed, df) for feed, df in raw.items()}
        )

    return (
        load_staged(CUSTOMER_FEEDS).select(*_CUSTOMER_KEY),
        load_staged(CONTRACT_FEEDS).select(*_CUSTOMER_KEY, "contract_id"),
    )
