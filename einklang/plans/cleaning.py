"""Jobs that build the cleaned tables and standardize names and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct

from einklang import feeds
from einklang.functions import conversions, text
from einklang.jobs import job
from einklang.operators.cleaning import (
    current_contracts,
    current_customers,
    reject_unidentified_rows,
)
from einklang.operators.frames import union_by_name
from einklang.operators.skew import join_dimension
from einklang.operators.staging import stage_all
from einklang.sources.inputs import read_raw, read_table
from einklang.storage.scratch import materialize
from einklang.storage.warehouse import Warehouse


@job
def clean_customers(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest cleaned record per customer; quarantine header rows and rows without an id."""
    raw_tables = read_raw(spark, data, feeds.CUSTOMER_FEEDS)
    table = (warehouse or Warehouse.temporary(spark)).table("clean/customers")
    return table.replace(
        union_by_name(
            [current_customers(raw_tables), reject_unidentified_rows(raw_tables)]
        )
    )


@job
def clean_contracts(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest version of each contract; quarantine header rows and rows without an id."""
    raw_tables = read_raw(spark, data, feeds.CONTRACT_FEEDS)
    table = (warehouse or Warehouse.temporary(spark)).table("clean/contracts")
    return table.replace(
        union_by_name(
            [current_contracts(raw_tables), reject_unidentified_rows(raw_tables)]
        )
    )


@job
def repair_mojibake(spark: SparkSession, data: str) -> DataFrame:
    """Return the core system's surnames, cities and streets with encoding errors repaired."""
    columns = ("nachname", "ort", "strasse")
    repaired_df = read_table(spark, data, feeds.CORE_CUSTOMERS.table).selectExpr(
        "kundennr",
        f"struct({', '.join(columns)}) AS raw",
        *(f"{conversions.repair_mojibake(name)} AS {name}" for name in columns),
    )
    n_repaired_expr = " + ".join(f"int(NOT {name} <=> raw.{name})" for name in columns)
    return repaired_df.selectExpr(
        "kundennr", *columns, f"{n_repaired_expr} AS n_repaired"
    )


@job
def normalize_streets(spark: SparkSession, data: str) -> DataFrame:
    """Normalize each raw street into a display form and a match key."""
    staged_df = stage_all(
        read_raw(spark, data, [feeds.CORE_CUSTOMERS, feeds.PARTNER_CUSTOMERS])
    )
    return staged_df.select(
        "source",
        "customer_id",
        "street",
        text.street_display("street").alias("street_display"),
        text.street_key("street").alias("street_key"),
    )


@job
def surname_variants(spark: SparkSession, data: str) -> DataFrame:
    """List surnames that differ only by a typo, each with the most common spelling."""
    customers_df = current_customers(
        read_raw(spark, data, feeds.CUSTOMER_FEEDS), ["last_name"]
    )
    spellings_df = (
        customers_df.groupBy("last_name")
        .agg(count("last_name").alias("n_records"))
        .filter("n_records > 0")
        .withColumn("name_key", text.name_key("last_name"))
    )
    # The data is already aggregated to one row per spelling, so common names do not skew the window.
    name_window = Window.partitionBy("name_key")
    most_common = F.min(struct(-col("n_records"), "last_name")).over(name_window)
    return (
        spellings_df.select(
            "last_name",
            "name_key",
            "n_records",
            most_common["last_name"].alias("preferred"),
            count("*").over(name_window).alias("n_spellings"),
        )
        .filter("n_spellings > 1")
        .drop("n_spellings")
    )


@job
def fill_postal_codes(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing postal codes with the street's most frequent code, falling back to the city's."""
    raw_tables = read_raw(spark, data, feeds.CUSTOMER_FEEDS)
    addresses_df = current_customers(
        raw_tables, ["street", "postal_code", "city"]
    ).select(
        "record_id",
        "postal_code",
        lower("city").alias("city"),
        text.street_name("street").alias("street"),
    )
    addresses_df = materialize(addresses_df, "addresses")
    valid_df = addresses_df.filter(conversions.full_match("postal_code", "[0-9]{5}"))
    missing_df = addresses_df.filter("postal_code IS NULL").drop("postal_code")

    imputed_df = missing_df
    for basis, join_keys in (("street", ["city", "street"]), ("city", ["city"])):
        counts_df = valid_df.groupBy(*join_keys, "postal_code").agg(
            count("*").alias("n_votes")
        )
        most_common = F.min(
            struct(-col("n_votes"), "postal_code", lit(basis).alias("basis"), "n_votes")
        )
        lookup_df = counts_df.groupBy(*join_keys).agg(most_common.alias(f"by_{basis}"))
        imputed_df = join_dimension(
            imputed_df, lookup_df, join_keys, keys_like=missing_df
        )
    return imputed_df.withColumn("best", coalesce("by_street", "by_city")).selectExpr(
        "record_id",
        "best.postal_code",
        "best.basis",
        "coalesce(best.n_votes, 0) AS n_votes",
    )
