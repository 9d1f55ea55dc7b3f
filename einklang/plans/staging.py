"""Build staging views over the raw tables and report conversion failures."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StructType

from einklang import feeds
from einklang.feeds import Feed
from einklang.functions.missing import is_missing
from einklang.functions.sql import quote
from einklang.jobs import job
from einklang.operators.frames import union_by_name
from einklang.operators.mapping import MappingRule, apply_mapping
from einklang.operators.skew import join_dimension
from einklang.operators.staging import (
    get_staging_rules,
    stage_or_reject,
    staging_select,
    with_source,
)
from einklang.session import run_concurrently
from einklang.sources.inputs import (
    SCHEMAS,
    catalog_name,
    locate_table,
    parquet_path,
    read_raw,
    read_table,
)
from einklang.storage.warehouse import Warehouse

MAPPED_CUSTOMER = """customer_id STRING, last_name STRING, first_name STRING, date_of_birth DATE,
    street STRING, postal_code STRING, city STRING, email STRING, source_file STRING"""
MAPPED_CONTRACT = """contract_id STRING, customer_id STRING, start_date DATE, category_code STRING,
    amount DECIMAL(18,2), status_code STRING, source_file STRING"""


def create_staging_view(
    warehouse: Warehouse, feed: Feed, raw_table: str, *, strict: bool = False
) -> DataFrame:
    """Publish the feed's staging view over a catalog table. The view reflects later table refreshes."""
    columns = ", ".join(
        map(quote, feed.raw_names(warehouse.spark.table(raw_table).columns))
    )
    query = f"SELECT {', '.join(staging_select(feed, strict=strict))} FROM {raw_table} raw({columns})"
    return warehouse.spark.table(warehouse.publish_view("staging", feed.view, query))


@job
def stage_a_customers(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the core system's customers. If ``strict``, reading an invalid date raises an error."""
    return _stage_feed(spark, data, warehouse, feeds.CORE_CUSTOMERS, strict)


@job
def stage_b_customers(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the CRM's customers, splitting their "Last, First" names."""
    return _stage_feed(spark, data, warehouse, feeds.CRM_CUSTOMERS, strict)


@job
def stage_c_customers(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the partner's customers, splitting their one-line names and addresses."""
    return _stage_feed(spark, data, warehouse, feeds.PARTNER_CUSTOMERS, strict)


@job
def stage_a_contracts(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the core system's contracts, parsing German dates, amounts and status values."""
    return _stage_feed(spark, data, warehouse, feeds.CORE_CONTRACTS, strict)


@job
def stage_b_contracts(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the CRM's contracts, rounding floating-point amounts to cents."""
    return _stage_feed(spark, data, warehouse, feeds.CRM_CONTRACTS, strict)


@job
def stage_c_contracts(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the partner's contracts, parsing amounts with a currency unit and numeric status codes."""
    return _stage_feed(spark, data, warehouse, feeds.PARTNER_CONTRACTS, strict)


@job
def staged_customers(
    spark: SparkSession,
    data: str,
    rules: Mapping[str, Sequence[MappingRule]] | None = None,
) -> DataFrame:
    """Union the staged customers of all sources into one schema, tagging each row with its source.

    ``rules`` can add sources, read from ``raw_<source>_customers``, or override an existing
    source's staging rules.
    """
    default_rules = {
        feed.source: get_staging_rules(feed) for feed in feeds.CUSTOMER_FEEDS
    }
    return _map_sources(
        spark, data, "customers", {**default_rules, **(rules or {})}, MAPPED_CUSTOMER
    )


@job
def staging_rejects(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage and store each feed's valid rows, quarantine the rest, and return the conversion failures."""
    warehouse = warehouse or Warehouse.temporary(spark)

    def stage_and_get_failures(feed: Feed) -> DataFrame:
        table = warehouse.table(f"accepted/{feed.view}")
        table.replace(stage_or_reject(feed, read_table(spark, data, feed.table)))
        return table.quarantine().select(
            lit(feed.table).alias("table_name"),
            col(f"raw.{feed.id_column}").alias("raw_id"),
            inline("failures"),
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(stage_and_get_failures, feed) for feed in feeds.FEEDS)
        )
    )


def parse_rules(lines: Iterable[str]) -> dict[str, list[MappingRule]]:
    """Mapping rules by source, from CSV lines headed ``source,field,column,conversion``."""
    rules = defaultdict(list)
    for row in csv.DictReader(lines):
        rules[row["source"]].append(
            MappingRule(row["field"], row["column"], row["conversion"])
        )
    return dict(rules)


@job
def mapped_contracts(
    spark: SparkSession,
    data: str,
    rules: Mapping[str, Sequence[MappingRule]] | None = None,
) -> DataFrame:
    """Map every source's contracts to one schema using rules, so a new source needs no code changes.

    The rules default to ``contract_mapping.csv``. A source's rows are read from the table
    ``raw_<source>_contracts``.
    """
    if rules is None:
        default_rules_file = resources.files(__package__).joinpath(
            "contract_mapping.csv"
        )
        rules = parse_rules(default_rules_file.read_text(encoding="utf-8").splitlines())
    return _map_sources(spark, data, "contracts", rules, MAPPED_CONTRACT)


@job
def decode_contract_codes(spark: SparkSession, data: str) -> DataFrame:
    """Look up category and status in the official code list and flag unknown codes."""
    coded_fields = ("category", "status")

    def select_codes(feed: Feed, raw_df: DataFrame) -> DataFrame:
        code_exprs = [
            f"{rule.column} AS {rule.field}_code"
            for rule in get_staging_rules(feed, coded_fields)
        ]
        return with_source(
            feed, raw_df.selectExpr(f"{feed.id_column} AS contract_id", *code_exprs)
        )

    raw_tables = read_raw(spark, data, feeds.CONTRACT_FEEDS)
    contracts = raw_codes = union_by_name(
        select_codes(feed, df) for feed, df in raw_tables.items()
    )
    code_list = read_table(spark, data, "contract_codes")
    for field in coded_fields:
        lookup = code_list.filter(col("field_name") == field).selectExpr(
            "source", f"code AS {field}_code", f"meaning AS {field}"
        )
        contracts = join_dimension(
            contracts, lookup, ["source", f"{field}_code"], keys_like=raw_codes
        )
    has_unknown_code = " OR ".join(
        f"({f} IS NULL AND NOT {is_missing(f'{f}_code')})" for f in coded_fields
    )
    return contracts.selectExpr(
        "source",
        "contract_id",
        *coded_fields,
        f"{has_unknown_code} AS has_unknown_code",
    )


def _map_sources(
    spark: SparkSession,
    data: str,
    dataset: str,
    rules: Mapping[str, Sequence[MappingRule]],
    schema: str,
) -> DataFrame:
    target_schema = StructType.fromDDL(schema)

    def map_source(source: str) -> DataFrame:
        name = f"raw_{source}_{dataset}"
        required_columns = {rule.column for rule in rules[source]}
        raw_df = read_table(
            spark,
            data,
            name,
            declared=name in SCHEMAS and required_columns <= {*SCHEMAS[name].names},
        )
        return apply_mapping(raw_df, rules[source], target_schema).select(
            lit(source).alias("source"), "*"
        )

    return union_by_name(map_source(source) for source in rules)


def _stage_feed(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None,
    feed: Feed,
    strict: bool,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    data = locate_table(spark, data, feed.table)
    raw_table = catalog_name(data, feed.table) or warehouse.register(
        "input", feed.table, parquet_path(data, feed.table), feed.schema
    )
    return create_staging_view(warehouse, feed, raw_table, strict=strict)
