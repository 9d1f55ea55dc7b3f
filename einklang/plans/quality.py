"""Data quality checks, completeness metrics and row count reconciliation for the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr

from einklang import feeds
from einklang.feeds import Feed
from einklang.functions import conversions
from einklang.functions.missing import MISSING_TOKENS
from einklang.functions.sql import literal, literals
from einklang.functions.text import extract_delivery_day
from einklang.jobs import job
from einklang.operators import checks
from einklang.operators.cleaning import is_header_row, is_missing_id
from einklang.operators.frames import union_by_name
from einklang.operators.staging import stage_all
from einklang.sources.inputs import read_raw, read_table
from einklang.storage.warehouse import Warehouse

CUSTOMER_CHECKS = (
    checks.Present("id_present", "customer_id"),
    checks.Unique("id_unique", "customer_id"),
    checks.Present("last_name_present", "last_name"),
    checks.NotNull("birth_date_present", "date_of_birth"),
    checks.InRange("birth_date_range", "year(date_of_birth)", 1940, 2008),
    checks.Matches("postal_code_format", "postal_code", "[0-9]{5}"),
    checks.Matches(
        "email_format", "email", "[^@ ]+@[^@ ]+[.][^@ ]+", only=(feeds.CRM,)
    ),
)
CONTRACT_CHECKS = (
    checks.NotNull("id_present", "contract_id"),
    checks.Unique("id_unique", "contract_id"),
    checks.InSet("category_in_set", "category", conversions.CATEGORIES),
    checks.InSet("status_in_set", "status", conversions.STATUSES),
    checks.InRange("start_range", "year(start_date)", 2015, 2026),
    checks.InRange("amount_range", "amount", 150, 5000),
)

# Alert when a day's invalid row rate exceeds ALERT_FACTOR times that of the previous BASELINE_DAYS days.
BASELINE_DAYS = 7
ALERT_FACTOR = 2


def run_checks(
    warehouse: Warehouse, name: str, df: DataFrame, rules: Sequence[checks.Check]
) -> DataFrame:
    """Run data quality checks per ``source`` and return one result per source and rule.

    Overwrites ``quality/<name>_failures`` with the failing rows and appends the results, with the
    run timestamp, to ``quality/<name>_results``.
    """
    results = checks.apply_checks(df, rules, "source")
    stored_failures = warehouse.table(f"quality/{name}_failures").replace(
        results.failures
    )
    summary = checks.summarize(
        results._replace(failures=stored_failures), rules, "source", feeds.SOURCES
    )
    timestamped_summary = summary.withColumn(
        "checked_at", current_timestamp()
    ).coalesce(1)
    return (
        warehouse.table(f"quality/{name}_results")
        .append(timestamped_summary)
        .drop("checked_at")
    )


@job
def customer_checks(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check staged customers for completeness, uniqueness, plausible birth dates and valid formats."""
    customers = stage_all(read_raw(spark, data, feeds.CUSTOMER_FEEDS))
    warehouse = warehouse or Warehouse.temporary(spark)
    return run_checks(warehouse, "customers", customers, CUSTOMER_CHECKS)


@job
def contract_checks(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check staged contracts for non-null unique ids, valid codes, ranges and referential integrity."""
    contracts = stage_all(read_raw(spark, data, feeds.CONTRACT_FEEDS))
    customers = stage_all(read_raw(spark, data, feeds.CUSTOMER_FEEDS))
    foreign_key_check = checks.ForeignKey(
        "customer_known", "customer_id", customers, "customer_id"
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return run_checks(
        warehouse, "contracts", contracts, (*CONTRACT_CHECKS, foreign_key_check)
    )


@job
def daily_quality(spark: SparkSession, data: str) -> DataFrame:
    """Compute the partner contract feed's invalid row rate per delivery day and flag spikes."""
    is_valid = f"""{conversions.german_date("beginn")} IS NOT NULL
        AND {conversions.full_match("betrag", conversions.GERMAN_AMOUNT)}
        AND status IN ({literals(conversions.NUMERIC_STATUS)})"""
    per_file = (
        read_table(spark, data, feeds.PARTNER_CONTRACTS.table)
        .groupBy("source_file")
        .agg(count("*").alias("n_rows"), count_if(expr(is_valid)).alias("n_good"))
    )
    per_day = (
        per_file.groupBy(extract_delivery_day("source_file").alias("day_no"))
        .agg(
            count(extract_delivery_day("source_file")).alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_good")).alias("n_bad"),
        )
        .filter("n_files > 0")
    )
    # Day numbers have two digits, so this unpartitioned window processes at most 100 rows.
    baseline_window = Window.orderBy("day_no").rangeBetween(-BASELINE_DAYS, -1)
    rates = per_day.withColumns(
        {
            "bad_rate": col("n_bad") / col("n_rows"),
            "baseline_rate": F.sum("n_bad").over(baseline_window)
            / F.sum("n_rows").over(baseline_window),
        }
    )
    return rates.selectExpr(
        "*", f"(bad_rate > {ALERT_FACTOR} * baseline_rate) IS TRUE AS alert"
    )


@job
def missing_value_rates(spark: SparkSession, data: str) -> DataFrame:
    """Count nulls, empty strings and other missing-value markers in every raw column."""

    def build_counts_sql(feed: Feed, column: str) -> str:
        text_expr = "CAST(NULL AS STRING)" if column in feed.numeric else column
        return f"""named_struct(
            'table_name', {literal(feed.table)},
            'column_name', {literal(column)},
            'n_rows', count(*),
            'n_null', count(*) - count({column}),
            'n_empty', count_if({text_expr} = ''),
            'n_token', count_if({text_expr} IN ({literals(MISSING_TOKENS)})))"""

    per_column = union_by_name(
        df.selectExpr(
            f"inline(array({', '.join(build_counts_sql(feed, c) for c in feed.schema.names)}))"
        )
        for feed, df in read_raw(spark, data, feeds.FEEDS).items()
    )
    return per_column.selectExpr(
        "*", "try_divide(n_null + n_empty + n_token, n_rows) AS missing_rate"
    )


@job
def feed_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Break down each feed's row count into missing-id, header, duplicate, superseded and current rows."""

    def reconcile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        return (
            _count_rows_per_id(feed, df)
            .selectExpr(
                "*",
                f"{is_missing_id(feed)} AS no_id",
                f"{is_header_row(feed)} AS header",
            )
            .selectExpr(
                f"{literal(feed.table)} AS table_name",
                "sum(n_rows) AS n_rows",
                "sum(n_rows) FILTER (WHERE no_id) AS n_without_id",
                "sum(n_rows) FILTER (WHERE header) AS n_header_rows",
                "sum(n_rows - n_versions) FILTER (WHERE NOT (no_id OR header)) AS n_repeats",
                "sum(n_versions - 1) FILTER (WHERE NOT (no_id OR header)) AS n_superseded",
                "count_if(NOT (no_id OR header)) AS n_records",
            )
        )

    raw = read_raw(spark, data, feeds.FEEDS)
    return union_by_name(reconcile_feed(feed, df) for feed, df in raw.items()).fillna(0)


def _count_rows_per_id(feed: Feed, df: DataFrame) -> DataFrame:
    """Count rows and distinct versions per id. A single-export feed has one version per id."""
    if "source_file" in df.columns:
        versions = df.groupBy(*feed.columns, "source_file").count()
        return versions.groupBy(feed.id_column).agg(
            F.sum("count").alias("n_rows"), count("*").alias("n_versions")
        )
    if feed.unique_ids:
        return df.selectExpr(feed.id_column, "1L AS n_rows", "1L AS n_versions")
    return df.groupBy(feed.id_column).agg(
        expr("count(*) AS n_rows"), expr("1L AS n_versions")
    )
