"""DuckDB SQL queries for the data quality reports."""

from __future__ import annotations

from collections.abc import Mapping

from einklang import feeds
from einklang.feeds import Feed
from einklang.functions.missing import MISSING_TOKENS
from einklang.plans import common_sql as sql
from einklang.plans.staging_sql import staged


def _check_results_sql(feed: Feed, failure_conditions: Mapping[str, str]) -> str:
    flags = ", ".join(
        f"{condition} AS {rule}" for rule, condition in failure_conditions.items()
    )
    counts = ", ".join(f"count(*) FILTER ({rule})" for rule in failure_conditions)
    return f"""
        SELECT *, {sql.safe_divide("n_failed", "n_rows")} AS failed_share, n_failed = 0 AS passed FROM (
            SELECT '{feed.source}' AS source, unnest({sql.texts(failure_conditions)}) AS rule_name,
                   count(*) AS n_rows, unnest([{counts}]) AS n_failed
            FROM (SELECT {flags} FROM ({staged(feed)})))"""


def _is_malformed_sql(column: str, pattern: str) -> str:
    return (
        f"NOT {sql.is_missing(column)} AND NOT regexp_full_match({column}, '{pattern}')"
    )


def _customer_failure_conditions(feed: Feed) -> dict[str, str]:
    conditions = {
        "id_present": sql.is_missing("customer_id"),
        "id_unique": f"count({sql.present('customer_id')}) OVER (PARTITION BY customer_id) > 1",
        "last_name_present": sql.is_missing("last_name"),
        "birth_date_present": "date_of_birth IS NULL",
        "birth_date_range": "year(date_of_birth) NOT BETWEEN 1940 AND 2008",
        "postal_code_format": _is_malformed_sql("postal_code", r"\d{5}"),
    }
    if feed.source == feeds.CRM:
        conditions["email_format"] = _is_malformed_sql(
            "email", "[^@ ]+@[^@ ]+[.][^@ ]+"
        )
    return conditions


def _contract_failure_conditions(customer_feed: Feed) -> dict[str, str]:
    customer_ids_query = (
        f"SELECT known.{customer_feed.id_column} FROM {customer_feed.table} known"
    )
    return {
        "id_present": "contract_id IS NULL",
        "id_unique": "count(contract_id) OVER (PARTITION BY contract_id) > 1",
        "category_in_set": "category IS NULL",
        "status_in_set": "status IS NULL",
        "customer_known": f"(customer_id IN ({customer_ids_query})) IS NOT TRUE",
        "start_range": "year(start_date) NOT BETWEEN 2015 AND 2026",
        "amount_range": "amount NOT BETWEEN 150 AND 5000",
    }


CUSTOMER_CHECKS = sql.union_all(
    _check_results_sql(feed, _customer_failure_conditions(feed))
    for feed in feeds.CUSTOMER_FEEDS
)

CONTRACT_CHECKS = sql.union_all(
    _check_results_sql(contract_feed, _contract_failure_conditions(customer_feed))
    for customer_feed, contract_feed in map(feeds.feeds_of, feeds.SOURCES)
)

DAILY_QUALITY = f"""
WITH days AS (
    SELECT {sql.day_number("source_file")} AS day_no, count(DISTINCT source_file) AS n_files,
           count(*) AS n_rows,
           count(*) FILTER ({sql.german_date("beginn")} IS NULL
                            OR NOT regexp_full_match(coalesce(betrag, ''), '{sql.GERMAN_AMOUNT_PATTERN}')
                            OR coalesce(status, '') NOT IN ('0', '1')) AS n_bad
    FROM raw_source_c_contracts WHERE day_no IS NOT NULL GROUP BY day_no
), rates AS (
    SELECT *, n_bad / n_rows AS bad_rate,
           (SELECT sum(b.n_bad) / sum(b.n_rows) FROM days b
            WHERE b.day_no BETWEEN d.day_no - 7 AND d.day_no - 1) AS baseline_rate
    FROM days d
)
SELECT *, coalesce(bad_rate > 2 * baseline_rate, false) AS alert FROM rates
"""

MISSING_VALUE_RATES = sql.union_all(
    f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (entry IS NULL) AS n_null, count(*) FILTER (text = '') AS n_empty,
               count(*) FILTER (list_contains({sql.texts(MISSING_TOKENS)}, text)) AS n_token,
               {sql.safe_divide("n_null + n_empty + n_token", "n_rows")} AS missing_rate
        FROM (SELECT {column} AS entry, CAST({"NULL" if column in feed.numeric else column} AS VARCHAR)
                     AS text FROM {feed.table})"""
    for feed in feeds.FEEDS
    for column in feed.schema.names
)

FEED_RECONCILIATION = sql.union_all(f"""WITH kinds AS (
            SELECT r AS whole, {feed.id_column} AS id,
                   CASE WHEN {sql.is_missing("id")} THEN 'no id'
                        WHEN list_contains({sql.texts(feed.printed_titles[:1])}, id) THEN 'header'
                        ELSE 'record' END AS kind
            FROM {feed.table} r
        ), counts AS (
            SELECT count(*) AS n_rows, count(*) FILTER (kind = 'no id') AS n_without_id,
                   count(*) FILTER (kind = 'header') AS n_header_rows,
                   count(*) FILTER (kind = 'record') AS n_remaining,
                   count(DISTINCT whole) FILTER (kind = 'record') AS n_distinct,
                   count(DISTINCT id) FILTER (kind = 'record') AS n_records
            FROM kinds
        )
        SELECT '{feed.table}' AS table_name, n_rows, n_without_id, n_header_rows,
               n_remaining - n_distinct AS n_repeats, n_distinct - n_records AS n_superseded, n_records
        FROM counts""" for feed in feeds.FEEDS)
