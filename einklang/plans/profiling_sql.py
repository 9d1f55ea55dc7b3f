"""DuckDB SQL queries for the exact column profiles."""

from __future__ import annotations

from einklang.feeds import FEEDS
from einklang.plans import common_sql as sql

# Unpivot the raw text columns, converting missing-value markers to null.
# One extra null row per column keeps columns of empty tables in the results.
RAW_COLUMN_VALUES = sql.union_all(
    f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, value
        FROM (SELECT {sql.present(column)} AS value FROM {feed.table} UNION ALL SELECT NULL)"""
    for feed in FEEDS
    for column in feed.columns
    if column not in feed.numeric
)

COLUMN_PROFILE = f"""
WITH entries AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM ({RAW_COLUMN_VALUES})
)
SELECT table_name, column_name, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length, avg(length(value)) AS avg_length,
       min(value) AS min_value, max(value) AS max_value,
       first(value ORDER BY frequency DESC, value) AS top_value,
       nullif(max(frequency), 0) AS top_count
FROM entries GROUP BY table_name, column_name
"""

COLUMN_TYPES = rf"""
SELECT table_name, column_name, count(value) AS n_values,
       count({sql.german_date("value")}) AS n_german_date,
       count({sql.iso_date("value")}) AS n_iso_date,
       count(*) FILTER (regexp_full_match(value, '\d+')) AS n_digits,
       count(*) FILTER (regexp_full_match(value, '{sql.GERMAN_AMOUNT_PATTERN}')) AS n_german_amount,
       CASE WHEN n_values = 0 THEN 'empty'
            WHEN count(DISTINCT value) <= 20 THEN 'category'
            WHEN n_german_date >= 0.9 * n_values THEN 'german_date'
            WHEN n_iso_date >= 0.9 * n_values THEN 'iso_date'
            WHEN n_digits >= 0.9 * n_values THEN 'digits'
            WHEN n_german_amount >= 0.9 * n_values THEN 'german_amount'
            ELSE 'text' END AS detected_type
FROM ({RAW_COLUMN_VALUES}) GROUP BY table_name, column_name
"""

VALUE_PATTERNS = rf"""
SELECT table_name, column_name,
       regexp_replace(regexp_replace(value, '\pL+', 'A', 'g'), '\d', '9', 'g') AS shape,
       count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS value_share,
       min(value) AS example
FROM ({RAW_COLUMN_VALUES}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

COLUMN_VALUE_OVERLAP = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS size
    FROM (SELECT DISTINCT * FROM ({RAW_COLUMN_VALUES}) WHERE value IS NOT NULL)
)
SELECT l.table_name AS left_table, l.column_name AS left_column,
       r.table_name AS right_table, r.column_name AS right_column, count(*) AS n_shared,
       count(*) / l.size AS containment, count(*) / (l.size + r.size - count(*)) AS jaccard
FROM sets l JOIN sets r ON l.value = r.value AND l.table_name != r.table_name
GROUP BY 1, 2, 3, 4, l.size, r.size
"""
