"""DuckDB SQL queries for the overlap reports."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.cleaning_sql import CLEAN_CUSTOMERS


def identities_sql(records_query: str) -> str:
    """Build a query for each record's identity key (name and birth date), skipping incomplete keys."""
    return f"""
        SELECT source, customer_id, {sql.name_key("last_name")} AS name_key,
               lower(first_name) AS first_name, date_of_birth
        FROM ({records_query})
        WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND date_of_birth IS NOT NULL"""


PERSON_OCCURRENCES = """
WITH per_source AS (
    SELECT master_id, source, list(customer_id ORDER BY customer_id) AS ids
    FROM customer_labels GROUP BY ALL
)
SELECT master_id, list({'source': source, 'customer_ids': ids} ORDER BY source) AS occurrences,
       CAST(count(*) AS INTEGER) AS n_sources, max(len(ids)) > 1 AS has_intra_source_duplicate
FROM per_source GROUP BY master_id
"""

PERSON_TOTALS = f"""
SELECT (SELECT count(*) FROM customer_labels) AS n_records, count(*) AS n_persons,
       count(*) FILTER (n_sources > 1) AS n_multi_source,
       count(*) FILTER (has_intra_source_duplicate) AS n_intra_source_duplicate
FROM ({PERSON_OCCURRENCES})
"""

SOURCE_OVERLAP = f"""
WITH persons AS (
    SELECT string_agg(DISTINCT source, '+' ORDER BY source) AS sources, count(*) AS n
    FROM customer_labels GROUP BY master_id
)
SELECT sources, count(*) AS n_persons, {sql.total("n")} AS n_records,
       count(*) / (SELECT count(*) FROM persons) AS person_share
FROM persons GROUP BY sources
"""

INTRA_SOURCE_DUPLICATES = f"""
SELECT source, name_key, first_name, date_of_birth, count(*) AS n_records,
       list(customer_id ORDER BY customer_id) AS customer_ids
FROM ({identities_sql(CLEAN_CUSTOMERS)}) GROUP BY ALL HAVING count(*) > 1
"""

MIGRATION_GAP = f"""
SELECT name_key, first_name, date_of_birth,
       count(*) FILTER (source = 'source_a') AS n_a, count(*) FILTER (source = 'source_b') AS n_b,
       CASE WHEN n_a > 0 AND n_b > 0 THEN 'both' WHEN n_a > 0 THEN 'a_only' ELSE 'b_only' END
       AS presence
FROM ({identities_sql(CLEAN_CUSTOMERS)}) WHERE source != 'source_c' GROUP BY 1, 2, 3
"""
