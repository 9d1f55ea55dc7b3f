"""DuckDB SQL equivalents of the export jobs."""

from __future__ import annotations

from einklang.plans.cleaning_sql import CLEAN_CONTRACTS, CLEAN_CUSTOMERS

_GERMAN_AMOUNT_EXPR = """if(amount < 0, '-', '')
    || replace(format('{:,}', CAST(trunc(abs(amount)) AS BIGINT)), ',', '.')
    || ',' || right(CAST(amount AS VARCHAR), 2)"""

EXPORT_LEGACY_CSV = rf"""
WITH records AS (
    SELECT 'customers' AS dataset, source, customer_id AS local_id,
           [customer_id, last_name, first_name, strftime(date_of_birth, '%d.%m.%Y'), postal_code,
            city, street] AS fields
    FROM ({CLEAN_CUSTOMERS})
    UNION ALL
    SELECT 'contracts', source, contract_id,
           [contract_id, customer_id, strftime(start_date, '%d.%m.%Y'), category, {_GERMAN_AMOUNT_EXPR},
            CASE status WHEN 'active' THEN 'aktiv' WHEN 'cancelled' THEN 'gekuendigt' END]
    FROM ({CLEAN_CONTRACTS})
)
SELECT dataset, source, local_id,
       list_aggregate([CASE WHEN regexp_matches(f, '[;"\r\n]') THEN '"' || replace(f, '"', '""') || '"'
                            ELSE coalesce(f, '') END FOR f IN fields], 'string_agg', ';') AS line
FROM records
"""

EXPORT_CRM_JSON = f"""
SELECT customer_id, last_name || ', ' || first_name AS full_name,
       CAST(date_of_birth AS VARCHAR) AS date_of_birth, postal_code, city, email
FROM ({CLEAN_CUSTOMERS})
"""

EXPORT_PARTNER_BATCHES = f"""
WITH records AS (
    SELECT 'customers' AS dataset, source, customer_id AS local_id,
           [customer_id, first_name || ' ' || last_name, strftime(date_of_birth, '%d.%m.%Y'),
            street || ', ' || postal_code || ' ' || city] AS fields
    FROM ({CLEAN_CUSTOMERS})
    UNION ALL
    SELECT 'contracts', source, contract_id,
           [contract_id, customer_id, strftime(start_date, '%d.%m.%Y'),
            'type_' || lower(right(category, 1)), {_GERMAN_AMOUNT_EXPR} || ' EUR',
            CASE status WHEN 'active' THEN '1' WHEN 'cancelled' THEN '0' END]
    FROM ({CLEAN_CONTRACTS})
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY source, local_id) - 1 AS i,
           greatest(1, count(*) OVER (PARTITION BY dataset) // 18) AS size
    FROM records
)
SELECT dataset, CAST(least(i // size, 17) + 1 AS INTEGER) AS batch_no,
       row_number() OVER (PARTITION BY dataset, batch_no ORDER BY i) AS row_no,
       [coalesce(f, 'n/a') FOR f IN fields] AS cells
FROM numbered
"""
