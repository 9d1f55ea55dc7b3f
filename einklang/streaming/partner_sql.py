"""DuckDB reference queries for the expected output of the partner streams."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.cleaning_sql import (
    CLEAN_CONTRACTS,
    CLEAN_CUSTOMER_VERSIONS,
    CLEAN_CUSTOMERS,
    CUSTOMER_STATE_COLUMNS,
)
from einklang.plans.overlap_sql import identities_sql
from einklang.plans.staging_sql import STAGE_C_CUSTOMERS

STREAM_CUSTOMER_UPSERT = f"""
SELECT * FROM ({STAGE_C_CUSTOMERS}) WHERE {sql.present("customer_id")} != 'Cust.No.'
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY {sql.desc_nulls_last(f"source_file, {CUSTOMER_STATE_COLUMNS}")}) = 1
"""

STREAM_PORTFOLIO_TOTALS = f"""
SELECT coalesce(category, 'unknown') AS category, coalesce(status, 'unknown') AS status,
       count(*) AS n_contracts, coalesce(sum(amount), 0) AS total_amount
FROM ({CLEAN_CONTRACTS}) WHERE source = 'source_c' GROUP BY 1, 2
"""

STREAM_KNOWN_CUSTOMERS = f"""
SELECT DISTINCT new.customer_id, known.source || ':' || known.customer_id AS known_record_id
FROM ({identities_sql(CLEAN_CUSTOMER_VERSIONS)}) new
JOIN ({identities_sql(CLEAN_CUSTOMERS)}) known USING (name_key, first_name, date_of_birth)
WHERE new.source = 'source_c' AND known.source != 'source_c'
"""

STREAM_WAITING_CONTRACTS = f"""
WITH contracts AS (
    SELECT vertr_nr AS contract_id, cust_no AS customer_id,
           min({sql.day_number("source_file")}) AS contract_day
    FROM raw_source_c_contracts
    WHERE {sql.present("vertr_nr")} != 'Vertr.-Nr.' AND NOT {sql.is_missing("cust_no")} GROUP BY 1, 2
), customers AS (
    SELECT cust_no AS customer_id, min({sql.day_number("source_file")}) AS customer_day
    FROM raw_source_c_customers WHERE cust_no != 'Cust.No.' GROUP BY 1
)
SELECT contract_id, customer_id, contract_day, customer_day,
       customer_day - contract_day AS days_waited
FROM contracts LEFT JOIN customers USING (customer_id)
WHERE contract_day IS NOT NULL AND (customer_day IS NULL OR customer_day > contract_day)
"""
