"""DuckDB SQL queries for the portfolio reports."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.cleaning_sql import CLEAN_CONTRACTS, CLEAN_CUSTOMERS
from einklang.plans.staging_sql import ALL_STAGED_CONTRACTS

_CUSTOMERS_AND_HOLDINGS = f"""
customers AS (SELECT source, customer_id FROM ({CLEAN_CUSTOMERS})),
holdings AS (
    SELECT DISTINCT source, contract_id, customer_id FROM ({ALL_STAGED_CONTRACTS})
    WHERE contract_id IS NOT NULL AND (source, contract_id) != ('source_c', 'Vertr.-Nr.')
)"""

CONTRACTS_WITH_CUSTOMERS = f"""
SELECT source, contract_id, customer_id, start_date, category, amount, status,
       record_id IS NOT NULL AS customer_found,
       last_name, first_name, date_of_birth, postal_code, city
FROM ({CLEAN_CONTRACTS}) LEFT JOIN ({CLEAN_CUSTOMERS}) USING (source, customer_id)
"""

CUSTOMERS_WITHOUT_CONTRACT = f"""
WITH {_CUSTOMERS_AND_HOLDINGS}
SELECT * FROM customers ANTI JOIN holdings USING (source, customer_id)
"""

ORPHAN_CONTRACTS = f"""
WITH {_CUSTOMERS_AND_HOLDINGS}
SELECT *, if(customer_id IS NULL, 'no_reference', 'unknown_customer') AS reason
FROM holdings ANTI JOIN customers USING (source, customer_id)
"""

CONTRACTS_PER_CUSTOMER = f"""
WITH {_CUSTOMERS_AND_HOLDINGS}, held AS (
    SELECT source, customer_id, count(contract_id) AS n_contracts
    FROM customers LEFT JOIN holdings USING (source, customer_id) GROUP BY ALL
)
SELECT source, n_contracts, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS customer_share
FROM held GROUP BY source, n_contracts
"""

PORTFOLIO_SUMMARY = f"""
SELECT source, coalesce(category, 'unknown') AS category, coalesce(status, 'unknown') AS status,
       count(*) AS n_contracts,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS contract_share,
       count(amount) AS n_amounts, sum(amount) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       {sql.safe_divide("sum(amount)", "count(amount)")} AS avg_amount
FROM ({CLEAN_CONTRACTS}) GROUP BY 1, 2, 3
"""

NEW_BUSINESS_BY_MONTH = f"""
WITH months AS (
    SELECT coalesce(category, 'unknown') AS category,
           CAST(date_trunc('month', start_date) AS DATE) AS start_month,
           count(*) AS n_contracts, count(*) FILTER (status = 'cancelled') AS n_cancelled,
           coalesce(sum(amount) FILTER (status = 'active'), 0) AS active_amount
    FROM ({CLEAN_CONTRACTS}) WHERE start_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(active_amount) OVER (PARTITION BY category ORDER BY start_month) AS running_active_amount
FROM months
"""
