"""DuckDB reference queries for the consolidation jobs."""

from __future__ import annotations

from einklang.feeds import CONTRACT_FEEDS, CUSTOMER_FEEDS
from einklang.plans.cleaning_sql import (
    CLEAN_CONTRACTS,
    CLEAN_CUSTOMERS,
    current_contracts_sql,
    current_customers_sql,
)
from einklang.plans.entities_sql import golden_records_sql, resolved_records_sql
from einklang.plans.updates_sql import updated


def _persons_sql(customers_query: str, contracts_query: str) -> str:
    return f"""
    SELECT entity_id, last_name, first_name, date_of_birth, postal_code, city, n_sources,
           count(contract_id) AS n_contracts, count(*) FILTER (status = 'active') AS n_active,
           coalesce(sum(amount) FILTER (status = 'active'), 0) AS active_amount,
           min(start_date) AS first_start
    FROM (SELECT *, unnest(record_ids) AS record_id FROM ({golden_records_sql(customers_query)}))
    LEFT JOIN ({contracts_query}) ON record_id = source || ':' || customer_id
    GROUP BY ALL"""


CONSOLIDATED_VIEW = _persons_sql(CLEAN_CUSTOMERS, CLEAN_CONTRACTS)

DELIVERIES_TO_PERSONS = _persons_sql(
    current_customers_sql(updated(CUSTOMER_FEEDS)),
    current_contracts_sql(updated(CONTRACT_FEEDS)),
)

DUPLICATE_CONTRACTS = f"""
SELECT entity_id, start_date, category, amount,
       list_sort(list(source || ':' || contract_id)) AS contract_refs,
       CAST(count(DISTINCT source) AS INTEGER) AS n_sources, sum(amount) - amount AS excess_amount
FROM ({CLEAN_CONTRACTS}) JOIN ({resolved_records_sql()}) USING (source, customer_id)
WHERE start_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""
