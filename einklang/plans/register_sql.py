"""DuckDB SQL equivalent of the master register's first run."""

from __future__ import annotations

from einklang.feeds import CUSTOMER_FEEDS
from einklang.plans.cleaning_sql import current_customers_sql
from einklang.plans.entities_sql import resolved_records_sql
from einklang.plans.updates_sql import updated

CARRY_MASTER_IDS = f"""
WITH earlier AS MATERIALIZED (
    SELECT source, customer_id, dense_rank() OVER (ORDER BY entity_id) - 1 AS previous FROM ({resolved_records_sql()})
), later AS MATERIALIZED (
    SELECT source, customer_id, entity_id FROM ({resolved_records_sql(current_customers_sql(updated(CUSTOMER_FEEDS)))})
), offers AS (
    SELECT previous, entity_id FROM earlier JOIN later USING (source, customer_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY previous ORDER BY count(*) DESC, entity_id) = 1
), numbers AS MATERIALIZED (
    SELECT entity_id, coalesce(
        min(previous),
        (SELECT coalesce(max(previous), -1) FROM earlier)
            + row_number() OVER (PARTITION BY min(previous) ORDER BY entity_id)
    ) AS number
    FROM later LEFT JOIN offers USING (entity_id) GROUP BY entity_id
)
SELECT source, customer_id, printf('MC-%06d', previous) AS previous_master_id,
       printf('MC-%06d', number) AS master_id,
       CASE WHEN previous IS NULL THEN 'added' WHEN number IS NULL THEN 'removed'
            WHEN previous = number THEN 'kept'
            WHEN previous IN (SELECT number FROM numbers) THEN 'split' ELSE 'merged' END AS change_type
FROM earlier FULL JOIN later USING (source, customer_id) LEFT JOIN numbers USING (entity_id)
"""
