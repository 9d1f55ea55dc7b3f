"""DuckDB SQL equivalents of the update jobs."""

from __future__ import annotations

from collections.abc import Iterable

from einklang import feeds
from einklang.plans import common_sql as sql
from einklang.plans.cleaning_sql import CONTRACT_STATE_COLUMNS
from einklang.plans.ingestion_sql import loaded
from einklang.plans.staging_sql import STAGE_C_CONTRACTS, staged


def _latest_delivered_sql(feed: feeds.Feed) -> str:
    return f"""
        SELECT * EXCLUDE (record_no) FROM ({loaded(feed)}) WHERE {feed.id_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {feed.id_column}
                                   ORDER BY source_file DESC, record_no DESC) = 1"""


def updated(target_feeds: Iterable[feeds.Feed]) -> str:
    """Build a query for the feeds' staged rows after applying all deliveries, tagged with their source."""
    queries = []
    for feed in target_feeds:
        key = feed.id_column
        incoming_sql = _latest_delivered_sql(feed)
        if feed.printed_titles:
            key, incoming_sql = "source_file", loaded(feed)
        columns = ", ".join(feed.schema.names)
        merged_sql = f"""
            WITH delivered AS MATERIALIZED ({incoming_sql})
            SELECT {columns} FROM delivered
            UNION ALL SELECT {columns} FROM {feed.table} ANTI JOIN delivered USING ({key})"""
        queries.append(staged(feed, merged_sql, f"'{feed.source}' AS source"))
    return sql.union_all(queries)


MERGE_CONTRACT_DELIVERIES = f"""
WITH winners AS ({_latest_delivered_sql(feeds.CORE_CONTRACTS)})
SELECT * FROM winners
UNION ALL BY NAME
SELECT DISTINCT * FROM raw_source_a_contracts ANTI JOIN winners USING (vertragsnr)
"""

REPLACE_RESENT_FILES = f"""
WITH delivered AS ({loaded(feeds.PARTNER_CUSTOMERS)})
SELECT cust_no, name, geb_dat, adresse, source_file FROM delivered
UNION ALL BY NAME
SELECT * FROM raw_source_c_customers ANTI JOIN delivered USING (source_file)
"""

_CHANGED_FIELDS = sql.union_all(
    f"""SELECT new.customer_id, '{name}' AS field_name, old.{name} AS old_value,
               new.{name} AS new_value, old.customer_id IS NULL AS is_new, new.source_file
        FROM newest new LEFT JOIN raw_source_b_customers old ON old.customer_id = new.customer_id
        WHERE old.{name} IS DISTINCT FROM new.{name}"""
    for name in feeds.CRM_CUSTOMERS.columns[1:]
)
CRM_CUSTOMER_CHANGES = f"""
WITH newest AS ({_latest_delivered_sql(feeds.CRM_CUSTOMERS)}) SELECT * FROM ({_CHANGED_FIELDS})
"""

PARTNER_CONTRACT_HISTORY = f"""
WITH states AS (
    SELECT *, row({CONTRACT_STATE_COLUMNS}) AS state FROM ({STAGE_C_CONTRACTS})
    WHERE contract_id != 'Vertr.-Nr.'
    QUALIFY row_number() OVER (PARTITION BY contract_id, source_file
                               ORDER BY {sql.desc_nulls_last(CONTRACT_STATE_COLUMNS)}) = 1
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY contract_id ORDER BY source_file)
)
SELECT contract_id, CAST(row_number() OVER timeline AS INTEGER) AS version_no, {CONTRACT_STATE_COLUMNS},
       source_file AS from_file, lead(source_file) OVER timeline AS to_file
FROM starts WINDOW timeline AS (PARTITION BY contract_id ORDER BY source_file)
"""
