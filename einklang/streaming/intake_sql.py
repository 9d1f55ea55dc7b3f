"""DuckDB reference queries for the expected output of the intake streams."""

from __future__ import annotations

from einklang import feeds
from einklang.plans import common_sql as sql
from einklang.plans.ingestion_sql import loaded
from einklang.plans.staging_sql import staged

STREAM_CSV_INTAKE = staged(
    feeds.CORE_CUSTOMERS, loaded(feeds.CORE_CUSTOMERS), "source_file"
)

STREAM_PARTNER_INTAKE = staged(
    feeds.PARTNER_CONTRACTS, loaded(feeds.PARTNER_CONTRACTS), "page_no", "row_no"
)

STREAM_DELIVERY_MONITOR = f"""
WITH files AS (
    SELECT *, DATE '2026-02-28' + {sql.day_number("file_name")} AS business_date,
           CAST(received_at AS DATE) - business_date AS delay
    FROM (SELECT 'source_a' AS source, * FROM source_a_files
          UNION ALL SELECT 'source_b', * FROM source_b_files)
)
SELECT source, business_date, count(*) AS n_files, {sql.total("strlen(content)")} AS n_bytes,
       count(*) FILTER (delay > 0) AS n_late, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM files WHERE business_date IS NOT NULL GROUP BY 1, 2
"""
