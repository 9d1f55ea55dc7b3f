"""DuckDB reference queries for the delivery reports."""

from __future__ import annotations

from einklang import feeds
from einklang.feeds import Feed, feeds_of
from einklang.plans import common_sql as sql
from einklang.plans.ingestion_sql import (
    documents,
    rows_with_valid_header_sql,
    table_rows,
)


def _loaded_files_sql(feed: Feed) -> str:
    if feed.source == feeds.CRM:
        return f"""SELECT '{feed.source}' AS source, source_file, len(records) AS n_rows
                   FROM ({documents(feed)})"""
    return f"""
        SELECT '{feed.source}' AS source, source_file,
               count(*) FILTER (len(cells) <= len(header)) - 1 AS n_rows,
               count(*) FILTER (len(cells) < len(header)) AS n_short,
               count(*) FILTER (len(cells) > len(header)) AS n_long
        FROM ({rows_with_valid_header_sql(feed)}) GROUP BY source_file"""


_FEED_FILE_FILTER = " OR ".join(
    f"(source = '{feed.source}' AND starts_with(source_file, '{feed.file_prefix}'))"
    for feed in feeds.FEEDS
)

# Equivalent to the delivery_audit output without the free-text reason column.
DELIVERY_VERDICTS = f"""
WITH files AS (
    SELECT 'source_a' AS source, file_name AS source_file FROM source_a_files
    UNION SELECT 'source_b', file_name FROM source_b_files
    UNION SELECT 'source_c', source_file FROM paged_cells
), loaded AS ({sql.union_all(map(_loaded_files_sql, feeds.FEEDS))})
SELECT source, source_file,
       CASE WHEN n_rows IS NOT NULL THEN 'loaded' WHEN {_FEED_FILE_FILTER} THEN 'refused'
            ELSE 'ignored' END AS verdict,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_short, 0) AS n_short, coalesce(n_long, 0) AS n_long
FROM files LEFT JOIN loaded USING (source, source_file)
"""

HEADER_DRIFT = sql.union_all(f"""WITH layouts AS (
            SELECT [coalesce(t, '') FOR t IN cells] AS header, count(*) AS n_files,
                   min(source_file) AS first_file, {sql.texts(feed.titles)} AS expected
            FROM ({table_rows(feed)}) WHERE record_no = 0 GROUP BY header
        ), placed AS (
            SELECT *, [list_position(header, t) FOR t IN expected IF list_contains(header, t)] AS places
            FROM layouts
        )
        SELECT '{feed.source}' AS source, '{feed.dataset}' AS dataset, header, n_files, first_file,
               [t FOR t IN expected IF NOT list_contains(header, t)] AS missing_titles,
               [t FOR t IN header IF NOT list_contains(expected, t)] AS unknown_titles,
               places != list_sort(places) AS reordered
        FROM placed""" for feed in feeds_of(feeds.CORE, feeds.PARTNER))
