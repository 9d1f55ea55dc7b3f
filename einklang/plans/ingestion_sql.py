"""DuckDB SQL equivalents of the ingestion jobs."""

from __future__ import annotations

from einklang import feeds
from einklang.feeds import Feed
from einklang.plans import common_sql as sql
from einklang.plans.staging_sql import staged


def table_rows(feed: Feed) -> str:
    """Build a query for the ``cells`` of each row in a CSV or PDF feed, with a zero-based ``record_no``."""
    if feed.printed_titles:
        return f"""
            SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY page_no, row_no) - 1
                      AS record_no
            FROM paged_cells
            WHERE starts_with(source_file, '{feed.file_prefix}') AND cells IS NOT NULL"""
    return rf"""
        WITH files AS (
            SELECT file_name AS source_file,
                   regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''),
                                      '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM source_a_files WHERE starts_with(file_name, '{feed.file_prefix}')
        ), records AS (
            SELECT source_file, unnest(records) AS record, unnest(range(len(records))) AS record_no
            FROM files
        )
        SELECT source_file, record_no,
               [if(starts_with(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)
                FOR f IN regexp_extract_all(record || ';', '((?:"[^"]*")+|[^;]*);', 1)] AS cells
        FROM records"""


def rows_with_valid_header_sql(feed: Feed) -> str:
    """Build a query for all rows, including the header row, of files with a valid ``header``."""
    return f"""
        WITH table_rows AS ({table_rows(feed)})
        SELECT r.*, h.cells AS header
        FROM table_rows r JOIN table_rows h ON h.source_file = r.source_file AND h.record_no = 0
        WHERE len(h.cells) = len([t FOR t IN {sql.texts(feed.titles)} IF list_contains(h.cells, t)])"""


def documents(feed: Feed) -> str:
    """Build a query for the ``records`` array of each JSON file that passes validation."""
    allowed_keys = sql.texts(feed.columns)
    return f"""
        WITH valid AS MATERIALIZED (
            SELECT file_name AS source_file, if(json_valid(content), content, 'null') AS document
            FROM source_b_files WHERE starts_with(file_name, '{feed.file_prefix}')
        )
        SELECT source_file, json_extract(document, '$.{feed.dataset}[*]') AS records FROM valid
        WHERE json_type(document, '$.{feed.dataset}') = 'ARRAY'
          AND len(records) = len([r FOR r IN records
                                  IF json_type(r) = 'OBJECT' AND list_has_all({allowed_keys}, json_keys(r))])"""


def loaded(feed: Feed) -> str:
    """Build a query for a feed's accepted rows, with their ``record_no``."""
    if feed.source == feeds.CRM:
        select_exprs = [
            (
                f"""CASE WHEN json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(record, '$.{name}') AS DOUBLE) END AS {name}"""
                if name in feed.numeric
                else f"json_extract_string(record, '$.{name}') AS {name}"
            )
            for name in feed.columns
        ]
        return f"""
            SELECT {", ".join(select_exprs)}, source_file, record_no FROM (
                SELECT source_file, unnest(records) AS record, unnest(range(len(records))) AS record_no
                FROM ({documents(feed)}))"""
    cells = [f"cells[list_position(header, '{title}')]" for title in feed.titles]
    if not feed.printed_titles:
        cells = map(sql.present, cells)
    select_exprs = ", ".join(
        f"{cell} AS {name}" for cell, name in zip(cells, feed.columns, strict=True)
    )
    return f"""
        SELECT {select_exprs}, * EXCLUDE (cells, header) FROM ({rows_with_valid_header_sql(feed)})
        WHERE record_no > 0 AND len(cells) <= len(header)"""


def _raw_table_sql(feed: Feed) -> str:
    return f"SELECT * EXCLUDE (record_no) FROM ({loaded(feed)})"


INGEST_A_CUSTOMERS = _raw_table_sql(feeds.CORE_CUSTOMERS)
INGEST_A_CONTRACTS = _raw_table_sql(feeds.CORE_CONTRACTS)
INGEST_B_CUSTOMERS = _raw_table_sql(feeds.CRM_CUSTOMERS)
INGEST_B_CONTRACTS = _raw_table_sql(feeds.CRM_CONTRACTS)
INGEST_C_CUSTOMERS = _raw_table_sql(feeds.PARTNER_CUSTOMERS)
INGEST_C_CONTRACTS = _raw_table_sql(feeds.PARTNER_CONTRACTS)

LAND_RAW_FILES = """
WITH files AS (
    SELECT 'source_a/' || file_name AS object_key, content,
           CASE WHEN starts_with(file_name, 'kunden_export') THEN 'customers'
                WHEN starts_with(file_name, 'vertraege_export') THEN 'contracts' END AS dataset
    FROM source_a_files
    UNION ALL
    SELECT 'source_b/' || file_name, content,
           nullif(regexp_extract(file_name, '^(customers|contracts)'), '')
    FROM source_b_files
)
SELECT object_key, dataset, strlen(content) AS n_bytes, sha256(content) AS sha256,
       CAST(NULL AS BIGINT) AS n_pages
FROM files WHERE dataset IS NOT NULL
UNION ALL
SELECT 'source_c/' || source_file,
       CASE WHEN starts_with(source_file, 'partner_export_day') THEN 'customers'
            WHEN starts_with(source_file, 'partner_contracts_day') THEN 'contracts' END,
       NULL, NULL, count(DISTINCT page_no)
FROM paged_cells WHERE ends_with(source_file, '.pdf') GROUP BY source_file
"""

INGEST_ALL_SOURCES = sql.union_all(
    f"""SELECT '{feed.table}' AS table_name, count(*) AS n_rows,
               count(DISTINCT source_file) AS n_files
        FROM ({loaded(feed)})""" for feed in feeds.FEEDS
)

_STAGED_FROM_FILES = sql.union_all(
    staged(feed, loaded(feed), f"'{feed.source}' AS source")
    for feed in feeds.CUSTOMER_FEEDS
)
FILES_TO_STAGING = f"""
SELECT source, customer_id, last_name, first_name, date_of_birth, street, postal_code, city, email,
       source_file
FROM ({_STAGED_FROM_FILES})
"""
