"""DuckDB SQL equivalent of the column similarity scores."""

from __future__ import annotations

from einklang.feeds import FEEDS
from einklang.plans import common_sql as sql

_COLUMNS = ", ".join(
    f"('{feed.source}', '{feed.dataset}', '{feed.table}', '{column}')"
    for feed in FEEDS
    for column in feed.columns
)
_VALUES = sql.union_all(
    f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, lower(CAST(
            {sql.rounded_amount(column) if column in feed.numeric else sql.present(column)}
        AS VARCHAR)) AS value FROM {feed.table}"""
    for feed in FEEDS
    for column in feed.columns
)

SCHEMA_MATCH_SCORES = f"""
WITH columns(source, dataset, table_name, column_name) AS (VALUES {_COLUMNS}),
counts AS (
    SELECT table_name, column_name, trigram, CAST(count(*) AS DOUBLE) AS n
    FROM (SELECT *, unnest({sql.trigrams("value")}) AS trigram FROM ({_VALUES})) GROUP BY ALL
), vectors AS MATERIALIZED (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY table_name, column_name)) AS part FROM counts
), pairs AS (
    SELECT c.table_name, c.column_name, a.column_name AS a_column,
           1 - levenshtein(c.column_name, a.column_name)
               / greatest(length(c.column_name), length(a.column_name)) AS name_sim,
           (SELECT coalesce(sum(x.part * y.part), 0) FROM vectors x JOIN vectors y USING (trigram)
            WHERE x.table_name = c.table_name AND x.column_name = c.column_name
              AND y.table_name = a.table_name AND y.column_name = a.column_name) AS value_sim
    FROM columns c JOIN columns a USING (dataset)
    WHERE c.source != 'source_a' AND a.source = 'source_a'
)
SELECT *, (name_sim + value_sim) / 2 AS score FROM pairs
"""
