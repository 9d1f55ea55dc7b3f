"""DuckDB reference query for the drift report."""

from __future__ import annotations

from einklang.feeds import CONTRACT_FEEDS, Feed
from einklang.plans import common_sql as sql
from einklang.plans.ingestion_sql import loaded
from einklang.plans.staging_sql import staged


def _field_drift_sql(feed: Feed, field_name: str, is_ordered: bool) -> str:
    window_spec = "ORDER BY x" if is_ordered else "PARTITION BY x"
    old_share, new_share = (
        f"sum({n}) OVER ({window_spec}) / nullif(sum({n}) OVER (), 0)"
        for n in ("n_old", "n_new")
    )
    return f"""
    SELECT '{feed.source}' AS source, '{field_name}' AS field_name,
           count(*) FILTER (NOT is_new) AS n_loaded, count(*) FILTER (is_new) AS n_delivered,
           avg(({field_name} IS NULL)::INT) FILTER (NOT is_new) AS loaded_null_share,
           avg(({field_name} IS NULL)::INT) FILTER (is_new) AS delivered_null_share,
           (SELECT {"max(gap)" if is_ordered else "sum(gap) / 2"} FROM (
                SELECT abs({old_share} - {new_share}) AS gap FROM (
                    SELECT {field_name} AS x, count(*) FILTER (NOT is_new) n_old, count(*) FILTER (is_new) n_new
                    FROM sides WHERE x IS NOT NULL GROUP BY x))) AS distance
    FROM sides"""


def _feed_drift_sql(feed: Feed) -> str:
    is_ordered_by_field = {
        "start_date": True,
        "amount": True,
        "category": False,
        "status": False,
    }
    return f"""
    WITH sides AS MATERIALIZED (
        {staged(feed, None, "false AS is_new")} UNION ALL {staged(feed, loaded(feed), "true")})
    {sql.union_all(_field_drift_sql(feed, *field) for field in is_ordered_by_field.items())}"""


DELIVERY_DRIFT = sql.union_all(map(_feed_drift_sql, CONTRACT_FEEDS))
