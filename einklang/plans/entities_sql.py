"""DuckDB SQL equivalents of the entity resolution jobs."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.cleaning_sql import CLEAN_CUSTOMERS
from einklang.plans.pairs_sql import candidate_pair_ctes

_NORMALIZED_FIELD_EXPRS = {
    "last_name": "lower(last_name)",
    "first_name": "lower(first_name)",
    "date_of_birth": "born",
    "street": "street_key",
    "postal_code": "lower(postal_code)",
    "city": "lower(city)",
    "email": "lower(email)",
}

# Transitive closure of `links`: pairs each record with every record reachable from it, including itself.
_REACHABILITY_CTES = """
edges AS MATERIALIZED (SELECT one, other FROM links UNION SELECT other, one FROM links),
reach(record_id, reached) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT record_id, other FROM reach JOIN edges ON reached = one
)"""


def resolved_records_sql(records_sql: str = CLEAN_CUSTOMERS) -> str:
    """Build a query that adds the resolved ``entity_id`` to each record."""
    return f"""
    WITH RECURSIVE {candidate_pair_ctes(records_sql)},
    links AS (SELECT left_id AS one, right_id AS other FROM scored WHERE score >= 9), {_REACHABILITY_CTES}
    SELECT * FROM records
    JOIN (SELECT record_id, min(reached) AS entity_id FROM reach GROUP BY 1) USING (record_id)"""


def golden_records_sql(records_sql: str) -> str:
    """Build a query that merges the records into one golden record per entity."""
    survivorship_exprs = (
        f"any_value({name} ORDER BY source != 'source_b', record_id) AS {name}"
        for name in _NORMALIZED_FIELD_EXPRS
    )
    return f"""
    SELECT entity_id, {", ".join(survivorship_exprs)}, list(record_id ORDER BY record_id) AS record_ids,
           CAST(count(DISTINCT source) AS INTEGER) AS n_sources
    FROM ({resolved_records_sql(records_sql)}) GROUP BY entity_id"""


ENTITY_CLUSTERS = f"""
SELECT record_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS entity_size
FROM ({resolved_records_sql()})
"""

GOLDEN_CUSTOMERS = golden_records_sql(CLEAN_CUSTOMERS)

ASSIGN_MASTER_IDS = f"""
SELECT source, customer_id, printf('MC-%06d', dense_rank() OVER (ORDER BY entity_id) - 1) AS master_id
FROM ({resolved_records_sql()})
"""

ENTITY_CONFLICTS = f"""
WITH forms AS (
    SELECT entity_id, unnest({sql.texts(_NORMALIZED_FIELD_EXPRS)}) AS field_name,
           unnest([{", ".join(_NORMALIZED_FIELD_EXPRS.values())}]) AS form
    FROM ({resolved_records_sql()})
)
SELECT entity_id, field_name, list(DISTINCT form ORDER BY form) AS variants, count(*) AS n_records
FROM forms WHERE form IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT form) > 1
"""

MATCH_REVIEW_QUEUE = f"""
WITH entities AS MATERIALIZED ({ENTITY_CLUSTERS}), {candidate_pair_ctes()}, doubtful AS (
    SELECT list_sort([one.entity_id, other.entity_id]) AS persons, left_id, right_id, score
    FROM scored JOIN entities one ON one.record_id = left_id
    JOIN entities other ON other.record_id = right_id
    WHERE score >= 7 AND one.entity_id != other.entity_id
)
SELECT persons[1] AS entity_id, persons[2] AS other_entity_id,
       count(*) OVER (PARTITION BY persons) AS n_pairs, left_id, right_id, score
FROM doubtful
QUALIFY row_number() OVER (PARTITION BY persons ORDER BY score DESC, left_id, right_id) = 1
"""

INCREMENTAL_ENTITIES = f"""
WITH RECURSIVE stored AS MATERIALIZED (
    SELECT record_id, entity_id
    FROM ({resolved_records_sql(f"SELECT * FROM ({CLEAN_CUSTOMERS}) WHERE source != 'source_c'")})
), {candidate_pair_ctes()}, links AS (
    SELECT left_id AS one, right_id AS other FROM scored
    WHERE score >= 9 AND 'source_c' IN (l.source, r.source)
    UNION ALL SELECT record_id, entity_id FROM stored
), {_REACHABILITY_CTES}
SELECT reach.record_id, coalesce(min(far.entity_id), min(reached)) AS entity_id,
       own.entity_id AS previous_entity_id
FROM reach
LEFT JOIN stored own ON own.record_id = reach.record_id
LEFT JOIN stored far ON far.record_id = reached
GROUP BY reach.record_id, own.entity_id
"""
