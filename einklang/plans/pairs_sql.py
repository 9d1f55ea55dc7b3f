"""DuckDB SQL queries for the candidate pair jobs."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.cleaning_sql import CLEAN_CUSTOMERS

KEY_TYPES = (
    "unnest(['name_birth', 'name_postal', 'birth_postal', 'full_name']) types(key_type)"
)


def candidate_pair_ctes(records_query: str = CLEAN_CUSTOMERS) -> str:
    """Build the ``records``, ``members``, ``candidates``, ``paired`` and ``scored`` CTEs."""
    return f"""
    records AS MATERIALIZED (
        SELECT *, {sql.name_key("last_name")} AS name_key, lower(first_name) AS first_key,
               {sql.street_key("street")} AS street_key, CAST(date_of_birth AS VARCHAR) AS born
        FROM ({records_query})
    ), members AS (
        SELECT *, count(*) OVER (PARTITION BY key_type, one, two) AS size FROM (
            SELECT record_id, 'name_birth' AS key_type, name_key AS one, born AS two FROM records
            UNION ALL SELECT record_id, 'name_postal', name_key, postal_code FROM records
            UNION ALL SELECT record_id, 'birth_postal', born, postal_code FROM records
            UNION ALL SELECT record_id, 'full_name', name_key, first_key FROM records
        ) WHERE one IS NOT NULL AND two IS NOT NULL
    ), candidates AS (
        SELECT l.record_id AS left_id, r.record_id AS right_id,
               list(key_type ORDER BY key_type) AS key_types
        FROM (FROM members WHERE size <= 20) l JOIN members r USING (key_type, one, two)
        WHERE l.record_id < r.record_id GROUP BY 1, 2
    ), paired AS (
        SELECT c.*, l, r FROM candidates c
        JOIN records l ON l.record_id = left_id JOIN records r ON r.record_id = right_id
    ), scored AS (
        SELECT *, if(l.name_key = r.name_key, 3, 0) + if(l.first_key = r.first_key, 3, 0)
                  + if(l.born = r.born, 3, 0) + if(l.postal_code = r.postal_code, 1, 0)
                  + if(lower(l.city) = lower(r.city), 1, 0) + if(l.street_key = r.street_key, 1, 0)
                  AS score
        FROM paired
    )"""


def _similarity_sql(left: str, right: str) -> str:
    return f"1 - {sql.edit_distance(left, right)} / greatest(length({left}), length({right}))"


CANDIDATE_PAIRS = f"WITH {candidate_pair_ctes()} SELECT * FROM candidates"

OVERSIZE_BLOCKS = f"""
WITH {candidate_pair_ctes()} SELECT DISTINCT key_type, [one, two] AS key, size FROM members WHERE size > 20
"""

BLOCK_REPORT = f"""
WITH {candidate_pair_ctes()}, blocks AS (SELECT DISTINCT key_type, one, two, size FROM members)
SELECT key_type, {sql.total("size")} AS n_records, count(size) AS n_blocks,
       coalesce(max(size), 0) AS largest_block, count(*) FILTER (size > 20) AS n_oversize_blocks,
       {sql.total("if(size > 20, size, 0)")} AS n_oversize_records,
       {sql.total("if(size > 20, 0, size * (size - 1) // 2)")} AS n_pairs,
       {sql.total("if(size > 20, size * (size - 1) // 2, 0)")} AS n_pairs_avoided
FROM {KEY_TYPES} LEFT JOIN blocks USING (key_type) GROUP BY key_type
"""

PAIR_FEATURES = f"""
WITH {candidate_pair_ctes()}
SELECT left_id, right_id,
       {_similarity_sql("lower(l.last_name)", "lower(r.last_name)")} AS last_name_sim,
       {_similarity_sql("l.first_key", "r.first_key")} AS first_name_sim,
       {_similarity_sql("lower(l.city)", "lower(r.city)")} AS city_sim,
       {_similarity_sql("l.street_key", "r.street_key")} AS street_sim,
       {sql.edit_distance("l.born", "r.born")} AS birth_distance,
       l.postal_code = r.postal_code AS same_postal_code, l.source = r.source AS same_source
FROM paired
"""

SCORE_PAIRS = f"WITH {candidate_pair_ctes()} SELECT left_id, right_id, score, score >= 9 AS is_match FROM scored"

LEGACY_CRM_CROSSWALK = f"""
WITH {candidate_pair_ctes()}, links AS (
    SELECT l.customer_id AS a, r.customer_id AS b, score FROM scored
    WHERE score >= 9 AND l.source = 'source_a' AND r.source = 'source_b'
), best_of_a AS (
    SELECT a, first(b ORDER BY score DESC, b) AS b, max(score) AS score, count(*) AS n_of_a
    FROM links GROUP BY a
), best_of_b AS (
    SELECT b, first(a ORDER BY score DESC, a) AS a, count(*) AS n_of_b FROM links GROUP BY b
)
SELECT a AS a_customer_id, b AS b_customer_id, score, n_of_a + n_of_b > 2 AS ambiguous
FROM best_of_a JOIN best_of_b USING (a, b)
"""

FUZZY_NAME_JOIN = f"""
WITH names AS (
    SELECT source, customer_id, date_of_birth, lower(concat_ws(' ', first_name, last_name)) AS name
    FROM ({CLEAN_CUSTOMERS}) WHERE last_name IS NOT NULL
)
SELECT * FROM (
    SELECT c.customer_id AS c_customer_id, a.customer_id AS a_customer_id,
           {sql.edit_distance("c.name", "a.name")} AS distance
    FROM names c JOIN names a USING (date_of_birth)
    WHERE c.source = 'source_c' AND a.source = 'source_a'
) WHERE distance <= 2
"""
