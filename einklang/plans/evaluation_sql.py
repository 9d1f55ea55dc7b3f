"""DuckDB SQL equivalents of the evaluation jobs."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.entities_sql import resolved_records_sql
from einklang.plans.pairs_sql import KEY_TYPES, candidate_pair_ctes
from einklang.plans.schema_matching_sql import SCHEMA_MATCH_SCORES

_LABELLED_PAIRS_CTES = f"""
{candidate_pair_ctes()}, labelled AS (
    SELECT record_id, master_id FROM records JOIN customer_labels USING (source, customer_id)
), judged AS (
    SELECT key_types, score, one.master_id = other.master_id AS is_true FROM scored
    JOIN labelled one ON one.record_id = left_id JOIN labelled other ON other.record_id = right_id
), truth AS (
    SELECT count(*) FROM labelled one JOIN labelled other USING (master_id)
    WHERE one.record_id < other.record_id
)"""

_PAIR_METRICS = f"""{sql.safe_divide("tp", "tp + fp")} AS pair_precision,
    {sql.safe_divide("tp", "tp + fn")} AS pair_recall, {sql.safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""

BLOCKING_EVALUATION = f"""
WITH {_LABELLED_PAIRS_CTES}, counts AS (
    SELECT key_type, count(is_true) AS n_candidates, count(*) FILTER (is_true) AS n_found,
           (FROM truth) AS n_true
    FROM (SELECT key_type FROM {KEY_TYPES} UNION ALL SELECT 'any')
    LEFT JOIN judged ON key_type = 'any' OR list_contains(key_types, key_type)
    GROUP BY key_type
)
SELECT *, {sql.safe_divide("n_found", "n_candidates")} AS pair_precision,
       {sql.safe_divide("n_found", "n_true")} AS pair_recall
FROM counts
"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_PAIRS_CTES}, counts AS (
    SELECT CAST(threshold AS INTEGER) AS threshold, count(*) FILTER (is_true) AS tp,
           count(*) FILTER (NOT is_true) AS fp, (FROM truth) - tp AS fn
    FROM range(13) thresholds(threshold) LEFT JOIN judged ON score >= threshold GROUP BY 1
)
SELECT *, {_PAIR_METRICS} FROM counts
"""

CLUSTER_EVALUATION = f"""
WITH labelled AS MATERIALIZED (
    SELECT record_id, source, entity_id, master_id
    FROM ({resolved_records_sql()}) JOIN customer_labels USING (source, customer_id)
), pairs AS (
    SELECT l, r FROM labelled l JOIN labelled r ON l.master_id = r.master_id
    UNION
    SELECT l, r FROM labelled l JOIN labelled r ON l.entity_id = r.entity_id
), judged AS (
    SELECT if(l.source = r.source, 'within_source', 'across_sources') AS own_scope,
           l.master_id = r.master_id AS is_true, l.entity_id = r.entity_id AS predicted
    FROM pairs WHERE l.record_id < r.record_id
), counts AS (
    SELECT pair_scope, count(*) FILTER (is_true AND predicted) AS tp,
           count(*) FILTER (NOT is_true) AS fp, count(*) FILTER (NOT predicted) AS fn
    FROM unnest(['within_source', 'across_sources', 'all']) scopes(pair_scope)
    LEFT JOIN judged ON pair_scope IN (own_scope, 'all') GROUP BY pair_scope
)
SELECT *, {_PAIR_METRICS} FROM counts
"""

SCHEMA_MATCH_EVALUATION = f"""
WITH fields(names) AS (
    VALUES (['kundennr', 'customer_id', 'cust_no']), (['nachname', 'vorname', 'full_name', 'name']),
           (['geburtsdatum', 'date_of_birth', 'geb_dat']),
           (['plz', 'ort', 'strasse', 'postal_code', 'city', 'adresse']),
           (['vertragsnr', 'contract_id', 'vertr_nr']), (['beginn', 'start_date']),
           (['typ', 'category']), (['betrag', 'amount']), (['status'])
), best AS (
    SELECT *, round(measure, 6) >= 0.1 AS proposed
    FROM ({SCHEMA_MATCH_SCORES}) UNPIVOT (measure FOR measure_name IN (name_sim, value_sim, score))
    QUALIFY row_number() OVER (PARTITION BY measure_name, table_name, column_name
                               ORDER BY round(measure, 6) DESC, a_column) = 1
)
SELECT measure_name, count(*) FILTER (proposed) AS n_proposed,
       count(names) FILTER (proposed) AS n_correct,
       {sql.safe_divide("n_correct", "n_proposed")} AS match_precision, n_correct / 21 AS match_recall
FROM best LEFT JOIN fields ON list_has_all(names, [column_name, a_column]) GROUP BY measure_name
"""
