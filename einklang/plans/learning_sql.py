"""DuckDB SQL for unsupervised match weight estimation using expectation-maximization (EM)."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.pairs_sql import candidate_pair_ctes

_COMPARISON_COLUMNS = {
    "last_name": "name_key",
    "first_name": "first_key",
    "date_of_birth": "born",
    "postal_code": "postal_code",
}
_NON_BLOCKING_FIELDS = {
    "name_birth": ("first_name", "postal_code"),
    "name_postal": ("first_name", "date_of_birth"),
    "birth_postal": ("last_name", "first_name"),
    "full_name": ("date_of_birth", "postal_code"),
}


def _clamped_ratio_sql(numerator: str, denominator: str, default: str) -> str:
    return f"least(greatest(coalesce({sql.safe_divide(numerator, denominator)}, {default}), 1e-6), 1 - 1e-6)"


def _chance_agreement_sql(field: str) -> str:
    u_probability = _clamped_ratio_sql(
        "sum(n * (n - 1))", "sum(n) * (sum(n) - 1)", "0.5"
    )
    column = _COMPARISON_COLUMNS[field]
    return f"(SELECT {u_probability} FROM (SELECT count({column}) AS n FROM records GROUP BY {column}))"


def _likelihood_sql(prob_prefix: str) -> str:
    return " * ".join(
        f"CASE a{i} WHEN true THEN {prob_prefix}{i} WHEN false THEN 1 - {prob_prefix}{i} ELSE 1 END"
        for i in (1, 2)
    )


_INITIAL_ESTIMATES = sql.union_all(
    f"""SELECT '{key_type}' AS key_type, {sql.texts(fields)} AS fields,
               {_chance_agreement_sql(fields[0])} AS u1, {_chance_agreement_sql(fields[1])} AS u2"""
    for key_type, fields in _NON_BLOCKING_FIELDS.items()
)
_AGREEMENTS = sql.union_all(
    f"""SELECT '{key_type}' AS key_type, l.{_COMPARISON_COLUMNS[first_field]} = r.{_COMPARISON_COLUMNS[first_field]} AS a1,
               l.{_COMPARISON_COLUMNS[second_field]} = r.{_COMPARISON_COLUMNS[second_field]} AS a2
        FROM paired WHERE list_contains(key_types, '{key_type}')"""
    for key_type, (first_field, second_field) in _NON_BLOCKING_FIELDS.items()
)

MATCH_WEIGHTS_EM = f"""
WITH RECURSIVE {candidate_pair_ctes()}, agreements AS MATERIALIZED (SELECT *, 1 AS pair FROM ({_AGREEMENTS})),
fits(key_type, fields, u1, u2, step, m1, m2, share) AS (
    SELECT *, 0, 9e-1, 9e-1, 5e-1 FROM ({_INITIAL_ESTIMATES})
    UNION ALL
    SELECT key_type, fields, u1, u2, step + 1,
           {_clamped_ratio_sql("sum(g * CAST(a1 AS INTEGER))", "sum(g) FILTER (a1 IS NOT NULL)", "m1")},
           {_clamped_ratio_sql("sum(g * CAST(a2 AS INTEGER))", "sum(g) FILTER (a2 IS NOT NULL)", "m2")},
           {_clamped_ratio_sql("sum(g)", "count(g)", "share")}
    FROM (
        SELECT *, share * {_likelihood_sql("m")} AS as_match,
               pair * as_match / (as_match + (1 - share) * {_likelihood_sql("u")}) AS g
        FROM fits LEFT JOIN agreements USING (key_type) WHERE step < 20
    ) GROUP BY key_type, fields, u1, u2, step, m1, m2, share
)
SELECT key_type, unnest(fields) AS field_name, unnest([m1, m2]) AS m, unnest([u1, u2]) AS u,
       share AS match_share
FROM fits WHERE step = 20
"""
