"""DuckDB reference queries for the cleaning jobs."""

from __future__ import annotations

from einklang.plans import common_sql as sql
from einklang.plans.staging_sql import ALL_STAGED_CONTRACTS, ALL_STAGED_CUSTOMERS

CUSTOMER_STATE_COLUMNS = (
    "last_name, first_name, date_of_birth, street, postal_code, city"
)
CONTRACT_STATE_COLUMNS = "customer_id, start_date, category, amount, status"


def _repair_mojibake_sql(text: str) -> str:
    hex_bytes = f"[printf('%02x', unicode(c)) FOR c IN {sql.characters(text)}]"
    decoded = f"try(decode(unhex(list_aggregate({hex_bytes}, 'string_agg', ''))))"
    is_non_ascii_latin1 = rf"strlen({text}) > length({text}) AND regexp_full_match({text}, '[\x00-\xFF]*')"
    return f"coalesce(CASE WHEN {is_non_ascii_latin1} THEN {decoded} END, {text})"


def _customer_versions_sql(staged_query: str) -> str:
    string_cols = ("last_name", "first_name", "street", "postal_code", "city", "email")
    return f"""
    WITH repaired AS MATERIALIZED (
        SELECT * REPLACE ({", ".join(f"trim({_repair_mojibake_sql(name)}, ' ') AS {name}" for name in string_cols)})
        FROM ({staged_query})
        WHERE NOT {sql.is_missing("customer_id")} AND (source, customer_id) != ('source_c', 'Cust.No.')
    )
    SELECT * REPLACE ({", ".join(f"{sql.present(name)} AS {name}" for name in string_cols)},
                      nullif(date_of_birth, DATE '1900-01-01') AS date_of_birth)
    FROM repaired"""


def current_customers_sql(staged_query: str) -> str:
    """Build a query that cleans staged customers and returns the latest record for each."""
    return f"""
    SELECT source || ':' || customer_id AS record_id, source, customer_id, {CUSTOMER_STATE_COLUMNS}, email,
           source_file
    FROM ({_customer_versions_sql(staged_query)})
    QUALIFY row_number() OVER (PARTITION BY source, customer_id
                               ORDER BY {sql.desc_nulls_last(f"source_file, {CUSTOMER_STATE_COLUMNS}, email")}) = 1"""


def current_contracts_sql(staged_query: str) -> str:
    """Build a query that cleans staged contracts and returns the latest record for each."""
    return f"""
    SELECT * FROM ({staged_query})
    WHERE contract_id IS NOT NULL AND (source, contract_id) != ('source_c', 'Vertr.-Nr.')
    QUALIFY row_number() OVER (PARTITION BY source, contract_id
                               ORDER BY {sql.desc_nulls_last(f"source_file, {CONTRACT_STATE_COLUMNS}")}) = 1"""


CLEAN_CUSTOMER_VERSIONS = _customer_versions_sql(ALL_STAGED_CUSTOMERS)
CLEAN_CUSTOMERS = current_customers_sql(ALL_STAGED_CUSTOMERS)
CLEAN_CONTRACTS = current_contracts_sql(ALL_STAGED_CONTRACTS)

REPAIR_MOJIBAKE = f"""
WITH compared AS (
    SELECT kundennr, [nachname, ort, strasse] AS old,
           [{_repair_mojibake_sql("nachname")}, {_repair_mojibake_sql("ort")}, {_repair_mojibake_sql("strasse")}] AS new
    FROM raw_source_a_customers
)
SELECT kundennr, new[1] AS nachname, new[2] AS ort, new[3] AS strasse,
       CAST(len([i FOR i IN [1, 2, 3] IF old[i] != new[i]]) AS INTEGER) AS n_repaired
FROM compared
"""

# DuckDB regexes do not support lookahead, so tokenize the street and replace each word's suffix.
NORMALIZE_STREETS = rf"""
SELECT source, customer_id, street,
       coalesce(list_aggregate([regexp_replace(word, '([Ss])tr(?:\.|asse(\.?))$', '\1traße\2')
                                FOR word IN regexp_extract_all(street, '\pL+\.?|\PL')],
                               'string_agg', ''), street) AS street_display,
       {sql.street_key("street")} AS street_key
FROM ({ALL_STAGED_CUSTOMERS}) WHERE source != 'source_b'
"""

SURNAME_VARIANTS = f"""
WITH spellings AS (
    SELECT last_name, {sql.name_key("last_name")} AS name_key, count(*) AS n_records
    FROM ({CLEAN_CUSTOMERS}) WHERE last_name IS NOT NULL GROUP BY last_name
)
SELECT *, first_value(last_name) OVER (PARTITION BY name_key ORDER BY n_records DESC, last_name)
          AS preferred
FROM spellings QUALIFY count(*) OVER (PARTITION BY name_key) > 1
"""

FILL_POSTAL_CODES = rf"""
WITH addresses AS (
    SELECT record_id, postal_code, lower(city) AS city,
           nullif(trim(regexp_replace({sql.street_key("street")}, '(?s)\d.*', ''), ' '), '') AS street
    FROM ({CLEAN_CUSTOMERS})
), votes AS (
    SELECT r.record_id, d.postal_code, count(d.record_id) AS n_votes,
           CASE WHEN r.street = d.street THEN 'street' WHEN r.city = d.city THEN 'city' END AS basis
    FROM addresses r
    LEFT JOIN (FROM addresses WHERE regexp_full_match(postal_code, '\d{{5}}')) d ON r.city = d.city
    WHERE r.postal_code IS NULL GROUP BY ALL
)
SELECT record_id, postal_code, basis, n_votes FROM votes
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY basis DESC, n_votes DESC, postal_code) = 1
"""
