"""DuckDB SQL equivalents of the staging jobs."""

from __future__ import annotations

from einklang import feeds
from einklang.feeds import Feed
from einklang.plans import common_sql as sql

_PARTICLE_PATTERN = "(?:von|van|de|der|zu|ter|vom)"
_SURNAME_EXPR = f"nullif(regexp_extract(name, '(?:^| )((?:{_PARTICLE_PATTERN} )*[^ ]+(?: {_PARTICLE_PATTERN})*)$', 1), '')"


def _category_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(lower({column}), 'typ(e_)? ?[abc]')
        THEN 'Typ ' || upper(right({column}, 1)) END"""


FIELD_EXPRS = {
    feeds.CORE_CUSTOMERS: {
        "customer_id": "kundennr",
        "last_name": "nachname",
        "first_name": "vorname",
        "date_of_birth": sql.german_date("geburtsdatum"),
        "postal_code": "plz",
        "city": "ort",
        "street": "strasse",
    },
    feeds.CRM_CUSTOMERS: {
        "customer_id": "customer_id",
        "last_name": "string_split(full_name, ', ')[1]",
        "first_name": "string_split(full_name || ', ', ', ')[2]",
        "date_of_birth": sql.iso_date("date_of_birth"),
        "postal_code": "postal_code",
        "city": "city",
        "email": "email",
    },
    feeds.PARTNER_CUSTOMERS: {
        "customer_id": "cust_no",
        "first_name": f"trim(substr(name, 1, length(name) - length({_SURNAME_EXPR})), ' ')",
        "last_name": _SURNAME_EXPR,
        "date_of_birth": sql.german_date("geb_dat"),
        "street": "string_split(adresse, ', ')[1]",
        "postal_code": r"regexp_extract_all(adresse, ', (\d{5}) ', 1)[1]",
        "city": r"regexp_extract_all(adresse, '(?s), \d{5} (.*)', 1)[1]",
        "source_file": "source_file",
    },
    feeds.CORE_CONTRACTS: {
        "contract_id": sql.present("vertragsnr"),
        "customer_id": sql.present("kundennr"),
        "start_date": sql.german_date("beginn"),
        "category": _category_sql("typ"),
        "amount": sql.german_amount("betrag"),
        "status": "CASE status WHEN 'aktiv' THEN 'active' WHEN 'gekuendigt' THEN 'cancelled' END",
    },
    feeds.CRM_CONTRACTS: {
        "contract_id": sql.present("contract_id"),
        "customer_id": sql.present("customer_id"),
        "start_date": sql.iso_date("start_date"),
        "category": _category_sql("category"),
        "amount": sql.rounded_amount("amount"),
        "status": "CASE WHEN status IN ('active', 'cancelled') THEN status END",
    },
    feeds.PARTNER_CONTRACTS: {
        "contract_id": sql.present("vertr_nr"),
        "customer_id": sql.present("cust_no"),
        "start_date": sql.german_date("beginn"),
        "category": _category_sql("typ"),
        "amount": sql.german_amount("betrag"),
        "status": "CASE status WHEN '1' THEN 'active' WHEN '0' THEN 'cancelled' END",
        "source_file": "source_file",
    },
}

_TYPED_COLUMNS = {
    "geburtsdatum": "date_of_birth",
    "date_of_birth": "date_of_birth",
    "geb_dat": "date_of_birth",
    "beginn": "start_date",
    "start_date": "start_date",
    "typ": "category",
    "category": "category",
    "betrag": "amount",
    "amount": "amount",
    "status": "status",
}


def staged(feed: Feed, subquery: str | None = None, *extra_exprs: str) -> str:
    """Build the staging query over the feed's raw table, or over a subquery with the same schema."""
    fields = [
        f"{expression} AS {name}" for name, expression in FIELD_EXPRS[feed].items()
    ]
    return f"SELECT {', '.join([*fields, *extra_exprs])} FROM {f'({subquery})' if subquery else feed.table}"


def _staged_with_source_sql(feed: Feed) -> str:
    return f"SELECT '{feed.source}' AS source, * FROM ({staged(feed)})"


STAGE_A_CUSTOMERS = staged(feeds.CORE_CUSTOMERS)
STAGE_B_CUSTOMERS = staged(feeds.CRM_CUSTOMERS)
STAGE_C_CUSTOMERS = staged(feeds.PARTNER_CUSTOMERS)
STAGE_A_CONTRACTS = staged(feeds.CORE_CONTRACTS)
STAGE_B_CONTRACTS = staged(feeds.CRM_CONTRACTS)
STAGE_C_CONTRACTS = staged(feeds.PARTNER_CONTRACTS)
ALL_STAGED_CUSTOMERS = sql.union_all(map(_staged_with_source_sql, feeds.CUSTOMER_FEEDS))
ALL_STAGED_CONTRACTS = sql.union_all(map(_staged_with_source_sql, feeds.CONTRACT_FEEDS))

STAGED_CUSTOMERS = f"""
SELECT source, customer_id, last_name, first_name, date_of_birth, street, postal_code, city, email,
       source_file
FROM ({ALL_STAGED_CUSTOMERS})
"""

STAGING_REJECTS = sql.union_all(
    f"""SELECT '{feed.table}' AS table_name, {feed.id_column} AS raw_id, '{field}' AS field_name,
               {"CAST(NULL AS VARCHAR)" if column in feed.numeric else column} AS raw_value
        FROM {feed.table}
        WHERE ({FIELD_EXPRS[feed][field]}) IS NULL
          AND {column if column in feed.numeric else sql.present(column)} IS NOT NULL"""
    for feed in feeds.FEEDS
    for column, field in _TYPED_COLUMNS.items()
    if column in feed.columns
)

MAPPED_CONTRACTS = sql.union_all(f"""SELECT '{feed.source}' AS source,
               {FIELD_EXPRS[feed]["contract_id"]} AS contract_id,
               {FIELD_EXPRS[feed]["customer_id"]} AS customer_id,
               {FIELD_EXPRS[feed]["start_date"]} AS start_date,
               {sql.present(feed.columns[3])} AS category_code,
               {FIELD_EXPRS[feed]["amount"]} AS amount,
               {sql.present("status")} AS status_code,
               {FIELD_EXPRS[feed].get("source_file", "CAST(NULL AS VARCHAR)")} AS source_file
        FROM {feed.table}""" for feed in feeds.CONTRACT_FEEDS)

DECODE_CONTRACT_CODES = sql.union_all(
    f"""SELECT '{feed.source}' AS source, r.{feed.id_column} AS contract_id,
               c.meaning AS category, s.meaning AS status,
               (c.code IS NULL AND NOT {sql.is_missing(f"r.{feed.columns[3]}")})
                 OR (s.code IS NULL AND NOT {sql.is_missing("r.status")}) AS has_unknown_code
        FROM {feed.table} r
        LEFT JOIN contract_codes c
          ON c.source = '{feed.source}' AND c.field_name = 'category' AND c.code = r.{feed.columns[3]}
        LEFT JOIN contract_codes s
          ON s.source = '{feed.source}' AND s.field_name = 'status' AND s.code = r.status"""
    for feed in feeds.CONTRACT_FEEDS
)
