"""Staging: map every feed to common column names and types, with one output row per input row."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, when

from einklang import feeds
from einklang.feeds import Feed, RawTables
from einklang.functions.conversions import CONVERSIONS, STRICT_CONVERSIONS
from einklang.functions.missing import is_missing
from einklang.functions.sql import literal
from einklang.operators.frames import union_by_name
from einklang.operators.mapping import MappingRule, field_expressions, select_list

STAGING_MODELS: Mapping[Feed, tuple[MappingRule, ...]] = {
    feeds.CORE_CUSTOMERS: (
        MappingRule("customer_id", "kundennr"),
        MappingRule("last_name", "nachname"),
        MappingRule("first_name", "vorname"),
        MappingRule("date_of_birth", "geburtsdatum", "german_date"),
        MappingRule("postal_code", "plz"),
        MappingRule("city", "ort"),
        MappingRule("street", "strasse"),
    ),
    feeds.CRM_CUSTOMERS: (
        MappingRule("customer_id", "customer_id"),
        MappingRule("last_name", "full_name", "before_comma"),
        MappingRule("first_name", "full_name", "after_comma"),
        MappingRule("date_of_birth", "date_of_birth", "iso_date"),
        MappingRule("postal_code", "postal_code"),
        MappingRule("city", "city"),
        MappingRule("email", "email"),
    ),
    feeds.PARTNER_CUSTOMERS: (
        MappingRule("customer_id", "cust_no"),
        MappingRule("first_name", "name", "given_names"),
        MappingRule("last_name", "name", "surname"),
        MappingRule("date_of_birth", "geb_dat", "german_date"),
        MappingRule("street", "adresse", "before_comma"),
        MappingRule("postal_code", "adresse", "address_postal_code"),
        MappingRule("city", "adresse", "address_city"),
        MappingRule("source_file", "source_file"),
    ),
    feeds.CORE_CONTRACTS: (
        MappingRule("contract_id", "vertragsnr", "null_if_missing"),
        MappingRule("customer_id", "kundennr", "null_if_missing"),
        MappingRule("start_date", "beginn", "german_date"),
        MappingRule("category", "typ", "category"),
        MappingRule("amount", "betrag", "german_amount"),
        MappingRule("status", "status", "german_status"),
    ),
    feeds.CRM_CONTRACTS: (
        MappingRule("contract_id", "contract_id", "null_if_missing"),
        MappingRule("customer_id", "customer_id", "null_if_missing"),
        MappingRule("start_date", "start_date", "iso_date"),
        MappingRule("category", "category", "category"),
        MappingRule("amount", "amount", "rounded_amount"),
        MappingRule("status", "status", "english_status"),
    ),
    feeds.PARTNER_CONTRACTS: (
        MappingRule("contract_id", "vertr_nr", "null_if_missing"),
        MappingRule("customer_id", "cust_no", "null_if_missing"),
        MappingRule("start_date", "beginn", "german_date"),
        MappingRule("category", "typ", "category"),
        MappingRule("amount", "betrag", "german_amount"),
        MappingRule("status", "status", "numeric_status"),
        MappingRule("source_file", "source_file"),
    ),
}

# Fields whose conversion can fail on a non-missing value.
TYPED_FIELDS = ("date_of_birth", "start_date", "category", "amount", "status")


def get_staging_rules(
    feed: Feed, fields: Collection[str] | None = None
) -> list[MappingRule]:
    """Return the feed's staging rules, optionally filtered to the given fields."""
    return [
        rule for rule in STAGING_MODELS[feed] if fields is None or rule.field in fields
    ]


def staging_select(
    feed: Feed, fields: Collection[str] | None = None, *, strict: bool = False
) -> list[str]:
    """Return the ``SELECT`` expressions that apply the feed's staging model to its raw table."""
    conversions = STRICT_CONVERSIONS if strict else CONVERSIONS
    return select_list(
        field_expressions(
            get_staging_rules(feed, fields), feed.schema.names, conversions
        )
    )


def stage(feed: Feed, raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Stage a batch or a stream of raw rows. If ``strict``, an invalid date fails the job."""
    return raw_df.selectExpr(*staging_select(feed, strict=strict))


def with_source(feed: Feed, df: DataFrame) -> DataFrame:
    """Prepend a ``source`` column containing the feed's source name."""
    return df.selectExpr(f"{literal(feed.source)} AS source", "*")


def stage_all(raw_tables: RawTables) -> DataFrame:
    """Stage and union several feeds of one dataset, tagging each row with its ``source``."""
    return union_by_name(
        with_source(feed, stage(feed, df)) for feed, df in raw_tables.items()
    )


def stage_or_reject(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Stage raw rows, setting ``rejection`` where a non-missing value could not be converted.

    A rejection holds the whole ``raw`` row and its ``failures`` (field name and raw value).
    """
    staged_df = raw_df.selectExpr("struct(*) AS raw", *staging_select(feed))
    failure_conditions, failure_arrays = [], []
    for rule in get_staging_rules(feed, TYPED_FIELDS):
        raw_value = f"raw.{rule.column}"
        is_numeric = rule.column in feed.numeric
        missing_condition = (
            f"({raw_value} IS NULL)" if is_numeric else is_missing(raw_value)
        )
        reported_value = "CAST(NULL AS STRING)" if is_numeric else raw_value
        failure_struct = f"named_struct('field_name', {literal(rule.field)}, 'raw_value', {reported_value})"
        failure_conditions.append(f"({rule.field} IS NULL AND NOT {missing_condition})")
        failure_arrays.append(
            f"if({failure_conditions[-1]}, array({failure_struct}), array())"
        )
    rejection = struct(
        "raw", expr(f"concat({', '.join(failure_arrays)})").alias("failures")
    )
    return staged_df.withColumn(
        "rejection", when(expr(" OR ".join(failure_conditions)), rejection)
    ).drop("raw")
