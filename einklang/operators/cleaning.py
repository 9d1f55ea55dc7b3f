"""Clean raw rows and deduplicate them to the latest record per source and id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json

from einklang.feeds import Feed, RawTables
from einklang.functions.conversions import repair_mojibake
from einklang.functions.missing import is_missing, null_if_missing
from einklang.functions.sql import literal
from einklang.operators.frames import union_by_name
from einklang.operators.staging import get_staging_rules, staging_select, with_source
from einklang.operators.versions import get_latest_records, drop_exact_duplicates

# Both tuples also define the tie-breaking order for versions from the same file.
CUSTOMER_FIELDS = (
    "last_name",
    "first_name",
    "date_of_birth",
    "street",
    "postal_code",
    "city",
    "email",
)
CONTRACT_FIELDS = ("customer_id", "start_date", "category", "amount", "status")

# Placeholder entered in the source systems for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def is_missing_id(feed: Feed) -> str:
    """Return a SQL predicate that matches raw rows without an id."""
    return is_missing(feed.id_column)


def is_header_row(feed: Feed) -> str:
    """Return a SQL predicate that matches page headers loaded as data."""
    if not feed.printed_titles:
        return "false"
    return f"({feed.id_column} <=> {literal(feed.printed_titles[0])})"


def filter_identified_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have an id and are not page headers."""
    return raw_df.filter(f"NOT {is_missing_id(feed)} AND NOT {is_header_row(feed)}")


def reject_unidentified_rows(raw_tables: RawTables) -> DataFrame:
    """Return a ``rejection`` (table name, reason, row as JSON) for each header row or row without an id."""

    def select_rejections(feed: Feed, df: DataFrame) -> DataFrame:
        rejection = struct(
            lit(feed.table).alias("table_name"),
            expr(f"if({is_missing_id(feed)}, 'no id', 'header row')").alias("reason"),
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("content"),
        )
        rejected = df.filter(f"{is_missing_id(feed)} OR {is_header_row(feed)}")
        return rejected.select(rejection.alias("rejection"))

    return union_by_name(select_rejections(feed, df) for feed, df in raw_tables.items())


def repair_customers(staged: DataFrame) -> DataFrame:
    """Repair mojibake, trim spaces and replace placeholders with null in staged customer fields."""
    repair_exprs, nullify_exprs = [], []
    for name in staged.columns:
        if name == "date_of_birth":
            repair_exprs.append(name)
            nullify_exprs.append(
                f"nullif({name}, DATE '{UNKNOWN_BIRTH_DATE}') AS {name}"
            )
        elif name in CUSTOMER_FIELDS:
            repair_exprs.append(f"trim({repair_mojibake(name)}) AS {name}")
            nullify_exprs.append(f"{null_if_missing(name)} AS {name}")
        else:
            repair_exprs.append(name)
            nullify_exprs.append(name)
    return staged.selectExpr(*repair_exprs).selectExpr(*nullify_exprs)


def current_customers(
    raw_tables: RawTables,
    fields: Sequence[str] = CUSTOMER_FIELDS,
    *,
    keep_copies: bool = False,
) -> DataFrame:
    """Return the latest cleaned record per source and customer id, keyed by ``record_id``.

    Columns not in ``fields`` are pruned from scans and shuffles where possible.
    Callers that tolerate exact duplicates can set ``keep_copies`` to avoid a shuffle.
    """
    records = union_by_name(
        _get_latest_records(feed, df, fields, keep_copies)
        for feed, df in raw_tables.items()
    )
    return records.selectExpr(
        "concat(source, ':', customer_id) AS record_id",
        "source",
        "customer_id",
        *_columns_or_null(records, [*fields, "source_file"]),
    )


def current_contracts(
    raw_tables: RawTables, fields: Sequence[str] = CONTRACT_FIELDS
) -> DataFrame:
    """Return the latest canonical row per source and contract id, with the given ``fields``."""
    contracts = union_by_name(
        _get_latest_records(feed, df, fields) for feed, df in raw_tables.items()
    )
    columns = _columns_or_null(contracts, [*fields, "source_file"])
    return contracts.selectExpr("source", "contract_id", *columns)


def _get_latest_records(
    feed: Feed, raw_df: DataFrame, fields: Sequence[str], keep_copies: bool = False
) -> DataFrame:
    """Return the latest record per id, using the cheapest deduplication the table allows.

    A table with ``source_file`` accumulates deliveries, so the latest file takes precedence. A table
    without it is a single snapshot, where rows with the same id can only be exact duplicates.
    """
    is_customer_feed = feed.dataset == "customers"
    key, all_fields = (
        ("customer_id", CUSTOMER_FIELDS)
        if is_customer_feed
        else ("contract_id", CONTRACT_FIELDS)
    )

    def stage_and_clean(
        df: DataFrame, field_names: Sequence[str], *lineage_cols: str
    ) -> DataFrame:
        staged = df.selectExpr(
            *staging_select(feed, [key, *field_names]), *lineage_cols
        )
        return repair_customers(staged) if is_customer_feed else staged

    records = filter_identified_rows(feed, raw_df)
    if "source_file" in records.columns:
        versions = stage_and_clean(records, all_fields, "source_file")
        tiebreakers = [name for name in all_fields if name in versions.columns]
        return with_source(
            feed, get_latest_records(versions, [key], ["source_file", *tiebreakers])
        )
    records = records.select(
        *dict.fromkeys(rule.column for rule in get_staging_rules(feed, [key, *fields]))
    )
    if not (feed.unique_ids or keep_copies):
        records = drop_exact_duplicates(records, feed.id_column)
    return with_source(feed, stage_and_clean(records, fields))


def _columns_or_null(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return select expressions for ``names``, with a null string for columns that no feed supplied."""
    return [
        name if name in df.columns else f"CAST(NULL AS STRING) AS {name}"
        for name in names
    ]
