"""Parse semicolon-delimited files that each have their own header.

Spark's CSV source maps all files in a scan to one header by position, and cannot distinguish a short
record from one with empty fields. Daily deliveries have schema drift, so they are read as one row per
file (``file_name``, ``content``) and parsed with built-in expressions in the task that scans them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from einklang.feeds import Feed
from einklang.functions.missing import null_if_missing
from einklang.functions.sql import alias_without_pushdown, literal
from einklang.sources.headers import (
    NOT_UTF_8,
    map_cells_to_columns,
    header_layout_exprs,
)

# RFC 4180 with ';'. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?(?:[^;\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = literal(
    rf"(?:\A\uFEFF)?+(?!\r?\n|\z)({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)"
)
_TERMINATED_FIELD_PATTERN = literal(rf"((?:{_QUOTED_PATTERN})?[^;]*+);")


def split_records_sql(content_sql: str) -> str:
    """Return SQL that splits a file into records, keeping the header and dropping the BOM and empty lines."""
    return f"regexp_extract_all({content_sql}, {_RECORD_PATTERN}, 1)"


def split_fields_sql(record_sql: str) -> str:
    """Return SQL that splits a record into fields and unquotes them."""
    stripped_sql = "substr(field, 2, length(field) - 2)"
    unquoted_sql = (
        f"""if(field LIKE '"%"', replace({stripped_sql}, '""', '"'), field)"""
    )
    raw_fields_sql = (
        f"regexp_extract_all({record_sql} || ';', {_TERMINATED_FIELD_PATTERN}, 1)"
    )
    return f"""CASE
                 WHEN contains({record_sql}, '"') THEN transform({raw_fields_sql}, field -> {unquoted_sql})
                 ELSE split({record_sql}, ';')
               END"""


def with_header(files: DataFrame) -> DataFrame:
    """Return ``source_file``, ``content`` and the parsed ``header``, which is null for an empty file."""
    first_record_sql = alias_without_pushdown(
        f"nullif(regexp_extract(content, {_RECORD_PATTERN}, 1), '')", "first_record"
    )
    return files.selectExpr(
        "file_name AS source_file", "content", first_record_sql
    ).selectExpr(
        "source_file", "content", f"{split_fields_sql('first_record')} AS header"
    )


def parse_delimited(feed: Feed, files: DataFrame) -> DataFrame:
    """Parse files into one row per data record, numbered by ``record_no``, and one per rejected file.

    Values remain untrimmed strings, but missing-value markers become null. Supports streaming input.
    """
    return parse_with_header(feed, with_header(files))


def parse_with_header(
    feed: Feed, files: DataFrame, reason_sql: str = "refusal", *extra_exprs: str
) -> DataFrame:
    """Parse files using their existing ``header`` column.

    Args:
        feed: The feed that the files belong to.
        files: The output of :func:`with_header`, optionally with a different header and extra columns.
        reason_sql: SQL for a file's rejection reason, overriding the default header validation.
        extra_exprs: Additional select expressions, which may reference a record's ``cells``.
    """
    layout_df = files.selectExpr("*", *header_layout_exprs(feed)).withColumn(
        "refusal", expr(f"if(is_valid_utf8(content), {reason_sql}, '{NOT_UTF_8}')")
    )
    records_sql = f"if(refusal IS NULL, {split_records_sql('content')}, array(content))"
    records_df = (
        layout_df.selectExpr(
            "* EXCEPT (content)", f"posexplode({records_sql}) AS (record_no, record)"
        )
        .filter("record_no > 0 OR refusal IS NOT NULL")
        .selectExpr(
            "*",
            f"CASE WHEN refusal IS NULL THEN {split_fields_sql('record')} END AS cells",
        )
    )
    mapped_df = map_cells_to_columns(
        feed, records_df, ["record_no", *extra_exprs], "record"
    )
    return mapped_df.withColumns(
        {name: expr(null_if_missing(name)) for name in feed.columns}
    )
