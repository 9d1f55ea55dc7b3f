"""Parse JSON documents that store their records in an array under a root key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from einklang.feeds import Feed
from einklang.functions.sql import alias_without_pushdown, literal, literals, quote
from einklang.sources.headers import LOADED, NOT_UTF_8, REFUSED, rejection

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_documents(feed: Feed, files: DataFrame) -> DataFrame:
    """Parse documents into one row per record, numbered by ``record_no``, and one per rejected file.

    The whole file is rejected if it is not valid JSON, has no array of objects under the dataset's
    name, or has a record with an undeclared key. Strings are left unchanged; numeric columns accept
    only JSON numbers. Supports streaming input.
    """
    parsed_df = files.selectExpr(
        "file_name AS source_file",
        "content",
        alias_without_pushdown(_parse_json_sql(feed), "parsed"),
    )
    validated_df = parsed_df.selectExpr(
        "source_file",
        "content",
        "size(parsed.documents) = 2 AND get(parsed.documents, 1)._seal = xxhash64(content) AS well_formed",
        "parsed._corrupt_record IS NULL AS well_typed",
        f"get(parsed.documents, 0).{quote(feed.dataset)} AS records",
    ).selectExpr("source_file", "content", "records", _rejection_reason_sql(feed))
    records_df = validated_df.selectExpr(
        "source_file",
        rejection("refusal", "content"),
        "CASE WHEN refusal IS NULL THEN records END AS records",
    ).selectExpr(
        "source_file", "rejection", "posexplode_outer(records) AS (position, record)"
    )
    return records_df.filter(
        "position IS NOT NULL OR rejection IS NOT NULL"
    ).selectExpr(
        *(f"{_field_value_sql(feed, name)} AS {name}" for name in feed.columns),
        "source_file",
        "position + 1 AS record_no",
        f"if(rejection IS NULL, '{LOADED}', '{REFUSED}') AS outcome",
        "rejection",
    )


def _parse_json_sql(feed: Feed) -> str:
    """Return SQL that parses the content inside an envelope to detect trailing text after the document.

    The envelope ends with a hash of the content, so the content cannot close it early.
    Records are parsed as maps to detect undeclared keys. Map values are variants when numbers
    must be distinguished from strings.
    """
    record_type = f"MAP<STRING, {'VARIANT' if feed.numeric else 'STRING'}>"
    document_type = (
        f"STRUCT<{quote(feed.dataset)}: ARRAY<{record_type}>, _seal: BIGINT>"
    )
    schema = f"documents ARRAY<{document_type}>, _corrupt_record STRING"
    envelope_sql = """concat('{"documents": [', content, ', {"_seal": ', string(xxhash64(content)), '}]}')"""
    return f"from_json({envelope_sql}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def _rejection_reason_sql(feed: Feed) -> str:
    keys_sql = "flatten(transform(records, record -> map_keys(record)))"
    unknown_keys_sql = f"array_except({keys_sql}, array({literals(feed.columns)}))"
    return f"""CASE
                 WHEN NOT is_valid_utf8(content) THEN '{NOT_UTF_8}'
                 WHEN well_formed IS NOT TRUE THEN 'not a valid JSON object'
                 WHEN NOT well_typed OR records IS NULL OR exists(records, r -> r IS NULL)
                   THEN {literal(f"no array of records under {feed.dataset}")}
                 WHEN size({unknown_keys_sql}) > 0 THEN 'unknown key: ' || array_join({unknown_keys_sql}, ', ')
               END AS refusal"""


def _field_value_sql(feed: Feed, field_name: str) -> str:
    value_sql = f"record[{literal(field_name)}]"
    if field_name not in feed.numeric:
        return f"CAST({value_sql} AS STRING)"
    is_number = f"schema_of_variant({value_sql}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"CASE WHEN {is_number} THEN try_cast({value_sql} AS DOUBLE) END"
