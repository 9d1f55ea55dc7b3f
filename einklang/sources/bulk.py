"""Read full exports that are too large for the delivery parsers, using Spark's built-in file sources.

Files can be any size, but all files in one call must share the same layout, and a bad record fails
the job instead of being quarantined. The output follows the raw table schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    concat,
    format_string,
    from_json,
    inline,
    json_object_keys,
    lit,
    raise_error,
    when,
)

from einklang.feeds import Feed
from einklang.functions.missing import null_if_missing
from einklang.functions.sql import quote
from einklang.sources.delimited import split_fields_sql

_CORRUPT_RECORD_COLUMN = "_uneven_record"


def read_csv_export(
    spark: SparkSession, path: str, feed: Feed, *, line_breaks: bool = True
) -> DataFrame:
    """Read semicolon-delimited files as strings, mapping columns by name and adding ``source_file``.

    As with deliveries, short records are padded and missing-value markers become null.

    Args:
        spark: The Spark session.
        path: A file, a directory or a glob pattern such as ``exports/kunden_export*``.
        feed: The feed that the files belong to.
        line_breaks: Whether quoted fields may span lines. If false, files can be split across tasks.
    """
    options = {"sep": ";", "header": True, "escape": '"', "multiLine": line_breaks}
    header = spark.read.options(**options).csv(path).columns
    unknown_titles = [title for title in header if title not in feed.titles]
    if unknown_titles or not header:
        raise ValueError(
            f"{path} has no usable header; unknown titles: {unknown_titles}"
        )

    schema = ", ".join(
        f"{quote(name)} STRING" for name in [*header, _CORRUPT_RECORD_COLUMN]
    )
    reader = spark.read.options(
        **options, enforceSchema=False, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    has_extra_fields = F.expr(
        f"size({split_fields_sql(_CORRUPT_RECORD_COLUMN)}) > {len(header)}"
    )
    error_expr = raise_error(
        concat(lit("record is longer than its header: "), _CORRUPT_RECORD_COLUMN)
    )
    value_exprs = [
        null_if_missing(quote(title)) if title in header else "NULL"
        for title in feed.titles
    ]
    # Reference every column to prevent pruning: Spark only checks the field count if all fields are read.
    pruning_guard = F.hash(*map(quote, header)).cast("string") != ""
    validated_df = reader.csv(path, schema).filter(
        when(has_extra_fields, error_expr).otherwise(pruning_guard)
    )
    return validated_df.selectExpr(
        *(
            f"string({expr}) AS {name}"
            for expr, name in zip(value_exprs, feed.columns, strict=True)
        ),
        "_metadata.file_name AS source_file",
    )


def read_json_lines(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read JSON Lines files and add ``source_file`` to each row.

    The job fails if a line has an unknown key or is not a single record (e.g. a whole wrapped document).
    """
    lines_df = spark.read.text(path).selectExpr(
        "value", "_metadata.file_name AS source_file"
    )
    unknown_keys = array_except(json_object_keys("value"), lit(list(feed.columns)))
    error_message = format_string(
        "a line of %s is no record of known keys: %.200s", "source_file", "value"
    )
    validated_json = when(array_size(unknown_keys) == 0, col("value")).otherwise(
        raise_error(error_message)
    )
    record = from_json(validated_json, feed.schema, {"mode": "FAILFAST"})
    return lines_df.filter(col("value").rlike(r"\S")).select(
        inline(array(record)), "source_file"
    )
