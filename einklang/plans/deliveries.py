"""Audit and schema drift reports for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from einklang.feeds import CORE, PARTNER, SOURCES, Feed, feeds_of
from einklang.functions.sql import literal, literals
from einklang.jobs import job
from einklang.operators.frames import union_by_name
from einklang.sources import headers
from einklang.sources.delimited import with_header
from einklang.sources.deliveries import (
    FILE_NAME_COLUMNS,
    infer_dataset,
    filter_feed_files,
    parse_deliveries,
)
from einklang.sources.inputs import read_deliveries
from einklang.sources.pages import extract_headers

IGNORED = "ignored"


@job
def delivery_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each file would load, with counts of accepted, too-short and too-long records."""

    def audit_source(source: str) -> DataFrame:
        deliveries_df = read_deliveries(spark, data, source)
        file_name = col(FILE_NAME_COLUMNS[source])
        is_unrecognized = infer_dataset(source, file_name).isNull()
        files_df = deliveries_df.select(
            file_name.alias("source_file"),
            when(is_unrecognized, IGNORED).alias("outcome"),
            when(is_unrecognized, "no feed has this file prefix").alias("reason"),
        )
        parsed_dfs = [
            parse_deliveries(feed, deliveries_df).select(
                "source_file", "outcome", "rejection.reason"
            )
            for feed in feeds_of(source)
        ]
        return union_by_name([files_df, *parsed_dfs]).withColumn("source", lit(source))

    outcome = col("outcome")
    is_file_level = outcome.isin(IGNORED, headers.REFUSED)
    return (
        union_by_name(audit_source(source) for source in SOURCES)
        .groupBy("source", "source_file")
        .agg(
            coalesce(F.max(when(is_file_level, outcome)), lit("loaded")).alias(
                "verdict"
            ),
            F.max(when(is_file_level, col("reason"))).alias("reason"),
            count_if(outcome.isin(headers.LOADED, headers.PADDED)).alias("n_rows"),
            count_if(outcome == headers.PADDED).alias("n_short"),
            count_if(outcome == headers.TOO_LONG).alias("n_long"),
        )
    )


@job
def header_drift(spark: SparkSession, data: str) -> DataFrame:
    """List the delivered header layouts and how each differs from the expected schema."""

    def compare_headers(feed: Feed) -> DataFrame:
        files_df = filter_feed_files(feed, read_deliveries(spark, data, feed.source))
        headers_df = (
            extract_headers(files_df)
            if feed.source == PARTNER
            else with_header(files_df)
        )
        expected = f"array({literals(feed.titles)})"
        return (
            headers_df.groupBy(
                expr("transform(header, title -> coalesce(title, '')) AS header")
            )
            .agg(
                count("header").alias("n_files"),
                F.min("source_file").alias("first_file"),
            )
            .filter("n_files > 0")
            .selectExpr(
                f"{literal(feed.source)} AS source",
                f"{literal(feed.dataset)} AS dataset",
                "*",
                f"array_except({expected}, header) AS missing_titles",
                f"filter(header, t -> NOT array_contains({expected}, t)) AS unknown_titles",
                f"array_intersect(header, {expected}) != array_intersect({expected}, header)"
                " AS reordered",
            )
        )

    return union_by_name(compare_headers(feed) for feed in feeds_of(CORE, PARTNER))
