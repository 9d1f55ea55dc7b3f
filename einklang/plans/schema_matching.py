"""Map source columns to canonical fields, using the core system's schema as the reference."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from einklang.feeds import CORE, FEEDS, Feed, feeds_of
from einklang.functions.conversions import rounded_amount
from einklang.functions.sql import quote
from einklang.jobs import job
from einklang.operators.column_matching import ColumnPairs, select_best_match
from einklang.operators.frames import constant_table, union_by_name
from einklang.operators.renamed_columns import (
    drifted_files,
    parse_with_suggestions,
    suggest_columns,
)
from einklang.session import run_concurrently
from einklang.sources.deliveries import filter_feed_files
from einklang.sources.inputs import read_deliveries, read_table
from einklang.sources.vectors import read_word_vectors
from einklang.storage.warehouse import Warehouse

# Maps each core-system column to its canonical field.
CORE_MAPPING = {
    "customers": {
        "kundennr": "customer_id",
        "nachname": "name",
        "vorname": "name",
        "geburtsdatum": "date_of_birth",
        "plz": "address",
        "ort": "address",
        "strasse": "address",
    },
    "contracts": {
        "vertragsnr": "contract_id",
        "kundennr": "contract_customer_ref",
        "beginn": "contract_start_date",
        "typ": "contract_category",
        "betrag": "contract_amount",
        "status": "contract_status",
    },
}
MIN_CONFIDENCE = 0.2


@job
def schema_match_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each CRM and partner column against each core-system column by name and value similarity."""
    return (
        build_raw_column_pairs(spark, data)
        .by_name_and_trigrams()
        .selectExpr(
            "table_name",
            "column_name",
            "known_column AS a_column",
            "name_sim",
            "value_sim",
            "score",
        )
    )


@job
def schema_match(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    of_feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Propose a canonical field for each CRM and partner column, and store the proposals for review."""
    proposals = propose_fields(
        build_raw_column_pairs(spark, data, of_feeds).by_spelling()
    )
    return (
        (warehouse or Warehouse.temporary(spark))
        .table("mapping/proposals")
        .replace(proposals)
    )


@job
def schema_match_embeddings(
    spark: SparkSession, data: str, word_vectors: str
) -> DataFrame:
    """Propose canonical fields by semantic similarity, using pretrained German and English ``.vec`` files."""
    vectors = read_word_vectors(spark, word_vectors)
    return propose_fields(build_raw_column_pairs(spark, data).by_meaning(vectors))


@job
def match_renamed_columns(spark: SparkSession, data: str) -> DataFrame:
    """Suggest a declared column for each unknown header in the core system's files."""
    drift_results = run_concurrently(
        spark,
        *(partial(_detect_header_drift, spark, data, feed) for feed in feeds_of(CORE)),
    )
    suggestions = union_by_name(
        feed_suggestions for _, feed_suggestions in drift_results
    )
    return suggestions.withColumnRenamed("source_file", "file_name")


@job
def recover_renamed_files(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reparse CSV files rejected for unknown headers, using the suggested column mapping.

    Records are written to ``recovered/<raw table>``. Anything that still fails to parse is quarantined.
    """
    warehouse = warehouse or Warehouse.temporary(spark)

    def recover_feed(feed: Feed) -> DataFrame:
        parsed = parse_with_suggestions(
            feed, *_detect_header_drift(spark, data, feed)
        ).drop("outcome")
        records = warehouse.table(f"recovered/{feed.table}").replace(parsed)
        dataset = lit(feed.dataset).alias("dataset")
        return records.select(
            dataset, "source_file", "record_no", "other_cells", *feed.columns
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(recover_feed, feed) for feed in feeds_of(CORE))
        )
    )


def build_raw_column_pairs(
    spark: SparkSession, data: str, of_feeds: Sequence[Feed] = FEEDS
) -> ColumnPairs:
    """Pair the raw tables' actual columns, declared or not, with the core system's columns."""

    def read_as_strings(table: str) -> DataFrame:
        df = read_table(spark, data, table, declared=False).drop("source_file")
        exprs = {
            name: rounded_amount(quote(name)) if dtype == "double" else quote(name)
            for name, dtype in df.dtypes
        }
        return df.selectExpr(
            *(f"string({expr}) AS {quote(name)}" for name, expr in exprs.items())
        )

    table_names = [feed.table for feed in of_feeds]
    tables = run_concurrently(
        spark, *(partial(read_as_strings, name) for name in table_names)
    )
    core_tables = {feed.dataset: feed.table for feed in feeds_of(CORE)}
    reference_tables = {
        feed.table: core_tables[feed.dataset]
        for feed in of_feeds
        if feed.source != CORE
    }
    return ColumnPairs(dict(zip(table_names, tables, strict=True)), reference_tables)


def propose_fields(pairs: DataFrame) -> DataFrame:
    """Map each column to the canonical field of its best match, or null if below ``MIN_CONFIDENCE``."""
    fields = constant_table(
        pairs.sparkSession,
        [
            (feed.table, *entry)
            for feed in FEEDS
            for entry in CORE_MAPPING[feed.dataset].items()
        ],
        "table_name STRING, known_column STRING, field STRING",
    )
    best_matches = select_best_match(pairs, "confidence").join(
        fields, ["table_name", "known_column"], "left"
    )
    field = when(col("confidence") >= MIN_CONFIDENCE, col("field"))
    return best_matches.select(
        "table_name", "column_name", field.alias("canonical_field"), "confidence"
    )


def _detect_header_drift(
    spark: SparkSession, data: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Return the feed's files with unknown headers, and the suggested columns for those headers."""
    drifted = drifted_files(
        feed, filter_feed_files(feed, read_deliveries(spark, data, feed.source))
    )
    return drifted, suggest_columns(feed, drifted, read_table(spark, data, feed.table))
