"""Candidate pair generation and scoring for customer entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from einklang import feeds
from einklang.jobs import job
from einklang.operators import matching
from einklang.operators.cleaning import current_customers
from einklang.operators.edit_join import join_within_two_edits
from einklang.operators.frames import constant_table
from einklang.operators.matching import BLOCKING, with_match_keys
from einklang.operators.similar_texts import BAND_LENGTH, find_similar_pairs
from einklang.sources.inputs import read_raw
from einklang.storage.scratch import materialize
from einklang.storage.warehouse import Warehouse

MIN_TEXT_SIMILARITY = 0.8


def load_customer_records(spark: SparkSession, data: str) -> DataFrame:
    """Load the cleaned customer records from all sources."""
    return current_customers(read_raw(spark, data, feeds.CUSTOMER_FEEDS))


@job
def candidate_pairs(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the pairs of records that share a blocking key, and store the oversize blocks."""
    key_columns = {column for columns in BLOCKING.keys.values() for column in columns}
    keys = with_match_keys(load_customer_records(spark, data)).select(
        "record_id", *sorted(key_columns)
    )
    keys = materialize(keys, "blocking-keys")
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.table("resolution/oversize_blocks").replace(BLOCKING.oversize(keys))
    return BLOCKING.pairs(keys)


@job
def oversize_blocks(spark: SparkSession, data: str) -> DataFrame:
    """List the blocking keys that exceed the block size limit and are too common for matching."""
    return BLOCKING.oversize(with_match_keys(load_customer_records(spark, data)))


@job
def block_report(spark: SparkSession, data: str) -> DataFrame:
    """Report block sizes and pairwise comparison counts for each blocking key type."""
    is_oversize = f"size > {BLOCKING.max_block}"
    pair_count = "size * (size - 1) DIV 2"
    agg_exprs = [
        "sum(size) AS n_records",
        "count(*) AS n_blocks",
        "max(size) AS largest_block",
        f"count_if({is_oversize}) AS n_oversize_blocks",
        f"sum(size) FILTER (WHERE {is_oversize}) AS n_oversize_records",
        f"sum({pair_count}) FILTER (WHERE NOT {is_oversize}) AS n_pairs",
        f"sum({pair_count}) FILTER (WHERE {is_oversize}) AS n_pairs_avoided",
    ]
    blocks = BLOCKING.sizes(with_match_keys(load_customer_records(spark, data)))
    report = blocks.groupBy("key_type").agg(*map(expr, agg_exprs))
    key_types = constant_table(
        spark, [(name,) for name in BLOCKING.keys], "key_type STRING"
    )
    return key_types.join(report, "key_type", "left").fillna(0)


@job
def pair_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute the similarity features of every candidate pair."""
    records = with_match_keys(load_customer_records(spark, data))
    pairs = BLOCKING.pairs(
        records, matching.FEATURE_COLUMNS, matching.similarity_features()
    )
    return pairs.drop("key_types")


@job
def score_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Score candidate pairs by field agreement and flag those that reach the match threshold."""
    records = matching.with_fingerprints(load_customer_records(spark, data))
    pairs = BLOCKING.pairs(records, matching.SCORE_COLUMNS, [matching.rule_score()])
    return pairs.drop("key_types").withColumn(
        "is_match", col("score") >= matching.MATCH_SCORE
    )


@job
def legacy_crm_crosswalk(spark: SparkSession, data: str) -> DataFrame:
    """Link core-system and CRM customers one-to-one, keeping only mutual best matches."""
    matches = (
        matching.find_matches(
            load_customer_records(spark, data), ["source", "customer_id"]
        )
        .filter((col("left.source") == feeds.CORE) & (col("right.source") == feeds.CRM))
        .selectExpr(
            "left.customer_id AS a_customer_id",
            "right.customer_id AS b_customer_id",
            "score",
        )
        .distinct()
    )
    # Blocks are small, so each record has few matches and the window partitions stay small.
    for side, other_side in (("a", "b"), ("b", "a")):
        window = Window.partitionBy(f"{side}_customer_id")
        rank_window = window.orderBy(desc("score"), f"{other_side}_customer_id")
        matches = matches.withColumns(
            {
                f"{side}_rank": row_number().over(rank_window),
                f"{side}_partners": count("*").over(window),
            }
        )
    return matches.filter("a_rank = 1 AND b_rank = 1").selectExpr(
        "a_customer_id",
        "b_customer_id",
        "score",
        "a_partners > 1 OR b_partners > 1 AS ambiguous",
    )


@job
def fuzzy_name_join(spark: SparkSession, data: str) -> DataFrame:
    """Join partner and core-system customers on birth date and a name edit distance of at most 2."""

    def load_names(feed: feeds.Feed) -> DataFrame:
        fields = ["last_name", "first_name", "date_of_birth"]
        return current_customers(read_raw(spark, data, [feed]), fields).selectExpr(
            "customer_id AS id",
            "lower(coalesce(first_name || ' ', '') || last_name) AS text",
            "date_of_birth",
        )

    partner_names = load_names(feeds.PARTNER_CUSTOMERS)
    core_names = load_names(feeds.CORE_CUSTOMERS)
    pairs = join_within_two_edits(partner_names, core_names, ["date_of_birth"])
    return pairs.toDF("c_customer_id", "a_customer_id", "distance")


@job
def approx_similar_customers(
    spark: SparkSession, data: str, band_length: int = BAND_LENGTH
) -> DataFrame:
    """Find near-duplicate records by overall text similarity, without a blocking key."""
    fields = ["first_name", "last_name", "date_of_birth", "postal_code", "city"]
    concat_expr = " || ' ' || ".join(f"string({name})" for name in fields)
    records = current_customers(read_raw(spark, data, feeds.CUSTOMER_FEEDS), fields)
    texts = records.selectExpr("record_id AS id", f"lower({concat_expr}) AS text")
    return find_similar_pairs(texts, MIN_TEXT_SIMILARITY, band_length)
