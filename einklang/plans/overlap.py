"""Person overlap between sources, based on ground-truth labels or on name and birth date."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    map_entries,
    map_from_entries,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from einklang import feeds
from einklang.feeds import Feed
from einklang.jobs import job
from einklang.operators.cleaning import current_customers
from einklang.operators.matching import IDENTITY, IDENTITY_FIELDS, select_identities
from einklang.operators.skew import group_by_salted_key
from einklang.sources.inputs import read_raw, read_table
from einklang.storage.warehouse import Warehouse

# Log2 of the nominal entries in each source's theta sketch; the standard error is 0.4%.
OVERLAP_SKETCH_BITS = 16


@job
def person_occurrences(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export a JSON index of each labelled person's customer ids by source."""
    per_source = (
        read_table(spark, data, "customer_labels")
        .groupBy("master_id", "source")
        .agg(sort_array(collect_list("customer_id")).alias("customer_ids"))
    )
    entries = sort_array(collect_list(struct("source", "customer_ids")))
    index = per_source.groupBy("master_id").agg(
        map_from_entries(entries).alias("occurrences"),
        count("*").cast("int").alias("n_sources"),
        bool_or(size("customer_ids") > 1).alias("has_intra_source_duplicate"),
    )
    releases = (warehouse or Warehouse.temporary(spark)).releases(
        "exports/person_occurrences"
    )
    with releases.publishing() as output_dir:
        index.write.json(output_dir)
    entries_type = "ARRAY<STRUCT<source: STRING, customer_ids: ARRAY<STRING>>>"
    exported = spark.read.json(output_dir, index.schema)
    return exported.withColumn(
        "occurrences", map_entries("occurrences").cast(entries_type)
    )


@job
def person_totals(spark: SparkSession, data: str) -> DataFrame:
    """Count labelled persons in total, in multiple sources and with duplicates within a source."""
    return _summarize_labelled_persons(spark, data).agg(
        coalesce(F.sum("n_records"), lit(0)).alias("n_records"),
        count("*").alias("n_persons"),
        count_if(col("n_sources") > 1).alias("n_multi_source"),
        count_if(col("n_records") > col("n_sources")).alias("n_intra_source_duplicate"),
    )


@job
def source_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Count labelled persons by the exact combination of sources they appear in."""
    per_combination = (
        _summarize_labelled_persons(spark, data)
        .groupBy("sources")
        .agg(count("*").alias("n_persons"), F.sum("n_records").alias("n_records"))
    )
    total_persons = F.sum("n_persons").over(Window.partitionBy())
    return per_combination.withColumn("person_share", col("n_persons") / total_persons)


@job
def intra_source_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Find persons with multiple customer ids in one source, matching on name and birth date."""
    return (
        _load_identities(spark, data, feeds.CUSTOMER_FEEDS)
        .groupBy("source", *IDENTITY)
        .agg(
            count("*").alias("n_records"),
            sort_array(collect_list("customer_id")).alias("customer_ids"),
        )
        .filter("n_records > 1")
    )


@job
def migration_gap(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each person is in the core system, the CRM or both, by name and birth date."""
    counts = (
        _load_identities(spark, data, [feeds.CORE_CUSTOMERS, feeds.CRM_CUSTOMERS])
        .groupBy(*IDENTITY)
        .agg(
            count_if(col("source") == feeds.CORE).alias("n_a"),
            count_if(col("source") == feeds.CRM).alias("n_b"),
        )
    )
    presence = (
        "CASE WHEN n_b = 0 THEN 'a_only' WHEN n_a = 0 THEN 'b_only' ELSE 'both' END"
    )
    return counts.withColumn("presence", expr(presence))


@job
def approx_source_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the number of persons shared by each pair of sources using theta sketches."""
    sketch = theta_sketch_agg(xxhash64(*IDENTITY), OVERLAP_SKETCH_BITS).alias("sketch")
    raw = read_raw(spark, data, feeds.CUSTOMER_FEEDS)
    records = current_customers(raw, IDENTITY_FIELDS, keep_copies=True)
    partial_sketches = group_by_salted_key(
        select_identities(records, "source"), "source"
    ).agg(sketch)
    sketches = partial_sketches.agg(
        *(
            theta_union_agg(
                when(col("source") == s, col("sketch")), OVERLAP_SKETCH_BITS
            ).alias(s)
            for s in feeds.SOURCES
        )
    )

    def estimate_overlap(left: str, right: str) -> Column:
        sizes = [theta_sketch_estimate(source) for source in (left, right)]
        intersection_size = theta_sketch_estimate(theta_intersection(left, right))
        return struct(
            lit(left).alias("left_source"),
            lit(right).alias("right_source"),
            sizes[0].alias("approx_left"),
            sizes[1].alias("approx_right"),
            least(intersection_size, *sizes).alias("approx_shared"),
        )

    return sketches.select(
        inline(array(*(estimate_overlap(*p) for p in combinations(feeds.SOURCES, 2))))
    )


def _load_identities(
    spark: SparkSession, data: str, customer_feeds: Iterable[Feed]
) -> DataFrame:
    records = current_customers(read_raw(spark, data, customer_feeds), IDENTITY_FIELDS)
    return select_identities(records, "source", "customer_id")


def _summarize_labelled_persons(spark: SparkSession, data: str) -> DataFrame:
    """Return each person's record count, source count and '+'-separated source names."""
    per_source = (
        read_table(spark, data, "customer_labels")
        .groupBy("master_id", "source")
        .count()
    )
    return per_source.groupBy("master_id").agg(
        F.sum("count").alias("n_records"),
        count("*").alias("n_sources"),
        array_join(sort_array(collect_list("source")), "+").alias("sources"),
    )
