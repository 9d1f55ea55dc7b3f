"""Entity resolution jobs that group customer records into persons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    struct,
    when,
    xxhash64,
)

from einklang import feeds
from einklang.functions.formats import format_id
from einklang.jobs import job
from einklang.operators.cleaning import CUSTOMER_FIELDS
from einklang.operators.components import connected_components
from einklang.operators.frames import union_by_name
from einklang.operators.matching import (
    MATCH_SCORE,
    REVIEW_SCORE,
    cluster_pairs,
    link_by_rule,
    find_matches,
    score_keys,
    with_entity_id,
)
from einklang.operators.numbering import number_rows
from einklang.operators.skew import join_dimension, sieve, estimate_partitions
from einklang.operators.survivorship import find_conflicts, build_golden_records
from einklang.plans.pairs import load_customer_records
from einklang.storage.scratch import materialize
from einklang.storage.warehouse import Warehouse


def resolve(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned customer records and the ``entity_id`` mapping for those that have a match."""
    records_df = materialize(load_customer_records(spark, data), "records")
    return records_df, link_by_rule(records_df)


def linked_records(
    spark: SparkSession, data: str, fields: Sequence[str] = CUSTOMER_FIELDS
) -> DataFrame:
    """Return each cleaned record's ids, ``fields`` and ``entity_id`` (null if unmatched), materializing the join."""
    records_df, linked_df = resolve(spark, data)
    projected_df = records_df.select("record_id", "source", "customer_id", *fields)
    unmatched_df, candidates_df = sieve(projected_df, linked_df, ["record_id"])
    return union_by_name(
        [
            materialize(
                candidates_df.join(linked_df, "record_id", "left"), "linked-records"
            ),
            unmatched_df,
        ]
    )


def entity_members(spark: SparkSession, data: str) -> DataFrame:
    """Return the ``record_id``, ``source``, ``customer_id`` and ``entity_id`` of every cleaned record."""
    records_df = materialize(
        score_keys(load_customer_records(spark, data), "source", "customer_id"),
        "score-keys",
    )
    members_df = with_entity_id(
        records_df.select("record_id", "source", "customer_id"),
        link_by_rule(records_df),
    )
    return materialize(members_df, "members")


def assign_master_numbers(spark: SparkSession, data: str) -> DataFrame:
    """Map each ``source`` and ``customer_id`` to its entity's consecutive, 0-based ``number``."""
    members_df = entity_members(spark, data)
    # Each entity id is the id of one of its records, so this filter yields one row per entity.
    numbers_df = number_rows(
        members_df.filter("record_id = entity_id").select("entity_id"), ["entity_id"]
    ).rows
    return join_dimension(members_df, numbers_df, ["entity_id"]).selectExpr(
        "source", "customer_id", "ordinal AS number"
    )


def master_id(number_col: str) -> Column:
    """Format a master number as an id such as ``MC-000042``, preserving nulls."""
    return when(isnotnull(number_col), format_id("MC-", number_col, 6))


@job
def entity_clusters(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each record's entity id, the smallest record id in its cluster of matches."""
    records_df = materialize(
        score_keys(load_customer_records(spark, data)), "score-keys"
    )
    linked_df = link_by_rule(records_df)
    sizes_df = linked_df.groupBy("entity_id").agg(count("*").alias("entity_size"))
    linked_with_size_df = join_dimension(
        linked_df, sizes_df, ["entity_id"], tasks=estimate_partitions(linked_df)
    )
    clusters_df = with_entity_id(records_df.select("record_id"), linked_with_size_df)
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.table("resolution/entities").replace(
        clusters_df.fillna(1, ["entity_size"])
    )


@job
def golden_customers(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one golden record per entity, taking each field from the most reliable source that has it."""
    golden_df = build_golden_records(linked_records(spark, data))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.table("resolution/golden_customers").replace(golden_df)


@job
def assign_master_ids(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Number the entities consecutively and write the crosswalk from source ids to master ids."""
    numbered_df = assign_master_numbers(spark, data)
    crosswalk_df = numbered_df.select(
        "source", "customer_id", master_id("number").alias("master_id")
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.table("resolution/master_ids").replace(crosswalk_df)


@job
def entity_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """List the fields that have conflicting values across an entity's records."""
    records_df, linked_df = resolve(spark, data)
    return find_conflicts(records_df.join(linked_df, "record_id"))


@job
def match_review_queue(spark: SparkSession, data: str) -> DataFrame:
    """List near-matching entity pairs for review, each with its highest-scoring record pair."""
    pairs_df = find_matches(load_customer_records(spark, data), min_score=REVIEW_SCORE)
    pairs_df = pairs_df.selectExpr(
        "left.record_id AS left_id", "right.record_id AS right_id", "score"
    )
    pairs_df = materialize(pairs_df, "close-pairs")
    linked_df = cluster_pairs(
        pairs_df.filter(col("score") >= MATCH_SCORE).drop("score")
    )

    review_df = pairs_df.filter(col("score") < MATCH_SCORE).distinct()
    for side in ("left", "right"):
        review_df = review_df.join(
            linked_df.toDF(f"{side}_id", f"{side}_entity"), f"{side}_id", "left"
        )
    left, right = (
        coalesce(f"{side}_entity", f"{side}_id") for side in ("left", "right")
    )
    best_pair = F.min(struct(-col("score"), "left_id", "right_id", "score"))
    return (
        review_df.filter(left != right)
        .groupBy(
            least(left, right).alias("entity_id"),
            greatest(left, right).alias("other_entity_id"),
        )
        .agg(count("*").alias("n_pairs"), best_pair.alias("closest"))
        .selectExpr(
            "* EXCEPT (closest)", "closest.left_id", "closest.right_id", "closest.score"
        )
    )


@job
def incremental_entities(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    new_source: str = feeds.PARTNER,
) -> DataFrame:
    """Add a source's records to the existing entities, keeping ids stable and never splitting an entity.

    When new records connect existing entities, the smallest existing id is kept and the others are
    logged in ``resolution/entity_merges``. The first run bootstraps entities from the other sources.
    ``previous_entity_id`` is a record's entity before its last change.

    Candidate pairs are generated only for blocks that contain a new or changed record.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    assignments_table = warehouse.table("resolution/stable_entities", key=["record_id"])
    merges_table = warehouse.table("resolution/entity_merges", key=["merged_entity_id"])
    compared_table = warehouse.table("resolution/compared_records", key=["record_id"])
    records_df = materialize(
        score_keys(load_customer_records(spark, data), "source"), "score-keys"
    )
    records_df = records_df.withColumn("digest", xxhash64(*records_df.columns))
    is_new = col("source") == new_source

    if not assignments_table.exists():
        existing_df = records_df.filter(~is_new)
        initial_df = with_entity_id(
            existing_df.select("record_id"), link_by_rule(existing_df)
        )
        assignments_table.replace(
            initial_df.withColumn("previous_entity_id", col("entity_id"))
        )
    if compared_table.exists():
        unprocessed_df = records_df.join(
            compared_table.read(), ["record_id", "digest"], "left_anti"
        )
        unprocessed_df = incoming_df = materialize(unprocessed_df, "arrived")
    else:
        unprocessed_df = records_df
        incoming_df = records_df.filter(is_new)
    links_df = find_matches(
        records_df.withColumn("is_new", is_new), ["is_new"], around=incoming_df
    )
    links_df = links_df.filter("left.is_new OR right.is_new").select(
        "left.record_id", "right.record_id"
    )
    changes_df = _reassign_entities(
        assignments_table.read(), unprocessed_df.select("record_id"), links_df
    )

    # Log merges first: if the job fails before updating assignments, a rerun finds the same changes.
    merged_df = changes_df.filter("record_id = previous_entity_id")
    merges_table.upsert(
        merged_df.selectExpr("previous_entity_id AS merged_entity_id", "entity_id")
    )
    assignments_table.upsert(changes_df)
    compared_table.upsert(unprocessed_df.select("record_id", "digest"))
    return assignments_table.read()


def _reassign_entities(
    assignments_df: DataFrame, incoming_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return the entity assignments that are new or changed after adding the given record links.

    Each existing entity is a single graph node, so the cost scales with the number of new links.
    Records in unaffected entities are shuffled only once, and mostly just their ids.
    """
    # The digit prefix sorts existing entities before new records, so merged entities keep an existing id.
    edges_df = materialize(links_df.toDF("one_id", "other_id"), "links")
    _, linked_df = sieve(
        assignments_df,
        edges_df.selectExpr("explode(array(*)) AS record_id"),
        ["record_id"],
    )
    for side in ("one", "other"):
        entities_df = linked_df.selectExpr(
            f"record_id AS {side}_id", f"'0' || entity_id AS {side}"
        )
        edges_df = edges_df.join(entities_df, f"{side}_id", "left")
        edges_df = edges_df.withColumn(
            side, expr(f"coalesce({side}, '1' || {side}_id)")
        )
    components_df = connected_components(edges_df.select("one", "other"))

    nodes_df = assignments_df.selectExpr(
        "record_id", "entity_id AS previous_entity_id", "'0' || entity_id AS node"
    )
    _, affected_df = sieve(nodes_df, components_df, ["node"])
    unassigned_df = materialize(
        incoming_df.join(assignments_df, "record_id", "left_anti"), "unknown-records"
    )
    nodes_df = affected_df.union(
        unassigned_df.selectExpr("record_id", "NULL", "'1' || record_id")
    )
    reassigned_df = join_dimension(nodes_df, components_df, ["node"]).selectExpr(
        "record_id",
        "substr(coalesce(component, node), 2) AS entity_id",
        "previous_entity_id",
    )
    return materialize(
        reassigned_df.filter("NOT entity_id <=> previous_entity_id"), "changes"
    )
