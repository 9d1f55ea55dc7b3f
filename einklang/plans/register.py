"""Keep master IDs stable across deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from einklang.feeds import CUSTOMER_FEEDS
from einklang.jobs import job
from einklang.operators.frames import constant_table, union_by_name
from einklang.operators.numbering import number_rows
from einklang.operators.skew import join_dimension, sieve
from einklang.plans.entities import entity_members, master_id, assign_master_numbers
from einklang.plans.updates import apply_deliveries
from einklang.session import run_concurrently
from einklang.storage.releases import Releases
from einklang.storage.scratch import materialize
from einklang.storage.warehouse import Warehouse

_RECORD_KEY = ["source", "customer_id"]
_CHANGE_TYPE = """CASE WHEN previous IS NULL THEN 'added' WHEN number IS NULL THEN 'removed'
    WHEN number = previous THEN 'kept' WHEN is_retired THEN 'merged' ELSE 'split' END"""


@job
def carry_master_ids(
    spark: SparkSession, data: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep master IDs stable across deliveries and report how each record's ID changed.

    Each existing master number is a candidate for the entity that now has most of its records, and each
    entity is assigned its lowest candidate. Entities without a candidate get a new, never-used number.
    The release ``resolution/master_register`` holds ``members`` and the ``retired`` numbers with their
    successors. The first run starts from :func:`einklang.plans.entities.assign_master_ids`.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    register = warehouse.releases("resolution/master_register")
    (old_members, retired), new_members = run_concurrently(
        spark,
        partial(_read_register, register, data),
        lambda: entity_members(
            spark, apply_deliveries(spark, data, warehouse, CUSTOMER_FEEDS)
        ),
    )
    old_members = old_members.withColumnRenamed("number", "previous")
    records = materialize(
        old_members.join(new_members.drop("record_id"), _RECORD_KEY, "full"), "moves"
    )
    changes, newly_retired = _renumber(records, retired)
    with register.publishing() as folder:
        changes.select(*_RECORD_KEY, "number").dropna().write.parquet(
            f"{folder}/members"
        )
        retired.union(newly_retired.select("previous", "number")).write.parquet(
            f"{folder}/retired"
        )
    return changes.select(
        *_RECORD_KEY,
        master_id("previous").alias("previous_master_id"),
        master_id("number").alias("master_id"),
        expr(_CHANGE_TYPE).alias("change_type"),
    )


def _renumber(records: DataFrame, retired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each record's new ``number``, and the newly retired ``previous`` numbers with their successors.

    Most entities neither split nor merge, so their records keep their number without a shuffle.
    """
    by_number_and_entity = records.filter("previous IS NOT NULL").groupBy(
        "previous", "entity_id"
    )
    candidates = by_number_and_entity.agg(count("entity_id").alias("held")).groupBy(
        "previous"
    )
    top_entity = F.min(struct(-col("held"), "entity_id")).entity_id.alias("entity_id")
    candidates = materialize(
        candidates.agg(top_entity, count("*").alias("n_parts")), "offers"
    )
    split_or_retired = materialize(
        _find_split_or_retired_numbers(candidates), "disturbed"
    )
    newly_retired = split_or_retired.filter("is_retired")

    # The null key selects newly added records, which have no number yet.
    affected_keys = split_or_retired.select("previous").union(
        records.sparkSession.sql("SELECT bigint(NULL)")
    )
    unchanged, affected = sieve(records, affected_keys, ["previous"])
    affected = materialize(affected, "unsettled")
    assigned = join_dimension(
        affected, newly_retired.select("previous", "is_retired"), ["previous"]
    )
    assigned = join_dimension(
        assigned,
        _assign_entity_numbers(affected, candidates, retired),
        ["entity_id"],
        keys_like=affected,
    )
    assigned = materialize(assigned.drop("entity_id"), "changes")
    unchanged = unchanged.selectExpr(*_RECORD_KEY, "previous", "previous AS number")
    return union_by_name([assigned, unchanged]), newly_retired.select(
        "previous", "number"
    )


def _find_split_or_retired_numbers(candidates: DataFrame) -> DataFrame:
    """Return the split or retired ``previous`` numbers, each with its successor entity's ``number``."""
    # An entity has a conflict if it has several candidate numbers, or one whose records were split.
    conflicts = candidates.groupBy("entity_id").agg(
        F.min("previous").alias("number"), expr("sum(n_parts) > 1 AS is_contested")
    )
    # Keep the null key so that numbers without a successor entity pass the prefilter.
    conflicts = conflicts.filter("is_contested OR entity_id IS NULL").drop(
        "is_contested"
    )
    conflicts = materialize(conflicts, "contested")
    _, possible_conflicts = sieve(candidates, conflicts, ["entity_id"])
    return (
        join_dimension(possible_conflicts, conflicts, ["entity_id"])
        .withColumn("is_retired", expr("entity_id IS NULL OR number != previous"))
        .filter("is_retired OR n_parts > 1")
        .select("previous", "number", "is_retired")
    )


def _assign_entity_numbers(
    records: DataFrame, candidates: DataFrame, retired: DataFrame
) -> DataFrame:
    """Assign each entity in ``records`` its lowest candidate ``number``, or a new one if it has none."""
    requested = records.selectExpr("entity_id", "true AS is_wanted")
    entities = union_by_name(
        [requested, candidates.select("entity_id", "previous")]
    ).filter("entity_id IS NOT NULL")
    entities = entities.groupBy("entity_id").agg(
        F.min("previous").alias("number"), expr("any(is_wanted) AS is_wanted")
    )
    entities = materialize(entities.filter("is_wanted").drop("is_wanted"), "persons")

    used_numbers = candidates.select("previous").union(retired.select("number"))
    (next_number,) = used_numbers.selectExpr("coalesce(max(previous) + 1, 0)").first()
    new_entities = number_rows(
        entities.filter("number IS NULL").select("entity_id"), ["entity_id"]
    ).rows
    new_entities = new_entities.select("entity_id", col("ordinal") + next_number)
    return entities.filter("number IS NOT NULL").union(new_entities)


def _read_register(register: Releases, data: str) -> tuple[DataFrame, DataFrame]:
    """Return the ``number`` of every known record, and the retired numbers."""
    spark = register.spark
    if not register.exists():
        return assign_master_numbers(spark, data), constant_table(
            spark, [], "number BIGINT, successor BIGINT"
        )
    folder = register.current_folder()
    return spark.read.parquet(f"{folder}/members"), spark.read.parquet(
        f"{folder}/retired"
    )
