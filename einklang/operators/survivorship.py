"""Survivorship rules for merging each person's records into a golden record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lower, sort_array

from einklang.feeds import CORE, CRM, PARTNER
from einklang.functions.sql import literals
from einklang.functions.text import street_key
from einklang.operators.cleaning import CUSTOMER_FIELDS

# Ordered by data quality, highest first.
SOURCE_PRIORITY = (CRM, CORE, PARTNER)


def build_golden_records(
    records: DataFrame,
    fields: Sequence[str] = CUSTOMER_FIELDS,
    priority: Sequence[str] = SOURCE_PRIORITY,
) -> DataFrame:
    """Build one golden record per entity, including ``record_ids`` and ``n_sources``.

    Each field takes the first non-null value, with records ranked by source priority and then by id.
    Memory use per entity is constant, except for the list of ids, which is only built if selected.

    Args:
        records: All clean customer records. ``entity_id`` is null for unmatched records, which are
            usually the majority and skip the merge.
        fields: The fields to merge.
        priority: The sources, highest priority first.
    """
    singletons = records.filter("entity_id IS NULL").selectExpr(
        "record_id AS entity_id",
        *fields,
        "array(record_id) AS record_ids",
        "1 AS n_sources",
    )
    ranked = records.filter("entity_id IS NOT NULL").selectExpr(
        "*",
        f"int(array_position(array({literals(priority)}), source)) AS source_rank",
        "chr(source_rank) || record_id AS rank",
    )
    merged = ranked.groupBy("entity_id").agg(
        *(
            expr(f"min_by({field}, if({field} IS NULL, NULL, rank)) AS {field}")
            for field in fields
        ),
        sort_array(collect_list("record_id")).alias("record_ids"),
        expr("bit_count(bit_or(shiftleft(1L, source_rank))) AS n_sources"),
    )
    return singletons.union(merged)


def find_conflicts(resolved_df: DataFrame) -> DataFrame:
    """Return the distinct normalized ``variants`` for each entity and field that has more than one."""
    normalized_fields = {
        name: lower(col(name).cast("string")) for name in CUSTOMER_FIELDS
    }
    normalized_fields["street"] = street_key("street")
    return (
        resolved_df.withColumns(normalized_fields)
        .unpivot("entity_id", list(normalized_fields), "field_name", "form")
        .filter("form IS NOT NULL")
        .groupBy("entity_id", "field_name", "form")
        .count()
        .groupBy("entity_id", "field_name")
        .agg(
            sort_array(collect_list("form")).alias("variants"),
            F.sum("count").alias("n_records"),
        )
        .filter("size(variants) > 1")
    )
