"""Entity resolution: identify customer records that refer to the same person."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    datediff,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    rtrim,
    struct,
    unix_date,
    when,
    xxhash64,
)

from einklang.functions.text import edit_similarity, char_bitmask, name_key, street_key
from einklang.operators.blocking import Blocking, generate_tiled_pairs
from einklang.operators.components import connected_components
from einklang.operators.skew import (
    repartition_by_key,
    is_broadcastable,
    join_dimension,
    estimate_partitions,
)
from einklang.storage.scratch import materialize

BLOCKING = Blocking(
    keys={
        "name_birth": ("name_key", "date_of_birth"),
        "name_postal": ("name_key", "postal_code"),
        "birth_postal": ("date_of_birth", "postal_code"),
        "full_name": ("name_key", "first_key"),
    },
    max_block=20,
)

# Placeholder entered in the source systems for an unknown surname.
UNKNOWN_SURNAME = "Unbekannt"

# Each field's comparison column in with_match_keys(), and its agreement weight.
COMPARISON_COLUMNS = {
    "last_name": "name_key",
    "first_name": "first_key",
    "date_of_birth": "date_of_birth",
    "postal_code": "postal_code",
    "city": "city_key",
    "street": "street_key",
}
FIELD_WEIGHTS = {
    "last_name": 3,
    "first_name": 3,
    "date_of_birth": 3,
    "postal_code": 1,
    "city": 1,
    "street": 1,
}
MATCH_SCORE = 9
# Pairs that score at least this but below MATCH_SCORE go to manual review.
REVIEW_SCORE = 7

SCORE_COLUMNS = tuple(COMPARISON_COLUMNS.values())
FEATURE_COLUMNS = ("source", "last_key", *SCORE_COLUMNS[1:])
IDENTITY_FIELDS = ("last_name", "first_name", "date_of_birth")
IDENTITY = ("name_key", "first_name", "date_of_birth")

_SIMILARITIES = {
    "last_name_sim": "last_key",
    "first_name_sim": "first_key",
    "city_sim": "city_key",
    "street_sim": "street_key",
}
_DATE_PARTS = ("year", "month", "day")


def with_match_keys(records: DataFrame) -> DataFrame:
    """Add normalized match keys to cleaned customer records."""
    return records.withColumns(
        {
            "name_key": name_key("last_name"),
            "last_key": lower("last_name"),
            "first_key": lower("first_name"),
            "city_key": lower("city"),
            "street_key": street_key("street"),
        }
    )


def with_fingerprints(records: DataFrame) -> DataFrame:
    """Apply :func:`with_match_keys` and hash the ``SCORE_COLUMNS`` that are not in a blocking key.

    The 64-bit hashes suffice for equality checks and keep long addresses out of the shuffle.
    """
    hashes = {
        c: expr(f"if({c} IS NULL, NULL, xxhash64({c}))")
        for c in ("city_key", "street_key")
    }
    return with_match_keys(records).withColumns(hashes)


def select_identities(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` followed by ``IDENTITY`` from cleaned records with no null identity field."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in IDENTITY_FIELDS)
    identity = struct(
        name_key("last_name").alias("name_key"),
        lower("first_name").alias("first_name"),
        "date_of_birth",
    )
    # A filter would be pushed down below the cleaning step, which would then run twice per record.
    return records.select(*extra_cols, inline(when(expr(is_complete), array(identity))))


def field_agrees(field: str) -> str:
    """Return a SQL predicate for whether a pair agrees on a field; null if either value is null."""
    return f"(left.{COMPARISON_COLUMNS[field]} = right.{COMPARISON_COLUMNS[field]})"


def rule_score() -> Column:
    """Sum the weights of the agreeing fields for a pair with ``SCORE_COLUMNS``."""
    score_sql = " + ".join(
        f"if({field_agrees(field)}, {weight}, 0)"
        for field, weight in FIELD_WEIGHTS.items()
    )
    return expr(score_sql).alias("score")


def similarity_features() -> list[Column]:
    """Return similarity features for a pair with ``FEATURE_COLUMNS``; null where a value is missing."""

    def get_pair_columns(column: str) -> tuple[Column, Column]:
        return col(f"left.{column}").cast("string"), col(f"right.{column}").cast(
            "string"
        )

    return [
        *(
            edit_similarity(*get_pair_columns(column)).alias(name)
            for name, column in _SIMILARITIES.items()
        ),
        levenshtein(*get_pair_columns("date_of_birth")).alias("birth_distance"),
        expr(field_agrees("postal_code")).alias("same_postal_code"),
        expr("left.source = right.source").alias("same_source"),
    ]


def typo_features() -> list[Column]:
    """Return features that distinguish data entry errors from different people. Requires ``name_key``."""
    left_name = col("left.first_key")
    right_name = col("right.first_key")

    def abbreviates(short: Column, full: Column) -> Column:
        return short.endswith(".") & full.startswith(rtrim(short, lit(".")))

    return [
        expr(field_agrees("last_name")).alias("same_name_key"),
        (name_key(left_name) == name_key(right_name)).alias("same_first_name_key"),
        (abbreviates(left_name, right_name) | abbreviates(right_name, left_name)).alias(
            "first_name_abbreviated"
        ),
        F.abs(datediff("left.date_of_birth", "right.date_of_birth")).alias(
            "birth_days_apart"
        ),
    ]


def outline(struct_col: str) -> Column:
    """Build the numeric summary used by :func:`candidate_prefilter` from a struct of comparison columns."""

    def hash_or_null(text: Column) -> Column:
        return when(text.isNotNull(), xxhash64(text))

    record = col(struct_col)
    return struct(
        *(char_bitmask(record[c]).alias(f"{c}_bits") for c in _SIMILARITIES.values()),
        *(length(record[c]).alias(f"{c}_length") for c in _SIMILARITIES.values()),
        *(
            hash_or_null(record[c]).alias(c)
            for c in ("source", "name_key", "postal_code")
        ),
        hash_or_null(name_key(record.first_key)).alias("first_name_key"),
        record.first_key.endswith(".").alias("abbreviated"),
        unix_date(record.date_of_birth).alias("born"),
        *(
            call_function(part, record.date_of_birth).alias(part)
            for part in _DATE_PARTS
        ),
        char_bitmask(record.date_of_birth.cast("string")).alias("birth_bits"),
    )


def candidate_prefilter(
    build_predicate: Callable[[dict[str, str], dict[str, str]], Column],
) -> Column:
    """Build a predicate on ``left_outline`` and ``right_outline`` that every match satisfies.

    The outlines give exact values for some features and best-case bounds for the rest: each character
    found in only one string costs an edit, as does each differing date part. ``build_predicate`` takes
    SQL for the exact values and the bounds. The cheapest features go first, as they prune most pairs.
    """

    def equals_sql(name: str) -> str:
        return f"left_outline.{name} = right_outline.{name}"

    def min_edits_sql(column: str) -> str:
        left_bits = f"left_outline.{column}_bits"
        right_bits = f"right_outline.{column}_bits"
        return f"greatest(bit_count({left_bits} & ~{right_bits}), bit_count({right_bits} & ~{left_bits}))"

    exact_features = {
        "same_postal_code": equals_sql("postal_code"),
        "same_source": equals_sql("source"),
        "same_name_key": equals_sql("name_key"),
        "same_first_name_key": equals_sql("first_name_key"),
        "birth_days_apart": "abs(left_outline.born - right_outline.born)",
    }
    bounds = {
        name: f"1 - {min_edits_sql(c)} / greatest(left_outline.{c}_length, right_outline.{c}_length, 1)"
        for name, c in _SIMILARITIES.items()
    }
    differing_parts = " + ".join(f"int(NOT {equals_sql(part)})" for part in _DATE_PARTS)
    bounds["birth_distance"] = f"greatest({differing_parts}, {min_edits_sql('birth')})"
    bounds["first_name_abbreviated"] = (
        "int(left_outline.abbreviated) + int(right_outline.abbreviated) > 0"
    )
    coarse_filter = build_predicate(
        {
            name: exact_features[name]
            for name in ("same_postal_code", "birth_days_apart")
        },
        {
            "birth_distance": differing_parts,
            "first_name_abbreviated": bounds["first_name_abbreviated"],
        },
    )
    return coarse_filter & build_predicate(exact_features, bounds)


def score_keys(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``record_id``, ``extra_cols`` and the columns that :func:`find_matches` compares."""
    return with_fingerprints(records).select("record_id", *extra_cols, *SCORE_COLUMNS)


def find_matches(
    records: DataFrame,
    extra_cols: Sequence[str] = (),
    min_score: int = MATCH_SCORE,
    around: DataFrame | None = None,
) -> DataFrame:
    """Return ``left``, ``right`` and ``score`` for pairs that reach ``min_score``, once per shared block.

    Args:
        records: Cleaned records, or their :func:`score_keys`.
        extra_cols: Additional columns to include in ``left`` and ``right``.
        min_score: Minimum score for a pair to be returned.
        around: Score keys of a subset of records. Only blocks containing one of them are paired.
    """
    keyed = (
        records
        if {*SCORE_COLUMNS} <= {*records.columns}
        else with_fingerprints(records)
    )
    candidate_pairs = BLOCKING.meetings(keyed, [*SCORE_COLUMNS, *extra_cols], around)
    return candidate_pairs.select("left", "right", rule_score()).filter(
        col("score") >= min_score
    )


def cluster_pairs(pairs: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Assign an ``entity_id`` to each ``record_id`` in the pairs, linking matches transitively."""
    return connected_components(pairs, node_tasks=num_partitions).toDF(
        "record_id", "entity_id"
    )


def link_oversize_blocks(
    records: DataFrame, match_pairs: Callable[[DataFrame], DataFrame], prefilter: Column
) -> DataFrame:
    """Return id pairs that yield the same clusters as all matches within the oversize blocks would.

    Records are deduplicated on the compared fields, and only the first is paired with the rest of its
    block. The placeholder surname does not identify a person, so it is excluded from blocking here,
    and two records that both have it are not compared.

    Args:
        records: ``record_id``, ``FEATURE_COLUMNS`` and ``name_key`` of cleaned records.
        match_pairs: Takes pairs whose ``left`` and ``right`` hold ``FEATURE_COLUMNS`` and
            ``name_key``, and returns ``left_id`` and ``right_id`` of those that match.
        prefilter: The predicate from :func:`candidate_prefilter`, which every match satisfies. It
            avoids the expensive comparison for the many pairs that share only a name.
    """
    placeholder = name_key(lit(UNKNOWN_SURNAME))
    keyed = records.withColumn("form", struct(*FEATURE_COLUMNS, "name_key"))
    keyed = keyed.withColumn("name_key", nullif("name_key", placeholder))
    members = materialize(BLOCKING.crowds(keyed, ["form"]), "crowds")
    if members.isEmpty():
        return members.selectExpr("record_id AS left_id", "record_id AS right_id")

    aggs = (
        F.min("record_id").alias("record_id"),
        F.max("record_id").alias("last_id"),
        expr("count(*) AS n"),
    )
    deduplicated = materialize(
        members.groupBy(*members.drop("record_id").columns).agg(*aggs), "forms"
    )
    # Duplicates must still be compared: they may have too few populated fields to match.
    duplicate_pairs = deduplicated.filter("record_id < last_id").selectExpr(
        "record_id AS left_id", "last_id AS right_id", "form AS left", "form AS right"
    )
    pairs = generate_tiled_pairs(
        deduplicated, "form", outline("form"), prefilter
    ).unionByName(duplicate_pairs.distinct())
    left_unknown, right_unknown = (
        col(f"{side}.name_key").eqNullSafe(placeholder) for side in ("left", "right")
    )
    linked = cluster_pairs(match_pairs(pairs.filter(~(left_unknown & right_unknown))))
    linked_duplicates = materialize(
        deduplicated.filter("n > 1").join(linked, "record_id"), "linked-copies"
    )
    entity_lookup = materialize(
        linked_duplicates.filter("n > 2").select("form", "entity_id").distinct(),
        "linked-forms",
    )
    return (
        linked.selectExpr("entity_id AS left_id", "record_id AS right_id")
        .union(linked_duplicates.select("entity_id", "last_id"))
        .union(
            join_dimension(members, entity_lookup, ["form"], "inner").select(
                "entity_id", "record_id"
            )
        )
    )


def link_by_rule(records: DataFrame) -> DataFrame:
    """Return the ``entity_id`` of each record with at least one rule-based match."""
    return cluster_pairs(
        find_matches(records).select("left.record_id", "right.record_id"),
        estimate_partitions(records),
    )


def with_entity_id(records: DataFrame, linked: DataFrame) -> DataFrame:
    """Add ``entity_id`` to all records. Unlinked records default to their own ``record_id``."""
    key = ["record_id"]
    partitions = None if is_broadcastable(linked) else estimate_partitions(records)
    joined = repartition_by_key(records, key, partitions).join(
        repartition_by_key(linked, key, partitions), key, "left"
    )
    return joined.withColumn("entity_id", coalesce("entity_id", "record_id"))
