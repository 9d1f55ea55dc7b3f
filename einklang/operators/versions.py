"""Deduplication and version history for records that are delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from einklang.operators.skew import (
    bucket_index,
    fits_one_task,
    hot_key_condition,
    join_dimension,
    repeated_values,
    shuffle_partitions,
    sieve,
)

MAX_RANGE_BUCKETS = 1_000


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols`` with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation means each
    task shuffles only one row per key, regardless of the number of versions.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
    )


def drop_exact_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Drop duplicate rows, optimized for tables in which few ids repeat.

    A row with a unique id cannot be a duplicate, so for large, wide tables the shuffle is mostly
    limited to the id column.
    """
    if df.isStreaming or len(df.columns) <= 2 or fits_one_task(df):
        return df.distinct()
    unique_df, candidates_df = sieve(df, repeated_values(df, id_col), [id_col])
    return unique_df.union(candidates_df.distinct())


def exclude_replaced_rows(
    df: DataFrame, updates_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the rows whose key is not in ``updates_df``, using an anti join with minimal shuffling."""
    unmatched_df, candidates_df = sieve(df, updates_df, [key_col])
    return unmatched_df.unionByName(
        join_dimension(
            candidates_df, updates_df.select(key_col).distinct(), [key_col], "left_anti"
        )
    )


def build_version_history(
    df: DataFrame,
    key_col: str,
    order_col: str,
    *,
    keys_like: DataFrame | None = None,
    min_hot_rows: int | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive identical states.

    A new version starts whenever the value columns differ from the previous row. Each output row is
    the first row of a version plus a 1-based ``version_no`` and ``superseded_at``, the ``order_col``
    value at which the next version starts.

    To mitigate skew, hot keys are split into range buckets that are processed in parallel. Values
    needed across bucket boundaries come from aggregates with one row per hot key and bucket.

    Args:
        df: One row per ``key_col`` and ``order_col`` value. Neither column may be null.
        key_col: The column that identifies a record.
        order_col: The column that orders a record's states.
        keys_like: A cheaper-to-scan DataFrame with roughly the same ``key_col`` and ``order_col`` values.
        min_hot_rows: See :func:`hot_key_condition`.
    """
    keys_df = df if keys_like is None else keys_like
    is_hot = hot_key_condition(keys_df, [key_col], min_hot_rows)
    if is_hot is None:
        is_hot, bucket_id = lit(False), lit(0)
    else:
        bucket_id = when(
            is_hot, _range_bucket_id(keys_df.filter(is_hot), order_col)
        ).otherwise(0)

    value_cols = [name for name in df.columns if name not in (key_col, order_col)]
    bucketed_df = df.withColumns({"_state": struct(*value_cols), "_section": bucket_id})
    bucket_keys = [key_col, "_section"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order_col)
    key_window = Window.partitionBy(key_col).orderBy("_section")

    last_states_df = (
        bucketed_df.filter(is_hot)
        .groupBy(*bucket_keys)
        .agg(max_by("_state", order_col).alias("_last"))
    )
    prev_bucket_df = last_states_df.select(
        *bucket_keys, lag("_last").over(key_window).alias("_inherited")
    )
    prev_state = coalesce(lag("_state").over(bucket_window), "_inherited")
    versions_df = (
        bucketed_df.join(broadcast(prev_bucket_df), bucket_keys, "left")
        .withColumn("_starts", ~col("_state").eqNullSafe(prev_state))
        .filter("_starts")
    )

    bucket_stats_df = (
        versions_df.filter(is_hot)
        .groupBy(*bucket_keys)
        .agg(count("*").alias("_versions"), F.min(order_col).alias("_first"))
    )
    offsets_df = bucket_stats_df.select(
        *bucket_keys,
        (F.sum("_versions").over(key_window) - col("_versions")).alias("_before"),
        lead("_first").over(key_window).alias("_next"),
    )
    version_no = row_number().over(bucket_window) + coalesce("_before", lit(0))
    return versions_df.join(broadcast(offsets_df), bucket_keys, "left").select(
        *df.columns,
        version_no.cast("int").alias("version_no"),
        coalesce(lead(order_col).over(bucket_window), "_next").alias("superseded_at"),
    )


def _range_bucket_id(df: DataFrame, order_col: str) -> Column:
    """Return a bucket id that splits the rows into ascending ``order_col`` ranges of similar size."""
    n_buckets = min(MAX_RANGE_BUCKETS, 4 * shuffle_partitions(df))
    sample_df = (
        df.select(order_col)
        .distinct()
        .orderBy(xxhash64(order_col))
        .limit(n_buckets - 1)
    )
    boundaries_json = sample_df.agg(
        to_json(sort_array(collect_list(order_col)))
    ).first()[0]
    boundaries = from_json(
        lit(boundaries_json), ArrayType(df.schema[order_col].dataType)
    )
    return bucket_index(boundaries, n_buckets, col(order_col))
