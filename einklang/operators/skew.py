"""Data skew handling: balance tasks when a few keys or files hold most of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from einklang.functions.sql import quote
from einklang.storage.scratch import materialize

# A key with fewer rows than this is not worth salting.
MIN_HOT_ROWS = 1_000
# Only the most frequent keys are salted; any other key holds under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Maximum number of partial sketches per group that the final aggregation stage has to merge.
MAX_LANES = 1_000
# Maximum size of a broadcast Bloom filter, in 64-bit words.
MAX_SIEVE_WORDS = 2**20
# Target number of narrow rows per join or aggregation task. Larger inputs get more tasks, not larger ones.
ROWS_PER_TASK = 500_000

_KEYS_PER_WORD = 4
_SALT_COLUMNS = 2
_SAMPLED_SHARE = 0.001
_SPREAD_FROM_BYTES = 2**18
_SPLIT_BYTES = 32 * 2**20


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files from metadata, or a huge value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def is_single_scan(rows: DataFrame) -> bool:
    """Return whether all rows come from a single scan, as they do for a materialized result."""
    return rows._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate qualifies the DataFrame for an automatic broadcast join."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(rows)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the scanned input size is within the broadcast threshold."""
    return scanned_bytes(rows) <= _broadcast_threshold(rows)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(*tables: DataFrame) -> int | None:
    """Estimate the number of partitions needed for the tables, which should be cheap to count.

    Returns None if one partition per core is enough, leaving the choice to Spark.
    """
    if all(map(fits_one_task, tables)):
        return None
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        sum(table.count() for table in tables) / (cores * ROWS_PER_TASK)
    )
    return cores * tasks_per_core if tasks_per_core > 1 else None


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by a join or grouping key if ``tasks`` is set; see :func:`estimate_partitions`."""
    return rows.repartition(tasks, *key) if tasks else rows


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work.

    Inputs that already have enough splits or files to use the whole cluster are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or not _SPREAD_FROM_BYTES <= scanned_bytes(rows) < cores * _SPLIT_BYTES
    ):
        return rows
    return rows if len(rows.inputFiles()) >= cores else rows.repartition(cores)


def group_by_salted_key(rows: DataFrame, *key: str) -> GroupedData:
    """Group by the key and a partition-based salt, as the first stage of a two-stage aggregation.

    With few keys and large partial results such as sketches, a single stage would leave one task to
    merge the output of every upstream task.
    """
    num_salts = min(MAX_LANES, shuffle_partitions(rows))
    return rows.withColumn("_lane", spark_partition_id() % num_salts).groupBy(
        *key, "_lane"
    )


def frequent_items(
    rows: DataFrame, item_column: str, top_k: int, *key: str
) -> DataFrame:
    """Return each key's ``top_k`` most frequent values as ``item`` and ``count``, with its row ``total``.

    Only sketches are shuffled. The error of each count is less than ``total / (5 * top_k)``.
    """
    sketch_size = 20 * top_k
    partials = group_by_salted_key(rows, *key).agg(
        expr("count(*) AS total"),
        expr(f"approx_top_k_accumulate({item_column}, {sketch_size}) AS sketch"),
    )
    # Combining sketches fails on an empty partition; always having a grouping key prevents that.
    merged = partials.groupBy(*key, lit(True)).agg(
        expr("sum(total) AS total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k}) AS top"
        ),
    )
    return merged.select(*key, inline("top"), "total")


def bucket_index(boundaries: Column, num_boundaries: int, value: Column) -> Column:
    """Count the boundaries less than or equal to the value, by binary search of an ascending array."""
    steps = lit(
        [2**power for power in reversed(range(max(num_boundaries.bit_length(), 1)))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundaries, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def hot_key_condition(
    rows: DataFrame, key: Sequence[str], min_rows: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys that would overload a task, or None if there are none.

    Detection takes one pass over the key columns. Null counts as a key. A key with fewer than
    ``min_rows`` rows (default ``MIN_HOT_ROWS``) is never hot.
    """
    if fits_one_task(rows):
        return None
    key_hash = xxhash64(*key)
    key_counts = frequent_items(
        rows.select(key_hash.alias("key_hash")), "key_hash", MAX_HOT_KEYS
    )
    threshold = (
        f"greatest({min_rows or MIN_HOT_ROWS}, total / {2 * shuffle_partitions(rows)})"
    )
    hot_hashes = [
        row.item for row in key_counts.filter(f"count >= {threshold}").collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate values as a materialized table. Null counts as a value.

    Large inputs are repartitioned before counting, since partial aggregation would make each task hold
    every id in its input files. Hot values skip the shuffle: a sample already shows they are duplicates.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("value").count().filter("count > 1")

    values = rows.select(column).toDF("value")
    if num_partitions := estimate_partitions(values):
        sampled_duplicates = find_duplicates(
            values.sample(_SAMPLED_SHARE, seed=0)
        ).orderBy(desc("count"))
        hot_values = materialize(
            sampled_duplicates.limit(MAX_HOT_KEYS).toDF("hot", "count"), "hot-values"
        )
        remaining = values.join(broadcast(hot_values), expr("value <=> hot"), "anti")
        duplicates = find_duplicates(
            repartition_by_key(remaining, ["value"], num_partitions)
        ).union(hot_values)
    else:
        duplicates = find_duplicates(values)
    return materialize(duplicates.select("value").toDF(column), "repeated-values")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a dimension with few rows per key.

    Fact rows with a hot key are salted across all partitions, and only those keys' dimension rows
    are replicated. Adaptive query execution cannot be relied on here: it does not split a skewed
    join when one side is an aggregate on the join key. A dimension within the broadcast threshold
    is broadcast instead, which avoids the shuffle.

    Args:
        facts: The possibly skewed side.
        dimension: The lookup side.
        key: The join columns, with the same names and types on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keys_like: A DataFrame with a similar key distribution that is cheaper to scan for hot keys.
        tasks: Number of partitions for a non-broadcast join; see :func:`estimate_partitions`.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    key_source = facts if keys_like is None else keys_like
    if fits_one_task(key_source) or is_broadcastable(dimension):
        return facts.join(dimension, list(key), how)
    is_hot = hot_key_condition(key_source, key)
    salt_columns = []
    if is_hot is not None:
        salt_columns.append("_salt")
        facts, dimension = _salt(facts, dimension, key, is_hot, salt_columns[-1])
    on = [*key, *salt_columns]
    return (
        repartition_by_key(facts, on, tasks)
        .join(repartition_by_key(dimension, on, tasks), on, how)
        .drop(*salt_columns)
    )


def sieve(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches for ``keys``, without shuffling them.

    Only the possible matches need an exact join. The split uses a Bloom filter of bounded size, so a
    very large key set adds false positives but never false negatives. Null counts as a key. Both
    inputs are read twice and should be cheap to scan.
    """
    if fits_one_task(rows):
        return rows.filter(lit(False)), rows
    key_hash = xxhash64(*key)
    word_index = pmod(
        shiftright(key_hash, 18),
        min(MAX_SIEVE_WORDS, keys.count() // _KEYS_PER_WORD + 1),
    )
    bits = lit(0).cast("long")
    for shift in (0, 6, 12):
        position = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bits).alias("_bits")),
        "sieve",
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(bits) == bits)
    return rows.join(broadcast(bloom_filter), may_match, "anti"), rows.join(
        broadcast(bloom_filter), may_match, "semi"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides.

    A hot key's rows are salted on the skewed side and replicated on the other, so a key that is hot on
    both is split across all pairs of salts. Hot key detection costs one extra scan of each side.
    """
    is_hot_left = hot_key_condition(left, key)
    is_hot_right = hot_key_condition(right, key)
    salt_columns = []
    if is_hot_left is not None:
        salt_columns.append("_left_salt")
        left, right = _salt(left, right, key, is_hot_left, salt_columns[-1])
    if is_hot_right is not None:
        salt_columns.append("_right_salt")
        right, left = _salt(right, left, key, is_hot_right, salt_columns[-1])
    return left.join(right, [*key, *salt_columns]).drop(*salt_columns)


def _salt(
    rows: DataFrame,
    other_side: DataFrame,
    key: Sequence[str],
    is_hot: Column,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows and replicate the matching rows of ``other_side`` for every salt value."""
    num_salts = 4 * shuffle_partitions(rows)
    # Hashing the partition id spreads even identical rows and is stable across task retries.
    scalar_columns = [
        quote(column)
        for column, dtype in rows.dtypes
        if column not in key and "<" not in dtype
    ]
    row_hash = F.hash(spark_partition_id(), *scalar_columns[:_SALT_COLUMNS])
    salt = when(is_hot, pmod(row_hash, num_salts)).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return rows.withColumn(name, salt), other_side.withColumn(name, all_salts)


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
