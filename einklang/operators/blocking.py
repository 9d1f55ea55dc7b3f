"""Blocking for record linkage: generate candidate pairs without comparing all records."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from einklang.functions.sql import literals
from einklang.operators.frames import with_pushdown_barrier
from einklang.operators.skew import (
    MAX_HOT_KEYS,
    fits_one_task,
    is_single_scan,
    join_dimension,
    repeated_values,
    shuffle_partitions,
    sieve,
)
from einklang.storage.scratch import materialize

# Approximate number of records on each side of a tile, the unit of work for pairing a large block.
TILE_RECORDS = 2_000
# Target number of records each task sorts and pairs. Larger inputs increase task count, not task size.
RECORDS_PER_TASK = 150_000
# Approximate record count at which a value is considered hot and is no longer sent to a single task.
HOT_RECORDS = 100_000

_BLOCK = ["block_high", "block_low"]
_LANES_PER_TASK = 64


@dataclass(frozen=True)
class Blocking:
    """A set of blocking keys, each grouping records by equality on its columns.

    A record with a null in any of a key's columns is excluded from that key's blocks. Blocks with more
    than ``max_block`` records are oversized: the key value is not selective enough, so they produce no
    pairs and are reported instead. Their records can still be paired on other keys.

    Attributes:
        keys: Mapping of key type to its columns.
        max_block: Maximum size of a block whose records are compared.
    """

    keys: Mapping[str, Sequence[str]]
    max_block: int

    @property
    def key_types(self) -> list[str]:
        """The blocking key names in ascending order."""
        return sorted(self.keys)

    @property
    def key_columns(self) -> list[str]:
        """The distinct columns used by the blocking keys."""
        return list(
            dict.fromkeys(
                column for columns in self.keys.values() for column in columns
            )
        )

    def sizes(self, records: DataFrame) -> DataFrame:
        """Return one row per block with its ``key_type``, ``key`` and ``size``."""
        keys = self._per_key(
            lambda _, columns: f"array({', '.join(f'string({c})' for c in columns)})"
        )
        members = records.selectExpr(f"posexplode({keys}) AS (type_no, key)").filter(
            "key IS NOT NULL"
        )
        sizes = members.groupBy("type_no", "key").agg(count("*").alias("size"))
        key_type = f"array({literals(self.key_types)})[type_no] AS key_type"
        return sizes.selectExpr(key_type, "key", "size")

    def oversize(self, records: DataFrame) -> DataFrame:
        """Return the blocks that exceed ``max_block`` and are excluded from pairing."""
        return self.sizes(records).filter(col("size") > self.max_block)

    def meetings(
        self,
        records: DataFrame,
        extra_cols: Sequence[str] = (),
        around: DataFrame | None = None,
    ) -> DataFrame:
        """Return each candidate pair once per shared block, as ``left`` and ``right`` structs.

        The structs contain ``record_id`` and ``extra_cols``, with the lower ID on the left. If
        ``around`` gives a subset of the records, only blocks containing one of them are paired.

        Pairing takes one shuffle. A rank limit of ``max_block + 1`` is enough to detect oversized
        blocks. For small inputs, records are replicated per block and Spark applies the limit map-side,
        before the shuffle. For large inputs, records are shuffled once per group of keys that share a
        column. In both cases, even a block containing a third of all records adds negligible cost.
        """
        partition_cols, is_probe = _BLOCK, lit(False)
        if not fits_one_task(records if around is None else around):
            members = self._gathered_members(records, extra_cols, around)
            partition_cols = [*_BLOCK, "lane"]
            if around is not None:
                is_probe = col("record_id").isNull()
        else:
            members = self._members(records, extra_cols)
            if around is not None:
                affected_blocks = materialize(
                    self._members(around).select(*_BLOCK).distinct(), "touched-blocks"
                )
                members = join_dimension(members, affected_blocks, _BLOCK, "left_semi")
                around = None
        member = f"struct({', '.join(['record_id', *extra_cols])})"
        window = Window.partitionBy(*partition_cols).orderBy(
            asc_nulls_last("record_id")
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_aggs = {
            "block": collect_list(when(~is_probe, expr(member))).over(full_window),
            "wanted": (
                lit(True)
                if around is None
                else F.max(is_probe).over(full_window) & ~is_probe
            ),
        }
        return (
            members.withColumn("rank", row_number().over(window))
            .filter(f"rank <= {self.max_block + 1}")
            .withColumns(block_aggs)
            .filter(f"wanted AND rank > 1 AND size(block) <= {self.max_block}")
            .selectExpr(
                "type_no",
                "explode(slice(block, 1, rank - 1)) AS left",
                f"{member} AS right",
            )
        )

    def pairs(
        self,
        records: DataFrame,
        extra_cols: Sequence[str] = (),
        comparisons: Sequence[Column] = (),
        wanted: Column | None = None,
    ) -> DataFrame:
        """Return the distinct pairs of records that share a block.

        The output has ``left_id``, ``right_id``, the ``comparisons`` evaluated on the structs from
        :meth:`meetings`, and the ``key_types`` of the shared blocks. Pairs whose structs fail the
        ``wanted`` predicate are filtered out before comparison.

        In large inputs, most pairs are non-matches that share a single key by chance, and their count
        grows faster than the record count. They occur only once, so they skip the deduplication
        shuffle. The result is then backed by materialized tables and is cheap to re-read.
        """
        is_small = fits_one_task(records)
        if not is_small:
            records = self._narrowed(records, extra_cols)
            extra_cols = list(dict.fromkeys([*extra_cols, *self.key_columns]))
        candidates = self.meetings(records, extra_cols).filter(
            lit(True) if wanted is None else wanted
        )
        pair_cols = [
            col("left.record_id").alias("left_id"),
            col("right.record_id").alias("right_id"),
            *comparisons,
            expr("shiftleft(1L, type_no) AS shared"),
        ]
        if is_small:
            distinct_pairs = _merge_pairs(candidates.select(*pair_cols))
        else:
            key_matches = (
                " AND ".join(f"left.{c} = right.{c}" for c in key)
                for key in self.keys.values()
            )
            is_multi_key = (
                expr(" + ".join(f"if({condition}, 1, 0)" for condition in key_matches))
                > 1
            )
            compared = materialize(
                candidates.select(*pair_cols, is_multi_key.alias("several_keys")),
                "meetings",
            )
            distinct_pairs = _merge_pairs_where_needed(
                compared, repeated_values(records, "record_id")
            )
        key_names = f"filter(array({literals(self.key_types)}), (_, i) -> bit_get(shared, i) = 1)"
        return distinct_pairs.withColumn("key_types", expr(key_names)).drop("shared")

    def crowds(self, records: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Return each ``record_id`` with its ``extra_cols``, once per oversized block it belongs to."""
        sizes = self._members(records).groupBy(*_BLOCK).count()
        oversized = materialize(
            sizes.filter(col("count") > self.max_block).drop("count"), "oversize-blocks"
        )
        _, members = sieve(self._members(records, extra_cols), oversized, _BLOCK)
        return join_dimension(members, oversized, _BLOCK, "left_semi")

    def _members(self, records: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        blocks = self._per_key(_block_id)
        return (
            records.selectExpr(
                "record_id", *extra_cols, f"posexplode({blocks}) AS (type_no, block)"
            )
            .filter("block IS NOT NULL")
            .selectExpr("* EXCEPT (block)", "block.*")
        )

    def _narrowed(self, records: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
        """Select the ID, key columns and ``extra_cols``, materializing unless the plan is a single scan."""
        records = records.select(
            *dict.fromkeys(["record_id", *self.key_columns, *extra_cols])
        )
        return (
            records
            if is_single_scan(records)
            else materialize(records, "blocking-keys")
        )

    def _gathered_members(
        self, records: DataFrame, extra_cols: Sequence[str], around: DataFrame | None
    ) -> DataFrame:
        """Return block members, repartitioned so that each block has one shuffle key (``lane``).

        Some oversized blocks are dropped. Each record is shuffled once per key group and exploded into
        the group's keys only after the shuffle. The ``around`` records are included as probe rows with
        a null ID to mark the blocks to pair.
        """
        records = self._narrowed(records, extra_cols)
        n_cores = records.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * max(
            1, math.ceil(records.count() / (n_cores * RECORDS_PER_TASK))
        )
        shuffle_keys = self._trips(records)
        if around is not None:
            records = records.unionByName(
                around.select(*self.key_columns), allowMissingColumns=True
            )
        keyed = records.select("*", inline(shuffle_keys)).filter("types IS NOT NULL")
        keyed = keyed.withColumn("lane", pmod("lane", lit(_LANES_PER_TASK * n_tasks)))
        members = self._members(
            keyed.repartition(n_tasks, "lane"), [*extra_cols, "lane", "types"]
        )
        return members.filter("bit_get(types, type_no) = 1").drop("types")

    def _trips(self, records: DataFrame) -> Column:
        """Build an array of a record's shuffle keys (``lane``), each with a bitmask of key ``types``.

        If a key group's shared value is hot, its keys are shuffled separately. Hot values are detected
        by sampling. A key that is hot on its own is dropped, since its count in the sample alone
        exceeds ``max_block``.
        """

        def hash_group(group: Sequence[int]) -> Column:
            keys = [self.keys[self.key_types[type_no]] for type_no in group]
            shared_cols = [
                column for column in keys[0] if all(column in key for key in keys)
            ]
            not_null = " AND ".join(f"{column} IS NOT NULL" for column in shared_cols)
            return expr(
                f"if({not_null}, xxhash64({_bitmask(group)}L, {', '.join(shared_cols)}), NULL)"
            )

        def build_shuffle_key(group: Sequence[int], condition: Column) -> Column:
            key_struct = struct(
                lit(_bitmask(group)).alias("types"), hash_group(group).alias("lane")
            )
            return when(
                condition
                & hash_group(group).isNotNull()
                & ~hash_group(group).isin(hot_keys),
                key_struct,
            )

        key_groups = self._routes()
        fallbacks = [
            ([type_no], group)
            for group in key_groups
            if len(group) > 1
            for type_no in group
        ]
        hashes = array(
            *map(
                hash_group, [*key_groups, *(single_key for single_key, _ in fallbacks)]
            )
        )
        threshold = 5 * self.max_block
        sample = records.sample(min(1.0, threshold / HOT_RECORDS), seed=0).select(
            explode(hashes).alias("lane")
        )
        counts = (
            sample.dropna().groupBy("lane").count().filter(col("count") > threshold)
        )
        hot_keys = [
            row.lane for row in counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
        ]
        return array(
            *(build_shuffle_key(group, lit(True)) for group in key_groups),
            *(
                build_shuffle_key(single_key, hash_group(group).isin(hot_keys))
                for single_key, group in fallbacks
            ),
        )

    def _routes(self) -> list[list[int]]:
        """Greedily group the key type indices so that the keys in each group share a column."""
        remaining, groups = {
            type_no: self.keys[name] for type_no, name in enumerate(self.key_types)
        }, []
        while remaining:
            ((shared_col, _),) = Counter(
                column for key in remaining.values() for column in key
            ).most_common(1)
            groups.append(
                [type_no for type_no, key in remaining.items() if shared_col in key]
            )
            remaining = {
                type_no: key
                for type_no, key in remaining.items()
                if shared_col not in key
            }
        return groups

    def _per_key(self, build_expr: Callable[[int, Sequence[str]], str]) -> str:
        """Build SQL for an array with one entry per key type, null if any of the key's columns is null."""
        entries = []
        for type_no, name in enumerate(self.key_types):
            not_null = " AND ".join(
                f"{column} IS NOT NULL" for column in self.keys[name]
            )
            entries.append(
                f"CASE WHEN {not_null} THEN {build_expr(type_no, self.keys[name])} END"
            )
        return f"array({', '.join(entries)})"


def generate_tiled_pairs(
    members: DataFrame,
    value_col: str,
    signature: Column | None = None,
    prefilter: Column | None = None,
) -> DataFrame:
    """Return the distinct pairs of members from :meth:`Blocking.crowds` that share a block.

    The output has ``left_id``, ``right_id`` and the two ``value_col`` values as ``left`` and ``right``.
    Each block is hashed into strips, and each pair of strips forms a tile, which spreads a large block
    across all tasks.

    ``signature`` is computed once per member and exposed to ``prefilter`` as ``left_outline`` and
    ``right_outline``. Pairs that fail the prefilter are dropped within the join.
    """
    strips = members.groupBy(*_BLOCK).agg(
        ceil(count("*") / TILE_RECORDS).alias("strips")
    )
    strips = materialize(strips.filter("strips > 1"), "strips")
    prior_window = (
        Window.partitionBy("record_id")
        .orderBy("type_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks = members.select(
        "record_id", "type_no", collect_list(struct(*_BLOCK)).over(prior_window)
    )
    prior_blocks = prior_blocks.toDF("record_id", "type_no", "earlier").filter(
        "size(earlier) > 0"
    )
    prior_blocks = materialize(prior_blocks, "earlier-blocks")
    (extra_strips,) = strips.selectExpr(
        "coalesce(sum(strips * (strips - 1)), 0)"
    ).first()
    n_tiled_rows = members.count() + extra_strips * TILE_RECORDS
    n_tasks = max(
        shuffle_partitions(members), math.ceil(n_tiled_rows / RECORDS_PER_TASK)
    )

    tiled = join_dimension(
        join_dimension(members, strips, _BLOCK), prior_blocks, ["record_id", "type_no"]
    ).fillna(1, ["strips"])
    tiled = tiled.selectExpr(
        "*",
        "pmod(xxhash64(record_id), strips) AS strip",
        "explode(sequence(0L, strips - 1)) AS meets",
    ).selectExpr(
        "*",
        "least(strip, meets) AS left_strip",
        "greatest(strip, meets) AS right_strip",
    )
    tile_keys = [*_BLOCK, "left_strip", "right_strip"]
    tiled = tiled.repartition(n_tasks, *tile_keys)

    def build_join_side(side: str) -> DataFrame:
        # Use explode: a filter would be pushed below the shuffle and prevent exchange reuse between sides.
        side_signature = when(
            expr(f"strip = {side}_strip"),
            array(lit(0) if signature is None else signature),
        )
        side_cols = (
            f"record_id AS {side}_id",
            f"{value_col} AS {side}",
            f"earlier AS {side}_earlier",
        )
        with_signature = tiled.withColumn(f"{side}_outline", explode(side_signature))
        return with_signature.selectExpr(*side_cols, f"{side}_outline", *tile_keys)

    is_ordered = expr("left_strip < right_strip OR left_id < right_id")
    # The lambda makes codegen split a long condition instead of emitting one method too large to optimize.
    shares_prior_block = exists(
        "left_earlier", lambda block: array_contains("right_earlier", block)
    )
    is_first_occurrence = ~shares_prior_block.eqNullSafe(True)
    pairs = build_join_side("left").join(
        build_join_side("right").hint("merge"), tile_keys
    )
    pairs = pairs.filter(
        is_ordered
        & (lit(True) if prefilter is None else prefilter)
        & is_first_occurrence
    )
    return with_pushdown_barrier(pairs.select("left_id", "right_id", "left", "right"))


def _merge_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, combining their ``shared`` bitmasks with a bitwise OR."""
    return pairs.groupBy(*pairs.drop("shared").columns).agg(
        bit_or("shared").alias("shared")
    )


def _merge_pairs_where_needed(pairs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Apply :func:`_merge_pairs` only where duplicates are possible: ``several_keys`` or a duplicate ID."""
    unique, to_merge = (
        pairs.filter(col("several_keys") == flag).drop("several_keys")
        for flag in (False, True)
    )
    if not duplicate_ids.isEmpty():
        for id_col in ("left_id", "right_id"):
            unique, possible_duplicates = sieve(
                unique, duplicate_ids.toDF(id_col), [id_col]
            )
            to_merge = to_merge.union(possible_duplicates)
    return unique.union(materialize(_merge_pairs(to_merge), "merged-meetings"))


def _bitmask(positions: Sequence[int]) -> int:
    return sum(1 << position for position in positions)


def _block_id(type_no: int, columns: Sequence[str]) -> str:
    """Build SQL for a 128-bit key hash that is cheap to sort and unlikely to collide among trillions of keys."""
    high, low = (
        f"xxhash64({salt}, {type_no}, {', '.join(columns)})" for salt in (0, 1)
    )
    return f"named_struct('block_high', {high}, 'block_low', {low})"
