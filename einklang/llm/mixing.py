"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

Sampling a source at 1.3 times its word count requires 1.3 copies of each document. Rounding each
independently would miss the target by many documents. Instead, unrounded documents are paired, and
probability mass is randomly transferred between them, preserving their expected word counts, until
one has an integer copy count. The other moves up a reduction tree and is paired again, so each
source ends with a single unrounded document and its word count is otherwise exact.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from einklang.llm.corpus import min_row
from einklang.llm.words import extract_words
from einklang.operators.frames import union_by_name
from einklang.operators.numbering import number_rows
from einklang.operators.skew import hot_key_condition, join_dimension
from einklang.storage.scratch import materialize

_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        weights: Positive weights for the sources in code point order, nulls last. The weights are
            cycled if there are more sources than weights.
        total: Target word count of the mix, as a multiple of the input word count.
        max_copies: Maximum number of copies of a source and of each of its documents. A source's
            shortfall is redistributed among the others by weight.
        seed: Random seed for a reproducible mix. Row order and partitioning affect the result only
            if thousands of rows have the same id and text.
        fan_in: Number of documents per node of the reduction tree.
    """

    weights: Sequence[float]
    total: float = 1.0
    max_copies: int = 1
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        if (
            min(self.weights) <= 0
            or self.total < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(f"not a usable recipe: {self}")


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    Returns one row per input row, with ``doc_id``, ``source``, ``text_hash``, the document's
    ``size`` in words, and its source's ``source_size`` and ``target``. Each source deviates from its
    target by at most half of one document.

    Null is treated as a regular source. Documents without words are never sampled. Rows with a null
    or duplicate id count as separate documents. Other columns are ignored, and empty input produces
    empty output.
    """
    size = F.size(extract_words("text")).cast("long").alias("size")
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(
        documents.select("doc_id", "source", _text_hash(), size, row_no), "sizes"
    )
    targets, max_source_rows = _compute_source_targets(doc_sizes, config)
    # Heavily duplicated rows would all hash to the same leaf, so salt them with their row number.
    is_hot_key = hot_key_condition(doc_sizes, ["doc_id", "text_hash"])
    salt = [] if is_hot_key is None else [when(is_hot_key, col("row_no"))]
    with_targets = (
        join_dimension(
            doc_sizes.withColumn("group", struct("source")), targets, ["group"], "inner"
        )
        .withColumn("expected", expr("if(size > 0, target / source_size, 0)"))
        .withColumn("draw", xxhash64(lit(config.seed), "doc_id", "text_hash", *salt))
    )
    pending = with_targets.selectExpr(
        *doc_sizes.drop("row_no").columns,
        "source_size",
        "target",
        "floor(expected) AS copies",
        "(expected - floor(expected)) * size AS mass",
        "draw",
        f"pmod(draw, ceil(rows / {config.fan_in})) AS node",
    )

    rounded, n_nodes = [], max_source_rows
    while not rounded or n_nodes > 1:
        level = materialize(_reduce_nodes(pending), "rounding")
        rounded.append(level.where("mass IS NULL"))
        pending = level.where("mass IS NOT NULL").withColumns(
            {"node": expr(f"node DIV {config.fan_in}"), "draw": xxhash64("draw")}
        )
        n_nodes = -(-n_nodes // config.fan_in)
    rounded_to_nearest = pending.withColumn(
        "copies", expr("copies + int(2 * mass > size)")
    )
    return union_by_name([*rounded, rounded_to_nearest]).drop("mass", "draw", "node")


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``documents``, unchanged, repeated as specified by :func:`plan_mix`.

    Rows with the same id, source and text are interchangeable and are all represented by their
    :func:`min_row`.
    """
    key = struct("doc_id", "source", "text_hash").alias("key")
    plan = plan_mix(documents, config).where("copies > 0").select(key, "copies")
    rows = documents.select("doc_id", "source", _text_hash(), struct("*").alias("row"))
    deduplicated = rows.groupBy(key).agg(min_row())
    return join_dimension(plan, deduplicated, ["key"], "inner").selectExpr(
        "inline(array_repeat(row, int(copies)))"
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return ``rows``, ``source_size`` and ``target`` per source, and the maximum source row count."""
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    ranked = number_rows(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    ).rows
    weights = lit([float(weight) for weight in config.weights])
    sources = ranked.withColumn("weight", weights[col("ordinal") % len(config.weights)])

    # Water-filling: raise the words per unit of weight until the uncapped sources cover the remainder.
    capacity = col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * config.total - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight, max_source_rows = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight")))),
            F.max("rows"),
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(capacity, col("weight") * words_per_weight).alias("target")
    return (
        sources.select(struct("source").alias("group"), "rows", "source_size", target),
        max_source_rows or 0,
    )


def _reduce_nodes(pending: DataFrame) -> DataFrame:
    """Round all but one row in each tree node. Rounded rows have a null ``mass``."""
    schema = to_arrow_schema(pending.schema.toNullable())

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reduced = (
            row
            for _, node in groupby(rows, itemgetter("source", "node"))
            for row in pivot(node)
        )
        while chunk := list(islice(reduced, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    ordered = pending.repartition("source", "node").sortWithinPartitions(
        "source", "node", "draw"
    )
    return ordered.mapInArrow(reduce_partition, pending.schema.toNullable())


def pivot(rows: Iterable[dict]) -> Iterator[dict]:
    """Apply sequential pivotal rounding, holding two rows at a time. The last row yielded is unrounded.

    A row's ``mass`` is its ``size`` times its probability of an extra copy. Each pairwise step
    preserves the sum of the two masses and the expected value of each.
    """
    rows = iter(rows)
    carry = next(rows)
    rng = random.Random(carry["draw"])
    for row in rows:
        gain = min(carry["size"] - carry["mass"], row["mass"])
        loss = min(row["size"] - row["mass"], carry["mass"])
        recipient, donor = (
            (carry, row) if rng.random() * (gain + loss) < loss else (row, carry)
        )
        surplus = recipient["mass"] + donor["mass"] - recipient["size"]
        if surplus >= 0:
            yield recipient | {
                "copies": recipient["copies"] + (recipient["size"] > 0),
                "mass": None,
            }
            carry = donor | {"mass": surplus}
        else:
            yield donor | {"mass": None}
            carry = recipient | {"mass": recipient["mass"] + donor["mass"]}
    yield carry
