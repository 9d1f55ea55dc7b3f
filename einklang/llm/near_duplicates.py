"""Near-duplicate detection using min-max hashing, with candidates verified on full shingle sets.

1. Compute all signatures in one pass. Exact duplicates are linked to their smallest id immediately
   and excluded from further comparison.
2. A bucket's leader is its smallest id, and buckets with the same leader form a candidate group
   (``site``). A document is therefore shuffled once per leader rather than once per band.
3. Split each site into bounded partitions (``cell``) that all include its most representative member.
   A task compares the full sets in a cell and returns a spanning forest of the matches. Most sites
   fit in a single cell.
4. In larger sites, members that step 3 placed in the largest component need no comparison with each
   other. The remaining members, the *probes*, are compared with all their possible matches in bounded
   cells. Counting the shingles exclusive to a probe prunes most or all of those candidates.

No candidate is missed, and the cost of a near-duplicate group is linear in its size. Only probes made
entirely of shared shingles remain quadratic, and that work is distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from einklang.llm.corpus import min_row
from einklang.llm.shingles import (
    MinMaxHashing,
    intersection_sizes,
    shingle_sets,
    find_exclusive_owners,
)
from einklang.llm.words import map_texts, iter_slices
from einklang.operators.components import connected_components
from einklang.operators.skew import join_dimension
from einklang.storage.scratch import materialize

# Ratio between consecutive logarithmic bins of set size (the ``grade`` column).
_SIZE_STEP = 1.01


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle; see :func:`shingle_sets`.
        min_percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        hashing: LSH banding settings. The default suits thresholds of 80 percent and above.
        block_rows: Approximate number of documents per block. A cell holds one or two blocks.
        block_shingles: Approximate shingle limit per block, which keeps blocks of long documents small.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashing: MinMaxHashing = MinMaxHashing()
    block_rows: int = 128
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            min(
                self.shingle_words,
                self.min_percent,
                self.block_rows,
                self.block_shingles,
            )
            < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    def signature(self, text: str) -> Column:
        """Return a struct of the text's ``n_shingles`` and its ``buckets``, one per band."""
        return map_texts(text, self.sign, "n_shingles long, buckets array<long>")

    def load(self) -> Column:
        """Return an aggregate of the block capacity that rows use. Each block holds ``block_shingles``."""
        min_row_load = lit(self.block_shingles // self.block_rows)
        return F.sum(
            least(greatest("n_shingles", min_row_load), lit(self.block_shingles))
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``n_shingles`` and ``buckets`` for an array of non-null texts."""
        sets = shingle_sets(texts, self.shingle_words)
        buckets = pa.FixedSizeListArray.from_arrays(
            self.hashing.buckets(sets).ravel(), self.hashing.bands
        )
        fields = [
            pa.array(map(len, sets), pa.int64()),
            buckets.cast(pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "buckets"])

    def spanning_links(self, cell: pa.Table) -> pa.Table:
        """Return edges between ``node`` values that span each component of the cell's similarity graph."""
        texts = cell["text"].combine_chunks()
        overlap = intersection_sizes(
            [
                s
                for chunk in iter_slices(texts)
                for s in shingle_sets(chunk, self.shingle_words)
            ]
        )
        sizes = overlap.diagonal()
        adjacency = 100 * overlap >= self.min_percent * (
            sizes[:, None] + sizes - overlap
        )
        roots = np.arange(len(adjacency))
        while not np.array_equal(
            min_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
        ):
            roots = min_roots[min_roots]
        nodes = cell["node"].to_numpy()
        edges = np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]
        return pa.table(list(edges.T), ["one", "other"])


def find_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words never match. Neither do rows with a null id, which get a null
    component and are kept. Rows that share an id form one document with the matches of all its texts.
    Other columns are ignored, and empty input produces empty output.
    """
    signatures, components = _cluster_documents(documents, config)
    with_components = join_dimension(
        signatures.select("doc_id", "n_shingles"), components, ["doc_id"]
    )
    return with_components.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, unchanged.

    Rows with the same id and text are deduplicated to their :func:`min_row`.
    """
    _, components = _cluster_documents(documents, config)
    duplicate_ids = components.filter("component != doc_id").select("doc_id")
    rows = documents.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    retained_rows = join_dimension(rows, duplicate_ids, ["doc_id"], "left_anti")
    return retained_rows.groupBy("doc_id", "text_hash").agg(min_row()).select("row.*")


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the row signatures and the ``component`` of each ``doc_id`` that has a match."""
    texts = documents.select(col("doc_id").cast("long"), "text")
    digest = unhex(sha2("text", 256)).alias("digest")
    signatures = texts.select(
        "doc_id", digest, config.signature("text").alias("signed")
    )
    signatures = materialize(
        signatures.select("doc_id", "digest", "signed.*"), "signatures"
    )
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")

    exact_duplicates = _with_group_leader(eligible.select("doc_id", "digest"), "digest")
    exact_duplicates = materialize(
        exact_duplicates.filter("doc_id != leader"), "copies"
    )
    members = materialize(_assign_sites(eligible, exact_duplicates), "members")
    representative = F.max(struct("company", "doc_id")).doc_id.alias("hub")
    n_blocks = ceil(config.load() / config.block_shingles).alias("blocks")
    size_aggs = [count("*").alias("rows"), F.sum("n_shingles").alias("n_shingles")]
    sites = members.groupBy("site").agg(*size_aggs, n_blocks, representative)
    sites = materialize(sites.filter("rows > 1"), "sites")

    site_list = collect_list(struct("site", "blocks", "hub")).alias("sites")
    sites_by_doc = members.join(sites, "site").groupBy("doc_id").agg(site_list)
    candidates = texts.join(sites_by_doc, "doc_id").dropDuplicates(["doc_id", "text"])
    candidates = materialize(
        candidates.withColumn("text_no", monotonically_increasing_id()), "candidates"
    )
    assigned_block = "array(pmod(xxhash64(site, doc_id), blocks))"
    cells = candidates.selectExpr("doc_id", "text", "inline(sites)").selectExpr(
        "doc_id AS node",
        "text",
        "site",
        f"explode(if(doc_id = hub, sequence(0, blocks - 1), {assigned_block})) AS cell",
    )
    components = _compute_components(
        exact_duplicates.select("doc_id", "leader"), cells, config
    )

    (n_shingles,) = sites.filter("blocks > 1").agg(F.sum("n_shingles")).first()
    if n_shingles:
        large_site_texts = candidates.filter("exists(sites, site -> site.blocks > 1)")
        n_shards = math.ceil(n_shingles / config.block_shingles)
        exclusive_counts = _count_exclusive_shingles(
            large_site_texts, config.shingle_words, n_shards
        )
        roles = materialize(
            _assign_probe_roles(large_site_texts, exclusive_counts, components, config),
            "roles",
        )
        components = _compute_components(
            components, _build_probe_cells(roles, large_site_texts, config), config
        )
    return signatures, components


def _with_group_leader(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key spans multiple documents, adding the ``leader`` (smallest id) and row ``count``.

    Both sides of the join are plain tables, so adaptive query execution can split skewed partitions.
    """
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last"),
        count("*").alias("count"),
    )
    return df.join(
        materialize(key_stats.filter("leader < last").drop("last"), "leaders"), key
    )


def _assign_sites(eligible: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Return a row per ``site`` for each document that shares a bucket, excluding exact duplicates.

    ``company`` is the total size of a document's buckets. It is highest for the original from which a
    group of near-duplicates was derived.
    """
    buckets = _with_group_leader(
        eligible.select("doc_id", explode("buckets").alias("bucket")), "bucket"
    )
    sites_by_doc = buckets.groupBy("doc_id").agg(
        collect_set("leader").alias("sites"), F.sum("count").alias("company")
    )
    originals = eligible.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
    with_sizes = sites_by_doc.join(
        originals.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")),
        "doc_id",
    )
    return with_sizes.selectExpr(
        "doc_id", "n_shingles", "company", "explode(sites) AS site"
    )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, n_shards: int
) -> DataFrame:
    """Count the shingles of each ``text_no`` that occur in no other text, as ``private``.

    Shingles are deduplicated within each chunk of texts before being shuffled to the shards.
    """

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids = batch["text_no"].to_numpy()
            for chunk in iter_slices(batch["text"]):
                sets = shingle_sets(chunk, shingle_words)
                owners = np.repeat(text_ids[: len(chunk)], [*map(len, sets)])
                text_ids = text_ids[len(chunk) :]
                shingles, owners = find_exclusive_owners(
                    np.concatenate(sets).view(np.int64), owners
                )
                table = pa.table(
                    {"shard": shingles % n_shards, "shingle": shingles, "owner": owners}
                )
                by_shard = table.group_by("shard", use_threads=False)
                yield from by_shard.aggregate(
                    [("shingle", "list"), ("owner", "list")]
                ).to_batches()

    def count_exclusive(shard: pa.Table) -> pa.Table:
        _, owners = find_exclusive_owners(
            *(pc.list_flatten(column).to_numpy() for column in shard.columns[1:])
        )
        return pa.table(
            list(np.unique(owners[owners >= 0], return_counts=True)),
            ["text_no", "private"],
        )

    sharded = texts.select("text_no", "text").mapInArrow(
        shard_shingles, "shard long, shingle_list array<long>, owner_list array<long>"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_exclusive, "text_no long, private long"
    )
    return partial_counts.groupBy("text_no").agg(F.sum("private").alias("private"))


def _assign_probe_roles(
    large_site_texts: DataFrame,
    exclusive_counts: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return a row for each probe (``seeks`` is true) and each possible match in every large site.

    The intersection of two sets cannot include shingles exclusive to either, which bounds the size of
    any set that a text can match. ``grade`` is that bound for a probe and the text's own size for a
    possible match, both binned on a logarithmic scale.
    """
    with_sizes = large_site_texts.withColumn(
        "n_shingles", config.signature("text").n_shingles
    ).drop("text")
    members = (
        with_sizes.join(exclusive_counts, "text_no", "left")
        .join(components, "doc_id", "left")
        .selectExpr(
            "text_no",
            "coalesce(component, doc_id) AS node",
            "n_shingles",
            "n_shingles - coalesce(private, 0) AS common",
            "explode(filter(sites, site -> site.blocks > 1).site) AS site",
        )
    )
    min_percent = config.min_percent
    members = materialize(members, "crowded").filter(
        f"100 * common >= {min_percent} * n_shingles"
    )

    component_sizes = members.groupBy("site", "node").count().groupBy("site")
    largest = materialize(
        component_sizes.agg(F.max(struct("count", "node")).node.alias("node")),
        "largest",
    )
    probes = members.join(largest, ["site", "node"], "left_anti")

    def with_role(df: DataFrame, is_probe: bool, size_expr: str) -> DataFrame:
        size_bin = f"floor(log({_SIZE_STEP}, greatest({size_expr}, 1))) AS grade"
        return df.selectExpr(
            "site", "text_no", "node", "n_shingles", f"{is_probe} AS seeks", size_bin
        )

    max_match_size = f"common * {100 + min_percent} DIV {min_percent} - n_shingles"
    return with_role(probes, True, max_match_size).union(
        with_role(members, False, "n_shingles")
    )


def _build_probe_cells(
    roles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair probe blocks with candidate blocks into cells that cover all size-compatible pairs.

    Probes are assigned to blocks by descending ``grade`` and candidates by ascending ``grade``, so all
    possible matches of a text are in the first few blocks of the other side.
    """
    size_bins = (
        roles.groupBy("site", "seeks", "grade")
        .agg(config.load().alias("load"))
        .groupBy("site")
    )
    size_bins = size_bins.agg(
        collect_list(struct("seeks", "grade", "load")).alias("shelves")
    )

    def sum_load_where(condition: str) -> str:
        return f"aggregate(filter(shelves, s -> {condition}), 0L, (total, s) -> total + s.load)"

    bin_offset = sum_load_where(
        "s.seeks = seeks AND if(seeks, s.grade > grade, s.grade < grade)"
    )
    bin_load = sum_load_where("s.seeks = seeks AND s.grade = grade")
    compatible_load = sum_load_where(
        "s.seeks != seeks AND if(seeks, s.grade <= grade, s.grade >= grade)"
    )
    block_assignments = roles.join(
        materialize(size_bins, "shelves"), "site"
    ).selectExpr(
        *roles.columns,
        f"({bin_offset} + pmod(xxhash64(site, text_no), {bin_load})) DIV {config.block_shingles} AS own",
        f"ceil({compatible_load} / {config.block_shingles}) AS others",
    )
    return (
        block_assignments.filter("others > 0")
        .join(texts.select("text_no", "text"), "text_no")
        .selectExpr("*", "explode(sequence(0, others - 1)) AS other")
        .selectExpr(
            "node",
            "text",
            "site",
            "if(seeks, array(own, other), array(other, own)) AS cell",
        )
    )


def _compute_components(
    edges: DataFrame, cells: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the ``component`` of each ``doc_id`` from known edges and those verified in the cells."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        return config.spanning_links(cell)

    verified_edges = cells.groupBy("site", "cell").applyInArrow(
        verify_cell, "one long, other long"
    )
    return connected_components(verified_edges.union(edges).distinct()).toDF(
        "doc_id", "component"
    )
