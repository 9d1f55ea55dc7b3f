"""Select the top-scoring root-to-leaf paths of reply trees using pointer-jumping self-joins.

The first pass computes each message's depth and cumulative score from ancestors 1, 2, 4, ... steps
away. The leaves are then ranked, and the same jump tables, longest jump first, reconstruct the paths of
the selected leaves. A tree of depth ``d`` needs about ``2 * log2(d)`` joins on ids. No row ever stores a
full path, and the texts are joined only once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from einklang.operators.frames import union_by_name
from einklang.operators.skew import join_dimension
from einklang.storage.scratch import materialize


def turns_to_messages(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply chains.

    Every row becomes a message. Null turns sort last, and ties are broken by role and text.
    """
    sort_keys = [col(name).asc_nulls_last() for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    messages = conversations.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    )
    return messages.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def select_top_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top-ranked paths of each conversation.

    Paths are ranked by mean message score, then by length (both descending), then by leaf id.
    The output has ``conv_id``, ``branch`` (the path's 1-based rank) and ``branch_score``, plus each
    message's 0-based ``position``, ``message_id``, ``role`` and ``text``.

    Rows with a null ``conv_id`` form one conversation, and a null score is treated as 0. A message whose
    parent is null or missing is a root. Messages with a null id, and those in or descending from a cycle,
    are dropped. Rows with the same ids are deduplicated, keeping the highest score. Other columns are
    ignored, and empty input gives empty output.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
        branches: Maximum number of paths to select per conversation.
    """
    if branches < 1:
        raise ValueError("choose at least one branch")
    id_type = messages.schema["message_id"].dataType

    def node_key(id_col: str) -> Column:
        return struct("conv_id", col(id_col).cast(id_type).alias("message_id"))

    score = coalesce(col("score").cast("double"), lit(0.0)).alias("score")
    content = struct(score, node_key("parent_id").alias("parent"), "role", "text")
    grouped = messages.filter("message_id IS NOT NULL").groupBy(
        node_key("message_id").alias("node")
    )
    nodes = materialize(
        grouped.agg(F.max(content).alias("content")).select("node", "content.*"),
        "messages",
    )

    path_stats, jumps = _compute_root_paths(nodes)
    leaves = path_stats.join(
        jumps[0].select(col("ancestor").alias("node")).distinct(), "node", "left_anti"
    )
    mean_score = col("total") / col("length")
    window = Window.partitionBy("node.conv_id").orderBy(
        mean_score.desc(), desc("length"), "node.message_id"
    )
    path_nodes = leaves.select(
        "node",
        F.row_number().over(window).alias("branch"),
        mean_score.alias("branch_score"),
        (col("length") - 1).alias("position"),
    ).filter(col("branch") <= branches)

    for level, jump_table in reversed(list(enumerate(jumps))):
        current = "struct(node, position)"
        ancestor = f"struct(ancestor AS node, position - {2**level} AS position)"
        path_nodes = path_nodes.join(jump_table, "node", "left").selectExpr(
            "branch",
            "branch_score",
            f"inline(if(ancestor IS NULL, array({current}), array({current}, {ancestor})))",
        )
    return path_nodes.join(nodes, "node").select(
        "node.conv_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each root-to-node path, along with the jump tables.

    Table ``j`` maps each node to its ``ancestor`` ``2 ** j`` steps up, if there is one.
    """
    parent_lookup = nodes.selectExpr("node AS parent", "node AS ancestor")
    linked = join_dimension(
        nodes.select("node", "parent", "score"), parent_lookup, ["parent"]
    )
    paths = materialize(
        linked.selectExpr("node", "ancestor", "1L AS length", "score AS total"), "climb"
    )

    resolved, jumps, previous_count = [], [], None
    while True:
        resolved.append(paths.filter("ancestor IS NULL"))
        pending = paths.filter("ancestor IS NOT NULL")
        # In a forest, every iteration resolves at least one node. No progress means only cycles remain.
        converged = (pending_count := pending.count()) in (0, previous_count)
        if not (converged and jumps):
            jumps.append(pending.select("node", "ancestor"))
        if converged:
            return union_by_name(resolved).drop("ancestor"), jumps
        ancestors = union_by_name([pending, *resolved]).toDF(
            "ancestor", "further", "more_length", "more_total"
        )
        paths = join_dimension(pending, ancestors, ["ancestor"], "inner").selectExpr(
            "node",
            "further AS ancestor",
            "length + more_length AS length",
            "total + more_total AS total",
        )
        paths = materialize(paths, "climb")
        previous_count = pending_count
