"""Schema drift handling: match renamed CSV columns to a feed's declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    exists,
    explode_outer,
    expr,
    greatest,
    lower,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    when,
)

from einklang.feeds import Feed
from einklang.functions.missing import is_missing
from einklang.functions.sql import literals
from einklang.functions.text import edit_similarity, trigrams, value_pattern
from einklang.operators.column_matching import cosine_similarities, feature_weights
from einklang.sources.delimited import (
    split_fields_sql,
    parse_with_header,
    split_records_sql,
    with_header,
)
from einklang.storage.scratch import materialize

MIN_MATCH_SCORE = 0.3
# Matches a number not appended to a word, as found in ids, dates and amounts but not in headers.
_DATA_VALUE_PATTERN = r"(?<![\p{L}0-9_ ])[0-9]"


def drifted_files(feed: Feed, files: DataFrame) -> DataFrame:
    """Return ``source_file``, ``content`` and ``header`` for files with an undeclared column."""
    undeclared = f"array_except(header, array({literals(feed.columns)}))"
    return materialize(
        with_header(files).filter(f"size({undeclared}) > 0"), "drifted-files"
    )


def suggest_columns(
    feed: Feed, drifted_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Suggest the most likely missing column for each undeclared column in :func:`drifted_files`.

    Values are compared with the previously loaded data in ``loaded_df`` by trigrams and pattern.
    Within a file the highest-scoring matches are assigned first, and no column is suggested twice.

    Returns ``source_file``, ``column_no`` (1-based), ``title`` and ``suggested_column``, which is
    null if there is no match.
    """
    declared = f"array({literals(feed.columns)})"
    undeclared_columns = drifted_df.selectExpr(
        "source_file",
        "posexplode(header) AS (position, title)",
        f"array_except({declared}, header) AS absent",
    ).filter(f"NOT array_contains({declared}, title)")

    incoming = (
        drifted_df.selectExpr(
            "source_file", "header", f"posexplode({split_records_sql('content')})"
        )
        .filter("pos > 0")
        .selectExpr(
            "source_file",
            "header",
            f"posexplode({split_fields_sql('col')}) AS (position, value)",
        )
        .filter(f"NOT array_contains({declared}, get(header, position))")
    )
    reference = loaded_df.unpivot([], list(feed.columns), "candidate", "value")
    similarities = cosine_similarities(
        _column_features(incoming, "source_file", "position"),
        _column_features(reference, "candidate"),
        ["spelling", "shape"],
    )
    name_score = edit_similarity(lower("title"), col("candidate"))
    content_score = expr("0.6 * coalesce(spelling, 0) + 0.3 * coalesce(shape, 0)")
    candidates = (
        undeclared_columns.withColumn("candidate", explode_outer("absent"))
        .join(similarities, ["source_file", "position", "candidate"], "left")
        .withColumn("fit", greatest(content_score + 0.1 * name_score, 0.6 * name_score))
    )
    return _match_one_to_one(candidates)


def parse_with_suggestions(
    feed: Feed, drifted_df: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Parse drifted files after applying the suggested column renames.

    Values of unmatched columns are kept in the ``other_cells`` map. A file is still rejected if its
    first line looks like data, or if the renamed header has duplicate names or lacks the id column.
    """
    entries = collect_list(struct("column_no", "suggested_column"))
    renames = suggestions.groupBy("source_file").agg(
        map_from_entries(entries).alias("renames")
    )
    header = expr("transform(header, (title, i) -> coalesce(renames[i + 1], title))")
    is_headerless = exists("header", lambda name: name.rlike(_DATA_VALUE_PATTERN))
    renamed_df = drifted_df.join(renames, "source_file").withColumns(
        {"header": header, "headless": is_headerless}
    )
    rejection_sql = f"""CASE
        WHEN headless THEN 'no header'
        WHEN size(array_distinct(header)) < size(header) THEN 'repeated title'
        WHEN NOT array_contains(header, '{feed.id_column}') THEN 'no column for {feed.id_column}' END"""
    other_cells_sql = f"""map_from_entries(transform(
        array_except(header, array({literals(feed.columns)})),
        title -> (title, get(cells, int(array_position(header, title)) - 1)))) AS other_cells"""
    return parse_with_header(feed, renamed_df, rejection_sql, other_cells_sql)


def _column_features(values_df: DataFrame, *key_columns: str) -> DataFrame:
    """Compute feature weights per column, square-root scaled so no frequent value dominates."""
    counts = (
        values_df.filter(f"NOT {is_missing('value')}")
        .groupBy(*key_columns, "value")
        .count()
    )
    features = {
        "spelling": trigrams(lower("value")),
        "shape": array(value_pattern("value")),
    }
    weights = feature_weights(
        counts.withColumn("weight", sqrt("count")), key_columns, features
    )
    return materialize(weights, "column-features")


def _match_one_to_one(candidates: DataFrame) -> DataFrame:
    """Greedily match header names to candidates, one to one within each file.

    The size of the collected arrays is bounded by the width of the file's header.
    """
    eligible_match = when(
        col("fit") >= MIN_MATCH_SCORE,
        struct(-F.round("fit", 9), "position", "candidate"),
    )
    per_file = candidates.groupBy("source_file").agg(
        collect_set(struct("position", "title")).alias("titles"),
        sort_array(collect_list(eligible_match)).alias("ranked"),
    )
    assignment_sql = """aggregate(ranked, CAST(map() AS MAP<INT, STRING>), (taken, next) ->
        if(map_contains_key(taken, next.position) OR array_contains(map_values(taken), next.candidate),
           taken, map_concat(taken, map(next.position, next.candidate))))"""
    return (
        per_file.selectExpr("source_file", "titles", f"{assignment_sql} AS chosen")
        .selectExpr("source_file", "inline(titles)", "chosen")
        .selectExpr(
            "source_file",
            "position + 1 AS column_no",
            "title",
            "chosen[position] AS suggested_column",
        )
    )
