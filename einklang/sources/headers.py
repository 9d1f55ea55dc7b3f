"""Map rows of string cells to a feed's columns using each file's own header.

Delimited files and PDF tables share these rules: column titles must match exactly but may appear in
any order, missing columns are null, short rows are padded and long rows are rejected. The whole file
is rejected if its header is missing or contains an unknown or duplicate title.

Every parser returns the feed's columns, ``source_file``, the row's position, an ``outcome`` and,
for rejected rows, a ``rejection`` struct with the file, reason and offending content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from einklang.feeds import Feed
from einklang.functions.sql import literal, literals

LOADED = "loaded"
PADDED = "padded"
TOO_LONG = "too_long"
REFUSED = "refused"

NOT_UTF_8 = "not UTF-8"


def rejection(reason_sql: str, content_sql: str) -> str:
    """Return SQL for the ``rejection`` column, which is null when the reason is null."""
    fields_sql = f"'source_file', source_file, 'reason', {reason_sql}, 'content', make_valid_utf8({content_sql})"
    return f"CASE WHEN {reason_sql} IS NOT NULL THEN named_struct({fields_sql}) END AS rejection"


def header_layout_exprs(feed: Feed) -> list[str]:
    """Return SQL expressions that derive ``refusal``, ``width`` and column ``positions`` from ``header``."""
    unknown_titles_sql = f"array_except(header, array({literals(feed.titles)}))"
    positions_sql = ", ".join(
        f"int(array_position(header, {literal(title)})) - 1" for title in feed.titles
    )
    return [
        f"""CASE
              WHEN header IS NULL THEN 'no header'
              WHEN size({unknown_titles_sql}) > 0 THEN 'unknown title: ' || array_join({unknown_titles_sql}, ', ', '')
              WHEN size(array_distinct(header)) < size(header) THEN 'repeated title'
            END AS refusal""",
        "size(header) AS width",
        f"array({positions_sql}) AS positions",
    ]


def map_cells_to_columns(
    feed: Feed, df: DataFrame, position_cols: Sequence[str], content_sql: str
) -> DataFrame:
    """Map ``cells`` to the feed's columns using the per-file layout from :func:`header_layout_exprs`.

    Args:
        feed: The feed that the rows belong to.
        df: Data rows with ``source_file``, ``cells`` and the layout columns.
        position_cols: The columns that locate a row within its file.
        content_sql: SQL for the raw content to store with a rejected row.
    """
    too_long_message_sql = (
        "format_string('%d fields under a header of %d', size(cells), width)"
    )
    reason_sql = f"coalesce(refusal, CASE WHEN size(cells) > width THEN {too_long_message_sql} END)"
    return df.selectExpr(
        *(
            f"get(cells, positions[{i}]) AS {name}"
            for i, name in enumerate(feed.columns)
        ),
        "source_file",
        *position_cols,
        f"""CASE
              WHEN refusal IS NOT NULL THEN '{REFUSED}'
              WHEN size(cells) > width THEN '{TOO_LONG}'
              WHEN size(cells) < width THEN '{PADDED}'
              ELSE '{LOADED}'
            END AS outcome""",
        rejection(reason_sql, content_sql),
    )
