"""Parse multi-page tables, given as one row of ``cells`` per file, page and line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from einklang.feeds import Feed
from einklang.operators.skew import join_dimension
from einklang.sources.headers import map_cells_to_columns, header_layout_exprs


def extract_headers(cells_df: DataFrame) -> DataFrame:
    """Return each file's first table row as ``header`` with its position, or nulls if it has no table."""
    table_row = when(col("cells").isNotNull(), struct("page_no", "row_no", "cells"))
    first_rows_df = cells_df.groupBy("source_file").agg(F.min(table_row).alias("top"))
    return first_rows_df.selectExpr(
        "source_file",
        "top.page_no AS header_page",
        "top.row_no AS header_row",
        "top.cells AS header",
    )


def stitch_pages(feed: Feed, cells_df: DataFrame) -> DataFrame:
    """Map every table row after a file's first, including repeated headers, to the feed's columns.

    The header is found by aggregation and joined back, so a large file is never collected into a
    single task. If a file is rejected, all of its rows are returned as rejections.
    """
    layouts_df = extract_headers(cells_df).selectExpr(
        "* EXCEPT (header)", *header_layout_exprs(feed)
    )
    is_data_row = (
        "cells IS NOT NULL AND NOT (page_no = header_page AND row_no = header_row)"
    )
    rows_df = join_dimension(cells_df, layouts_df, ["source_file"]).filter(
        f"refusal IS NOT NULL OR {is_data_row}"
    )
    if "unreadable" in cells_df.columns:
        rows_df = rows_df.withColumn("refusal", coalesce("unreadable", "refusal"))
    return map_cells_to_columns(
        feed, rows_df, ["page_no", "row_no"], "to_json(struct(page_no, row_no, cells))"
    )
