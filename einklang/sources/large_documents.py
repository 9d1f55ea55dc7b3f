"""Read a single JSON document of any size in parallel.

The file is split into fragments at every closing brace. A running quote count detects braces inside
strings, and a running bracket depth detects braces inside nested records. Those fragments are reassembled.
Nearly every resulting chunk is a comma followed by one record and is parsed independently. The remaining
chunks form a small skeleton document, with one placeholder for each run of consecutive records. The
skeleton is valid if and only if the document's structure is, and it identifies the runs that belong to
the dataset's array.

Most fragments are flat: a comma followed by an object with balanced quotes and no other brackets. They
affect neither quote parity nor depth, so only the first and last of each consecutive sequence enter the
running totals. The inner fragments inherit the result of the first.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lag,
    lead,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from einklang.feeds import Feed
from einklang.operators.numbering import BLOCK_ROWS, with_running_total
from einklang.sources.deliveries import filter_accepted
from einklang.sources.documents import parse_documents
from einklang.sources.headers import NOT_UTF_8
from einklang.storage.folders import Folder
from einklang.storage.scratch import materialize

_FLAT_RECORD_PATTERN = (
    r'(?s)\A[ \t\r\n]*+,[ \t\r\n]*+\{(?:[^"{\[\]}]++|"(?:[^"\\]++|\\.)*+")*+\}\z'
)
_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'
_NEXT_RECORD_PATTERN = r"\A[ \t\r\n]*+,[ \t\r\n]*+\{"
_FLAT_RECORD_PREFIX_PATTERN = _NEXT_RECORD_PATTERN + r"[^{\[\]}]*+\}?\z"
# Nesting depth between records: the root object plus the array.
_ARRAY_DEPTH = 2
_BYTE_ORDER_MARK_BYTES = 3


def read_document(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a document's records into the raw table schema and add ``source_file``.

    Raises ``ValueError`` with the reason if :func:`parse_documents` would reject the document.
    """
    chunks_df, inner_records_df, has_extra_brace = _split_into_chunks(spark, path)
    placeholder_prefix = uuid4().hex
    placeholders_df = (
        chunks_df.filter("is_record").groupBy("run").agg(F.min("chunk").alias("chunk"))
    )
    placeholders_df = placeholders_df.select(
        "chunk",
        format_string(f',{{"{feed.id_column}": "{placeholder_prefix}%d"}}', "run"),
    )
    skeleton_parts_df = (
        chunks_df.filter("NOT is_record").select("chunk", "text").union(placeholders_df)
    )
    skeleton_df = skeleton_parts_df.agg(
        expr("array_join(sort_array(collect_list((chunk, text))).text, '') AS text")
    )
    skeleton_df = skeleton_df.selectExpr(
        "'' AS file_name",
        f"left(text, length(text) - {int(has_extra_brace)}) AS content",
    )
    skeleton_df = materialize(parse_documents(feed, skeleton_df), "outline")

    wrapped_json = concat(
        lit(f'{{"{feed.dataset}": ['), regexp_replace("text", r"\A\s*,", ""), lit("]}")
    )
    record_docs_df = (
        chunks_df.filter("is_record").select("run", "text").union(inner_records_df)
    )
    record_docs_df = record_docs_df.select(
        format_string(f"{placeholder_prefix}%d", "run"), wrapped_json
    )
    is_placeholder = coalesce(
        col(feed.id_column).startswith(placeholder_prefix), lit(False)
    )
    dataset_runs_df = skeleton_df.filter(is_placeholder).selectExpr(
        f"{feed.id_column} AS source_file", "true AS listed"
    )
    parsed_df = parse_documents(feed, record_docs_df.toDF("file_name", "content")).join(
        dataset_runs_df, "source_file", "left"
    )
    # Records under other root keys may have unknown keys, but must still be valid JSON.
    relevant_df = parsed_df.filter(
        "listed OR NOT startswith(rejection.reason, 'unknown key')"
    ).drop("listed")
    records_df = materialize(
        relevant_df.unionByName(skeleton_df.filter(~is_placeholder)), "records"
    )

    (reason,) = (
        records_df.filter("rejection.reason IS NOT NULL")
        .agg(F.min("rejection.reason"))
        .first()
    )
    if reason:
        raise ValueError(f"{path} is refused: {reason}")
    return filter_accepted(records_df).select(
        *feed.columns, lit(path.rpartition("/")[2]).alias("source_file")
    )


def _split_into_chunks(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame, bool]:
    """Split a document into records and the text between them.

    Returns each reassembled ``chunk`` with its ``text`` and ``run``; the ``run`` and ``text`` of the inner
    fragments that are records; and whether the last chunk ends with a brace that is not in the file.
    """
    fragments_df = materialize(_read_fragments(spark, path), "pieces")
    total_bytes, is_valid_utf8 = fragments_df.selectExpr(
        "sum(octet_length(text))", "every(is_valid_utf8(text))"
    ).first()
    if is_valid_utf8 is False:
        raise ValueError(f"{path} is refused: {NOT_UTF_8}")
    extra_bytes = (total_bytes or 0) - Folder(spark, path).size()

    inner_df = fragments_df.filter("is_inner")
    chunks_df = _reassemble_records(
        fragments_df.filter("NOT is_inner").select("split", "place", "text"), inner_df
    )
    run_breaks_df = chunks_df.selectExpr(
        "*", "int(NOT is_record) AS breaks", f"chunk DIV {BLOCK_ROWS} AS block"
    )
    runs_df = materialize(
        with_running_total(
            run_breaks_df, "breaks", "run", block="block", order="chunk"
        ),
        "runs",
    )
    inner_records_df = inner_df.join(runs_df.select("leader", "run"), "leader").select(
        "run", "text"
    )
    return runs_df, inner_records_df, extra_bytes in (1, 1 - _BYTE_ORDER_MARK_BYTES)


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``text`` fragment per closing brace, with ``split`` and ``place`` giving the file order.

    ``is_inner`` flags a flat fragment between two other flat fragments, and ``leader`` is the position
    where their sequence starts. Sequences never cross input splits, so a ``leader`` group is never
    larger than one task's input.
    """
    fragments_df = spark.read.text(path, lineSep="}").select(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        concat("value", lit("}")).alias("text"),
    )
    fragments_df = fragments_df.withColumn(
        "plain",
        col("text").rlike(_FLAT_RECORD_PREFIX_PATTERN)
        & (_count_unescaped_quotes() % 2 == 0),
    )
    split_window = Window.partitionBy("split").orderBy("place")
    is_inner = (
        col("plain")
        & lag("plain").over(split_window)
        & lead("plain").over(split_window)
    )
    after_last_non_flat = F.max(when(~col("plain"), col("place") + 1)).over(
        split_window
    )
    sequence_start = coalesce(after_last_non_flat, F.min("place").over(split_window))
    return fragments_df.withColumns(
        {"is_inner": is_inner.eqNullSafe(True), "leader": sequence_start}
    ).drop("plain")


def _count_unescaped_quotes() -> Column:
    """Count the unescaped double quotes in ``text``."""
    without_escapes = regexp_replace("text", r"(?s)\\.", "")
    return octet_length(without_escapes) - octet_length(
        replace(without_escapes, lit('"'))
    )


def _reassemble_records(fragments_df: DataFrame, inner_df: DataFrame) -> DataFrame:
    """Reassemble split strings and nested records, including any ``inner_df`` fragments they contain.

    ``is_record`` flags a comma followed by one complete record. ``leader`` is the position of the
    chunk's first fragment.
    """

    def count_net_brackets(opening: str, closing: str) -> Column:
        return length(replace("bare", lit(closing))) - length(
            replace("bare", lit(opening))
        )

    file_order = {"block": "split", "order": "place"}
    quote_counts_df = with_running_total(
        fragments_df.withColumn("quotes", _count_unescaped_quotes()),
        "quotes",
        "quotes_so_far",
        **file_order,
    )
    quote_counts_df = quote_counts_df.withColumn(
        "in_string", expr("(quotes_so_far - quotes) % 2 = 1")
    )
    # Add the missing quote to any string that crosses a fragment boundary.
    balanced_text = expr(
        """if(in_string, '"', '') || text || if(quotes_so_far % 2 = 1, '"', '')"""
    )
    deltas_df = quote_counts_df.withColumn(
        "bare", regexp_replace(balanced_text, _STRING_PATTERN, "")
    )
    is_flat = col("bare").rlike(_FLAT_RECORD_PREFIX_PATTERN)
    deltas_df = deltas_df.withColumns(
        {
            "objects": count_net_brackets("{", "}"),
            "arrays": count_net_brackets("[", "]"),
            "flat": is_flat,
        }
    )
    # Pack both counts into one running total: array depth in the high bits, total depth in the low bits.
    delta_sql = "shiftleft(bigint(arrays), 32) + arrays + objects AS step"
    deltas_df = materialize(
        deltas_df.selectExpr(*fragments_df.columns, "in_string", "flat", delta_sql),
        "steps",
    )
    depths_df = with_running_total(deltas_df, "step", "level", **file_order).selectExpr(
        "*",
        "if(in_string, NULL, (level - step) & 4294967295) AS depth",
        "shiftright(level - step, 32) AS open_arrays",
    )
    # A flat record in an outermost array gets its own chunk, however deeply the array is nested in objects.
    chunk_start_sql = f"int(NOT in_string AND (depth <= {_ARRAY_DEPTH} OR flat AND open_arrays = 1)) AS starts"
    depths_df = materialize(
        depths_df.selectExpr(*fragments_df.columns, "depth", "step", chunk_start_sql),
        "depths",
    )

    continuations_df = depths_df.filter("starts = 0").selectExpr("place AS leader")
    if not continuations_df.isEmpty():
        enclosed_df = inner_df.join(continuations_df, "leader", "semi").selectExpr(
            *fragments_df.columns, "0 AS starts"
        )
        depths_df = depths_df.unionByName(
            materialize(enclosed_df, "enclosed"), allowMissingColumns=True
        )
    chunks = with_running_total(depths_df, "starts", "chunk", **file_order).groupBy(
        "chunk"
    )
    chunks = chunks.agg(
        expr(
            "array_join(sort_array(collect_list((split, place, text))).text, '') AS text"
        ),
        expr(f"min(depth) = {_ARRAY_DEPTH} AND sum(step) = 0 AS closed"),
        max_by("place", "starts").alias("leader"),
    )
    is_record = col("closed") & col("text").rlike(_NEXT_RECORD_PATTERN) | col(
        "text"
    ).rlike(_FLAT_RECORD_PATTERN)
    return materialize(
        chunks.select("chunk", "leader", "text", is_record.alias("is_record")),
        "whole-chunks",
    )
