"""Extract table cells from the partner's PDF files.

The files are generated reports in which every cell is a rectangle containing text in a standard font.
A small Python step extracts each page's content stream. Spark expressions then locate the rectangles
and text and rebuild the rows. Pages are processed independently, so streaming input is supported.

This is not a general-purpose PDF parser and does no best-effort recovery. A file that is corrupt,
encrypted or renders text in any other way yields a single page with no table and the reason in
``unreadable``. Downstream loads then reject and quarantine it.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from einklang.functions.sql import literal
from einklang.operators.skew import ensure_parallelism

_NUMBER_PATTERN = r"-?[0-9.]++\s++"
_BOX_PATTERN = rf"(?:{_NUMBER_PATTERN}){{4}}re\b"
_TEXT_PATTERN = (
    rf"(?:{_NUMBER_PATTERN}){{2}}T[dm]\b[^(]*+\((?:[^\\()]++|\\.|\([^()]*+\))*+\)"
)
# A PDF literal string, and the only supported way to render it: positioned once, then drawn by one Tj.
_STRING_PATTERN = r"(?s)\((?:[^\\()]++|\\.|\([^()]*+\))*+\)"
_TEXT_STATE_PATTERN = r"(?:(?!\b(?:ET|T[dDmjJ*]))[^()'\"])*?"
_PLAIN_TEXT_PATTERN = rf"\bBT\b{_TEXT_STATE_PATTERN}\bT[dm]\b{_TEXT_STATE_PATTERN}\(\)\s*Tj\b{_TEXT_STATE_PATTERN}\bET\b"
_ESCAPE_OR_LITERAL_PATTERN = r"(?s)\\[0-7]{1,3}|\\.|[^\\]+"

# Characters where Windows-1252, the standard fonts' encoding, differs from Latin-1.
_CP1252_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", "ignore")
_CP1252_CODES = _CP1252_CHARS.encode("cp1252").decode("latin-1")

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_tables(files_df: DataFrame) -> DataFrame:
    """Extract one row of ``cells`` per table row from PDF files (``file_name``, binary ``content``).

    Rows are numbered from 1 on each page. A page without a table yields row 0 with null cells.
    """
    pages_df = files_df.select("file_name", "content").mapInArrow(
        _extract_page_batches,
        "source_file STRING, page_no INT, drawing STRING, unreadable STRING",
    )
    operations_sql = f"regexp_extract_all(drawing, {literal(f'(?s){_BOX_PATTERN}|{_TEXT_PATTERN}')}, 0) AS marks"
    page_cols = ("source_file", "page_no", "unreadable")
    return (
        ensure_parallelism(pages_df)
        .selectExpr(*page_cols, operations_sql)
        .selectExpr(
            *page_cols,
            f"{_box_edges_sql('marks')} AS boxes",
            f"{_positioned_texts_sql('marks')} AS texts",
        )
        .selectExpr("*", "sort_array(array_distinct(boxes.left)) AS column_edges")
        .selectExpr(*page_cols, f"posexplode_outer({_table()}) AS (position, cells)")
        .selectExpr(
            "source_file",
            "page_no",
            "coalesce(position + 1, 0) AS row_no",
            "cells",
            "unreadable",
        )
    )


def _box_edges_sql(operations_sql: str) -> str:
    """Return SQL that computes each rectangle's edges from its corner, width and height."""
    operands_sql = r"try_cast(slice(split(mark, r'\s+'), 1, 4) AS ARRAY<DOUBLE>)"
    edges_sql = """named_struct(
        'left', rint(least(n[0], n[0] + n[2])), 'right', rint(greatest(n[0], n[0] + n[2])),
        'bottom', rint(least(n[1], n[1] + n[3])), 'top', rint(greatest(n[1], n[1] + n[3])))"""
    box_ops_sql = f"filter({operations_sql}, mark -> endswith(mark, 're'))"
    return (
        f"transform(transform({box_ops_sql}, mark -> {operands_sql}), n -> {edges_sql})"
    )


def _positioned_texts_sql(operations_sql: str) -> str:
    """Return SQL that extracts each rendered string, unescaped, with its start coordinates."""
    raw_text_sql = r"regexp_extract(mark, r'(?s)\((.*)\)', 1)"
    unescape_sql = r"""CASE WHEN NOT startswith(piece, '\\') THEN piece
        WHEN piece RLIKE '[0-7]' THEN chr(int(conv(substr(piece, 2), 8, 10)))
        ELSE translate(substr(piece, 2), 'nrt\n', '\n\r\t') END"""
    tokens_sql = f"transform(regexp_extract_all({raw_text_sql}, {literal(_ESCAPE_OR_LITERAL_PATTERN)}, 0), piece -> {unescape_sql})"
    text_sql = f"translate(array_join({tokens_sql}, ''), {literal(_CP1252_CODES)}, {literal(_CP1252_CHARS)})"
    x, y = (rf"try_cast(split(mark, r'\s+', 3)[{i}] AS DOUBLE)" for i in (0, 1))
    text_ops_sql = f"filter({operations_sql}, mark -> endswith(mark, ')'))"
    return f"transform({text_ops_sql}, mark -> named_struct('x', {x}, 'y', {y}, 'text', {text_sql}))"


def _table() -> str:
    """Return SQL that builds a page's table rows from top to bottom. Cells without a rectangle are null."""
    row_boxes_sql = """transform(sort_array(array_distinct(boxes.top), false),
        top -> filter(boxes, box -> box.top = top))"""
    rows_sql = f"""transform({row_boxes_sql}, line -> named_struct('boxes', line,
        'texts', filter(texts, t -> t.y < line[0].top AND t.y >= array_min(line.bottom))))"""
    box_texts_sql = "filter(row.texts, t -> t.x >= box.left AND t.x < box.right AND t.y >= box.bottom).text"
    cell_sql = rf"get(transform(filter(row.boxes, box -> box.left = edge), box -> array_join({box_texts_sql}, '\n')), 0)"
    edges_sql = "filter(column_edges, edge -> edge <= array_max(row.boxes.left))"
    return f"transform({rows_sql}, row -> transform({edges_sql}, edge -> {cell_sql}))"


def _extract_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    string_type = pa.string()
    schema = pa.schema(
        {
            "source_file": string_type,
            "page_no": pa.int32(),
            "drawing": string_type,
            "unreadable": string_type,
        }
    )
    for batch in batches:
        for file_name, content in zip(*batch.columns, strict=True):
            pages, reason = _try_read_pages(content.as_py())
            file_names = [file_name.as_py()] * len(pages)
            reasons = [reason] * len(pages)
            yield pa.record_batch(
                [file_names, range(1, len(pages) + 1), pages, reasons], schema
            )


def _try_read_pages(pdf_bytes: bytes) -> tuple[list[str], str | None]:
    """Return the page content streams and None, or one blank page and the reason the file is unreadable."""
    if b"/Encrypt" in pdf_bytes or b"/ToUnicode" in pdf_bytes:
        return [""], "the PDF is encrypted or has fonts of its own"
    try:
        pages = _extract_content_streams(pdf_bytes) or [""]
    except (LookupError, RecursionError, zlib.error):
        return [""], "the PDF is damaged or uses object streams"
    for page in pages:
        if re.search(
            r"T[jJ]\b|['\"]|\bDo\b",
            re.sub(_PLAIN_TEXT_PATTERN, "", re.sub(_STRING_PATTERN, "()", page)),
        ):
            return (
                [""],
                "the PDF shows text in pieces, in hexadecimal, by relative moves or in objects",
            )
    return pages, None


def _extract_content_streams(pdf_bytes: bytes) -> list[str]:
    """Return each page's content stream, in page order."""
    object_matches = re.findall(
        rb"(?s)(\d+) \d+ obj\b(.*?)(?:stream\r?\n(.*?)endstream\s*)?endobj", pdf_bytes
    )
    objects = {
        object_id: (entries, stream) for object_id, entries, stream in object_matches
    }

    def find_references(entries: bytes, key: bytes) -> list[bytes]:
        references = re.findall(key + rb"\s*(\[[^\]]*\]|\d+ \d+ R)", entries)
        return re.findall(rb"(\d+) \d+ R", references[-1]) if references else []

    def decompress_stream(object_id: bytes) -> bytes:
        entries, stream = objects[object_id]
        return zlib.decompress(stream) if b"/Filter" in entries else stream

    def walk_page_tree(object_id: bytes) -> list[str]:
        entries, _ = objects[object_id]
        if b"/Kids" in entries:
            return [
                page
                for child_id in find_references(entries, b"/Kids")
                for page in walk_page_tree(child_id)
            ]
        return [
            b"\n".join(
                map(decompress_stream, find_references(entries, b"/Contents"))
            ).decode("latin-1")
        ]

    catalog, _ = objects[find_references(pdf_bytes, b"/Root")[0]]
    return walk_page_tree(find_references(catalog, b"/Pages")[0])
