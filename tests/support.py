"""Test helpers for writing input tables, querying them with DuckDB and comparing results ignoring row order."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from einklang.operators.frames import constant_table
from einklang.sources.inputs import SCHEMAS


def write_input_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append one Parquet file with the given rows to each of the named input tables."""
    for name, rows in tables.items():
        schema = to_arrow_schema(SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_path = folder / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path / f"{uuid4().hex}.parquet"
        )
    return str(folder)


def draw_pdf_table(rows: Sequence[Sequence[str]]) -> bytes:
    """Return a PDF content stream that draws the rows as a table with cell borders."""
    cell_template = b"%d %d 100 -20 re S BT %d %d Td (%b) Tj ET\n"
    return b"".join(
        cell_template
        % (100 * x, 500 - 20 * y, 100 * x + 3, 487 - 20 * y, text.encode("cp1252"))
        for y, row in enumerate(rows)
        for x, text in enumerate(row)
    )


def make_pdf(*content_streams: bytes) -> bytes:
    """Build a PDF with one page per content stream, storing the page objects in reverse order."""
    page_refs = b" ".join(
        b"%d 0 R" % (10 + 2 * page) for page in range(len(content_streams))
    )
    objects = {1: b"<</Kids [%b]>>" % page_refs, 2: b"<</Type /Catalog /Pages 1 0 R>>"}
    for page, content in enumerate(content_streams):
        compressed = zlib.compress(content)
        objects[10 + 2 * page] = b"<</Type /Page /Parent 1 0 R /Contents %d 0 R>>" % (
            11 + 2 * page
        )
        objects[11 + 2 * page] = (
            b"<</Filter /FlateDecode>>\nstream\n%b\nendstream" % compressed
        )
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % entry for entry in reversed(objects.items())
    )
    return b"%PDF-1.3\n" + body + b"trailer\n<</Root 2 0 R>>\n%%EOF\n"


def evaluate_expression(
    spark: SparkSession, expression: Column | str, values: Sequence, data_type="STRING"
) -> list:
    """Evaluate the expression for each input value, exposed as the column ``value``."""
    column = expr(expression) if isinstance(expression, str) else expression
    df = constant_table(
        spark, enumerate(values), f"position INT, value {data_type}"
    ).repartition(1)
    return (
        df.select("position", column)
        .toArrow()
        .sort_by("position")
        .column(1)
        .to_pylist()
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long sessions evict skipped stages from the status store first; they moved no data, so ignore them.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids))
    assert stages


def shuffle_write_bytes(stages: Sequence) -> int:
    """Return the total shuffle bytes written by the stages captured with :func:`stages_run`."""
    return sum(stage.shuffleWriteBytes() for stage in stages)


def run_sql(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by content."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
